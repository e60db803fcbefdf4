"""DuckDB reference queries for the search and pagination jobs."""

from tabrisk.plans.inputs_sql import (
    ANSWER_COLUMNS,
    WHITESPACE_PATTERN,
    displayed,
    each,
    month_number,
    number,
)

_DISPLAY_CTE = f"shown AS (SELECT record_id, {each(displayed, ANSWER_COLUMNS)} FROM survey_records)"
_CELL_ARRAY = f"[record_id::VARCHAR, {', '.join(ANSWER_COLUMNS)}]"
_TEXT_SORT_COLUMNS = [
    name for name in ANSWER_COLUMNS if name not in ("mes_de_radicacion", "edad")
]


def _contains_all_words(words_sql: str) -> str:
    contains_word_sql = (
        f"list_bool_or([contains(lower(cell), lower(word)) FOR cell IN {_CELL_ARRAY}])"
    )
    return f"len([word FOR word IN {words_sql} IF NOT {contains_word_sql}]) = 0"


_MATCHES_CTE = f"""
    {_DISPLAY_CTE},
    views AS (
        SELECT search_id, regexp_split_to_array(coalesce(search_text, ''), '{WHITESPACE_PATTERN}+') AS words, order_column,
               coalesce(descending, false) AS descending, greatest(coalesce(page_no, 1), 1)::BIGINT AS page_no,
               CASE WHEN page_size IN (10, 20, 30, 50, 100) THEN page_size ELSE 10 END AS page_size
        FROM saved_searches),
    matches AS (SELECT * FROM views JOIN shown ON {_contains_all_words("words")})"""

SEARCH_SURVEY = f"""WITH {_DISPLAY_CTE} SELECT * FROM shown WHERE {_contains_all_words("['tamales', 'Marzo']")}"""

SURVEY_PAGE = f"""
    WITH {_DISPLAY_CTE}
    SELECT row_number() OVER (ORDER BY {month_number("mes_de_radicacion")}, record_id) AS position, *
    FROM shown QUALIFY position <= 10"""

SAVED_SEARCH_PAGES = f"""
    WITH {_MATCHES_CTE},
    ranked AS (
        SELECT *, dense_rank() OVER (PARTITION BY search_id ORDER BY
            CASE order_column WHEN 'mes_de_radicacion' THEN {month_number("mes_de_radicacion")}
                              WHEN 'edad' THEN {number("edad")} END NULLS FIRST,
            CASE order_column {" ".join(f"WHEN '{name}' THEN lower({name})" for name in _TEXT_SORT_COLUMNS)} END,
            CASE WHEN order_column IN {ANSWER_COLUMNS} THEN 0 ELSE record_id END) AS rising
        FROM matches)
    SELECT search_id,
           row_number() OVER (PARTITION BY search_id ORDER BY if(descending, -rising, rising), record_id) AS position,
           record_id
    FROM ranked QUALIFY (position - 1) // page_size + 1 = page_no"""

SAVED_SEARCH_PAGE_INFO = f"""
    WITH {_MATCHES_CTE},
    counted AS (
        SELECT *, (SELECT count(*) FROM matches WHERE search_id = views.search_id) AS n_matches FROM views)
    SELECT search_id, (SELECT count(*) FROM survey_records) AS n_total, n_matches,
           ceil(n_matches / page_size)::BIGINT AS n_pages,
           if(page_no <= n_pages, (page_no - 1) * page_size + 1, 0) AS first_row,
           if(page_no <= n_pages, least(page_no * page_size, n_matches), 0) AS last_row
    FROM counted"""

PAGINATE_SURVEY = f"""
    WITH {_DISPLAY_CTE}
    SELECT record_id, mes_de_radicacion, {month_number("mes_de_radicacion")} AS month_no,
           row_number() OVER (ORDER BY month_no, record_id) AS position, ceil(position / 10)::BIGINT AS page_no
    FROM shown"""
