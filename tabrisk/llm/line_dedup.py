"""Remove duplicate runs of lines within and across documents, keeping the first occurrence.

Each document is encoded as a sequence of line hashes. A suffix array over these gives, for every line, the longest run
starting there that also occurs earlier in the corpus, i.e. in a document with a lower id or earlier in the same one.

Lines are split on line feeds and compared exactly, by their 128-bit digests. Blank lines are ignored: they neither
count towards a run nor interrupt it. Rows with the same ``doc_id`` and ``text`` are treated as one document, and null
ids sort last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    row_number,
    sort_array,
    struct,
    when,
)

from tabrisk.frames import computed_once, count_rows, named
from tabrisk.llm.rows import document_key, build_lookup, with_document_key
from tabrisk.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from tabrisk.operators.ordering import number_rows
from tabrisk.sources.storage import checkpoint_to_storage


def _explode_hashed_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its ``index`` among those, original ``line`` number, hash and length."""
    numbered_lines = (
        r"transform(split(text, '\n'), (content, line) -> struct(content, line))"
    )
    non_blank_lines = expr(
        rf"posexplode(filter({numbered_lines}, each -> each.content RLIKE r'\S')) AS (index, each)"
    )
    lines = documents.select(document_key(), "text").select("doc", non_blank_lines)
    line_cols = named(
        line="each.line",
        symbol="unhex(md5(each.content))",
        chars="length(each.content)",
    )
    return lines.select("doc", "index", *line_cols)


def _find_candidate_sequences(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the line sequences that are long enough to contain a repeated run.

    A line that occurs only once cannot be part of a repeat, so documents are split at such lines.
    """
    repeated_lines = (
        build_lookup(count_rows(lines, "symbol").filter("n > 1"), "symbol")
        .attach(lines, "inner")
        .distinct()
    )
    doc_window = Window.partitionBy("doc").orderBy("index")
    segmented = repeated_lines.withColumns(
        {
            "stretch": col("index") - row_number().over(doc_window),
            "chars_to": F.sum("chars").over(doc_window),
        }
    )
    over_segment = "OVER (PARTITION BY doc, stretch)"
    segment_cols = named(
        offset=f"index - min(index) {over_segment}",
        size=f"count(*) {over_segment}",
        total=f"sum(chars) {over_segment}",
    )
    candidates = segmented.select("*", *segment_cols).filter(
        f"size >= {min_lines} OR total >= {min_chars}"
    )
    numbered = number_rows(
        candidates.drop("stretch", "total"), ["doc", "index"], "position", start=0
    ).rows
    return numbered.select(
        "*", *named(first="position - offset", stop="position - offset + size")
    )


def find_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 100
) -> DataFrame:
    """Find the maximal runs of at least ``min_lines`` lines or ``min_chars`` characters that also occur earlier.

    Returns one row per run, with the document key ``doc``, the zero-based ``first_line`` and ``last_line``, the number
    of non-blank lines ``n_lines``, and the start of an earlier occurrence as ``source_doc_id`` and ``source_line``.
    Runs within a document may overlap.
    """
    lines = _find_candidate_sequences(
        checkpoint_to_storage(_explode_hashed_lines(documents)), min_lines, min_chars
    )
    matches = lines.drop("symbol").join(
        find_longest_previous_matches(build_suffix_array(lines)), "position"
    )
    # Every line of a run has its own match, so a run's lines are consecutive in its segment's array.
    matches_by_segment = matches.groupBy("doc", "first").agg(
        expr(
            "sort_array(collect_list(struct(position, line, chars, chars_to, length, source))) AS found"
        )
    )
    run_end = "found[int(i + each.length - 1)]"
    runs_expr = f"""transform(found, (each, i) -> struct(
        each.line AS first_line, {run_end}.line AS last_line, each.length AS n_lines, each.source AS source,
        {run_end}.chars_to - each.chars_to + each.chars AS chars,
        i = 0 OR get(found, i - 1).length <= each.length AS is_maximal))"""
    runs = matches_by_segment.selectExpr("doc", f"inline({runs_expr})").filter(
        f"is_maximal AND (n_lines >= {min_lines} OR chars >= {min_chars})"
    )
    runs = checkpoint_to_storage(runs.drop("chars", "is_maximal"))
    source_lines = lines.select(
        *named(source="position", source_doc_id="doc.doc_id", source_line="line")
    )
    return (
        build_lookup(count_rows(runs, "source").join(source_lines, "source"), "source")
        .attach(runs)
        .drop("source")
    )


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 100,
    runs_into: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from ``text``, preserving all other columns.

    The first occurrence of every line is kept. Texts without repeated runs, including null and empty ones, are
    unchanged. A text made up entirely of repeated runs becomes blank, and its row is dropped if ``drop_emptied`` is
    set. If given, ``runs_into`` names an output column that lists the removed runs.
    """
    run_struct = struct(
        "first_line", "last_line", "n_lines", "source_doc_id", "source_line"
    )
    runs = find_repeated_runs(documents, min_lines, min_chars)
    runs_by_doc = runs.groupBy("doc").agg(
        sort_array(collect_list(run_struct)).alias("runs")
    )

    # Maximal runs end in the same order as they start, so keep the gap before each run and the one after the last.
    start = "ifnull(get(runs, gap - 1).last_line + 1, 0)"
    stop = "ifnull(get(runs, gap).first_line, size(lines))"
    gaps = f"transform(sequence(0, size(runs)), gap -> slice(lines, {start} + 1, greatest({stop} - {start}, 0)))"
    # The single-element array makes Spark split the text once instead of once per gap.
    remaining_text = expr(
        rf"transform(array(split(row.text, '\n')), lines -> array_join(flatten({gaps}), '\n'))[0]"
    )
    row = col("row").withField(
        "text", when(isnull("runs"), col("row.text")).otherwise(remaining_text)
    )
    if runs_into:
        row = row.withField(runs_into, coalesce("runs", array()))
    deduplicated = (
        with_document_key(documents)
        .join(runs_by_doc, "doc", "left")
        .select(row.alias("row"), isnull("runs").alias("is_whole"))
    )
    if drop_emptied:
        deduplicated = computed_once(deduplicated).filter(
            r"is_whole OR row.text RLIKE r'\S'"
        )
    return deduplicated.select("row.*")
