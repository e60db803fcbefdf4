"""DuckDB reference queries for the descriptive reports."""

from tabrisk.plans.inputs_sql import SURVEY_CTE, unpivot_fields, month_number

_CHART_COLUMNS = ("nivel", "genero", "pertenece_asociacion", "lgbtiq", "discapacidad")
_VULNERABILITY_AGGS = "count(*) AS n, count(*) FILTER (nivel = 'Alto') AS n_alto, avg((nivel = 'Alto')::INT) AS alto_share"


def _summary_stats_query(stage: str, age_col: str) -> str:
    return f"""
        SELECT '{stage}' AS stage, count({age_col}) AS n, avg({age_col}) AS mean_age, stddev_samp({age_col}) AS std_age,
               min({age_col}) AS min_age, quantile_cont({age_col}, 0.25) AS p25, quantile_cont({age_col}, 0.5) AS p50,
               quantile_cont({age_col}, 0.75) AS p75, max({age_col}) AS max_age
        FROM labelled"""


PUBLISH_SURVEY_REPORT = f"""
    WITH {SURVEY_CTE},
    bars AS (
        SELECT field, unnest(CASE field WHEN 'nivel' THEN ['Alto', 'Bajo'] WHEN 'genero' THEN ['FEMENINO', 'MASCULINO']
                                        ELSE ['0', '1'] END) AS value
        FROM unnest({list(_CHART_COLUMNS)}) fields(field))
    SELECT field, value, count(record_id) AS n, n / nullif((SELECT count(*) FROM kept), 0) AS share
    FROM bars LEFT JOIN {unpivot_fields("labelled", {name: name for name in _CHART_COLUMNS}, "record_id")} USING (field, value)
    GROUP BY field, value"""

DESCRIBE_AGE = f"WITH {SURVEY_CTE} {_summary_stats_query('raw', 'typed_age')} UNION ALL {_summary_stats_query('imputed', 'edad')}"

AGE_HISTOGRAM = f"""
    WITH {SURVEY_CTE},
    bins AS (
        SELECT i::INT AS bin, nullif(i * 10 - 10, -10)::INT AS bin_lo, nullif(i * 10, 110)::INT AS bin_hi
        FROM range(12) t(i))
    SELECT bin, bin_lo, bin_hi, count(edad) AS n, n / nullif(sum(n) OVER (), 0) AS share
    FROM bins LEFT JOIN labelled ON edad >= coalesce(bin_lo, '-inf'::DOUBLE) AND edad < coalesce(bin_hi, 'inf'::DOUBLE)
    GROUP BY bin, bin_lo, bin_hi"""

REGISTRATIONS_BY_MONTH = f"""
    SELECT *, sum(n) OVER (PARTITION BY municipio_id ORDER BY month_no)::BIGINT AS running_n,
           n / sum(n) OVER (PARTITION BY municipio_id) AS share
    FROM (SELECT municipio_id, {month_number("mes_de_radicacion")} AS month_no, count(*) AS n
          FROM survey_records GROUP BY ALL)"""

TOP_PRODUCTS_BY_MUNICIPALITY = f"""
    WITH {SURVEY_CTE}
    SELECT municipio_id, row_number() OVER (PARTITION BY municipio_id ORDER BY n DESC, producto_que_vende)::INT AS rank,
           producto_que_vende, n, n / sum(n) OVER (PARTITION BY municipio_id) AS share
    FROM (SELECT municipio_id, producto_que_vende, count(*) AS n FROM kept GROUP BY ALL) QUALIFY rank <= 5"""

VULNERABILITY_BY_AREA = f"""
    WITH {SURVEY_CTE}
    SELECT CASE WHEN grouping(provincia) = 1 THEN 'all' WHEN grouping(municipio_id) = 1 THEN 'provincia'
                ELSE 'municipio' END AS scope,
           provincia, municipio_id, {_VULNERABILITY_AGGS}, avg(score) AS mean_score
    FROM labelled LEFT JOIN municipalities USING (municipio_id) GROUP BY ROLLUP (provincia, municipio_id)"""

VULNERABILITY_PROFILES = f"""
    WITH {SURVEY_CTE}
    SELECT genero, nacionalidad, producto_que_vende, {_VULNERABILITY_AGGS}, avg(edad) AS mean_age
    FROM labelled GROUP BY CUBE (genero, nacionalidad, producto_que_vende) HAVING n > 0"""

COMPARE_SCORE_RULES = f"""
    WITH {SURVEY_CTE},
    wider AS (
        SELECT *, CASE WHEN score + lgbtiq > median(score + lgbtiq) OVER () THEN 'Alto' ELSE 'Bajo' END AS wider_nivel
        FROM labelled)
    SELECT nivel, wider_nivel, count(record_id) AS n
    FROM (VALUES ('Alto', 'Alto'), ('Alto', 'Bajo'), ('Bajo', 'Alto'), ('Bajo', 'Bajo')) pairs(nivel, wider_nivel)
    LEFT JOIN wider USING (nivel, wider_nivel) GROUP BY ALL"""

# The exact ages whose quartiles approx_age_quartiles estimates.
AGES_BY_MUNICIPALITY = f"""
    WITH {SURVEY_CTE} SELECT municipio_id, list(typed_age) AS ages FROM kept WHERE typed_age IS NOT NULL GROUP BY 1"""
