"""DuckDB reference queries for the preparation jobs."""

from tabrisk.plans.inputs_sql import (
    ANSWER_COLUMNS,
    SELF_REPORTED_FLAGS,
    CATEGORIES,
    SURVEY_CTE,
    unpivot_fields,
    displayed,
    each,
    folded,
    labelled_survey_cte,
    number,
    yes,
)


def _code(column: str) -> str:
    return f"(dense_rank() OVER (ORDER BY labelled.{column}) - 1)::INT"


def _encode_unless_null(column: str) -> str:
    return f"CASE WHEN {column} IS NOT NULL THEN (dense_rank() OVER (ORDER BY {column}) - 1)::INT END"


def _normalize_unless_missing(column: str) -> str:
    return f"CASE WHEN {displayed(column)} != '' THEN {folded(column)} END"


def _impute_mode(column: str) -> str:
    mode_query = f"SELECT {column} FROM parsed WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({column}, ({mode_query}))"


CLEAN_SURVEY = f"""
    WITH {SURVEY_CTE}
    SELECT record_id, municipio_id, genero, edad, nacionalidad, producto_que_vende, {", ".join(SELF_REPORTED_FLAGS)}
    FROM labelled"""

LABEL_SURVEY = f"WITH {SURVEY_CTE} SELECT record_id, adulto_mayor, migrante_venezolano, score, nivel FROM labelled"

LABEL_THREE_LEVELS = f"""
    WITH {SURVEY_CTE}
    SELECT record_id, score,
           CASE WHEN score <= round(quantile_cont(score, 1 / 3) OVER (), 6) THEN 'Bajo'
                WHEN score <= round(quantile_cont(score, 2 / 3) OVER (), 6) THEN 'Medio' ELSE 'Alto' END AS nivel
    FROM labelled"""

LABEL_PER_MUNICIPALITY = f"""
    WITH {labelled_survey_cte("municipio_id")}
    SELECT record_id, municipio_id, producto_que_vende, nacionalidad, edad, score, nivel FROM labelled"""

ENCODE_SURVEY = f"""
    WITH {SURVEY_CTE}
    SELECT record_id, {_code("genero")} AS genero,
           (edad - avg(edad) OVER ()) / coalesce(nullif(stddev_pop(edad) OVER (), 0), 1) AS edad,
           adulto_mayor, {each(_code, CATEGORIES[1:])}, {", ".join(SELF_REPORTED_FLAGS)}, migrante_venezolano,
           (nivel = 'Bajo')::INT AS label
    FROM labelled"""

DECODE_SURVEY = f"""
    WITH {SURVEY_CTE}
    SELECT record_id, genero, edad, adulto_mayor, nacionalidad, producto_que_vende, {", ".join(SELF_REPORTED_FLAGS)},
           migrante_venezolano, nivel
    FROM labelled"""

FIT_ENCODERS = f"""
    WITH {SURVEY_CTE}
    SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY value) - 1)::INT AS code, count(*) AS n
    FROM {unpivot_fields("labelled", {name: name for name in (*CATEGORIES, "nivel")})} GROUP BY field, value"""

ONE_HOT_SURVEY = f"""
    WITH {SURVEY_CTE},
    coded AS (SELECT record_id, {each(_code, CATEGORIES)} FROM labelled),
    sizes AS (SELECT max(genero) + 1 AS a, max(nacionalidad) + 1 AS b, max(producto_que_vende) + 1 AS c FROM coded)
    SELECT record_id, a + b + c AS width, [genero, a + nacionalidad, a + b + producto_que_vende] AS hot_slots
    FROM coded, sizes"""

DROP_SPARSE_RECORDS = f"""
    SELECT *, {" + ".join(f"({displayed(name)} = '')::INT" for name in ANSWER_COLUMNS)} AS n_absent
    FROM survey_records WHERE n_absent <= 6"""

IMPUTE_MEAN_AND_MODE = f"""
    WITH parsed AS (SELECT record_id, {number("edad")} AS edad, {each(_normalize_unless_missing, CATEGORIES)} FROM survey_records)
    SELECT record_id, {_impute_mode("genero")} AS genero, coalesce(edad, avg(edad) OVER ()) AS edad,
           {each(_impute_mode, CATEGORIES[1:])},
           {" + ".join(f"(parsed.{name} IS NULL)::INT" for name in ("edad", *CATEGORIES))} AS n_gaps
    FROM parsed"""

DEDUPE_SURVEY = f"""
    SELECT min(record_id) AS record_id, municipio_id, count(*) AS copies
    FROM survey_records GROUP BY municipio_id, {", ".join(f"upper({displayed(name)})" for name in ANSWER_COLUMNS)}"""

TREAT_AGE_OUTLIERS = f"""
    WITH ages AS (SELECT record_id, {number("edad")} AS edad FROM survey_records),
    limits AS (SELECT quantile_cont(edad, 0.01) AS low, quantile_cont(edad, 0.99) AS high FROM ages)
    SELECT record_id, edad, CASE WHEN edad IS NOT NULL THEN least(greatest(edad, low), high) END AS winsorised,
           edad NOT BETWEEN low AND high AS is_outlier, CASE WHEN edad >= 0 THEN ln(1 + edad) END AS log_edad
    FROM ages, limits"""

PREPARE_SURVEY_DATASET = f"""
    WITH parsed AS (
        SELECT record_id, municipio_id, {number("edad")} AS edad, {each(_normalize_unless_missing, CATEGORIES)},
               {each(yes, ("adulto_mayor", *SELF_REPORTED_FLAGS))},
               {each(lambda name: f"upper({displayed(name)})", ("mes_de_radicacion", "detalle_del_producto"))}
        FROM ({DROP_SPARSE_RECORDS})),
    filled AS (SELECT * REPLACE (coalesce(edad, avg(edad) OVER ()) AS edad, {each(_impute_mode, CATEGORIES)}) FROM parsed),
    merged AS (
        SELECT min(record_id) AS record_id, municipio_id, {", ".join(ANSWER_COLUMNS)}, count(*) AS copies
        FROM filled GROUP BY ALL),
    limits AS (SELECT quantile_cont(edad, 0.01) AS low, quantile_cont(edad, 0.99) AS high FROM merged)
    SELECT merged.* REPLACE (least(greatest(edad, low), high) AS edad), {_encode_unless_null("genero")} AS genero_code,
           {_encode_unless_null("nacionalidad")} AS nacionalidad_code,
           {_encode_unless_null("producto_que_vende")} AS producto_code
    FROM merged, limits"""
