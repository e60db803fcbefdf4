"""DuckDB reference queries for the data quality jobs."""

from tabrisk.plans.inputs_sql import (
    ANSWER_COLUMNS,
    SELF_REPORTED_FLAGS,
    CATEGORIES,
    SURVEY_CTE,
    unpivot_fields,
    present,
    normalize_text,
    parse_flag,
)

CATEGORY_COLLAPSE_MAP = f"""
    WITH {SURVEY_CTE},
    ranked AS (
        SELECT field, value, count(*) AS n, row_number() OVER (PARTITION BY field ORDER BY n DESC, value) AS rank
        FROM {unpivot_fields("kept", {name: name for name in CATEGORIES})} GROUP BY field, value)
    SELECT *, CASE WHEN field = 'producto_que_vende' AND rank > 5 THEN 'OTROS'
                   WHEN field = 'nacionalidad' AND n < 3 THEN 'OTRA' ELSE value END AS cleaned
    FROM ranked"""

CLEANING_AUDIT = f"""
    WITH {SURVEY_CTE}
    SELECT raw.municipio_id, count(*) AS n_rows, count(*) - count(l.record_id) AS n_dropped,
           count(*) FILTER (l.producto_que_vende != folded_product) AS n_product_collapsed,
           count(*) FILTER (l.nacionalidad != folded_nationality) AS n_nationality_collapsed,
           count(l.record_id) - count(typed_age) AS n_age_imputed,
           {" + ".join(f"count(l.record_id) FILTER ({parse_flag('raw.' + flag)} IS NULL)" for flag in SELF_REPORTED_FLAGS)}
               AS n_flags_defaulted
    FROM survey_records raw LEFT JOIN labelled l ON raw.record_id = l.record_id GROUP BY raw.municipio_id"""

MISSING_VALUE_PROFILE = f"""
    WITH cells AS {unpivot_fields("survey_records", {name: normalize_text(present(name)) for name in ANSWER_COLUMNS}, "record_id")},
    top AS (
        SELECT field, value AS top_value, count(*) AS top_count FROM cells WHERE value != '' GROUP BY field, value
        QUALIFY row_number() OVER (PARTITION BY field ORDER BY top_count DESC, value) = 1)
    SELECT field, count(record_id) AS n_rows, count(record_id) - count(value) AS n_missing,
           count(*) FILTER (value = '') AS n_blank, (n_missing + n_blank) / nullif(n_rows, 0) AS missing_share,
           count(DISTINCT nullif(value, '')) AS n_distinct, min(top_value) AS top_value,
           coalesce(min(top_count), 0) AS top_count
    FROM unnest({list(ANSWER_COLUMNS)}) fields(field) LEFT JOIN cells USING (field) LEFT JOIN top USING (field)
    GROUP BY field"""

OLDER_ADULT_FLAG_AUDIT = f"""
    WITH {SURVEY_CTE}
    SELECT record_id, municipio_id, edad, declared, adulto_mayor AS derived,
           CASE WHEN typed_age IS NULL THEN 'age_imputed' WHEN edad = 60 THEN 'age_60'
                ELSE 'contradiction' END AS reason
    FROM labelled WHERE declared != adulto_mayor"""

# Exact counts that the two sketch-based jobs approximate.
EXACT_PRODUCT_COUNTS = (
    f"WITH {SURVEY_CTE} SELECT producto_que_vende, count(*) AS n FROM kept GROUP BY 1"
)

EXACT_DISTINCT_ANSWERS = f"""
    SELECT municipio_id, count(*) AS n_rows,
           count(DISTINCT nullif({normalize_text(present("producto_que_vende"))}, '')) AS n_products,
           count(DISTINCT nullif({normalize_text(present("nacionalidad"))}, '')) AS n_nationalities,
           count(DISTINCT nullif({normalize_text(present("detalle_del_producto"))}, '')) AS n_details
    FROM survey_records GROUP BY municipio_id"""
