"""DuckDB reference queries for the prediction log and drift jobs."""

from tabrisk.plans.inputs_sql import (
    SELF_REPORTED_FLAGS,
    CATEGORIES,
    FLAGS,
    REQUESTS_CTE,
    SCORED_REQUESTS_CTE,
    SURVEY_CTE,
    USABLE_BUNDLES_CTE,
    unpivot_fields,
    each,
    folded,
    folded_in_form,
    number,
    present,
    scored,
    normalize_text,
    yes,
)

_LOGGED_LEVEL = f"""CASE WHEN {normalize_text("nivel_vulnerabilidad")} IN ('ALTO', 'VULNERABLE') THEN 'Alto'
                         WHEN {normalize_text("nivel_vulnerabilidad")} IN ('BAJO', 'NO VULNERABLE') THEN 'Bajo' END"""

_RESCORED_CTE = f"""
    {USABLE_BUNDLES_CTE},
    typed AS (
        SELECT logged_at, {each(present, CATEGORIES)}, {number("edad")} AS edad, {each(yes, FLAGS)},
               {_LOGGED_LEVEL} AS nivel
        FROM prediction_log),
    rescored AS {scored("typed")}"""

_DRIFT_EXPRS = {name: name for name in (*CATEGORIES, *SELF_REPORTED_FLAGS)} | {
    "edad": "coalesce(if(edad = 0, 0, floor(edad / 10))::VARCHAR, 'none')"
}

LOAD_PREDICTION_LOG = f"""
    SELECT logged_at, {folded("genero")} AS genero, {number("edad")} AS edad, {yes("adulto_mayor")} AS adulto_mayor,
           {each(folded, CATEGORIES[1:])}, {each(yes, FLAGS[1:])}, {_LOGGED_LEVEL} AS nivel,
           CASE nivel WHEN 'Alto' THEN 'Vulnerable' WHEN 'Bajo' THEN 'No Vulnerable' END AS display_class, copies
    FROM (SELECT *, count(*) AS copies FROM prediction_log GROUP BY ALL)"""

RESCORE_PREDICTION_LOG = f"""
    WITH {_RESCORED_CTE}
    SELECT coalesce(nivel, 'none') AS logged_nivel, prediction, count(*) AS n,
           count(*) FILTER (was_unknown) AS n_unknown, avg(p_alto) AS mean_p_alto
    FROM rescored GROUP BY ALL"""

MONITOR_PREDICTION_LOG = f"""
    WITH {_RESCORED_CTE}
    SELECT logged_at::DATE AS log_date, count(*) AS n, count(*) FILTER (nivel = 'Alto') AS n_alto,
           count(*) FILTER (nivel = 'Bajo') AS n_bajo, avg((nivel = 'Alto')::INT) AS alto_share,
           count(*) FILTER (was_unknown) AS n_unknown, avg(was_unknown::INT) AS unknown_share
    FROM rescored GROUP BY ALL"""

MERGE_INTO_PREDICTION_LOG = f"""
    WITH {SCORED_REQUESTS_CTE}
    SELECT 'legacy' AS source, logged_at::DATE AS log_date, {_LOGGED_LEVEL} AS nivel, count(*) AS n
    FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY ALL
    UNION ALL SELECT 'form', submitted_at::DATE, prediction, count(*) FROM scored GROUP BY ALL"""

REQUEST_DRIFT = f"""
    WITH {SURVEY_CTE}, {REQUESTS_CTE},
    sellers AS (
        SELECT * REPLACE (folded_product AS producto_que_vende, folded_nationality AS nacionalidad) FROM labelled),
    applicants AS (
        SELECT * REPLACE ({each(folded_in_form, CATEGORIES)}), date_trunc('month', submitted_at)::DATE AS month_start
        FROM requests),
    months AS (SELECT month_start, count(*) AS n_requests FROM applicants GROUP BY 1),
    shares AS (
        SELECT month_start, n_requests, field, value, count(*) / n_requests AS share
        FROM {unpivot_fields("applicants", _DRIFT_EXPRS, "month_start")} JOIN months USING (month_start) GROUP BY 1, 2, 3, 4
        UNION ALL
        SELECT month_start, n_requests, field, value, -count(*) / (SELECT count(*) FROM kept)
        FROM {unpivot_fields("sellers", _DRIFT_EXPRS)}, months GROUP BY 1, 2, 3, 4)
    SELECT month_start, field, n_requests, CASE WHEN EXISTS (FROM kept) THEN sum(abs(gap)) / 2 END AS distance
    FROM (SELECT month_start, n_requests, field, value, sum(share) AS gap FROM shares GROUP BY ALL) GROUP BY 1, 2, 3"""
