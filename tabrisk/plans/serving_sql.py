"""DuckDB reference queries for the scoring jobs."""

from tabrisk.plans.inputs_sql import (
    CATEGORIES,
    FLAGS,
    REQUESTS_CTE,
    SCORED_REQUESTS_CTE,
    SURVEY_CTE,
    USABLE_BUNDLES_CTE,
    unpivot_fields,
    each,
    folded_in_form,
    scored,
    normalize_text,
)

_ENCODER_CLASSES = " UNION ALL ".join(
    f"SELECT '{name}' AS field, {name}_classes AS classes FROM served"
    for name in CATEGORIES
)
_UNPIVOTED_CHOICES = unpivot_fields(
    "requests",
    {name: normalize_text(name) for name in CATEGORIES}
    | {flag: flag for flag in FLAGS},
    "request_id, submitted_at",
)

SCORE_REQUESTS = f"""
    WITH {SCORED_REQUESTS_CTE}
    SELECT request_id, submitted_at::DATE AS scored_date, prediction, display_class, p_alto, p_bajo, was_unknown
    FROM scored"""

REJECTED_REQUESTS = f"""
    WITH {REQUESTS_CTE} SELECT request_id, submitted_at, edad, reason, deliveries FROM checked WHERE reason IS NOT NULL"""

SCORE_CASES = f"""
    WITH {USABLE_BUNDLES_CTE} SELECT case_id, prediction, p_alto, p_bajo, was_unknown FROM {scored("reviewed_cases")}"""

SCORE_SURVEY = f"""
    WITH {USABLE_BUNDLES_CTE}, {SURVEY_CTE}
    SELECT record_id, nivel, prediction, p_alto, p_bajo, was_unknown FROM {scored("labelled")}"""

SCORE_WITH_TRAINING_RULES = f"""
    WITH {SCORED_REQUESTS_CTE},
    folded AS (SELECT * REPLACE ({each(folded_in_form, CATEGORIES)}) FROM requests),
    collapsed AS (
        SELECT folded.* REPLACE (
            if(list_contains(producto_que_vende_classes, producto_que_vende), producto_que_vende, 'OTROS')
                AS producto_que_vende,
            if(list_contains(nacionalidad_classes, nacionalidad), nacionalidad, 'OTRA') AS nacionalidad)
        FROM folded, served),
    derived AS (
        SELECT * REPLACE ((edad > 60)::INT AS adulto_mayor, (nacionalidad = 'VENEZOLANA')::INT AS migrante_venezolano)
        FROM collapsed)
    SELECT request_id, own.p_bajo, own.prediction, scored.prediction AS plain_prediction,
           own.prediction != scored.prediction AS changed
    FROM {scored("derived")} own JOIN scored USING (request_id)"""

REQUEST_ADVICE = f"""
    WITH {SCORED_REQUESTS_CTE},
    steps AS (
        SELECT display_class, generate_subscripts(actions, 1) AS place, unnest(actions) AS action FROM advice_lists)
    SELECT request_id, coalesce(place, 0)::INT AS position, display_class,
           round_even(p_alto * 100, 2) AS pct_vulnerable, round_even(p_bajo * 100, 2) AS pct_no_vulnerable, action
    FROM scored LEFT JOIN steps USING (display_class)"""

PRIORITY_REQUESTS = f"""
    WITH {SCORED_REQUESTS_CTE}
    SELECT municipio_id, row_number() OVER (PARTITION BY municipio_id ORDER BY margin, request_id)::INT AS rank,
           request_id, p_alto
    FROM scored WHERE prediction = 'Alto' AND municipio_id IS NOT NULL QUALIFY rank <= 10"""

FORM_OPTION_USAGE = f"""
    WITH {USABLE_BUNDLES_CTE}, {REQUESTS_CTE},
    offered AS (
        SELECT field, unnest(classes) AS value, (generate_subscripts(classes, 1) - 1)::INT AS code
        FROM ({_ENCODER_CLASSES} UNION ALL SELECT unnest({list(FLAGS)}), ['0', '1']))
    SELECT field, value, code, count(request_id) AS n_requests FROM offered LEFT JOIN {_UNPIVOTED_CHOICES} USING (field, value)
    GROUP BY ALL"""

UNKNOWN_CATEGORY_REPORT = f"""
    WITH {USABLE_BUNDLES_CTE}, {REQUESTS_CTE}
    SELECT field, value, classes[1] AS treated_as, count(*) AS n_requests,
           min(submitted_at)::DATE AS first_date, max(submitted_at)::DATE AS last_date
    FROM {_UNPIVOTED_CHOICES} JOIN ({_ENCODER_CLASSES}) USING (field) WHERE NOT list_contains(classes, value) GROUP BY ALL"""
