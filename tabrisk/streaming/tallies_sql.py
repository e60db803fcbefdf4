"""DuckDB SQL equivalents of the per-municipality streams' final results."""

from tabrisk.plans.inputs_sql import (
    ACCURACY,
    SCORED_CASES_CTE,
    SURVEY_CTE,
    weighted_measure,
)

SURVEY_LEVELS_STREAM = f"""
    WITH {SURVEY_CTE}
    SELECT municipio_id, count(*) AS n, count(*) FILTER (nivel = 'Alto') AS n_alto,
           (SELECT median(score) FROM labelled) AS median_score
    FROM labelled GROUP BY municipio_id"""

EVALUATE_CASES_STREAM = f"""
    WITH {SCORED_CASES_CTE}
    SELECT municipio_id,
           count(*) FILTER (nivel = 'Alto' AND prediction = 'Alto') AS alto_as_alto,
           count(*) FILTER (nivel = 'Alto' AND prediction = 'Bajo') AS alto_as_bajo,
           count(*) FILTER (nivel = 'Bajo' AND prediction = 'Alto') AS bajo_as_alto,
           count(*) FILTER (nivel = 'Bajo' AND prediction = 'Bajo') AS bajo_as_bajo,
           {ACCURACY} AS accuracy, {weighted_measure("f1")} AS weighted_f1
    FROM scored GROUP BY municipio_id"""
