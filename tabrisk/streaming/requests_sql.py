"""DuckDB SQL equivalents of the request streams' final results."""

from tabrisk.plans.inputs_sql import SCORED_REQUESTS_CTE
from tabrisk.plans.serving_sql import SCORE_REQUESTS

SCORE_REQUESTS_STREAM = SCORE_REQUESTS

MONITOR_REQUESTS_STREAM = f"""
    WITH {SCORED_REQUESTS_CTE}
    SELECT checked.submitted_at::DATE AS request_date, count(*) AS n_requests, count(checked.reason) AS n_rejected,
           count(*) FILTER (prediction = 'Alto') AS n_alto, count(*) FILTER (prediction = 'Bajo') AS n_bajo,
           count(*) FILTER (was_unknown) AS n_unknown, avg((prediction = 'Alto')::INT) AS alto_share,
           avg(was_unknown::INT) AS unknown_share
    FROM checked LEFT JOIN scored USING (request_id) GROUP BY ALL"""
