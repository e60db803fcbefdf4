"""DuckDB reference query for stratified fold assignment."""

from tabrisk.plans.inputs_sql import CASES_CTE

STRATIFIED_FOLDS = f"""
    WITH {CASES_CTE},
    lined_up AS (SELECT case_id, nivel, min(case_id) OVER (PARTITION BY nivel) AS first_id FROM cases),
    dealt AS (SELECT nivel, ((row_number() OVER (ORDER BY first_id, case_id) - 1) % 5)::INT AS fold FROM lined_up)
    SELECT case_id, nivel, fold
    FROM (SELECT *, row_number() OVER (PARTITION BY nivel ORDER BY case_id) AS place FROM lined_up)
    JOIN (SELECT *, row_number() OVER (PARTITION BY nivel ORDER BY fold) AS place FROM dealt) USING (nivel, place)"""
