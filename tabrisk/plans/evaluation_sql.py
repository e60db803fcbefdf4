"""DuckDB reference queries for the model evaluation jobs."""

from tabrisk.plans.inputs_sql import (
    ACCURACY,
    CATEGORIES,
    SCORED_CASES_CTE,
    USABLE_BUNDLES_CTE,
    unpivot_fields,
    class_metric,
    scored,
    normalize_text,
    weighted_measure,
)

_METRICS = ("precision", "recall", "f1")
_N_BAJO, _N_ALTO = (
    f"count(*) FILTER (nivel = '{level}')" for level in ("Bajo", "Alto")
)
# ROC AUC, computed from the Mann-Whitney U statistic.
_AUC = f"(sum(mid_rank) FILTER (nivel = 'Bajo') - {_N_BAJO} * ({_N_BAJO} + 1) / 2) / nullif({_N_BAJO} * {_N_ALTO}, 0)"
_GROUP_METRICS = f"""
    count(nivel) AS n_cases, {ACCURACY} AS accuracy, {weighted_measure("f1")} AS weighted_f1, {_AUC} AS auc"""
_GROUP_BY_EXPRS = {
    name: f"coalesce({normalize_text(name)}, 'NAN')" for name in CATEGORIES
} | {"municipio_id": "municipio_id"}


def _with_mid_ranks(table: str, partition_by: str = "1") -> str:
    window_sql = f"OVER (PARTITION BY {partition_by} ORDER BY p_bajo)"
    return f"(SELECT *, (rank() {window_sql} + count(*) {window_sql}) / 2 AS mid_rank FROM {table})"


def _report_row(label: str, metric_fn, support: str = "count(*)") -> str:
    metrics_sql = ", ".join(f'{metric_fn(name)} AS "{name}"' for name in _METRICS)
    return f"SELECT '{label}' AS label, {metrics_sql}, {support} AS support FROM scored"


EVALUATE_SAVED_MODEL = f"""
    WITH {SCORED_CASES_CTE}
    SELECT unnest(['accuracy', 'precision', 'recall', 'f1', 'auc']) AS metric,
           unnest([{ACCURACY}, {", ".join(map(weighted_measure, _METRICS))}, {_AUC}]) AS value
    FROM {_with_mid_ranks("scored")}"""

CONFUSION_MATRIX = f"""
    WITH {SCORED_CASES_CTE}
    SELECT nivel, prediction, count(case_id) AS n
    FROM (VALUES ('Alto', 'Alto'), ('Alto', 'Bajo'), ('Bajo', 'Alto'), ('Bajo', 'Bajo')) pairs(nivel, prediction)
    LEFT JOIN scored USING (nivel, prediction) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
    WITH {SCORED_CASES_CTE}
    {_report_row("Alto", lambda name: class_metric(name, "Alto"), _N_ALTO)} UNION ALL
    {_report_row("Bajo", lambda name: class_metric(name, "Bajo"), _N_BAJO)} UNION ALL
    {_report_row("accuracy", lambda name: f"coalesce({ACCURACY}, 0)" if name == "f1" else "NULL")} UNION ALL
    {_report_row("macro avg", lambda name: f"({class_metric(name, 'Alto')} + {class_metric(name, 'Bajo')}) / 2")}
    UNION ALL {_report_row("weighted avg", lambda name: f"coalesce({weighted_measure(name)}, 0)")}"""

ROC_CURVE = f"""
    WITH {SCORED_CASES_CTE},
    steps AS (SELECT p_bajo AS threshold, [{_N_BAJO}, {_N_ALTO}] AS step FROM scored GROUP BY p_bajo),
    points AS (
        SELECT sum(step[1]) OVER falling AS tp, sum(step[2]) OVER falling AS fp, threshold FROM steps
        WINDOW falling AS (ORDER BY threshold DESC)
        QUALIFY row_number() OVER falling = 1 OR lead(step) OVER falling IS DISTINCT FROM step
        UNION ALL SELECT 0, 0, NULL)
    SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, threshold,
           tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
    FROM points"""

PROBABILITY_HISTOGRAM = f"""
    WITH {SCORED_CASES_CTE},
    spans AS (
        SELECT nivel, count(*) AS total, min(p_bajo) = max(p_bajo) AS is_flat,
               min(p_bajo) - is_flat::INT / 2 AS low, max(p_bajo) + is_flat::INT / 2 AS high,
               quantile_cont(p_bajo, 0.75) - quantile_cont(p_bajo, 0.25) AS iqr,
               (high - low) * total ^ (1 / 3) / nullif(2 * iqr, 0) AS by_spread,
               if(is_flat, 1, ceil(greatest(log2(total) + 1, by_spread)))::INT AS bins,
               (high - low) / bins AS width
        FROM scored GROUP BY nivel),
    edges AS (
        SELECT *, low + bin * width AS bin_lo, if(bin = bins - 1, high, low + (bin + 1) * width) AS bin_hi
        FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans))
    SELECT edges.nivel, bin, bin_lo, bin_hi, count(case_id) AS n, n / any_value(total * width) AS density
    FROM edges LEFT JOIN scored
      ON edges.nivel = scored.nivel AND p_bajo >= bin_lo AND p_bajo < if(bin = bins - 1, 2, bin_hi)
    GROUP BY edges.nivel, bin, bin_lo, bin_hi"""

# Exact Gaussian kernel density estimate, which the density job approximates.
EXACT_PROBABILITY_DENSITY = f"""
    WITH {SCORED_CASES_CTE},
    spans AS (
        SELECT nivel, min(p_bajo) AS low, max(p_bajo) AS high, stddev_samp(p_bajo) * count(*) ^ (-0.2) AS h
        FROM scored GROUP BY nivel HAVING low < high),
    grid AS (SELECT *, low + point * (high - low) / 199 AS x FROM spans, range(200) points(point))
    SELECT nivel, point::INT AS point, x, avg(exp(-(((x - p_bajo) / h) ^ 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN scored USING (nivel) GROUP BY ALL"""

METRICS_BY_GROUP = f"""
    WITH {SCORED_CASES_CTE}
    SELECT field, value, {_GROUP_METRICS}
    FROM {_with_mid_ranks(unpivot_fields("scored", _GROUP_BY_EXPRS, "nivel, prediction, p_bajo"), "field, value")}
    GROUP BY field, value"""

COMPARE_BUNDLES = f"""
    WITH {SCORED_CASES_CTE},
    rated AS (
        SELECT own.*, scored.prediction AS served_prediction
        FROM {scored("cases", "usable")} own JOIN scored USING (case_id))
    SELECT bundle_name, {_GROUP_METRICS}, count(*) FILTER (prediction != served_prediction) AS n_changed
    FROM usable LEFT JOIN {_with_mid_ranks("rated", "bundle_name")} USING (bundle_name) GROUP BY bundle_name"""

FEATURE_IMPORTANCE = f"""
    WITH {USABLE_BUNDLES_CTE},
    terms AS (
        SELECT unnest(features) AS feature, unnest(weights) AS weight, generate_subscripts(features, 1) AS i
        FROM served),
    spreads AS (SELECT i, stddev_pop(parts[i]) AS spread FROM {scored("reviewed_cases")}, terms GROUP BY i)
    SELECT feature, weight, row_number() OVER (ORDER BY abs(weight) DESC, i)::INT AS rank, spread
    FROM terms LEFT JOIN spreads USING (i)"""

SAVE_AND_RELOAD_BUNDLES = f"""
    WITH {USABLE_BUNDLES_CTE},
    figures AS (
        SELECT bundle_name, usable.features, count(case_id) AS n_scored,
               count(*) FILTER (prediction = 'Alto') AS n_alto, avg(p_bajo) AS mean_p_bajo
        FROM usable LEFT JOIN {scored("reviewed_cases", "usable")} USING (bundle_name) GROUP BY ALL)
    SELECT bundle_name, if(n_scored IS NULL, 'refused', 'saved') AS status,
           figures.features, n_scored, n_alto, mean_p_bajo
    FROM model_bundles LEFT JOIN figures USING (bundle_name)"""
