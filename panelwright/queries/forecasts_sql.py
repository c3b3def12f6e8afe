"""DuckDB reference SQL for the queries in ``forecasts``."""

from panelwright.queries.inputs_sql import finite_or_null_sql, pinball_loss_sql, q_risk

FORECAST_POINT_CTES = f"""
examples AS (SELECT DISTINCT * FROM scored_examples),
scaled AS (
    SELECT series_id, example_no, batch_id, horizon, targets[horizon]::DOUBLE AS target,
           {finite_or_null_sql("p10[horizon]")} AS p10, {finite_or_null_sql("p50[horizon]")} AS p50,
           {finite_or_null_sql("p90[horizon]")} AS p90
    FROM (SELECT *, unnest(range(1, 25))::INT AS horizon FROM examples)
), points AS (
    SELECT series_id, example_no, horizon, dataset_id,
           COLUMNS(['target', 'p10', 'p50', 'p90']) * target_scale + target_mean
    FROM scaled JOIN series_scalers USING (series_id)
)"""

UNSCALE_FORECASTS = (
    f"WITH {FORECAST_POINT_CTES} SELECT * EXCLUDE (dataset_id) FROM points"
)

_HORIZON_COLUMNS = ", ".join(
    f"max(x) FILTER (horizon = {h}) AS t_{h}" for h in range(1, 25)
)

EXPORT_PREDICTIONS = f"""
WITH {FORECAST_POINT_CTES}, cells AS (
    SELECT *, unnest(['targets', 'P10', 'P50', 'P90']) AS label,
           unnest([target, p10, p50, p90]) AS x
    FROM points
)
SELECT series_id, label, example_no, {_HORIZON_COLUMNS} FROM cells GROUP BY ALL
"""

REALIGN_HORIZONS = f"""
WITH {FORECAST_POINT_CTES}, cells AS (
    SELECT series_id, example_no + horizon - 1 AS step,
           unnest(['P10', 'P50', 'P90']) || '_t+' || horizon AS label,
           unnest([p10, p50, p90]) AS forecast
    FROM points
)
SELECT * FROM cells WHERE forecast IS NOT NULL
"""

STITCH_TARGETS = f"""
WITH {FORECAST_POINT_CTES}
SELECT series_id, example_no + horizon - 1 AS step, target FROM points
QUALIFY horizon = 1 OR example_no = max(example_no) OVER (PARTITION BY series_id)
"""

JOINT_CHART_TABLE = f"""
SELECT series_id, step, label, forecast AS value FROM ({REALIGN_HORIZONS})
UNION ALL SELECT series_id, step, 'targets', target FROM ({STITCH_TARGETS})
"""

FAN_CHART_TABLE = f"""
WITH {FORECAST_POINT_CTES}, history AS (
    SELECT series_id, example_no, unnest(range(-167, 1))::INT AS step,
           unnest(past_targets)::DOUBLE * target_scale + target_mean AS target
    FROM examples JOIN series_scalers USING (series_id)
)
SELECT *, CASE WHEN step = 0 THEN target END AS p10, p10 AS p50, p10 AS p90 FROM history
UNION ALL SELECT series_id, example_no, horizon, target, p10, p50, p90 FROM points
"""

QUANTILE_LOSS_BY_BATCH = f"""
WITH {FORECAST_POINT_CTES}
SELECT batch_id, count(*) // 24 AS n_examples, count(*) FILTER (whole) AS n_points,
       avg({pinball_loss_sql("p10", 0.1)}) FILTER (whole) AS loss_p10,
       avg({pinball_loss_sql("p50", 0.5)}) FILTER (whole) AS loss_p50,
       avg({pinball_loss_sql("p90", 0.9)}) FILTER (whole) AS loss_p90, loss_p10 + loss_p50 + loss_p90 AS loss
FROM (SELECT *, p10 + p50 + p90 IS NOT NULL AS whole FROM scaled) GROUP BY batch_id
"""

Q_RISK_BY_HORIZON = f"""
WITH {FORECAST_POINT_CTES}
SELECT dataset_id, horizon, count(*) AS n_points, {q_risk("p10", 0.1)} AS risk_p10,
       {q_risk("p50", 0.5)} AS risk_p50, {q_risk("p90", 0.9)} AS risk_p90,
       risk_p10 + risk_p50 + risk_p90 AS risk_sum
FROM points WHERE p10 + p50 + p90 IS NOT NULL GROUP BY dataset_id, horizon
"""

CUSTOM_METRIC_COVERAGE = f"""
WITH {FORECAST_POINT_CTES}
SELECT series_id, count(*) AS n_points, avg((target BETWEEN p10 AND p90)::INT) AS coverage,
       avg((p10 > p50 OR p50 > p90)::INT) AS crossing_rate,
       avg((p90 - p10) * target_scale) AS mean_width, avg(abs(p50 - target) * target_scale) AS mae
FROM scaled JOIN series_scalers USING (series_id)
WHERE p10 + p50 + p90 IS NOT NULL GROUP BY series_id
"""
