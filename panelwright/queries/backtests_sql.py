"""DuckDB reference SQL for the queries in ``backtests``."""

from panelwright.queries.inputs_sql import (
    READINGS_CTES,
    hourly_panel_sql,
    pinball_loss_sql,
    price_panel_sql,
    q_risk,
    scaler,
)
from panelwright.queries.preprocessing_sql import (
    PREPARED_READINGS_CTES,
    RELATIVE_SPLIT_CTES,
)

# Requires the CTEs ``steps(split, series, t, y)`` and ``scalers(series, mean, scale)``. Builds
# every example, along with each stored model's scaled and unscaled forecasts for it.
_FORECAST_CTES = """
examples AS (
    SELECT split, series, mean, scale, row_number() OVER along - 1 AS example,
           list(t) OVER ahead AS times, list(y) OVER ahead AS ys,
           list(coalesce((y - mean) / scale, 0)) OVER ahead AS zs
    FROM steps JOIN scalers USING (series) WHERE scale IS NOT NULL
    WINDOW along AS (PARTITION BY split, series ORDER BY t),
           ahead AS (along ROWS BETWEEN CURRENT ROW AND 191 FOLLOWING)
    QUALIFY len(ys) = 192
), outputs AS (
    SELECT * EXCLUDE (times, ys, zs), zs[1:168] AS history, unnest(range(1, 25)) AS horizon,
           unnest(times[169:]) AS t, unnest(ys[169:]) AS target
    FROM examples
), forecasts AS (
    SELECT * EXCLUDE (history, lag_weights), (target - mean) / scale AS label,
           bias + list_dot_product(lag_weights, history) AS z, mean + scale * z AS prediction
    FROM outputs JOIN model_weights USING (horizon)
), deployed AS (FROM forecasts WHERE model_name = 'deployed')"""

_METER_SCALERS_CTE = f"""
scalers AS (SELECT meter_id AS series, {scaler("load_kw")}
            FROM splits WHERE split = 'train' GROUP BY ALL)"""


def _meter_steps_cte(split: str) -> str:
    return f"""
steps AS (
    SELECT split, meter_id AS series, hours_from_start AS t, load_kw AS y
    FROM splits WHERE split = '{split}'
)"""


def _pivot_quantiles_sql(value_col: str) -> str:
    return ", ".join(
        f"max({value_col}) FILTER (quantile = 0.{q}) AS p{q}0" for q in (1, 5, 9)
    )


_METER_TEST_CTES = f"{READINGS_CTES}, {_METER_SCALERS_CTE}, {_meter_steps_cte('test')}, {_FORECAST_CTES}"
_TYPED_EVENTS = (
    "(SELECT DISTINCT * FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL)"
)

BACKTEST_EVENTS_BASELINE = f"""
WITH panel AS {hourly_panel_sql(_TYPED_EVENTS, "event_type", "ts", "value")},
scalers AS (SELECT series, {scaler("y")} FROM panel WHERE days_from_start < 20 GROUP BY series),
examples AS (
    SELECT scale, list(y) OVER (
        PARTITION BY series ORDER BY date ROWS BETWEEN CURRENT ROW AND 191 FOLLOWING
    ) AS ys
    FROM panel JOIN scalers USING (series)
    WHERE days_from_start BETWEEN 18 AND 29 QUALIFY len(ys) = 192
), forecasts AS (
    SELECT target, unnest([0.1, 0.5, 0.9])::DOUBLE AS quantile,
           earlier + unnest([-1, 0, 1]) * scale AS prediction
    FROM (SELECT scale, unnest(ys[169:]) AS target, unnest(ys[145:168]) AS earlier FROM examples)
)
SELECT quantile, count(*) // 24 AS n_examples, {q_risk("prediction", "quantile")} AS q_risk
FROM forecasts GROUP BY quantile
"""

BACKTEST_PRICING = f"""
WITH panel AS {price_panel_sql()},
scalers AS (
    SELECT symbol AS series, {scaler("closing_price")}
    FROM panel WHERE days_from_start < 539 GROUP BY ALL
), steps AS (
    SELECT 'test' AS split, symbol AS series, hours_from_start AS t, closing_price AS y
    FROM panel WHERE days_from_start BETWEEN 600 AND 719
), {_FORECAST_CTES}, risks AS (
    SELECT series, quantile, count(*) // 24 AS n_examples,
           {q_risk("prediction", "quantile")} AS risk
    FROM deployed GROUP BY series, quantile
), symbols AS (SELECT series, n_examples, {_pivot_quantiles_sql("risk")} FROM risks GROUP BY ALL)
SELECT series AS symbol, n_examples, p10 AS test_p10, p50 AS test_p50, p90 AS test_p90,
       p10 + p50 + p90 AS risk_sum
FROM symbols
"""

EVALUATE_CHECKPOINT = f"""
WITH {_METER_TEST_CTES}
SELECT quantile, count(*) AS n_targets, avg({pinball_loss_sql("prediction", "quantile")}) AS mean_loss,
       {q_risk("prediction", "quantile")} AS q_risk
FROM deployed WHERE target IS NOT NULL GROUP BY quantile
"""

PREDICT_QUANTILES = f"""
WITH {_METER_TEST_CTES}
SELECT meter_id, example, horizon::INT AS horizon, read_at, target, {_pivot_quantiles_sql("prediction")}
FROM deployed JOIN clean ON series = meter_id AND t = hours_from_start GROUP BY ALL
"""

BACKTEST_GLOBAL_SCALING = f"""
WITH {READINGS_CTES}, overall AS (SELECT {scaler("load_kw")} FROM splits WHERE split = 'train'),
scalers AS (
    SELECT meter_id AS series, (SELECT mean FROM overall) AS mean,
           (SELECT scale FROM overall) AS scale
    FROM (SELECT DISTINCT meter_id FROM clean)
), {_meter_steps_cte("test")}, {_FORECAST_CTES}
SELECT series IN (SELECT meter_id FROM splits WHERE split = 'train') AS seen_in_train, quantile,
       count(*) AS n_targets, {q_risk("prediction", "quantile")} AS q_risk
FROM deployed WHERE target IS NOT NULL GROUP BY 1, 2
"""

BACKTEST_RELATIVE_SPLIT = f"""
WITH {RELATIVE_SPLIT_CTES}, {_METER_SCALERS_CTE}, steps AS (
    SELECT split, meter_id AS series, hours_from_start AS t, load_kw AS y
    FROM relative_splits WHERE split <> 'train'
), {_FORECAST_CTES}
SELECT split, quantile, count(*) AS n_targets, {q_risk("prediction", "quantile")} AS q_risk
FROM deployed WHERE target IS NOT NULL GROUP BY split, quantile
"""

VALIDATION_LOSS = f"""
WITH {READINGS_CTES}, {_METER_SCALERS_CTE}, {_meter_steps_cte("valid")}, {_FORECAST_CTES}, losses AS (
    SELECT model_name, quantile, count(*) AS n_targets,
           avg({pinball_loss_sql("z", "quantile", "label")}) AS loss
    FROM forecasts WHERE target IS NOT NULL GROUP BY model_name, quantile
), models AS (SELECT model_name, n_targets, {_pivot_quantiles_sql("loss")} FROM losses GROUP BY ALL)
SELECT model_name, n_targets, p10 AS val_p10, p50 AS val_p50, p90 AS val_p90,
       p10 + p50 + p90 AS val_loss, row_number() OVER (ORDER BY val_loss, model_name) = 1 AS is_best
FROM models
"""

CUSTOM_MODEL_SCORING = f"""
WITH {READINGS_CTES}, examples AS (
    SELECT meter_id, pos AS example, list(load_kw) OVER (
        PARTITION BY meter_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 167 FOLLOWING
    ) AS history
    FROM splits WHERE split = 'test' QUALIFY pos + 192 <= n
)
SELECT meter_id, example, (place % 24 + 1)::INT AS horizon, quantile_cont(y, 0.1) AS p10,
       quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.9) AS p90
FROM (SELECT meter_id, example, unnest(history) AS y, unnest(range(168)) AS place FROM examples)
GROUP BY ALL
"""

SCORE_TO_DUMP = f"""
WITH {_METER_TEST_CTES},
points AS (SELECT series, example, horizon, label, {_pivot_quantiles_sql("z")} FROM deployed GROUP BY ALL)
SELECT dense_rank() OVER (ORDER BY series::VARCHAR, example) - 1 AS item_no,
       horizon::INT AS horizon,
       item_no // 64 AS batch_no, series AS meter_id, label, p10, p50, p90
FROM points
"""

DUMP_WITH_INPUTS = f"""
WITH {PREPARED_READINGS_CTES}, windows AS (
    SELECT id, t, list(segment) OVER ahead AS segments, list(tariff) OVER ahead AS tariffs,
           flatten(list([hour_of_day, day_of_week, hours_from_start]) OVER ahead) AS clocks,
           list(meter_status) OVER ahead AS statuses, list(coalesce(load_kw, 0)) OVER ahead AS loads
    FROM prepared WHERE split = 'test'
    WINDOW ahead AS (PARTITION BY id ORDER BY t ROWS BETWEEN CURRENT ROW AND 191 FOLLOWING)
    QUALIFY len(loads) = 192
), items AS (
    SELECT *, row_number() OVER (ORDER BY id, t) - 1 AS item FROM windows
), outputs AS (
    SELECT item,
           list(bias + list_dot_product(lag_weights, loads[1:168]) ORDER BY horizon, quantile) AS zs
    FROM items, model_weights WHERE model_name = 'deployed' GROUP BY item
), parts AS (
    SELECT item, unnest(['ids', 'outputs'] || repeat(['inputs'], 8)) AS kind,
           unnest(['ids', 'target__0', 's_cat__0', 's_cont__1', 'k_cat__2', 'k_cont__3',
                   'o_cat__4', 'o_cont__5', 'target__6', 'id__7']) AS tensor_name,
           unnest(['int64', 'float32', 'int64', 'float64', 'int64', 'float32',
                   'int64', 'float64', 'float32', 'int64']) AS dtype,
           unnest(['1', '24x3', '192x1', '1', '192x1', '192x3', '192x1', '1', '192x1', '192x1'])
               AS item_shape,
           unnest([[id]::DOUBLE[], zs::FLOAT[], segments, [1], tariffs, clocks::FLOAT[],
                   statuses, [1], loads::FLOAT[], repeat([id], 192)]) AS content
    FROM items JOIN outputs USING (item)
)
SELECT kind, item // 64 AS batch_no, tensor_name, dtype, count(*) || 'x' || item_shape AS shape,
       sum(list_sum([abs(x) * (item % 64 * len(content) + i) FOR x, i IN content])) AS checksum
FROM parts GROUP BY kind, batch_no, tensor_name, dtype, item_shape
"""
