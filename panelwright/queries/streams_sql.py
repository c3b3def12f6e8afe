"""DuckDB batch reference SQL for the final results of the queries in ``streams``."""

from panelwright.queries.forecasts_sql import FORECAST_POINT_CTES
from panelwright.queries.inputs_sql import (
    READINGS_CTES,
    distinct_bars_sql,
    finite_or_null_sql,
    price_panel_sql,
    q_risk,
    scaler,
)

STREAM_INGEST = f"SELECT * FROM {distinct_bars_sql()}"

STREAM_RESAMPLE = f"""
WITH clean AS {distinct_bars_sql()}
SELECT symbol, date_trunc('hour', bar_time) AS date, count(*) AS n_bars,
       avg({finite_or_null_sql("close_price")}) AS mean_close
FROM clean WHERE date + INTERVAL 2 HOUR <= (SELECT max(bar_time) FROM clean) GROUP BY ALL
"""

STREAM_REFRESH_PANEL = f"""
SELECT symbol, date, closing_price, hours_from_start, days_from_start FROM {price_panel_sql()}
"""

STREAM_FORECAST = f"""
WITH {READINGS_CTES},
scalers AS (SELECT meter_id, {scaler("load_kw")}
            FROM splits WHERE split = 'train' GROUP BY meter_id),
grid AS (
    SELECT meter_id, max(read_at) AS latest,
           unnest(generate_series(latest - INTERVAL 167 HOUR, latest, INTERVAL 1 HOUR)) AS read_at
    FROM clean GROUP BY meter_id HAVING min(clean.read_at) <= latest - INTERVAL 167 HOUR
), histories AS (
    SELECT meter_id, latest, mean, scale,
           list((coalesce(load_kw, 0) - mean) / scale ORDER BY read_at) AS history
    FROM grid LEFT JOIN clean USING (meter_id, read_at) JOIN scalers USING (meter_id)
    WHERE scale IS NOT NULL GROUP BY ALL
), forecasts AS (
    SELECT *, mean + scale * (bias + list_dot_product(lag_weights, history)) AS prediction
    FROM (SELECT *, unnest(range(1, 25)) AS horizon FROM histories) JOIN model_weights
           USING (horizon)
    WHERE model_name = 'deployed'
)
SELECT meter_id, horizon::INT AS horizon, latest + to_hours(horizon) AS forecast_for,
       max(prediction) FILTER (quantile = 0.1) AS p10,
       max(prediction) FILTER (quantile = 0.5) AS p50,
       max(prediction) FILTER (quantile = 0.9) AS p90
FROM forecasts GROUP BY ALL
"""

STREAM_Q_RISK = f"""
WITH {FORECAST_POINT_CTES}
SELECT dataset_id, count(*) AS n_points, {q_risk("p10", 0.1)} AS test_p10,
       {q_risk("p50", 0.5)} AS test_p50, {q_risk("p90", 0.9)} AS test_p90
FROM points WHERE p10 + p50 + p90 IS NOT NULL GROUP BY dataset_id
"""
