"""DuckDB reference SQL for the model-independent results of the queries in ``training``."""

from panelwright.queries.inputs_sql import (
    FEED_LINE_CTES,
    READINGS_CTES,
    price_panel_sql,
    scaler,
)

MONTHLY_REFRESH = f"""
WITH {FEED_LINE_CTES}, panels AS (
    SELECT 'previous' AS run_name, * FROM {price_panel_sql()}
    UNION ALL
    SELECT 'current', * FROM {price_panel_sql("(FROM bars UNION ALL BY NAME FROM feed_lines)")}
), scalers AS (
    SELECT run_name, symbol, {scaler("closing_price", "train_")}
    FROM panels WHERE days_from_start < 539 GROUP BY ALL
)
SELECT run_name, symbol, count(*) AS n_hours, min(date) AS first_date, max(date) AS last_date,
       avg(closing_price) AS mean_price, train_mean, train_scale
FROM panels LEFT JOIN scalers USING (run_name, symbol) GROUP BY ALL
"""

# Expected rows of ``score_later_data``, excluding the forecasts, which depend on training.
LATER_EXAMPLES = f"""
WITH {READINGS_CTES}, named AS (
    SELECT * REPLACE (
        coalesce(segment, 'nan') AS segment, coalesce(tariff, 'nan') AS tariff,
        coalesce(meter_status, 'nan') AS meter_status
    ) FROM clean
), coded AS (
    FROM named WHERE days_from_start BETWEEN 0 AND 29
    AND meter_id IN (SELECT meter_id FROM splits WHERE split = 'train')
), later AS (
    SELECT *, segment NOT IN (SELECT segment FROM coded) OR tariff NOT IN (SELECT tariff FROM coded)
              OR meter_status NOT IN (SELECT meter_status FROM coded) AS is_unknown
    FROM named WHERE days_from_start >= 18
    AND meter_id IN (SELECT meter_id FROM splits WHERE split = 'train' AND load_kw IS NOT NULL)
), examples AS (
    SELECT meter_id, row_number() OVER along - 1 AS example, list(read_at) OVER ahead AS times,
           list(load_kw) OVER ahead AS loads, bool_or(is_unknown) OVER ahead AS has_unknown
    FROM later
    WINDOW along AS (PARTITION BY meter_id ORDER BY hours_from_start),
           ahead AS (along ROWS BETWEEN CURRENT ROW AND 191 FOLLOWING)
    QUALIFY len(loads) = 192
)
SELECT meter_id, example, unnest(range(1, 25))::INT AS horizon, unnest(times[169:]) AS read_at,
       unnest(loads[169:]) AS target, has_unknown
FROM examples
"""
