"""DuckDB reference SQL for the queries in ``panels``."""

from panelwright.queries.inputs_sql import (
    READINGS_CTES,
    distinct_bars_sql,
    finite_or_null_sql,
    hourly_panel_sql,
    price_panel_sql,
)

STANDARDIZE_PANEL = f"SELECT * FROM {price_panel_sql()}"

STANDARDIZE_PANEL_CARRIED = f"""
SELECT * REPLACE (
    last_value(nullif(closing_price, 0) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date)
        AS closing_price
) FROM {price_panel_sql()}
"""

STANDARDIZE_WEEKDAY_PANEL = f"""
SELECT series AS id, date, y AS closing_price, hours_from_start::DOUBLE AS t,
       hours_from_start::DOUBLE AS hours_from_start, days_from_start, hour, day, day_of_week, month,
       series AS categorical_id, day_of_week AS categorical_day_of_week, hour AS categorical_hour
FROM {hourly_panel_sql(distinct_bars_sql(), "isodow(bar_time) - 1", "bar_time", "close_price")}
"""

DESCRIBE_PANEL = f"""
WITH numbers AS (SELECT COLUMNS(* EXCLUDE (symbol, date))::DOUBLE FROM {price_panel_sql()})
SELECT column_name, count(*) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE x) GROUP BY column_name
"""

FILL_FORWARD_BACKWARD = f"""
WITH hourly AS (
    SELECT symbol, date_trunc('hour', bar_time) AS date,
           nullif(avg({finite_or_null_sql("close_price")}), 0) AS price
    FROM {distinct_bars_sql()} GROUP BY ALL
), grid AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 HOUR)) AS date
    FROM hourly GROUP BY symbol
)
SELECT symbol, date, price,
       last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS forward_price,
       last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date DESC)
           AS backward_price,
       forward_price IS NOT NULL AND backward_price IS NOT NULL AS active
FROM grid LEFT JOIN hourly USING (symbol, date)
"""

SNAPSHOT_RUNS = f"""
SELECT symbol, count(a.closing_price) AS n_named, count(b.closing_price) AS n_latest,
       count(*) FILTER (a.closing_price IS NULL) AS n_added,
       count(*) FILTER (b.closing_price IS NULL) AS n_removed,
       count(*) FILTER (abs(a.closing_price - b.closing_price) > 1e-9) AS n_changed
FROM {price_panel_sql("(FROM bars WHERE fetched_at < '2023-11-01')")} AS a
FULL JOIN {price_panel_sql("(FROM bars WHERE fetched_at < '2024-01-01')")} AS b USING (symbol, date)
GROUP BY symbol
"""

_USER_EVENTS = (
    "(SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)"
)

ADAPT_EVENTS_DATASET = f"""
SELECT series AS user_id, date, y AS target, hours_from_start, days_from_start,
       max(hours_from_start) OVER users - hours_from_start >= 71 AS starts_example,
       hours_from_start - min(hours_from_start) OVER users >= 48
           AND count(*) OVER users >= 72 AS is_label
FROM {hourly_panel_sql(_USER_EVENTS, "user_id", "ts", "value")}
WINDOW users AS (PARTITION BY series)
"""

PANEL_CSV_ROUNDTRIP = f"WITH {READINGS_CTES} SELECT * FROM clean"

VALIDATE_COMMON_FORMAT = f"""
WITH spaced AS (
    SELECT *, hours_from_start - 1
              - lag(hours_from_start) OVER (PARTITION BY meter_id ORDER BY hours_from_start)
                  AS absent
    FROM (SELECT *, count(*) - 1 AS copies FROM readings GROUP BY ALL)
)
SELECT meter_id, count(*) AS n_rows, sum(copies)::BIGINT AS n_copies,
       count(*) FILTER (absent > 0) AS n_gaps, coalesce(max(absent), 0) AS longest_gap,
       count(*) - count({finite_or_null_sql("load_kw")}) AS n_missing_targets,
       count(DISTINCT [segment]) > 1 OR count(DISTINCT [capacity_kw]) > 1 AS static_varies,
       n_rows < 192 AS too_short,
       n_copies + n_gaps + n_missing_targets = 0 AND NOT static_varies AND NOT too_short AS is_valid
FROM spaced GROUP BY meter_id
"""

EMA_SMOOTHING = f"""
WITH RECURSIVE {READINGS_CTES}, numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY hours_from_start) AS pos FROM clean
), smoothed AS (
    SELECT meter_id, hours_from_start, pos, load_kw AS ema FROM numbered WHERE pos = 1
    UNION ALL
    SELECT n.meter_id, n.hours_from_start, n.pos,
           CASE WHEN load_kw IS NULL THEN ema
                WHEN ema IS NULL OR meter_status = 'reset' THEN load_kw
                ELSE 0.999 * ema + 0.001 * load_kw END
    FROM smoothed s JOIN numbered n ON n.meter_id = s.meter_id AND n.pos = s.pos + 1
)
SELECT meter_id, hours_from_start, ema FROM smoothed
"""
