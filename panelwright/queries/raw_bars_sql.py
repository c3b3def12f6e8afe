"""DuckDB reference SQL for the queries in ``raw_bars``."""

from panelwright.queries.inputs_sql import (
    FEED_LINE_CTES,
    distinct_bars_sql,
    finite_or_null_sql,
    parse_timestamp_sql,
)

INGEST_FEED_RESPONSES = f"""
WITH {FEED_LINE_CTES}
SELECT * EXCLUDE (venue, bar_interval) REPLACE ({parse_timestamp_sql("bar_time")} AS bar_time)
FROM feed_lines
"""

REPLACE_REFETCHED_SLICES = f"""
WITH started AS (
    SELECT *, min({parse_timestamp_sql("bar_time")})
              OVER (PARTITION BY symbol, venue, bar_interval, lag_slice, fetched_at) AS slice_start
    FROM bars
)
SELECT symbol, venue, bar_interval, lag_slice, slice_start, fetched_at, bar_time,
       open_price, high_price, low_price, close_price, volume
FROM started WHERE slice_start IS NOT NULL
QUALIFY fetched_at = max(fetched_at)
        OVER (PARTITION BY symbol, venue, bar_interval, lag_slice, slice_start)
"""

MERGE_NEW_BARS = """
SELECT symbol, venue, bar_interval, bar_time, open_price, high_price, low_price, close_price,
       volume,
       min(fetched_at) AS first_fetched_at
FROM bars GROUP BY ALL
"""

SLICE_MANIFEST = f"""
SELECT symbol, venue, bar_interval, lag_slice, fetched_at, count(*) AS n_rows,
       count(*) FILTER (time IS NULL) AS n_bad_times, min(time) AS first_time,
       max(time) AS last_time,
       symbol || '_' || bar_interval || '_' || lag_slice || '_'
           || strftime(min(time), '%Y-%m-%d-%H-%M-%S') || '.parquet.gzip' AS file_name
FROM (SELECT *, {parse_timestamp_sql("bar_time")} AS time FROM bars)
GROUP BY symbol, venue, bar_interval, lag_slice, fetched_at
"""

MISSING_SLICES = f"""
WITH {FEED_LINE_CTES}, known AS (
    SELECT symbol, venue, bar_interval, lag_slice, true AS accepted FROM bars
    UNION ALL SELECT symbol, venue, bar_interval, lag_slice, accepted FROM responses
), wanted AS (
    SELECT *, 'year' || ((slice_no + 11) // 12) || 'month' || ((slice_no - 1) % 12 + 1) AS lag_slice
    FROM (SELECT *, unnest(range(1, 25)) AS slice_no
          FROM (SELECT DISTINCT symbol, venue, bar_interval FROM known))
)
SELECT symbol, venue, bar_interval, lag_slice, slice_no::INT AS slice_no,
       count(accepted) AS failed_attempts,
       'symbol=' || symbol || '&interval=' || bar_interval || '&slice=' || lag_slice
           || '&adjusted=false' AS request
FROM wanted LEFT JOIN known USING (symbol, venue, bar_interval, lag_slice)
GROUP BY ALL HAVING NOT coalesce(bool_or(accepted), false)
"""

PRICE_HISTORY = f"""
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY bar_time,
                          close_price NULLS LAST) - 1 AS point_no,
       bar_time, close_price
FROM (SELECT symbol, bar_time, {finite_or_null_sql("close_price")} AS close_price FROM {distinct_bars_sql()})
"""

PREVIEW_BARS = f"""
SELECT symbol,
       row_number() OVER (
           PARTITION BY symbol
           ORDER BY bar_time, venue, bar_interval, close_price, volume, open_price, high_price,
           low_price
       )::INT AS row_no,
       * EXCLUDE (symbol)
FROM {distinct_bars_sql()} QUALIFY row_no <= 10
"""

CONFLICTING_BARS = f"""
SELECT symbol, bar_time, count(*) AS n_bars, count(DISTINCT (venue, bar_interval)) AS n_feeds,
       n_bars > n_feeds AS revised,
       min({finite_or_null_sql("close_price")}) AS min_close, max({finite_or_null_sql("close_price")}) AS max_close
FROM {distinct_bars_sql()} GROUP BY symbol, bar_time HAVING count(*) > 1
"""

_WEEKDAY_COLUMNS = ", ".join(
    f"max({finite_or_null_sql('close_price')}) FILTER (isodow(bar_time) = {day + 1}) AS close_{day}"
    for day in range(7)
)

PIVOT_BY_WEEKDAY = f"""
SELECT symbol, bar_time, {_WEEKDAY_COLUMNS}
FROM {distinct_bars_sql()} GROUP BY symbol, bar_time HAVING count(*) = 1
"""

STACK_PRICE_SERIES = f"""
SELECT symbol, label, date_trunc('hour', bar_time) AS date,
       count(*) AS n_values, avg(price) AS mean_price
FROM {distinct_bars_sql()} UNPIVOT (price FOR label IN (open_price, high_price, low_price, close_price))
WHERE isfinite(price) GROUP BY ALL
"""
