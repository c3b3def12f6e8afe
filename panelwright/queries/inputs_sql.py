"""DuckDB SQL expressions and CTEs shared by the ``_sql`` modules."""

import textwrap


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr}::DOUBLE END"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp string, yielding NULL unless it round-trips exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"
    )


def pinball_loss_sql(
    prediction: str, quantile: float | str, target: str = "target"
) -> str:
    error = f"({target} - {prediction})"
    return f"greatest({quantile}::DOUBLE * {error}, ({quantile}::DOUBLE - 1) * {error})"


def q_risk(prediction: str, quantile: float | str) -> str:
    return f"2 * sum({pinball_loss_sql(prediction, quantile)}) / nullif(sum(abs(target)), 0)"


def scaler(column: str, prefix: str = "") -> str:
    """Return SQL aggregates for the ``mean`` and ``scale`` of a column."""
    is_constant = f"min({column}) = max({column})"
    return (
        f"CASE WHEN {is_constant} THEN min({column}) ELSE avg({column}) END AS {prefix}mean, "
        f"CASE WHEN {is_constant} THEN 1 ELSE stddev_pop({column}) END AS {prefix}scale"
    )


def hourly_panel_sql(
    source: str, key_column: str, time_column: str, value_column: str
) -> str:
    """Return a subquery for the hourly panel of ``source``: ``series``, ``date``, ``y`` and time features."""
    return textwrap.dedent(f"""(
        WITH hourly AS (
            SELECT {key_column} AS series, date_trunc('hour', {time_column}) AS date,
                   nullif(avg({finite_or_null_sql(value_column)}), 0) AS y
            FROM {source} GROUP BY ALL
        ), grid AS (
            SELECT series, (SELECT min(date) FROM hourly) AS origin,
                   unnest(generate_series(min(date), max(date), INTERVAL 1 HOUR)) AS date
            FROM hourly WHERE y IS NOT NULL GROUP BY series
        )
        SELECT series, date, coalesce(y, 0) AS y,
               date_diff('hour', origin, date) AS hours_from_start,
               hours_from_start // 24 AS days_from_start, hour(date) AS hour, day(date) AS day,
               isodow(date) - 1 AS day_of_week, month(date) AS month
        FROM grid LEFT JOIN hourly USING (series, date)
    )""")


def distinct_bars_sql(source: str = "bars") -> str:
    """Return a subquery for the deduplicated bars that have a valid timestamp."""
    return f"""(
        SELECT * FROM (
            SELECT DISTINCT symbol, venue, bar_interval, {parse_timestamp_sql("bar_time")} AS bar_time,
                            open_price, high_price, low_price, close_price, volume
            FROM {source}
        ) WHERE bar_time IS NOT NULL
    )"""


def price_panel_sql(source: str = "bars") -> str:
    panel_sql = hourly_panel_sql(
        distinct_bars_sql(source), "symbol", "bar_time", "close_price"
    )
    return f"(SELECT * RENAME (series AS symbol, y AS closing_price) FROM {panel_sql})"


READINGS_CTES = f"""
clean AS (
    SELECT DISTINCT * REPLACE (
        {finite_or_null_sql("load_kw")} AS load_kw,
        {finite_or_null_sql("temperature")} AS temperature,
        {finite_or_null_sql("capacity_kw")} AS capacity_kw
    ) FROM readings
), splits AS (
    SELECT split, clean.*,
           row_number() OVER (series ORDER BY hours_from_start) - 1 AS pos,
           count(*) OVER series AS n
    FROM clean
    JOIN (VALUES ('train', 0, 20), ('valid', 13, 25), ('test', 18, 30)) AS ranges(split, lo, hi)
      ON days_from_start >= lo AND days_from_start < hi
    WINDOW series AS (PARTITION BY split, meter_id)
)"""

FEED_LINE_CTES = rf"""
responses AS (
    SELECT *, regexp_split_to_array(body, '\r?\n') AS lines, string_split(lines[1], ',') AS header,
           coalesce(list_has_all(header, ['time', 'close']) AND list_unique(header) = len(header),
                    false) AS accepted
    FROM fetches
), feed_cells AS (
    SELECT * EXCLUDE (body, lines), string_split(unnest(lines), ',') AS cells,
           generate_subscripts(lines, 1) AS line_no
    FROM responses WHERE accepted
), feed_texts AS (
    SELECT *, cells[list_position(header, 'time')] AS time_text,
           nullif(cells[list_position(header, 'volume')], '') AS volume_text,
           [nullif(cells[list_position(header, name)], '')
            FOR name IN ['open', 'high', 'low', 'close']] AS prices
    FROM feed_cells WHERE line_no > 1 AND len(cells) = len(header)
), feed_lines AS (
    SELECT fetch_id, line_no, symbol, venue, bar_interval, time_text AS bar_time,
           try_cast(prices[1] AS DOUBLE) AS open_price, try_cast(prices[2] AS DOUBLE) AS high_price,
           try_cast(prices[3] AS DOUBLE) AS low_price, try_cast(prices[4] AS DOUBLE) AS close_price,
           try_cast(volume_text AS BIGINT) AS volume
    FROM feed_texts
    WHERE {parse_timestamp_sql("time_text")} IS NOT NULL
      AND regexp_full_match(coalesce(volume_text, '0'), '[0-9]{{1,18}}')
      AND list_bool_and([regexp_full_match(coalesce(p, '0'), '-?[0-9]+(\.[0-9]+)?')
                             FOR p IN prices])
)"""
