"""Cleaning, reporting and reshaping of raw price bars, without requiring a regular time grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.numeric import finite_or_null
from panelwright.functions.time import (
    epoch_seconds,
    epoch_hours,
    from_epoch_hours,
    parse_timestamp,
)
from panelwright.operators.ordering import number_rows
from panelwright.session import choose_partition_count

FEED_KEYS = ["symbol", "venue", "bar_interval"]
FETCH_KEYS = [*FEED_KEYS, "lag_slice", "fetched_at"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
# Deduplication key for bars. Excludes ``lag_slice`` and ``fetched_at``, which are fetch metadata.
BAR_COLUMNS = [*FEED_KEYS, "bar_time", *PRICE_COLUMNS, "volume"]

RAW_FILE_SUFFIX = ".parquet.gzip"

_WEEK_SECONDS = 7 * 24 * 3600


def parse_bar_times(bars: DataFrame) -> DataFrame:
    """Parse ``bar_time`` and drop rows where it is null or invalid. Duplicates are kept."""
    parsed = bars.select(*BAR_COLUMNS).withColumn(
        "bar_time", parse_timestamp("bar_time")
    )
    return parsed.filter(F.col("bar_time").isNotNull())


def find_invalid_time_bars(bars: DataFrame) -> DataFrame:
    """Return the rows that ``parse_bar_times`` drops, with a ``reason`` column."""
    reason = F.when(F.col("bar_time").isNull(), "no time").otherwise("unreadable time")
    return bars.filter(parse_timestamp("bar_time").isNull()).withColumn(
        "reason", reason
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars with a valid time across fetches. Revised bars remain separate rows."""
    return parse_bar_times(bars).distinct()


def index_close_prices(bars: DataFrame) -> DataFrame:
    """Return the close prices of deduplicated bars, with a time-ordered ``point_no`` per symbol."""
    points = bars.select(
        "symbol", "bar_time", finite_or_null("close_price").alias("close_price")
    )
    order_by = ["bar_time", F.col("close_price").isNull(), "close_price"]
    # Use shorter time blocks for larger inputs, to limit how much of a symbol one task sorts.
    block = F.floor(
        epoch_seconds("bar_time")
        / max(1, _WEEK_SECONDS // choose_partition_count(bars))
    )
    numbered = number_rows(points, ["symbol"], order_by, "point_no", block)
    return numbered.select("symbol", "point_no", "bar_time", "close_price")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, nulls last, with a 1-based ``row_no``.

    Spark applies the row number limit before the shuffle, so each task shuffles at most ``n`` rows
    per group.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))
    return df.withColumn("row_no", F.row_number().over(window)).filter(
        F.col("row_no") <= n
    )


def aggregate_bars_by_time(bars: DataFrame) -> DataFrame:
    """Aggregate deduplicated bars by symbol and time: bar count, feed count and min/max close.

    ``revised`` distinguishes a revision within one feed from several feeds sharing a timestamp.
    """
    close = finite_or_null("close_price")
    feed_stats = bars.groupBy(*FEED_KEYS, "bar_time").agg(
        F.count("*").alias("n_bars"),
        F.min(close).alias("low"),
        F.max(close).alias("high"),
    )
    return feed_stats.groupBy("symbol", "bar_time").agg(
        F.sum("n_bars").alias("n_bars"),
        F.count("*").alias("n_feeds"),
        (F.max("n_bars") > 1).alias("revised"),
        F.min("low").alias("min_close"),
        F.max("high").alias("max_close"),
    )


def filter_conflicts(bar_stats: DataFrame) -> DataFrame:
    """Return the rows of ``aggregate_bars_by_time`` that have more than one bar."""
    return bar_stats.filter(F.col("n_bars") > 1)


def pivot_by_weekday(bar_stats: DataFrame) -> DataFrame:
    """Pivot single-bar ``aggregate_bars_by_time`` rows into ``close_0`` (Monday) to ``close_6``."""
    weekday = F.weekday("bar_time")
    close = F.col("max_close")
    columns = (F.when(weekday == day, close).alias(f"close_{day}") for day in range(7))
    return bar_stats.filter(F.col("n_bars") == 1).select("symbol", "bar_time", *columns)


def unpivot_hourly_means(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute hourly means of ``columns`` in long format, with the column name in ``label``."""
    column_stats = [
        F.struct(
            F.lit(name).alias("label"),
            F.count(finite_or_null(name)).alias("n_values"),
            F.avg(finite_or_null(name)).alias("mean"),
        )
        for name in columns
    ]
    hourly = df.groupBy(*keys, epoch_hours(time_col).alias("hour_no")).agg(
        F.array(*column_stats).alias("series")
    )
    unpivoted = hourly.select(
        *keys, from_epoch_hours("hour_no").alias("date"), F.inline("series")
    )
    return unpivoted.filter(F.col("n_values") > 0)


def summarize_fetches(bars: DataFrame) -> DataFrame:
    """Return one row per fetch with its row counts, time range and raw file name."""
    fetches = (
        bars.withColumn("time", parse_timestamp("bar_time"))
        .groupBy(*FETCH_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count("time")).alias("n_bad_times"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    prefix = F.concat_ws("_", "symbol", "bar_interval", "lag_slice")
    start_time = F.translate(F.col("first_time").cast("string"), " :", "--")
    return fetches.withColumn(
        "file_name", F.concat(prefix, F.lit("_"), start_time, F.lit(RAW_FILE_SUFFIX))
    )


def summarize_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize raw bars by ``keys``: row count, finite close count, max close and total volume."""
    return bars.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count(finite_or_null("close_price")).alias("n_closes"),
        F.max(finite_or_null("close_price")).alias("max_close"),
        F.sum("volume").alias("total_volume"),
    )
