"""Queries that ingest, store and inspect raw price bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import bars as ops
from panelwright.operators.feeds import pending_requests
from panelwright.operators.joins import lookup_join
from panelwright.operators.profiles import describe_approx
from panelwright.plans.ingest import ingest_responses
from panelwright.plans.standardize import pivot_closes
from panelwright.queries.inputs import load_clean_bars
from panelwright.session import materialize, create_scratch_dir
from panelwright.sources.raw_bars import BarStore, SliceStore
from panelwright.sources.tables import read_table, table_path

_VALUE_COLUMNS = ["bar_time", *ops.PRICE_COLUMNS, "volume"]


def ingest_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetched CSV responses as typed bars, quarantining invalid responses and lines."""
    ingested_df = ingest_responses(
        spark, table_path(data_dir, "fetches"), create_scratch_dir(spark, "landing")
    )
    return ingested_df.select("fetch_id", "line_no", "symbol", *_VALUE_COLUMNS)


def replace_refetched_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each slice's first fetch, then load later fetches, overwriting matching slices."""
    bars = read_table(spark, data_dir, "bars")
    request_keys = [*ops.FEED_KEYS, "lag_slice"]
    first_fetches = materialize(
        bars.groupBy(*request_keys).agg(F.min("fetched_at").alias("first_fetched_at"))
    )
    joined_df = lookup_join(bars, first_fetches, request_keys, "bar_time")
    store = SliceStore(spark, create_scratch_dir(spark, "slices"))
    store.load(joined_df.filter(F.col("fetched_at") == F.col("first_fetched_at")))
    store.load(joined_df.filter(F.col("fetched_at") > F.col("first_fetched_at")))
    return store.read().select(
        *request_keys, "slice_start", "fetched_at", *_VALUE_COLUMNS
    )


def merge_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bars fetched before December 2023, then merge in the rest without duplicates."""
    bars = read_table(spark, data_dir, "bars")
    is_history = F.col("fetched_at") < F.lit("2023-12-01").cast("timestamp_ntz")
    store = BarStore(spark, create_scratch_dir(spark, "bars"))
    store.merge(bars.filter(is_history))
    store.merge(bars.filter(~is_history))
    return store.read()


def slice_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every fetched slice with its row count, time range and raw file name."""
    return ops.summarize_fetches(read_table(spark, data_dir, "bars"))


def missing_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the historical slices still to be requested, so that a backfill can resume."""
    return pending_requests(
        read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "fetches")
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's deduplicated closing prices, indexed in time order for plotting."""
    return ops.index_close_prices(load_clean_bars(spark, data_dir))


def preview_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten bars of each symbol."""
    sort_columns = [
        "bar_time",
        "venue",
        "bar_interval",
        "close_price",
        "volume",
        *ops.PRICE_COLUMNS[:-1],
    ]
    preview_df = ops.top_n_per_group(
        load_clean_bars(spark, data_dir), ["symbol"], sort_columns, 10
    )
    return preview_df.select(
        "symbol", "row_no", "venue", "bar_interval", *_VALUE_COLUMNS
    )


def conflicting_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps at which a symbol has more than one distinct bar."""
    return ops.filter_conflicts(
        ops.aggregate_bars_by_time(load_clean_bars(spark, data_dir))
    )


def pivot_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot closing prices by weekday, reporting and excluding conflicting timestamps."""
    return pivot_closes(
        read_table(spark, data_dir, "bars"), create_scratch_dir(spark, "conflicts")
    )


def stack_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the hourly mean open, high, low and close prices into separate series."""
    unpivoted_df = ops.unpivot_hourly_means(
        load_clean_bars(spark, data_dir), ["symbol"], "bar_time", ops.PRICE_COLUMNS
    )
    return unpivoted_df.select(
        "symbol", "label", "date", "n_values", F.col("mean").alias("mean_price")
    )


def describe_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's raw prices and volumes, using approximate quartiles for speed."""
    return describe_approx(
        read_table(spark, data_dir, "bars"), ["symbol"], [*ops.PRICE_COLUMNS, "volume"]
    )
