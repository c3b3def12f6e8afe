"""Streaming jobs over raw bars: deduplicated ingest, hourly means and incremental panel refresh."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelwright.functions.columns import isin_integers
from panelwright.functions.numeric import finite_or_null
from panelwright.functions.time import epoch_seconds, from_epoch_hours, parse_timestamp
from panelwright.operators.bars import (
    PRICE_COLUMNS,
    parse_bar_times,
    find_invalid_time_bars,
)
from panelwright.operators.joins import lookup_join
from panelwright.operators.ordering import time_block
from panelwright.operators.panel import (
    HOUR_NO,
    hourly_means,
    hourly_totals,
    panel_of_means,
)
from panelwright.session import materialize, run_concurrently
from panelwright.sources.ledger import Ledger, UpsertTable, quarantine
from panelwright.sources.raw_bars import BarStore
from panelwright.streaming.deliveries import Inbox


def _merge_micro_batch(bars: DataFrame, batch_name: str, workspace: str) -> DataFrame:
    """Merge a micro-batch into the workspace's bar store and return the newly inserted bars."""
    valid_bars = bars.filter(parse_timestamp("bar_time").isNotNull())
    new_bars, _ = run_concurrently(
        bars.sparkSession,
        lambda: BarStore(bars.sparkSession, workspace).merge(valid_bars, batch_name),
        lambda: quarantine(
            find_invalid_time_bars(bars), f"{workspace}/quarantine", batch_name
        ),
    )
    return parse_bar_times(new_bars)


@dataclass(frozen=True)
class BarIngest:
    """Stores each bar with a valid timestamp exactly once, despite late or duplicate arrivals.

    Backfills can arrive years late, so no watermark could bound the deduplication state. Each
    micro-batch is deduplicated against the store instead.
    """

    workspace: str

    def start(self, inbox: Inbox) -> StreamingQuery:
        def process_batch(bars: DataFrame, batch_name: str) -> None:
            _merge_micro_batch(bars, batch_name, self.workspace)

        return inbox.for_each_delivery(process_batch, self.workspace)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the stored bars."""
        return parse_bar_times(BarStore(spark, self.workspace).read())


@dataclass(frozen=True)
class HourlyResample:
    """Appends each symbol's hourly mean once the watermark passes the end of the window.

    ``lateness`` is the watermark delay. A window's state is evicted when it closes, and bars that
    arrive after that are dropped.
    """

    workspace: str
    lateness: str = "1 hour"

    def start(self, inbox: Inbox) -> StreamingQuery:
        def normalize_price(column: str) -> Column:
            # State keys are compared as bytes, so normalize signed zeros and NaN bit patterns.
            return F.nanvl(F.col(column) + 0.0, F.lit(math.nan))

        # Watermarks need a TIMESTAMP. Treat bar_time as UTC so the session time zone has no effect.
        event_time = F.timestamp_seconds(epoch_seconds("bar_time"))
        bars = parse_bar_times(inbox.stream()).withColumns(
            {"instant": event_time, **{p: normalize_price(p) for p in PRICE_COLUMNS}}
        )
        hourly = (
            bars.withWatermark("instant", self.lateness)
            .dropDuplicates()
            .groupBy("symbol", F.window("instant", "1 hour"))
            .agg(
                F.count("*").alias("n_bars"),
                F.avg(finite_or_null("close_price")).alias("mean_close"),
            )
        )
        date = from_epoch_hours(F.floor(F.unix_seconds("window.start") / 3600)).alias(
            "date"
        )
        writer = hourly.select(
            "symbol", date, "n_bars", "mean_close"
        ).writeStream.format("parquet")
        return inbox.start(
            writer.option("path", f"{self.workspace}/hours"), self.workspace
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the hourly windows finalized so far."""
        schema = "symbol string, date timestamp_ntz, n_bars bigint, mean_close double"
        return spark.read.schema(schema).parquet(f"{self.workspace}/hours")


@dataclass(frozen=True)
class PanelRefresh:
    """Incrementally maintains the hourly price panel so that it matches a full rebuild.

    Each series is stored as totals for its observed hours, partitioned into blocks of about six
    weeks. A micro-batch reads and upserts only the blocks that contain its new bars. Gap-filled
    hours and the time since the origin are computed at read time, so a late bar that extends a
    series or moves the origin does not rewrite other blocks.
    """

    workspace: str

    def start(self, inbox: Inbox) -> StreamingQuery:
        return inbox.for_each_delivery(self._handle, self.workspace)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the panel as of the last completed micro-batch."""
        means = hourly_means(self._series(spark).read(), ["symbol"])
        return panel_of_means(means, ["symbol"], "closing_price")

    def _handle(self, bars: DataFrame, batch_name: str) -> None:
        """Process a micro-batch. Writes are keyed by batch name, so retries skip committed ones."""
        table = self._series(bars.sparkSession)
        new_bars = _merge_micro_batch(bars, batch_name, self.workspace)
        updates = hourly_totals(new_bars, ["symbol"], "bar_time", "close_price")
        updates = materialize(updates.withColumn("block", time_block(updates, HOUR_NO)))
        existing = table.read(
            isin_integers("block", updates.agg(F.collect_set("block")).first()[0])
        )
        matched = lookup_join(
            existing, updates.select(*table.keys).distinct(), table.keys, HOUR_NO
        )
        totals = (F.sum(column).alias(column) for column in ("total", "n_values"))
        table.append(
            matched.unionByName(updates).groupBy(*table.keys, HOUR_NO).agg(*totals),
            batch_name,
        )

    def _series(self, spark: SparkSession) -> UpsertTable:
        schema = f"symbol string, block bigint, {HOUR_NO} bigint, total double, n_values bigint"
        return UpsertTable(
            Ledger(spark, f"{self.workspace}/series"),
            StructType.fromDDL(schema),
            partition_by=["block"],
            sort_by=["symbol"],
            keys=["symbol", "block"],
            salt_by=HOUR_NO,
        )
