"""Streaming job that updates a served model's q-risk as scored batches arrive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwright.config import quantile_name
from panelwright.functions.columns import isin_integers
from panelwright.functions.time import epoch_days
from panelwright.operators import metrics
from panelwright.operators.forecasts import explode_by_horizon, unscale
from panelwright.operators.joins import lookup_join
from panelwright.sources.ledger import Ledger, AppendTable
from panelwright.streaming.deliveries import Inbox

_EXAMPLE_KEYS = ["series_id", "example_no"]


@dataclass(frozen=True)
class RiskMonitor:
    """Adds each micro-batch's new examples to the running loss sums of their dataset.

    ``scalers`` maps each ``series_id`` to its ``dataset_id``, ``mean`` and ``scale``. Duplicates
    can arrive arbitrarily late, so processed examples are stored in a table for deduplication.
    Duplicates share the same ``scored_at``, so only the micro-batch's day partitions are scanned.
    """

    workspace: str
    scalers: DataFrame
    quantiles: Sequence[float]

    def start(self, inbox: Inbox) -> StreamingQuery:
        return inbox.for_each_delivery(self._handle, self.workspace)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per dataset with its loss sums and the q-risk of each quantile."""
        return spark.read.parquet(
            Ledger(spark, f"{self.workspace}/metrics").latest().path
        )

    def _count_new(self, scored: DataFrame, batch_name: str) -> DataFrame:
        """Store the loss sums of each unseen example and return them with their ``dataset_id``."""
        quantile_columns = [quantile_name(quantile) for quantile in self.quantiles]
        deduplicated = scored.dropDuplicates(_EXAMPLE_KEYS)
        examples = lookup_join(deduplicated, self.scalers, ["series_id"], "example_no")
        day = epoch_days("scored_at").alias("day")
        losses = (
            unscale(
                explode_by_horizon(examples, quantile_columns),
                ["target", *quantile_columns],
            )
            .groupBy("dataset_id", *_EXAMPLE_KEYS, day)
            .agg(*metrics.loss_sums(self.quantiles))
        )
        commit_log = Ledger(scored.sparkSession, f"{self.workspace}/examples")
        table = AppendTable(
            commit_log, losses.schema, partition_by=["day"], sort_by=_EXAMPLE_KEYS
        )
        existing = table.read(
            isin_integers("day", scored.agg(F.collect_set(day)).first()[0])
        )
        return table.append_unseen(losses, _EXAMPLE_KEYS, batch_name, existing).drop(
            *_EXAMPLE_KEYS, "day"
        )

    def _handle(self, scored: DataFrame, batch_name: str) -> None:
        spark = scored.sparkSession
        metrics_log = Ledger(spark, f"{self.workspace}/metrics")
        if metrics_log.find(batch_name):
            return
        losses = self._count_new(scored, batch_name)
        if metrics_log.entries():
            losses = losses.union(self.read(spark).select(*losses.columns))
        sum_exprs = (F.sum(column).alias(column) for column in losses.columns[1:])
        totals = (
            losses.groupBy("dataset_id").agg(*sum_exprs).filter(F.col("n_targets") > 0)
        )
        with metrics_log.commit(batch_name) as path:
            totals.select("*", *metrics.q_risks(self.quantiles)).write.parquet(path)
