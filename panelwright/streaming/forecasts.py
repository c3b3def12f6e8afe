"""Streaming job that updates the forecast for each series as new readings arrive."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from panelwright.config import DatasetConfig
from panelwright.functions.numeric import finite_or_null
from panelwright.functions.time import epoch_hours, from_epoch_hours
from panelwright.models.batches import Model
from panelwright.operators.scaling import join_target_scaler
from panelwright.plans.evaluate import build_forecast_rows
from panelwright.session import scratch_scope
from panelwright.sources.ledger import Ledger, UpsertTable, read_committed_loads
from panelwright.streaming.deliveries import Inbox

_STATE_SCHEMA = "first_hour bigint, last_hour bigint, history array<double>"


def track_histories(readings: DataFrame, keys: list[str], length: int) -> DataFrame:
    """Emit the state of each series updated by a micro-batch of ``hour_no`` and ``value`` rows.

    The state holds the series' ``first_hour``, its ``last_hour``, and a ``history`` of the
    ``length`` clock hours ending at ``last_hour``, with missing hours filled with 0. Out-of-order
    and duplicate rows are supported.
    """
    output_schema = StructType(
        [*(readings.schema[key] for key in keys), *StructType.fromDDL(_STATE_SCHEMA)]
    )

    def prune_readings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hours = batch.groupby(keys)["hour_no"]
            is_recent = batch["hour_no"] > hours.transform("max") - length
            is_earliest = batch["hour_no"] == hours.transform("min")
            yield batch[is_recent | is_earliest].drop_duplicates([*keys, "hour_no"])

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        first_hour, last_hour, history = (
            state.get if state.exists else (None, None, np.zeros(length))
        )
        for batch in batches:
            hours = batch["hour_no"].to_numpy()
            values = batch["value"].to_numpy()
            min_hour = int(hours.min())
            max_hour = int(hours.max())
            first_hour = min_hour if first_hour is None else min(first_hour, min_hour)
            shift = (
                length
                if last_hour is None
                else min(max(max_hour - last_hour, 0), length)
            )
            last_hour = max_hour if shift else last_hour
            history = np.concatenate([history[shift:], np.zeros(shift)])
            is_recent = hours > last_hour - length
            history[hours[is_recent] - last_hour - 1] = values[is_recent]
        state.update((first_hour, last_hour, history.tolist()))
        yield pd.DataFrame(
            [(*key, first_hour, last_hour, history)], columns=output_schema.names
        )

    # Prune on the map side to keep a long backfill of one series out of the shuffle.
    grouped = readings.mapInPandas(prune_readings, readings.schema).groupBy(*keys)
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


@dataclass(frozen=True)
class RollingForecast:
    """Upserts a forecast for each series in a micro-batch, using frozen scalers and model.

    ``time`` is the readings' timestamp column. A series is forecast once it spans a full history.
    """

    workspace: str
    config: DatasetConfig
    time: str
    model: Model
    scalers: DataFrame

    def start(self, inbox: Inbox) -> StreamingQuery:
        keys = self.config.id_columns
        value = F.coalesce(finite_or_null(self.config.target), F.lit(0.0))
        readings = inbox.stream().select(
            *keys, epoch_hours(self.time).alias("hour_no"), value.alias("value")
        )
        histories = track_histories(readings.dropna(), keys, self.config.encoder_length)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                self._upsert(batch_df)

        writer = histories.writeStream.outputMode("update").foreachBatch(process_batch)
        return inbox.start(writer, self.workspace)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest forecast for each series, one row per horizon."""
        return self._table(
            spark, read_committed_loads(spark, f"{self.workspace}/forecasts").schema
        ).read()

    def _table(self, spark: SparkSession, schema: StructType) -> UpsertTable:
        commit_log = Ledger(spark, f"{self.workspace}/forecasts")
        return UpsertTable(
            commit_log, schema, keys=self.config.id_columns, salt_by="horizon"
        )

    def _upsert(self, histories: DataFrame) -> None:
        """Score each full history as a one-example chunk with null labels and upsert the result."""
        config = self.config
        shape = self.config.shape
        keys = self.config.id_columns
        null_labels = F.array_repeat(F.lit(None).cast("double"), shape.horizon)
        full_histories = histories.where(
            F.col("last_hour") - F.col("first_hour") >= shape.history - 1
        )
        examples = full_histories.select(
            *keys,
            "last_hour",
            F.lit(0).alias("first_example"),
            F.lit(1).alias("n_examples"),
            F.concat("history", null_labels).alias(config.target),
        )
        chunks = join_target_scaler(examples, self.scalers, config.target, "last_hour")
        predictions = build_forecast_rows(
            chunks, config, self.model, [*keys, "last_hour"]
        )
        forecast_for = from_epoch_hours(F.col("last_hour") + F.col("horizon")).alias(
            "forecast_for"
        )
        forecasts = predictions.select(
            *keys, "horizon", forecast_for, *config.quantile_names
        )
        # The commit is unnamed on purpose: a retried micro-batch must run again for its state to
        # be saved, and the upsert is idempotent.
        self._table(histories.sparkSession, forecasts.schema).append(forecasts)
