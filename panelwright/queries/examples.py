"""Queries that build training and serving examples from meter readings."""

from collections.abc import Iterator
from dataclasses import replace
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import SPLITS
from panelwright.operators import batching, examples, series
from panelwright.operators.preprocessing import input_columns
from panelwright.operators.splits import split_by_range
from panelwright.plans.serving import export_requests
from panelwright.presets import METERS, METERS_WITH_WEATHER
from panelwright.queries.inputs import (
    HOUR_COLUMN,
    METER_KEYS,
    prepare_readings,
    readings,
)
from panelwright.session import materialize, create_scratch_dir
from panelwright.sources.datasets import write_series_store

_SERIES_KEYS = ["split", *METER_KEYS]
_WORKERS, _BATCH_SIZE, _SEED = 8, 64, 1
_MAX_SAMPLE_SIZES = {"train": 450_000, "valid": 50_000}


def _load_split_readings(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return split_by_range(readings(spark, data_dir), METERS, splits or SPLITS)


def _compute_series_lengths(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    return examples.compute_series_lengths(
        _load_split_readings(spark, data_dir, *splits), _SERIES_KEYS, HOUR_COLUMN
    )


def series_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each split grouped by series and read back the series long enough for an example."""
    blocks_df = series.pack_blocks(
        _load_split_readings(spark, data_dir),
        _SERIES_KEYS,
        HOUR_COLUMN,
        ["load_kw", "tariff"],
    )
    stored_df = write_series_store(
        blocks_df, METER_KEYS, f"{create_scratch_dir(spark, 'series')}/store"
    )
    series_df = series.collect_full_series(
        stored_df, _SERIES_KEYS, min_rows=METERS.example_length
    )
    return series_df.withColumnsRenamed(
        {HOUR_COLUMN: "hours", "load_kw": "loads", "tariff": "tariffs"}
    )


def count_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series and examples in each split at strides 1, 2 and 24."""
    return examples.count_examples_by_stride(
        _compute_series_lengths(spark, data_dir), ["split"], METERS.shape, (1, 2, 24)
    )


def sliding_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding-window examples at a stride of 24, with features grouped by role."""
    config = replace(METERS_WITH_WEATHER, stride=24)
    chunks_df = examples.chunk_rows(
        _load_split_readings(spark, data_dir),
        config,
        _SERIES_KEYS,
        input_columns(config),
    )
    tensor_columns = examples.build_feature_tensors(config)
    examples_df = examples.slice_examples(
        chunks_df.withColumns(tensor_columns), config.shape
    )
    return examples_df.select(
        *_SERIES_KEYS,
        "example",
        F.col(HOUR_COLUMN)[0].alias("first_hour"),
        *tensor_columns,
    )


def history_and_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each test example into model inputs and labels."""
    shape = METERS.shape
    columns = ["segment", "load_kw", "temperature", "hour_of_day", "tariff"]
    chunks_df = examples.chunk_rows(
        _load_split_readings(spark, data_dir, "test"), METERS, METER_KEYS, columns
    )
    return examples.slice_examples(chunks_df, shape).select(
        *METER_KEYS,
        "example",
        F.col("segment")[0].alias("segment"),
        examples.slice_history("load_kw", shape).alias("past_loads"),
        examples.slice_history("temperature", shape).alias("past_temperatures"),
        examples.slice_horizon("hour_of_day", shape).alias("future_hours"),
        examples.slice_horizon("tariff", shape).alias("future_tariffs"),
        examples.slice_horizon("load_kw", shape).alias("labels"),
    )


def example_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the examples within each split and assign workers and batches in index order."""
    chunks_df = examples.chunk_rows(
        _load_split_readings(spark, data_dir), METERS, _SERIES_KEYS, [HOUR_COLUMN]
    )
    examples_df = examples.slice_examples(
        batching.number_items(chunks_df, METER_KEYS), METERS.shape
    )
    item_no = F.col("item_offset") + F.col("example")
    index_df = examples_df.select(
        "split",
        item_no.alias("item_no"),
        *METER_KEYS,
        "example",
        F.col(HOUR_COLUMN)[0].alias("first_hour"),
    )
    return index_df.withColumns(batching.deal(F.col("item_no"), _WORKERS, _BATCH_SIZE))


def sample_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample exactly 10% of the train and validation examples, up to a per-split cap."""
    lengths_df = materialize(
        _compute_series_lengths(spark, data_dir, *_MAX_SAMPLE_SIZES)
    )
    totals_df = lengths_df.groupBy("split").agg(
        F.sum(series.example_count(F.col("n_rows"), METERS.shape))
    )
    sample_sizes = {
        split: min(total // 10, _MAX_SAMPLE_SIZES[split])
        for split, total in totals_df.collect()
    }
    keys_df = batching.example_keys(
        batching.chunk_keys(lengths_df, _SERIES_KEYS, METERS.shape), _SERIES_KEYS
    )
    return batching.draw_examples(keys_df, sample_sizes, _SEED).select(
        "split", "draw_no", *METER_KEYS, "example"
    )


def shuffle_train_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the train examples for two epochs and shard them evenly across workers in full batches."""
    chunks_df = batching.chunk_keys(
        _compute_series_lengths(spark, data_dir, "train"), METER_KEYS, METERS.shape
    )
    shuffled_df = batching.shuffle_examples(
        batching.example_keys(chunks_df, METER_KEYS), epochs=2, seed=_SEED
    )
    sharded_df = shuffled_df.withColumns(
        batching.deal(F.col("place"), _WORKERS, _BATCH_SIZE)
    )
    return sharded_df.select("epoch", *METER_KEYS, "example", "worker", "batch_no")


def _generate_complete_day_examples(meter: pd.DataFrame) -> Iterator[dict[str, Any]]:
    """Yield an example for each midnight with complete hourly loads for the prior week and next day."""
    history_length = METERS.shape.history
    horizon_length = METERS.shape.horizon
    has_load = meter["load_kw"].notna().to_numpy()
    hours, loads, hour_of_day = (
        meter[column].to_numpy()[has_load]
        for column in (HOUR_COLUMN, "load_kw", "hour_of_day")
    )
    for origin in np.flatnonzero(hour_of_day == 0):
        start = origin - history_length
        end = origin + horizon_length
        if (
            start >= 0
            and end <= len(hours)
            and hours[end - 1] - hours[start] == end - 1 - start
        ):
            yield {
                "origin_hour": hours[origin],
                "history": loads[start:origin],
                "labels": loads[origin:end],
            }


def custom_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily examples with a user-defined generator, skipping windows with gaps or null loads."""
    readings_df = readings(spark, data_dir).select(
        *METER_KEYS, HOUR_COLUMN, "hour_of_day", "load_kw"
    )
    schema = "origin_hour bigint, history array<double>, labels array<double>"
    return examples.generate_examples(
        readings_df,
        METER_KEYS,
        HOUR_COLUMN,
        _generate_complete_day_examples,
        schema,
        anchor="origin_hour",
        reach=METERS.encoder_length,
    )


def serving_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each test example as a JSON request of eight named tensors and return their checksums."""
    return export_requests(
        prepare_readings(spark, data_dir), create_scratch_dir(spark, "requests")
    )
