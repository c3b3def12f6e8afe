"""Queries that read, validate and evaluate the tensor dumps from scoring runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import dumps
from panelwright.plans.serving import load_tensors, measure_dumps
from panelwright.presets import PRICING
from panelwright.queries.inputs import load_serving_scalers
from panelwright.session import create_scratch_dir
from panelwright.sources.tables import read_table

_DUMP_KEYS = ["dataset_id", "backend"]


def read_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tensor in every batch, in file order, with its shape and sums of its values."""
    files = read_table(spark, data_dir, "dump_files")
    tensors = load_tensors(
        files, _DUMP_KEYS, dumps.content_sums, create_scratch_dir(spark, "skipped")
    )
    return dumps.describe_tensors(
        tensors, _DUMP_KEYS, "n_values", "well_formed", "abs_sum", "last_item_abs_sum"
    )


def check_dump_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches whose tensors have inconsistent item counts or do not match their shape."""
    files = read_table(spark, data_dir, "dump_files")
    return dumps.misaligned_batches(
        load_tensors(files, _DUMP_KEYS, dumps.shape_only), _DUMP_KEYS
    )


def align_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ID, last input, first label and median forecasts, where available."""
    tensors = load_tensors(read_table(spark, data_dir, "dump_files"), _DUMP_KEYS)
    return dumps.list_items(
        dumps.pair_kinds(tensors, _DUMP_KEYS, PRICING), _DUMP_KEYS, PRICING
    ).select(
        *_DUMP_KEYS,
        "batch_no",
        "item_no",
        "series_code",
        F.element_at("inputs", PRICING.encoder_length).alias("last_input"),
        F.element_at("targets", 1).alias("first_label"),
        F.element_at("p50", 1).alias("first_p50"),
        F.element_at("p50", -1).alias("last_p50"),
    )


def compare_backends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between the served and local model outputs for each dataset."""
    outputs = read_table(spark, data_dir, "dump_files").filter(
        F.col("file_name").startswith("outputs")
    )
    return dumps.compare_outputs(
        load_tensors(outputs, _DUMP_KEYS), ["dataset_id"], "backend", "local", "served"
    )


def dump_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump's q-risk in original units, as written to the metrics file."""
    files = read_table(spark, data_dir, "dump_files")
    scalers = load_serving_scalers(spark, data_dir)
    return measure_dumps(
        files, _DUMP_KEYS, scalers, PRICING, create_scratch_dir(spark, "metrics")
    )
