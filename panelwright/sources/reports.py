"""Human-readable CSV reports: metrics, exported predictions and experiment summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.text import format_header
from panelwright.operators.metrics import validate_metric_names
from panelwright.session import choose_partition_count
from panelwright.sources.csv import read_csv, write_csv
from panelwright.sources.csv_folders import write_partitioned_csv
from panelwright.sources.files import tasks_can_open
from panelwright.sources.ledger import Ledger

MAX_SUMMARY_COLUMNS = 10_000


def publish_metrics(metrics_df: DataFrame, folder: str) -> DataFrame:
    """Commit ``metrics_df`` as the latest CSV report in ``folder`` and return it as read back."""
    validate_metric_names(metrics_df.columns)
    with Ledger(metrics_df.sparkSession, folder).commit("metrics") as path:
        write_csv(metrics_df, path)
    return read_csv(metrics_df.sparkSession, path, metrics_df.schema)


def publish_predictions(
    df: DataFrame, keys: Sequence[str], example: str, folder: str
) -> DataFrame:
    """Commit ``df`` as the latest prediction export in ``folder`` and return it as read back.

    Output is partitioned by series and ``label``, and sorted by the ``example`` column. A long
    series is written by multiple tasks, to files whose names sort in the same order. If Arrow does
    not support the file system, this falls back to Spark's writer, which produces the same
    directory layout but is slow for many series.
    """
    spark = df.sparkSession
    partition_cols = [*keys, "label"]
    with Ledger(spark, folder).commit("predictions") as path:
        if tasks_can_open(spark, path):
            return write_partitioned_csv(df, partition_cols, example, path)
        repartitioned_df = df.repartitionByRange(
            choose_partition_count(df), *partition_cols, example
        )
        write_csv(
            repartitioned_df.sortWithinPartitions(*partition_cols, example),
            path,
            partition_by=partition_cols,
        )
    return read_csv(spark, path, df.schema).select(*df.columns)


def write_summaries(records: DataFrame, leading_keys: Sequence[str], path: str) -> None:
    """Write one CSV directory per result type in ``records``, sorted by ``sort_no``.

    Each has one column per ``fields`` key found for that type, with ``leading_keys`` first.
    """
    type_keys_df = records.select(
        "result_type", F.explode(F.map_keys("fields"))
    ).distinct()
    type_keys = type_keys_df.take(MAX_SUMMARY_COLUMNS + 1)
    if len(type_keys) > MAX_SUMMARY_COLUMNS:
        raise ValueError(
            f"The summaries would have more than {MAX_SUMMARY_COLUMNS} columns"
        )
    for result_type in {result_type for result_type, _ in type_keys}:
        keys = {key for row_type, key in type_keys if row_type == result_type}
        ordered_keys = [key for key in leading_keys if key in keys] + sorted(
            keys.difference(leading_keys)
        )
        columns = (
            F.col("fields")[key].alias(format_header(key)) for key in ordered_keys
        )
        filtered_df = records.filter(F.col("result_type") == result_type)
        write_csv(
            filtered_df.orderBy("sort_no").select(*columns), f"{path}/{result_type}"
        )
