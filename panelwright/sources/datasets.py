"""Storage for prepared datasets: the fitted state and the splits, grouped by series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import SPLITS, DatasetConfig, FeatureKind
from panelwright.operators.preprocessing import (
    ACTUAL,
    SERIES_KEY,
    FittedState,
    input_columns,
)
from panelwright.operators.scaling import join_target_scaler
from panelwright.operators.series import build_chunks, example_count, unpack_blocks
from panelwright.session import build_table_writer
from panelwright.sources import files

_CODE_TABLE_SCHEMA = "column_name string, category string, code bigint, n_categories bigint, in_train boolean"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), packed: bool = False
) -> DataFrame:
    """Write Parquet to a new directory and return a DataFrame over the written files."""
    build_table_writer(df, partition_by, packed).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted_by_series(
    df: DataFrame, keys: Sequence[str], step_col: str, path: str
) -> DataFrame:
    """Write a table sorted by series and step, so filters on ``keys`` can skip Parquet pages."""
    return write_table(
        df.repartitionByRange(*keys, step_col).sortWithinPartitions(*keys, step_col),
        path,
    )


def write_series_store(
    blocks_df: DataFrame, keys: Sequence[str], path: str
) -> DataFrame:
    """Write packed blocks partitioned by split and return them as read back."""
    sorted_df = blocks_df.sortWithinPartitions("split", *keys, "block")
    return write_table(sorted_df, path, ["split"], packed=True)


def write_code_tables(
    codes_df: DataFrame, columns: Sequence[str], path: str
) -> dict[str, DataFrame]:
    """Write a separate category code table for each of ``columns`` and return them as read back."""
    column_no = F.array_position(
        F.lit(list(columns)).cast("array<string>"), F.col("column_name")
    )
    codes_df.withColumn("column_no", column_no).write.partitionBy("column_no").parquet(
        path
    )
    return _read_code_tables(codes_df.sparkSession, columns, path)


def _read_code_tables(
    spark: SparkSession, columns: Sequence[str], path: str
) -> dict[str, DataFrame]:
    partition_dirs = files.list_dir(spark, path)

    def read_partition(name: str) -> DataFrame:
        return spark.read.schema(_CODE_TABLE_SCHEMA).parquet(
            *([f"{path}/{name}"] if name in partition_dirs else [])
        )

    return {
        column: read_partition(f"column_no={i}") for i, column in enumerate(columns, 1)
    }


def load_state(spark: SparkSession, folder: str) -> FittedState:
    """Load the fitted config, ID codes, scalers and category codes from ``folder``."""
    config = DatasetConfig.from_dict(files.read_json(spark, f"{folder}/config.json"))
    ids_df, scalers_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("ids", "scalers")
    )
    columns = input_columns(config, FeatureKind.CATEGORICAL)
    code_tables = _read_code_tables(spark, columns, f"{folder}/categories")
    return FittedState(config, ids_df, scalers_df.drop(SERIES_KEY), code_tables)


@dataclass(frozen=True)
class PreparedDataset:
    """Preprocessing output: ``state``, ``series`` and, for external tools, CSV ``splits``."""

    state: FittedState
    blocks: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PreparedDataset:
        return cls(
            load_state(spark, f"{folder}/state"), spark.read.parquet(f"{folder}/series")
        )

    @property
    def config(self) -> DatasetConfig:
        return self.state.config

    def splits_without_examples(self) -> list[str]:
        """Return the splits in which no series is long enough to produce an example."""
        lengths_df = self.blocks.groupBy("split", "id").agg(
            F.sum("n_rows").alias("n_rows")
        )
        usable_df = lengths_df.filter(
            example_count(F.col("n_rows"), self.config.shape) > 0
        )
        usable_splits = usable_df.agg(F.collect_set("split")).first()[0]
        return [split for split in SPLITS if split not in usable_splits]

    def rows(self) -> DataFrame:
        """Return one row per ``split``, ``id`` and time ``t``, with scaled and encoded features."""
        return unpack_blocks(self.blocks, ["split", "id"])

    def chunks(self, split: str, columns: Sequence[str]) -> DataFrame:
        """Return the chunks of one split, with ``columns`` as stored."""
        blocks_df = self.blocks.filter(F.col("split") == split)
        projected_df = blocks_df.select("split", "id", "block", "n_rows", *columns)
        return build_chunks(projected_df, ["split", "id"], self.config.shape)

    def model_chunks(self, split: str, columns: Sequence[str]) -> DataFrame:
        """Return chunks for model input, with the target unscaled and its scaler joined on."""
        target = self.config.target
        chunks_df = self.chunks(
            split, [ACTUAL if name == target else name for name in columns]
        )
        unscaled_df = chunks_df.withColumnRenamed(ACTUAL, target)
        return join_target_scaler(
            unscaled_df, self.state.scalers, target, "first_example"
        )
