"""Shared helpers that load and clean the input tables for the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import DatasetConfig
from panelwright.models.forecaster import TrainedModel
from panelwright.operators.bars import deduplicate_bars
from panelwright.operators.features import non_finite_to_null
from panelwright.operators.panel import hourly_panel
from panelwright.plans.preprocess import preprocess
from panelwright.presets import METERS
from panelwright.session import create_scratch_dir
from panelwright.sources.checkpoints import load_linear_model
from panelwright.sources.datasets import PreparedDataset
from panelwright.sources.tables import read_table

METER_KEYS = ["meter_id"]
HOUR_COLUMN = "hours_from_start"


def load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated bars that have a valid timestamp."""
    return deduplicate_bars(read_table(spark, data_dir, "bars"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load meter readings with non-finite values replaced by null. Duplicate rows are retained."""
    return non_finite_to_null(read_table(spark, data_dir, "readings"))


def load_distinct_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load one row per meter and hour, with the day column and the requested ``columns``."""
    selected_columns = dict.fromkeys(
        [*METER_KEYS, HOUR_COLUMN, METERS.split_column, *columns]
    )
    return readings(spark, data_dir).select(*selected_columns).distinct()


def prepare_readings(
    spark: SparkSession, data_dir: str, config: DatasetConfig = METERS
) -> PreparedDataset:
    """Preprocess the meter readings into a scratch directory."""
    panel_df = read_table(spark, data_dir, "readings")
    return preprocess(
        panel_df, config, create_scratch_dir(spark, "meters"), with_csv=False
    )


def build_event_panel(events_df: DataFrame, key_column: str) -> DataFrame:
    """Average deduplicated event values by hour into ``target``, with one series per ``key_column`` value."""
    valid_df = events_df.dropna(subset=[key_column, "ts"]).distinct()
    return hourly_panel(valid_df, [key_column], "ts", "value", "target")


def load_stored_model(
    spark: SparkSession, data_dir: str, model_name: str, config: DatasetConfig = METERS
) -> TrainedModel:
    """Load the named linear model from the ``model_weights`` table."""
    return load_linear_model(
        read_table(spark, data_dir, "model_weights"), model_name, config
    )


def load_serving_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving system's target scalers as ``mean`` and ``scale`` columns."""
    return read_table(spark, data_dir, "series_scalers").select(
        "series_id",
        "dataset_id",
        "series_code",
        F.col("target_mean").alias("mean"),
        F.col("target_scale").alias("scale"),
    )
