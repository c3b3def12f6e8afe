"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_REQUEST_COLUMNS_DDL = "symbol string, venue string, bar_interval string, lag_slice string, fetched_at timestamp_ntz"

SCHEMAS = {
    # Raw intraday price bars from the feed, with the request that fetched each one.
    "bars": f"""{_REQUEST_COLUMNS_DDL}, bar_time string, open_price double, high_price double,
        low_price double, close_price double, volume bigint""",
    # Raw CSV feed responses that have not been ingested yet.
    "fetches": f"fetch_id bigint, {_REQUEST_COLUMNS_DDL}, body string",
    # Hourly meter loads, already in the common panel format.
    "readings": """meter_id bigint, site_code string, channel_no int, read_at timestamp_ntz,
        hours_from_start bigint, days_from_start bigint, hour_of_day int, day_of_week int,
        load_kw double, temperature double, meter_status string, tariff string, segment string,
        capacity_kw double""",
    # Irregularly spaced user events, each with a value.
    "events": """event_id bigint, ts timestamp_ntz, user_id bigint, event_type string,
        value double, props string""",
    # Linear quantile models, one row per model, horizon and quantile.
    "model_weights": """model_name string, horizon bigint, quantile double, bias double,
        lag_weights array<double>""",
    # A serving system's target scalers, and its requests and responses in scaled units.
    "series_scalers": """series_id bigint, dataset_id bigint, series_code bigint,
        target_mean double, target_scale double""",
    "scored_examples": """series_id bigint, example_no bigint, batch_id bigint,
        scored_at timestamp_ntz, past_targets array<float>, targets array<float>,
        p10 array<float>, p50 array<float>, p90 array<float>""",
    # JSON tensor dumps from scoring runs, one row per file.
    "dump_files": "dataset_id bigint, backend string, file_name string, body string",
    # Log lines from training runs, and batch timings from their test passes.
    "run_logs": """run_id bigint, line_no bigint, logged_at timestamp_ntz, step_label string,
        payload string""",
    "laps": "run_id bigint, step_no bigint, item_count bigint, lap_seconds double",
    # Parameters and result files of serving experiments.
    "experiment_params": "experiment_id bigint, param_name string, param_value string",
    "result_files": """file_id bigint, experiment_id bigint, result_type string,
        file_name string, body string""",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from ``folder`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def validate_and_select_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema``. Raise if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError(f"Unexpected input: {'; '.join(errors)}")
    return df.select(*expected_types)


def read_result_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files laid out as ``<experiment_id>/<result_type>/<name>`` into ``result_files`` rows."""
    path = F.col("_metadata.file_path")
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(path).alias("file_id"),
        F.split_part(path, F.lit("/"), F.lit(-3))
        .try_cast("long")
        .alias("experiment_id"),
        F.split_part(path, F.lit("/"), F.lit(-2)).alias("result_type"),
        F.col("_metadata.file_name"),
        F.col("value").alias("body"),
    )
