"""Queries that build, export, validate and smooth panels."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.time import from_epoch_hours
from panelwright.operators import panel as ops
from panelwright.operators.examples import mark_example_rows
from panelwright.operators.profiles import check_series, describe
from panelwright.operators.smoothing import compute_ema
from panelwright.plans.pricing import Runs
from panelwright.plans.standardize import WEEKDAY, adapt, price_panel, standardize
from panelwright.presets import METERS_WITH_WEATHER
from panelwright.queries.inputs import (
    HOUR_COLUMN,
    METER_KEYS,
    load_clean_bars,
    build_event_panel,
    readings,
)
from panelwright.session import (
    repartition_for_aggregation,
    create_scratch_dir,
    run_concurrently,
)
from panelwright.sources.csv import read_panel_csv, write_panel_csv
from panelwright.sources.tables import read_table, table_path

_TIME_FEATURES = [HOUR_COLUMN, "days_from_start", "hour", "day", "day_of_week", "month"]


def standardize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw bars to a gap-free hourly price series per symbol, with calendar features."""
    return standardize(
        spark, table_path(data_dir, "bars"), create_scratch_dir(spark, "panel")
    )


def standardize_panel_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly price panel, forward-filling nights, weekends and outages."""
    output_dir = create_scratch_dir(spark, "panel")
    return standardize(
        spark, table_path(data_dir, "bars"), output_dir, carry_forward=True
    )


def standardize_weekday_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 13-column hourly panel with one series per weekday, across all symbols."""
    output_dir = create_scratch_dir(spark, "panel")
    panel = standardize(
        spark, table_path(data_dir, "bars"), output_dir, WEEKDAY, role_columns=True
    )
    cast_df = panel.withColumns(
        {name: F.col(name).cast("double") for name in ("t", HOUR_COLUMN)}
    )
    categorical_columns = [
        "categorical_id",
        "categorical_day_of_week",
        "categorical_hour",
    ]
    return cast_df.select(
        "id", "date", "closing_price", "t", *_TIME_FEATURES, *categorical_columns
    )


def describe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each numeric panel column."""
    return describe(
        price_panel(load_clean_bars(spark, data_dir)),
        ["closing_price", *_TIME_FEATURES],
    )


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and backward-fill hourly prices over nights, weekends and outages."""
    totals = ops.hourly_totals(
        load_clean_bars(spark, data_dir), ["symbol"], "bar_time", "close_price"
    )
    return ops.fill_from_neighbours(
        ops.hourly_means(totals, ["symbol"]), ["symbol"]
    ).select(
        "symbol",
        from_epoch_hours(ops.HOUR_NO).alias("date"),
        F.col("value").alias("price"),
        F.col("forward").alias("forward_price"),
        F.col("backward").alias("backward_price"),
        "active",
    )


def snapshot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the panel as of three timestamps and diff the second against the latest."""
    bars = read_table(spark, data_dir, "bars")
    runs = Runs(spark, create_scratch_dir(spark, "snapshots"))
    timestamps = ("202310010000", "202311010000", "202401010000")
    run_concurrently(
        spark, *(functools.partial(runs.snapshot, bars, ts) for ts in timestamps)
    )
    diff_df = ops.compare_panels(
        runs.panel(timestamps[1]), runs.panel(), ["symbol"], "closing_price"
    )
    return diff_df.withColumnsRenamed({"n_old": "n_named", "n_new": "n_latest"})


def adapt_events_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert user events to the common format and flag example start and label rows.

    Each example has a two-day lookback and a one-day horizon.
    """
    panel, config = adapt(
        read_table(spark, data_dir, "events"),
        lambda events: build_event_panel(events, "user_id").drop(
            "hour", "day", "day_of_week", "month"
        ),
        dataset="events",
        overrides='{"example_length": 72, "encoder_length": 48}',
    )
    return mark_example_rows(panel, config)


def panel_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated meter readings to CSV and read them back losslessly."""
    panel = repartition_for_aggregation(
        readings(spark, data_dir), *METER_KEYS, HOUR_COLUMN
    ).distinct()
    path = f"{create_scratch_dir(spark, 'exchange')}/panel"
    write_panel_csv(panel, path)
    return read_panel_csv(spark, path, panel.schema)


def validate_common_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each meter's readings for forecasting and report which checks fail."""
    return check_series(read_table(spark, data_dir, "readings"), METERS_WITH_WEATHER)


def ema_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of each meter's load, restarting at each reset."""
    is_reset = F.col("meter_status") == "reset"
    return compute_ema(
        readings(spark, data_dir), METER_KEYS, HOUR_COLUMN, "load_kw", 0.999, is_reset
    )
