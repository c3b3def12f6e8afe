"""Queries for splitting, scaling and encoding, as individual steps and end-to-end jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.time import HOURS_PER_DAY
from panelwright.operators import encoding, scaling, splits
from panelwright.operators.joins import lookup_join
from panelwright.operators.preprocessing import TIME
from panelwright.operators.profiles import estimate_categories
from panelwright.plans.preprocess import fit_state, preprocess
from panelwright.plans.pricing import prepare
from panelwright.plans.standardize import price_panel
from panelwright.presets import METERS, METERS_WITH_WEATHER, PRICING
from panelwright.queries.inputs import (
    HOUR_COLUMN,
    METER_KEYS,
    load_clean_bars,
    load_distinct_readings,
    readings,
)
from panelwright.session import create_scratch_dir
from panelwright.sources.datasets import load_state, write_code_tables, write_table
from panelwright.sources.ledger import quarantine
from panelwright.sources.tables import read_table, table_path

_CATEGORICAL_COLUMNS = ["segment", "tariff", "meter_status"]
_ROW_KEYS = ["split", *METER_KEYS, HOUR_COLUMN]


def prepare_pricing_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled, encoded train, valid and test splits from raw bars, one series per symbol."""
    dataset = prepare(
        spark, table_path(data_dir, "bars"), create_scratch_dir(spark, "pricing")
    )
    features = [
        "categorical_id",
        "days_from_start",
        "closing_price",
        "hour",
        "day_of_week",
        HOUR_COLUMN,
    ]
    return dataset.rows().select("split", "id", TIME, *features)


def preprocess_common_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the meter readings, scale them per series and encode their IDs and categories."""
    numeric_columns = ["load_kw", "hour_of_day", "day_of_week", HOUR_COLUMN]
    panel = read_table(spark, data_dir, "readings")
    dataset = preprocess(panel, METERS, create_scratch_dir(spark, "meters"))
    return dataset.rows().select(
        "split", "id", TIME, *numeric_columns, *_CATEGORICAL_COLUMNS
    )


def transform_with_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform readings after the test range using the saved state, without refitting."""
    panel = readings(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "state")
    is_new = F.col(METERS.split_column) >= METERS.test_range[1]
    fit_state(panel.filter(~is_new), METERS, f"{scratch_dir}/state")
    state = load_state(spark, f"{scratch_dir}/state")
    quarantine(state.left_out(panel.filter(is_new)), f"{scratch_dir}/left_out")
    transformed_df = state.transform(panel.filter(is_new))
    return transformed_df.select(
        *METER_KEYS,
        F.col(TIME).alias(HOUR_COLUMN),
        "id",
        "load_kw",
        "tariff",
        "meter_status",
    )


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode site codes as dense integer IDs, once keeping nulls and once dropping them."""
    keys = ["site_code"]
    df = load_distinct_readings(spark, data_dir, *keys)
    all_ids = encoding.fit_ids(df, keys).withColumn("strategy", F.lit("keep"))
    non_null_ids = encoding.fit_ids(df.dropna(subset=keys), keys).withColumn(
        "strategy", F.lit("drop")
    )
    return all_ids.union(non_null_ids).selectExpr(
        "strategy", "category AS id_text", "code AS id", "n_rows"
    )


def combine_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the composite (site, channel) key as one integer ID, dropping rows with null keys."""
    keys = ["site_code", "channel_no"]
    df = (
        readings(spark, data_dir)
        .dropna(subset=keys)
        .select(*METER_KEYS, HOUR_COLUMN, *keys)
    )
    codes = write_table(
        encoding.fit_ids(df, keys).drop("n_rows"),
        f"{create_scratch_dir(spark, 'ids')}/codes",
        ["column_name"],
    )
    return encoding.with_id(df.distinct(), codes, keys, HOUR_COLUMN)


def split_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's series at day 20; valid and test each extend it by one more horizon."""
    config = replace(METERS, valid_boundary=20)
    return splits.split_at_boundary(
        load_distinct_readings(spark, data_dir), config, METER_KEYS
    ).select(*_ROW_KEYS, "pos")


def split_label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count split sizes and leaked labels per symbol for the pricing preset's overlapping ranges."""
    splits.warn_on_label_leakage(PRICING, HOURS_PER_DAY)
    return splits.count_overlapping_labels(
        price_panel(load_clean_bars(spark, data_dir)), PRICING, ["symbol"]
    )


def fit_scalers_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-meter mean and scale for each continuous column on the train split only."""
    columns = ["load_kw", "capacity_kw", "hour_of_day", "day_of_week", HOUR_COLUMN]
    train_df = load_distinct_readings(spark, data_dir, *columns).filter(
        splits.in_split(METERS, "train")
    )
    return scaling.explode_scalers(scaling.fit_scalers(train_df, METER_KEYS, columns))


def scale_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all splits with global statistics fitted on the train split across all meters."""
    columns = ["load_kw", "capacity_kw", "hour_of_day"]
    df = load_distinct_readings(spark, data_dir, *columns)
    scalers = scaling.fit_scalers(
        df.filter(splits.in_split(METERS, "train")), [], columns
    )
    return scaling.apply_scalers(
        splits.split_by_range(df, METERS), scalers, HOUR_COLUMN
    ).select(*_ROW_KEYS, *columns)


def scale_with_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale temperatures per meter, imputing and masking the missing-value sentinel."""
    column = "temperature"
    sentinel = METERS_WITH_WEATHER.missing_label
    df = load_distinct_readings(spark, data_dir, column)
    train_df = df.filter(splits.in_split(METERS, "train"))
    scalers = scaling.fit_scalers(train_df, METER_KEYS, [column], {column: sentinel})
    scaler = F.col(scaling.SCALERS_COLUMN)[column]
    return scaling.join_scalers(
        splits.split_by_range(df, METERS), scalers, HOUR_COLUMN
    ).select(
        *_ROW_KEYS,
        scaler["mean"].alias("mean"),
        scaler["scale"].alias("scale"),
        scaling.is_missing_sentinel(column, sentinel).alias("is_missing"),
        scaling.compute_zscore(column, sentinel).alias("z"),
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each categorical feature's vocabulary on all splits of the meters seen in train."""
    df = readings(spark, data_dir)
    train_meters = (
        df.filter(splits.in_split(METERS, "train")).select(*METER_KEYS).distinct()
    )
    splits_df = splits.split_by_range(
        lookup_join(df, train_meters, METER_KEYS, HOUR_COLUMN), METERS
    )
    return encoding.fit_categories(
        splits_df, [*_CATEGORICAL_COLUMNS, "hour_of_day"]
    ).select(*encoding.CODE_COLUMNS)


def encode_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categories, mapping all values not seen in train to a single unknown token."""
    splits_df = splits.split_by_range(readings(spark, data_dir), METERS)
    codes = encoding.fit_categories(splits_df, _CATEGORICAL_COLUMNS, unknown_token=True)
    saved_codes = write_code_tables(
        codes, _CATEGORICAL_COLUMNS, f"{create_scratch_dir(spark, 'categories')}/codes"
    )
    deduped_df = splits.split_by_range(
        load_distinct_readings(spark, data_dir, *_CATEGORICAL_COLUMNS), METERS
    )
    return encoding.encode_with_unknown(
        deduped_df, saved_codes, _CATEGORICAL_COLUMNS, HOUR_COLUMN
    ).select(*_ROW_KEYS, *_CATEGORICAL_COLUMNS, "n_unknown")


def category_sizes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate series and category cardinalities per split, to size a model before training."""
    splits_df = splits.split_by_range(readings(spark, data_dir), METERS)
    return estimate_categories(
        splits_df, ["split"], [*METER_KEYS, "site_code", *_CATEGORICAL_COLUMNS]
    )
