import warnings
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from panelwright.functions.time import from_epoch_hours
from panelwright.operators import encoding, scaling, splits
from panelwright.plans.estimator import PanelPreprocessor, PanelPreprocessorModel
from panelwright.presets import METERS, PRICING
from tests.compare import assert_same_rows, make_df, rows
from tests.odd_tables import NAN
from tests.tiny import TINY_CONFIG, make_tiny_panel


def test_split_ranges_are_half_open_and_can_overlap(spark):
    days_df = make_df(
        spark, "days_from_start int", [(day,) for day in (359, 360, 539, 600, 700, 720)]
    )
    assert rows(
        splits.split_by_range(days_df, PRICING), "days_from_start", "split"
    ) == [
        (359, "train"),
        (360, "train"),
        (360, "valid"),
        (539, "valid"),
        (600, "test"),
        (600, "valid"),
        (700, "test"),
    ]


def test_warns_on_label_leakage_only_when_overlap_exceeds_history():
    with pytest.warns(splits.LabelLeakWarning):
        splits.warn_on_label_leakage(PRICING, 24)
    with warnings.catch_warnings(action="error"):
        splits.warn_on_label_leakage(METERS, 24)


def test_fit_scalers_handles_regular_constant_sentinel_and_empty_series(spark):
    series = {
        "plain": [2, 4, 4, 4, 5, 5, 7, 9],
        "flat": [0.1] * 3,
        "gaps": [1, -1, 3],
        "void": [-1],
        "z": [NAN],
    }
    train_df = make_df(
        spark,
        "key string, x double",
        [(key, x) for key, xs in series.items() for x in xs],
    )
    scalers_df = scaling.explode_scalers(
        scaling.fit_scalers(train_df, ["key"], ["x"], {"x": -1.0})
    )
    assert rows(scalers_df, "key", "mean", "scale") == [
        ("flat", 0.1, 1.0),
        ("gaps", 2.0, pytest.approx(0.816497)),
        ("plain", 5.0, pytest.approx(2.0)),
        ("void", -1.0, 1.0),
        ("z", None, None),
    ]


def test_composite_ids_are_mixed_radix_and_decode_to_key_strings(spark):
    keys = ["site", "channel"]
    series_df = make_df(
        spark, "site string, channel int", [("x", 1), ("x", 2), ("y", 10)]
    )
    codes = encoding.fit_ids(series_df, keys)
    ids_df = encoding.with_id(series_df, codes, keys, "site").select("id")
    decoded_df = encoding.with_key_string(ids_df, codes, keys, "name", "id")
    assert rows(decoded_df) == [(0, "x/1"), (2, "x/2"), (5, "y/10")]


def test_preprocessor_runs_as_pipeline_stage_and_can_be_reloaded(spark, tmp_path):
    panel_df = make_tiny_panel(spark)
    pipeline_model = Pipeline(
        stages=[PanelPreprocessor(TINY_CONFIG, str(tmp_path))]
    ).fit(panel_df)
    transformed_df = pipeline_model.transform(panel_df)
    stats_df = (
        transformed_df.filter("t < 120")
        .groupBy("id")
        .agg(F.avg("y"), F.stddev_pop("y"))
    )
    assert rows(stats_df) == [
        pytest.approx((code, 0, 1), abs=1e-12) for code in range(3)
    ]
    assert_same_rows(
        PanelPreprocessorModel.latest(spark, str(tmp_path)).transform(panel_df),
        transformed_df,
    )
