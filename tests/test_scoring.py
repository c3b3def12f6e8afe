import json
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelwright.models.forecaster import TrainedModel
from panelwright.models.linear import LinearForecaster
from panelwright.operators import forecasts, metrics
from panelwright.operators.examples import chunk_rows
from panelwright.operators.scoring import predict_examples
from panelwright.plans.evaluate import build_scaled_chunks
from panelwright.sources.checkpoints import (
    load_linear_models,
    load_checkpoint,
    save_checkpoint,
)
from panelwright.sources.tables import SCHEMAS
from tests.compare import make_df, rows
from tests.tiny import TINY_CONFIG, make_tiny_panel


def make_untrained_model(config=TINY_CONFIG) -> TrainedModel:
    forecaster = LinearForecaster(config)
    return TrainedModel(forecaster, forecaster.initial_weights(0))


def test_model_receives_only_known_inputs_for_forecast_horizon(spark):
    def predict_input_maxima(inputs):
        maxima = [
            inputs[group].max(axis=(1, 2)) for group in ("target", "o_cont", "k_cont")
        ]
        return {"forecast": np.stack(maxima, axis=1)[:, None].repeat(3, axis=1)}

    columns = ["y", "noise", "push"]
    panel_df = (
        make_tiny_panel(spark)
        .filter("step < 9")
        .withColumns(dict.fromkeys(columns, F.col("step")))
    )
    scored_df = predict_examples(
        chunk_rows(panel_df, TINY_CONFIG, ["name"], columns),
        TINY_CONFIG,
        predict_input_maxima,
        [],
    )
    assert rows(scored_df.distinct()) == [
        (0, [6.0, 7.0, 8.0], [5.0] * 3, [5.0] * 3, [8.0] * 3)
    ]


def test_rejects_model_output_with_wrong_shape(spark):
    chunks_df = build_scaled_chunks(make_tiny_panel(spark), TINY_CONFIG, "test")
    with pytest.raises(PythonException, match="must return 'forecast' of shape"):
        predict_examples(
            chunks_df, TINY_CONFIG, lambda inputs: {"forecast": inputs["target"]}, []
        ).collect()


def test_quantile_loss_and_q_risk_match_hand_computed_values(spark):
    data = [
        (10.0, 8.0, 11.0, 13.0),
        (20.0, 22.0, 18.0, 25.0),
        (None, 1.0, 1.0, 1.0),
        (5.0, 1.0, None, 1.0),
    ]
    loss_sums_df = make_df(
        spark, "target double, p10 double, p50 double, p90 double", data
    ).agg(*metrics.loss_sums(TINY_CONFIG.quantiles))
    metric_rows = rows(
        metrics.unpivot_quantile_metrics(loss_sums_df, TINY_CONFIG.quantiles),
        "quantile",
        "mean_loss",
        "q_risk",
    )
    np.testing.assert_allclose(
        metric_rows, [(0.1, 1.0, 2 / 15), (0.5, 0.75, 0.1), (0.9, 0.4, 0.8 / 15)]
    )


def test_rejects_metric_names_with_whitespace(spark):
    with pytest.raises(ValueError, match="band width"):
        metrics.compute_custom_metrics(spark.range(1), [], {"band width": F.avg("id")})


def test_strided_examples_are_aligned_to_common_time_axis(spark):
    data = [
        (1, 0, [1.0, 2.0, 3.0], [0.1, 0.2, 0.3]),
        (1, 1, [3.0, 4.0, 5.0], [0.4, None, 0.6]),
    ]
    scored_df = make_df(
        spark, "id int, example int, targets array<double>, p50 array<double>", data
    )
    assert rows(forecasts.reconstruct_actuals(scored_df, ["id"], "example", 2)) == [
        (1, step, step + 1.0) for step in range(5)
    ]
    assert rows(
        forecasts.align_forecasts(scored_df, "example", ["p50"], 2), "step", "label"
    ) == [
        (0, "P50_t+1"),
        (1, "P50_t+2"),
        (2, "P50_t+1"),
        (2, "P50_t+3"),
        (4, "P50_t+3"),
    ]


def test_load_checkpoint_waits_until_checkpoint_is_saved(spark, tmp_path):
    save_timer = threading.Timer(
        1.0, save_checkpoint, (spark, str(tmp_path), make_untrained_model())
    )
    save_timer.start()
    assert load_checkpoint(
        spark, str(tmp_path), wait_seconds=60
    ).forecaster == LinearForecaster(TINY_CONFIG)
    save_timer.join()


def test_rejects_incomplete_weights_table(spark):
    weights_df = make_df(
        spark, SCHEMAS["model_weights"], [("half", 1, 0.5, 0.0, [0.0] * 6)]
    )
    with pytest.raises(ValueError, match="'half' does not fit"):
        load_linear_models(weights_df, TINY_CONFIG)
