"""Unit tests for the forecasters' numerical logic (no Spark required)."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelwright.models.batches import (
    UNKNOWN_CODE,
    pinball_loss_and_gradient,
    get_visible_steps,
)
from panelwright.models.linear import CovariateForecaster, LinearForecaster
from panelwright.models.portable import PortableModel
from tests.tiny import CATEGORY_COUNTS, TINY_CONFIG

FORECASTERS = [
    LinearForecaster(TINY_CONFIG),
    CovariateForecaster(TINY_CONFIG, CATEGORY_COUNTS, hidden_size=4),
    CovariateForecaster(replace(TINY_CONFIG, features=TINY_CONFIG.features[:3])),
    CovariateForecaster(replace(TINY_CONFIG, encoder_length=2), CATEGORY_COUNTS),
]
parametrize_forecasters = pytest.mark.parametrize(
    "forecaster", FORECASTERS, ids=lambda model: model.architecture
)


def make_random_case(forecaster, n_examples=5):
    rng = np.random.default_rng(0)
    config = forecaster.config
    inputs = {}
    for group, steps in get_visible_steps(config).items():
        shape = (n_examples, steps, len(config.group(group)))
        is_categorical = group.endswith("cat")
        inputs[group] = (
            rng.integers(UNKNOWN_CODE, 2, shape)
            if is_categorical
            else rng.normal(size=shape)
        )
    labels = rng.normal(size=(n_examples, config.shape.horizon))
    inputs["target"][0, 1] = labels[1, 1] = np.nan
    weights = forecaster.initial_weights(1)
    return weights + rng.normal(0, 0.2, weights.shape), inputs, labels


@parametrize_forecasters
def test_gradients_match_finite_differences(forecaster):
    weights, inputs, labels = make_random_case(forecaster)

    def compute_loss(params):
        return forecaster.add_gradient(
            params, inputs, labels, np.zeros_like(params)
        ).sum()

    gradient = np.zeros_like(weights)
    forecaster.add_gradient(weights, inputs, labels, gradient)
    rng = np.random.default_rng(9)
    for name in forecaster.layout:
        perturbation = forecaster.flatten(
            {
                param_name: rng.normal(0, 1e-6, shape) * (param_name == name)
                for param_name, shape in forecaster.layout.items()
            }
        )
        loss_delta = compute_loss(weights + perturbation) - compute_loss(
            weights - perturbation
        )
        assert loss_delta / 2 == pytest.approx(
            gradient @ perturbation, rel=1e-4, abs=1e-12
        ), name


def test_each_category_including_unknown_has_distinct_parameters():
    forecaster = CovariateForecaster(TINY_CONFIG, {**CATEGORY_COUNTS, "family": 5000})
    weights, inputs, _ = make_random_case(forecaster)
    repeated_inputs = {
        group: values[:1].repeat(5001, axis=0) for group, values in inputs.items()
    }
    repeated_inputs["s_cat"][:, 0, 0] = [*range(5000), UNKNOWN_CODE]
    forecasts = forecaster.predict(weights, repeated_inputs).reshape(5001, -1).round(9)
    assert len(np.unique(forecasts, axis=0)) == 5001

    repeated_inputs["s_cat"][0] = 5000
    with pytest.raises(ValueError, match="family has codes"):
        forecaster.predict(weights, repeated_inputs)


def test_covariates_are_not_clipped():
    weights, inputs, _ = make_random_case(FORECASTERS[1])
    forecast_at_5, forecast_at_6 = (
        FORECASTERS[1].predict(
            weights, {**inputs, "k_cont": np.full_like(inputs["k_cont"], z)}
        )
        for z in (5, 6)
    )
    assert not np.allclose(forecast_at_5, forecast_at_6)


def test_onnx_model_receives_padded_tensors_and_real_ids_without_future_leakage(
    monkeypatch,
):
    input_types = {
        "target__6": "float16",
        "s_cat__0": "int64",
        "o_cont__5": "double",
        "id__7": "int64",
    }
    captured_feed = {}
    # Stub the ONNX session so that it records its inputs instead of running a network.
    session = SimpleNamespace(
        get_inputs=lambda: [
            SimpleNamespace(name=n, type=f"tensor({t})") for n, t in input_types.items()
        ],
        run=lambda outputs, feed: [captured_feed.update(feed)],
    )
    monkeypatch.setattr(PortableModel, "_open", lambda _: session)
    model = PortableModel(b"", replace(TINY_CONFIG, features=TINY_CONFIG.features[:4]))
    ones = np.ones((1, 1, 1), int)
    history = np.array([1, np.nan, 3, 4, 5, 6])[None, :, None]
    inputs = {"target": history, "s_cat": ones, "id": 7 * ones}
    model(inputs)
    assert {
        name: values.ravel().tolist() for name, values in captured_feed.items()
    } == {
        "target__6": [1, 0, 3, 4, 5, 6, 6, 6, 6],
        "s_cat__0": [1] * 9,
        "o_cont__5": [1],
        "id__7": [7] * 9,
    }
    with pytest.raises(ValueError, match="without a code"):
        model({**inputs, "s_cat": UNKNOWN_CODE * ones})


@given(
    forecast=arrays(float, (2, 3, 2), elements=st.floats(-9, 9)),
    labels=arrays(float, (2, 3), elements=st.floats(-9, 9) | st.just(np.nan)),
)
def test_pinball_loss_matches_definition(forecast, labels):
    quantiles = np.array([0.2, 0.7])
    error = labels[..., None] - forecast
    losses, gradient = pinball_loss_and_gradient(forecast, labels, quantiles)
    expected = np.nansum(np.maximum(quantiles * error, (quantiles - 1) * error), axis=1)
    np.testing.assert_allclose(losses, expected, atol=1e-12)
    assert not gradient[np.isnan(error) | (error == 0)].any()
