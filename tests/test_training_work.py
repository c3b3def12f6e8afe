"""Tests that training and scoring use their fast paths without changing the results."""

import numpy as np
import pyarrow as pa

from panelwright.models import linear
from panelwright.models.batches import FORECAST_KEY, ExampleBatch
from panelwright.models.forecaster import TrainedModel
from panelwright.operators.scoring import forecast_batch
from tests.test_models import make_random_case
from tests.tiny import CATEGORY_COUNTS, TINY_CONFIG


def test_gradient_is_batched_when_few_codes_of_large_table_are_used(monkeypatch):
    forecaster = linear.CovariateForecaster(
        TINY_CONFIG, dict.fromkeys(CATEGORY_COUNTS, 1000)
    )
    weights, inputs, labels = make_random_case(forecaster)
    batched_gradient, per_step_gradient = np.zeros((2, len(weights)))
    with monkeypatch.context() as patch:
        patch.setattr(linear, "_add_rows", None)
        forecaster.add_gradient(weights, inputs, labels, batched_gradient)
    monkeypatch.setattr(linear, "_FEW_CODES", 0)
    forecaster.add_gradient(weights, inputs, labels, per_step_gradient)
    np.testing.assert_allclose(batched_gradient, per_step_gradient, atol=1e-12)


def test_scoring_trained_model_copies_only_required_time_steps(monkeypatch):
    forecaster = linear.CovariateForecaster(TINY_CONFIG, CATEGORY_COUNTS)
    rng = np.random.default_rng(0)
    columns = {
        name: (
            rng.integers(-1, 2, 508)
            if name in CATEGORY_COUNTS
            else rng.normal(size=508)
        )
        for name in forecaster.columns
    }
    columns["y"][4] = columns["noise"][7] = np.nan
    chunk = {"first_example": 0, "n_examples": 500, **columns}
    batch = ExampleBatch(pa.RecordBatch.from_pylist([chunk]), TINY_CONFIG)
    row_indices = np.arange(500)
    model = TrainedModel(forecaster, make_random_case(forecaster)[0])
    expected = model(batch.inputs(row_indices))[FORECAST_KEY]

    monkeypatch.setattr(ExampleBatch, "inputs", None)
    actual = forecast_batch(model, batch, row_indices, TINY_CONFIG, scaled=True)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
