"""Tests for the inputs that the lightweight forecasters copy from a batch of chunks."""

import numpy as np
import pyarrow as pa

from panelwright.models.batches import ExampleBatch
from panelwright.models.linear import CovariateForecaster
from tests.tiny import CATEGORY_COUNTS, TINY_CONFIG


def test_training_copies_only_required_time_steps():
    forecaster = CovariateForecaster(TINY_CONFIG, CATEGORY_COUNTS)
    rng = np.random.default_rng(0)
    columns = {
        name: rng.integers(0, 2, 20) if name in CATEGORY_COUNTS else rng.normal(size=20)
        for name in forecaster.columns
    }
    columns["y"][4] = columns["noise"][7] = np.nan
    chunk = {"first_example": 0, "n_examples": 12, **columns}
    batch = ExampleBatch(pa.RecordBatch.from_pylist([chunk]), TINY_CONFIG)
    row_indices = np.arange(12)
    weights = rng.normal(size=len(forecaster.initial_weights(1)))

    trimmed_inputs = forecaster.read(batch, row_indices)
    assert trimmed_inputs["k_cont"].shape == (12, TINY_CONFIG.shape.horizon, 1)
    assert np.isfinite(trimmed_inputs["target"]).all()
    np.testing.assert_allclose(
        forecaster.predict(weights, trimmed_inputs),
        forecaster.predict(weights, batch.inputs(row_indices)),
        1e-12,
    )
