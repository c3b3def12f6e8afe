"""Small and large embedding tables use different code paths that must give the same result."""

import numpy as np

from panelwright.models import linear
from tests.test_models import make_random_case
from tests.tiny import CATEGORY_COUNTS, TINY_CONFIG


def test_low_cardinality_path_gives_same_gradient_without_sorting(monkeypatch):
    forecaster = linear.CovariateForecaster(TINY_CONFIG, CATEGORY_COUNTS)
    weights, inputs, labels = make_random_case(forecaster)

    def compute_loss_and_gradient():
        gradient = np.zeros_like(weights)
        return np.append(
            forecaster.add_gradient(weights, inputs, labels, gradient), gradient
        )

    with monkeypatch.context() as patch:
        patch.setattr(linear, "_add_rows", None)
        low_cardinality_result = compute_loss_and_gradient()
    monkeypatch.setattr(linear, "_FEW_CODES", 0)
    np.testing.assert_allclose(
        low_cardinality_result, compute_loss_and_gradient(), atol=1e-12
    )
