"""Tests for the hidden layer's activation function."""

import numpy as np
import pytest

from panelwright.models.linear import _tanh_in_place


@pytest.mark.filterwarnings("error")
def test_activation_matches_numpy_tanh_over_full_range():
    values = np.append(
        np.linspace(-25, 25, 2001), [-np.inf, -1e9, 1e-300, 1e9, np.inf, np.nan]
    )
    expected = np.tanh(values)
    _tanh_in_place(values)
    np.testing.assert_allclose(values, expected, rtol=0, atol=1e-15)
