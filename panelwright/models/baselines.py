"""Baseline models that need no training, for benchmarking and as templates for custom models."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from panelwright.models.batches import FORECAST_KEY


@dataclass(frozen=True)
class RepeatLastPeriod:
    """Seasonal naive forecast: the value one horizon earlier plus a fixed offset per quantile.

    Offsets are measured in standard deviations.
    """

    horizon: int
    offsets: tuple[float, ...] = (-1.0, 0.0, 1.0)

    def __call__(self, inputs: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        last_period = np.nan_to_num(inputs["target"][:, -self.horizon :, :1])
        return {FORECAST_KEY: last_period + np.array(self.offsets)}


@dataclass(frozen=True)
class SeasonalQuantiles:
    """Forecasts interpolated quantiles of the values at the same step in all previous periods.

    The history length must be a multiple of ``period``, and the horizon is one period. Missing
    values are ignored; a step with no observed values gets a NaN forecast.
    """

    period: int
    quantiles: tuple[float, ...]

    def __call__(self, inputs: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        history = inputs["target"][..., 0]
        sorted_values = np.sort(
            history.reshape(len(history), -1, self.period).transpose(0, 2, 1)
        )
        last_valid_idx = np.maximum(
            np.isfinite(sorted_values).sum(axis=-1, keepdims=True) - 1, 0
        )
        position = last_valid_idx * np.array(self.quantiles)
        lower = np.take_along_axis(
            sorted_values, np.floor(position).astype(int), axis=-1
        )
        upper = np.take_along_axis(
            sorted_values, np.ceil(position).astype(int), axis=-1
        )
        return {FORECAST_KEY: lower + (upper - lower) * (position % 1)}
