"""Base class for trainable models, whose weights are passed around as a single flat vector."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np

from panelwright.config import DatasetConfig
from panelwright.models.batches import (
    EXAMPLES_PER_CACHE_BLOCK,
    FORECAST_KEY,
    ExampleBatch,
    pinball_loss_and_gradient,
)

# Every task holds a copy of the weights, so cap them at 256 MB (about two million categories).
MAX_WEIGHTS = 2**25

Arrays = Mapping[str, np.ndarray]
# Takes the loss gradient w.r.t. the forecast and accumulates into arrays keyed like the weights.
Backward = Callable[[np.ndarray, Arrays], None]


@dataclass(frozen=True)
class Forecaster:
    """A model architecture configured for one dataset.

    ``category_counts`` sets the size of each column's embedding table. ``vocabulary`` is the
    fingerprint of the code tables that map categories to embedding rows.
    """

    config: DatasetConfig
    category_counts: Mapping[str, int] = field(default_factory=dict)
    vocabulary: str = ""

    architecture: ClassVar[str]

    def __post_init__(self) -> None:
        size = sum(map(math.prod, self.layout.values()))
        if size > MAX_WEIGHTS:
            raise ValueError(
                f"The model would have {size} weights; the limit is {MAX_WEIGHTS}"
            )

    @property
    def layout(self) -> dict[str, tuple[int, ...]]:
        """The name and shape of each weight array."""
        raise NotImplementedError

    def forward(self, weights: Arrays, inputs: Arrays) -> tuple[np.ndarray, Backward]:
        """Return scaled ``[examples, horizon, quantiles]`` forecasts and the backward function."""
        raise NotImplementedError

    @property
    def groups(self) -> list[str]:
        """The feature groups that the model reads."""
        return self.config.input_groups

    @property
    def columns(self) -> list[str]:
        """The chunk columns that the model requires."""
        return list(
            dict.fromkeys(c for group in self.groups for c in self.config.group(group))
        )

    def read(self, batch: ExampleBatch, indices: np.ndarray) -> Arrays:
        """Return the ``forward`` inputs for the given examples. Subclasses may read a subset."""
        return batch.inputs(indices)

    def initial_weights(self, seed: int) -> np.ndarray:
        return self.flatten(
            {name: np.zeros(shape) for name, shape in self.layout.items()}
        )

    def flatten(self, arrays: Arrays) -> np.ndarray:
        """Concatenate named arrays into one vector, in ``layout`` order."""
        return np.concatenate(
            [np.ravel(arrays[name]) for name in self.layout], dtype=np.float64
        )

    def unflatten(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into named arrays that are views of it."""
        return {name: vector[span].reshape(shape) for name, shape, span in self._spans}

    @functools.cached_property
    def _spans(self) -> list[tuple[str, tuple[int, ...], slice]]:
        layout = self.layout
        offsets = list(itertools.accumulate(map(math.prod, layout.values()), initial=0))
        return list(zip(layout, layout.values(), map(slice, offsets, offsets[1:])))

    def predict(self, weights: np.ndarray, inputs: Arrays) -> np.ndarray:
        """Return scaled forecasts for the arrays from ``ExampleBatch.inputs``."""
        return self.forward(self.unflatten(weights), inputs)[0]

    def add_gradient(
        self,
        weights: np.ndarray,
        inputs: Arrays,
        labels: np.ndarray,
        gradient: np.ndarray,
    ) -> np.ndarray:
        """Return the summed pinball loss per quantile, and add its gradient to ``gradient``."""
        forecast, backward = self.forward(self.unflatten(weights), inputs)
        losses, grad_output = pinball_loss_and_gradient(
            forecast, labels, self.config.quantiles
        )
        backward(grad_output, self.unflatten(gradient))
        return losses.sum(axis=0)


@dataclass(frozen=True)
class TrainedModel:
    """A forecaster and its weights, for use with ``predict_examples``."""

    forecaster: Forecaster
    weights: np.ndarray

    def __call__(self, inputs: Arrays) -> dict[str, np.ndarray]:
        return {FORECAST_KEY: self.forecaster.predict(self.weights, inputs)}

    def apply(self, batch: ExampleBatch, indices: np.ndarray) -> dict[str, np.ndarray]:
        """Forecast the examples at ``indices``, copying only the steps the forecaster reads."""
        blocks = batch.portions(indices, EXAMPLES_PER_CACHE_BLOCK)
        forecasts = [
            self(self.forecaster.read(batch, block))[FORECAST_KEY] for block in blocks
        ]
        return {FORECAST_KEY: np.concatenate(forecasts)}
