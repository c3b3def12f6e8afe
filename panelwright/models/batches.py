"""Executor-side access to the examples in an Arrow batch of chunks."""

import functools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from panelwright.config import FEATURE_GROUPS, DatasetConfig, FeatureKind, FeatureRole

FORECAST_KEY = "forecast"
EXAMPLES_PER_BATCH = 512
# Small enough that the hidden activations and their gradients fit in a CPU core's cache.
EXAMPLES_PER_CACHE_BLOCK = 192
MAX_CHUNKS_PER_BATCH = 128
# Sentinel passed to the model for a category that has no code.
UNKNOWN_CODE = -1

# A model maps the arrays of ``ExampleBatch.inputs`` to named arrays. The one named ``forecast`` is
# ``[examples, horizon, quantiles]``, in the scaled units of the input ``target``.
Model = Callable[[Mapping[str, np.ndarray]], Mapping[str, np.ndarray]]


def get_visible_steps(config: DatasetConfig) -> dict[str, int]:
    """Return the number of leading steps visible to a model for each input feature group.

    This is the only guard against data leakage: later steps are never passed to a model.
    """
    steps_by_role = {
        FeatureRole.STATIC: 1,
        FeatureRole.KNOWN: config.example_length,
        FeatureRole.OBSERVED: config.encoder_length,
        FeatureRole.TARGET: config.encoder_length,
    }
    return {
        group: steps_by_role[FEATURE_GROUPS[group].role]
        for group in config.input_groups
    }


def fill_missing_with_zero(values: np.ndarray) -> np.ndarray:
    """Replace NaN with 0, which is mean imputation for scaled values."""
    missing = np.isnan(values)
    return np.where(missing, 0, values) if missing.any() else values


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit memory use, as ``ExampleBatch`` copies its data repeatedly."""
    for batch in batches:
        for start in range(0, len(batch), MAX_CHUNKS_PER_BATCH):
            yield batch.slice(start, MAX_CHUNKS_PER_BATCH)


class ExampleBatch:
    """Indexed access to the examples in a batch of chunks. Only requested examples are copied.

    Chunks store the target in original units, with ``mean`` and ``scale`` columns if it should be
    scaled. If a ``picks`` column is present, only the examples at those offsets are included.
    """

    def __init__(self, chunks: pa.RecordBatch, config: DatasetConfig) -> None:
        self._chunks, self._shape = chunks, config.shape
        available = set(chunks.schema.names)
        if "picks" in available:
            counts = chunks["picks"].value_lengths().to_numpy()
            offsets = chunks["picks"].flatten().to_numpy()
        else:
            counts = chunks["n_examples"].to_numpy()
            offsets = np.arange(counts.sum()) - np.repeat(
                np.cumsum(counts) - counts, counts
            )
        self.chunk = np.repeat(np.arange(len(counts)), counts)
        self.example = chunks["first_example"].to_numpy()[self.chunk] + offsets

        lengths = chunks[config.target].value_lengths().to_numpy()
        self._starts = (np.cumsum(lengths) - lengths)[
            self.chunk
        ] + offsets * self._shape.stride
        self._mean = (
            chunks["mean"].to_numpy() if "mean" in available else np.zeros(len(counts))
        )
        self._scale = (
            chunks["scale"].to_numpy() if "scale" in available else np.ones(len(counts))
        )
        self._actual = self._flat(config.target, FeatureKind.CONTINUOUS)
        self._scaled = (self._actual - self._mean.repeat(lengths)) / self._scale.repeat(
            lengths
        )

        self._groups = {}
        for group, steps in get_visible_steps(config).items():
            names = config.group(group)
            kind = FEATURE_GROUPS[group].kind
            if available.issuperset(names):
                columns = [
                    self._scaled if n == config.target else self._flat(n, kind)
                    for n in names
                ]
                self._groups[group] = np.column_stack(columns), steps

    def __len__(self) -> int:
        return len(self._starts)

    def portions(
        self, indices: np.ndarray | None = None, size: int = EXAMPLES_PER_BATCH
    ) -> Iterator[np.ndarray]:
        """Split ``indices`` (all examples by default) into mini-batches of at most ``size``."""
        indices = np.arange(len(self)) if indices is None else indices
        return (indices[start : start + size] for start in range(0, len(indices), size))

    def inputs(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return ``[examples, visible steps, features]`` per group, with NaN for missing numbers.

        For prepared chunks, the series ``id`` is also included as a single step.
        """
        inputs = {
            group: self._windows(values, indices, 0, steps)
            for group, (values, steps) in self._groups.items()
        }
        if "id" in self._chunks.schema.names and pa.types.is_integer(
            self._chunks["id"].type
        ):
            inputs["id"] = self.of_chunk("id", indices)[:, None, None]
        return inputs

    def recent_inputs(
        self, indices: np.ndarray, steps: Mapping[str, int]
    ) -> dict[str, np.ndarray]:
        """Return up to the last ``steps`` visible steps of each given group, with 0 for NaN.

        Missing values are filled once per row, rather than once per example containing that row.
        """
        inputs = {}
        for group, requested in steps.items():
            values, visible = self._filled_groups[group]
            count = min(requested, visible)
            inputs[group] = self._windows(values, indices, visible - count, count)
        return inputs

    def whole_inputs(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return all steps of each group, for scoring records. Never pass these to a model."""
        return {
            group: self._windows(values, indices, 0, self._shape.length)
            for group, (values, _) in self._groups.items()
        }

    def has_unknown(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each example has an unknown category at any step."""
        starts = self._starts[indices]
        return (
            self._unknown_before[starts + self._shape.length]
            > self._unknown_before[starts]
        )

    def of_chunk(self, column: str, indices: np.ndarray) -> np.ndarray:
        """Return the value of a chunk-level scalar column for each example."""
        return (
            self._chunks[column]
            .take(self.chunk[indices])
            .to_numpy(zero_copy_only=False)
        )

    def labels(self, indices: np.ndarray, scaled: bool = True) -> np.ndarray:
        """Return the target values over the horizon, shaped ``[examples, horizon]``."""
        return self._targets(indices, self._shape.history, self._shape.horizon, scaled)

    def history(self, indices: np.ndarray, scaled: bool = True) -> np.ndarray:
        """Return the target values over the history, shaped ``[examples, history]``."""
        return self._targets(indices, 0, self._shape.history, scaled)

    def horizon_values(self, column: str, indices: np.ndarray) -> pa.Array:
        """Return the horizon values of a column of any type, flattened in example order."""
        steps = self._starts[indices, None] + np.arange(
            self._shape.history, self._shape.length
        )
        return self._chunks[column].flatten().take(steps.ravel())

    def unscale(self, forecast: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Convert the forecasts for the examples at ``indices`` back to original units."""
        chunk_indices = self.chunk[indices, None, None]
        return forecast * self._scale[chunk_indices] + self._mean[chunk_indices]

    @functools.cached_property
    def _filled_groups(self) -> dict[str, tuple[np.ndarray, int]]:
        return {
            name: (fill_missing_with_zero(values), steps)
            for name, (values, steps) in self._groups.items()
        }

    @functools.cached_property
    def _unknown_before(self) -> np.ndarray:
        """For each step, how many of the earlier ones have a category without a code."""
        is_unknown = np.zeros(len(self._actual), bool)
        for group, (values, _) in self._groups.items():
            if FEATURE_GROUPS[group].kind == FeatureKind.CATEGORICAL:
                is_unknown |= (values == UNKNOWN_CODE).any(axis=1)
        return np.append(0, is_unknown.cumsum())

    def _flat(self, column: str, kind: FeatureKind) -> np.ndarray:
        values = self._chunks[column].flatten()
        if kind == FeatureKind.CATEGORICAL:
            return values.fill_null(UNKNOWN_CODE).to_numpy()
        return values.cast(pa.float64()).to_numpy(zero_copy_only=False)

    def _targets(
        self, indices: np.ndarray, offset: int, steps: int, scaled: bool
    ) -> np.ndarray:
        values = self._scaled if scaled else self._actual
        return self._windows(values[:, None], indices, offset, steps)[..., 0]

    def _windows(
        self, values: np.ndarray, indices: np.ndarray, offset: int, steps: int
    ) -> np.ndarray:
        length, n_features = values.shape
        shape = length - steps + 1, steps * n_features
        strides = n_features * values.itemsize, values.itemsize
        # Build the view directly: ``sliding_window_view`` takes longer than the copy that follows.
        windows = np.ndarray(shape, values.dtype, values.ravel(), strides=strides)
        return windows[self._starts[indices] + offset].reshape(-1, steps, n_features)


def pinball_loss_and_gradient(
    forecast: np.ndarray, labels: np.ndarray, quantiles: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's summed pinball loss per quantile, and the gradient w.r.t. ``forecast``.

    Missing labels contribute to neither. The gradient is 0 where a forecast equals its label.
    """
    n_examples, horizon, n_quantiles = forecast.shape
    levels, sum_matrix = _quantile_layout(tuple(quantiles), horizon)
    error = labels.astype(np.float64, copy=False).repeat(n_quantiles, axis=1)
    np.subtract(forecast.reshape(n_examples, -1), error, out=error)
    error.reshape(-1, n_quantiles)[np.flatnonzero(np.isnan(labels))] = 0.0
    gradient = (error > 0).astype(np.float64)
    gradient -= levels
    np.put(gradient, np.flatnonzero(error == 0), 0.0)
    error *= gradient
    return error @ sum_matrix, gradient.reshape(forecast.shape)


@functools.cache
def _quantile_layout(
    quantiles: tuple[float, ...], horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantile levels of a flattened forecast and a matrix that sums it by quantile."""
    return np.tile(quantiles, horizon), np.tile(np.eye(len(quantiles)), (horizon, 1))
