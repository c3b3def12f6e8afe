"""Lightweight linear autoregressive forecasters, with an optional covariate correction."""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelwright.config import FEATURE_GROUPS, FeatureKind, FeatureRole
from panelwright.models.batches import (
    UNKNOWN_CODE,
    ExampleBatch,
    fill_missing_with_zero,
)
from panelwright.models.forecaster import Arrays, Backward, Forecaster

# Below this many distinct codes, a one-hot matmul is faster than gathering and sorting rows.
_FEW_CODES = 32


def _lag_features(inputs: Arrays) -> np.ndarray:
    return fill_missing_with_zero(inputs["target"]).reshape(len(inputs["target"]), -1)


class _Covariate(NamedTuple):
    """An input to the hidden layer, with examples along the last axis.

    ``values`` holds one feature for each of the selected ``rows`` of the weight array ``name``. If
    ``rows`` is None, it holds category codes by step instead. If ``is_per_step`` is true, its first
    axis is the horizon; otherwise the embeddings of its codes are averaged.
    """

    name: str
    rows: np.ndarray | slice | None
    values: np.ndarray
    is_per_step: bool


@dataclass(frozen=True)
class LinearForecaster(Forecaster):
    """Predicts each horizon step and quantile as a bias plus a weighted sum of target lags."""

    architecture = "linear"

    @property
    def groups(self) -> list[str]:
        return ["target"]

    @property
    def layout(self) -> dict[str, tuple[int, ...]]:
        n_lags = self.config.shape.history * len(self.config.group("target"))
        n_outputs = self.config.shape.horizon * len(self.config.quantiles)
        return {"lags.weight": (n_lags, n_outputs), "lags.bias": (n_outputs,)}

    def read(self, batch: ExampleBatch, indices: np.ndarray) -> Arrays:
        """Return the target history and up to the last ``horizon`` steps of every other group."""
        return batch.recent_inputs(indices, self._steps_read)

    @functools.cached_property
    def _steps_read(self) -> dict[str, int]:
        return {
            **dict.fromkeys(self.groups, self._horizon),
            "target": self.config.shape.history,
        }

    @functools.cached_property
    def _horizon(self) -> int:
        return self.config.shape.horizon

    def forward(self, weights: Arrays, inputs: Arrays) -> tuple[np.ndarray, Backward]:
        return self._from_lags(weights, _lag_features(inputs))

    def _from_lags(
        self, weights: Arrays, lags: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        def backward(grad_output: np.ndarray, gradient: Arrays) -> None:
            grad_flat = grad_output.reshape(len(lags), -1)
            gradient["lags.weight"][:] += lags.T @ grad_flat
            gradient["lags.bias"][:] += grad_flat.sum(axis=0)

        forecast = lags @ weights["lags.weight"]
        forecast += weights["lags.bias"]
        return forecast.reshape(len(lags), self._horizon, -1), backward


@dataclass(frozen=True)
class CovariateForecaster(LinearForecaster):
    """A linear forecast plus a correction from one hidden layer over all feature roles.

    At each horizon step, the layer takes the target history, the static features, the mean of the
    observed features over the latest steps, and the known features for that step. Its ``tanh``
    activation bounds the effect of covariates far outside their training range, such as elapsed
    time.

    Each category has its own embedding. An extra zero-initialized embedding is reserved for
    unknown categories.
    """

    hidden_size: int = 16

    architecture = "covariate"

    @property
    def groups(self) -> list[str]:
        return self.config.input_groups

    @property
    def layout(self) -> dict[str, tuple[int, ...]]:
        config, width = self.config, self.hidden_size
        shapes = super().layout
        shapes["correction"] = (width, len(config.quantiles))
        shapes["hidden.lags"] = (shapes["lags.weight"][0], width)
        shapes["hidden.lead_time"] = (config.shape.horizon, width)
        for group, columns in self._covariate_groups.items():
            if FEATURE_GROUPS[group].kind == FeatureKind.CONTINUOUS:
                shapes[f"hidden.{group}"] = (len(columns), width)
            else:
                for column in columns:
                    shapes[f"embed.{group}.{column}"] = (
                        self.category_counts[column] + 1,
                        width,
                    )
        return shapes

    def initial_weights(self, seed: int) -> np.ndarray:
        """Glorot-initialize the hidden layer and zero the output weights; forecasts start at 0."""
        rng = np.random.default_rng(seed)
        weights = super().initial_weights(seed)
        for name, array in self.unflatten(weights).items():
            if name.startswith(("hidden.", "embed.")):
                array[:] = rng.normal(0, math.sqrt(2 / sum(array.shape)), array.shape)
            if name.startswith("embed."):
                array[UNKNOWN_CODE] = 0
        return weights

    def forward(self, weights: Arrays, inputs: Arrays) -> tuple[np.ndarray, Backward]:
        """Run the forward pass, with ``[horizon, units, examples]`` layout for long inner loops."""
        lags = _lag_features(inputs)
        forecast, linear_backward = self._from_lags(weights, lags)
        constant = [_Covariate("hidden.lags", slice(None), lags.T, False)]
        dense = []
        sparse = []
        for cov in self._covariates(inputs):
            per_step = sparse if cov.rows is None else dense
            (per_step if cov.is_per_step else constant).append(cov)

        # One matmul per step covers all dense features, with the lead time as a bias term.
        dense_weights = [weights[cov.name][cov.rows] for cov in dense]
        offsets = list(itertools.accumulate(map(len, dense_weights), initial=1))
        spans = list(map(slice, offsets, offsets[1:]))
        step_features = np.empty((self._horizon, offsets[-1], len(lags)))
        step_weights = np.empty((self._horizon, offsets[-1], self.hidden_size))
        step_features[:, 0], step_weights[:, 0] = 1, weights["hidden.lead_time"]
        for cov, weight, span in zip(dense, dense_weights, spans):
            step_features[:, span], step_weights[:, span] = cov.values, weight

        # Allocate once: the allocator reuses one large block across calls but would release three.
        hidden, tanh_deriv, grad_preact = np.empty(
            (3, self._horizon, self.hidden_size, len(lags))
        )
        np.matmul(step_weights.mT, step_features, out=hidden)
        hidden += sum(_project_covariate(cov, weights[cov.name]) for cov in constant)
        for cov in sparse:
            hidden += weights[cov.name].take(cov.values, axis=0).mT
        _tanh_in_place(hidden)

        def backward(grad_output: np.ndarray, gradient: Arrays) -> None:
            linear_backward(grad_output, gradient)
            grad_correction = np.ascontiguousarray(grad_output.transpose(1, 2, 0))
            gradient["correction"][:] += (hidden @ grad_correction.mT).sum(axis=0)
            np.subtract(1, np.square(hidden, out=tanh_deriv), out=tanh_deriv)
            np.matmul(weights["correction"], grad_correction, out=grad_preact)
            np.multiply(grad_preact, tanh_deriv, out=grad_preact)

            grad_step_weights = step_features @ grad_preact.mT
            gradient["hidden.lead_time"][:] += grad_step_weights[:, 0]
            for cov, span in zip(dense, spans):
                gradient[cov.name][cov.rows] += grad_step_weights[:, span].sum(axis=0)
            for cov in sparse:
                grad_embeddings = grad_preact.mT.reshape(-1, self.hidden_size)
                _add_rows(gradient[cov.name], cov.values.ravel(), grad_embeddings)
            grad_per_example = grad_preact.sum(axis=0)
            for cov in constant:
                _accumulate_gradient(gradient[cov.name], cov, grad_per_example)

        forecast += (weights["correction"].T @ hidden).transpose(2, 0, 1)
        return forecast, backward

    @functools.cached_property
    def _covariate_groups(self) -> dict[str, list[str]]:
        return {
            group: self.config.group(group)
            for group in self.groups
            if group != "target"
        }

    def _covariates(self, inputs: Arrays) -> Iterator[_Covariate]:
        for group, columns in self._covariate_groups.items():
            role, kind = FEATURE_GROUPS[group]
            is_per_step = role == FeatureRole.KNOWN
            values = inputs[group][:, -self._horizon :]
            if kind == FeatureKind.CONTINUOUS:
                features = fill_missing_with_zero(
                    values.astype(np.float64, copy=False)
                ).transpose(1, 2, 0)
                features = features if is_per_step else features.mean(axis=0)
                yield _Covariate(f"hidden.{group}", slice(None), features, is_per_step)
                continue
            for column, codes in zip(columns, np.ascontiguousarray(values.T)):
                name = f"embed.{group}.{column}"
                unique_codes = _unique_codes(codes)
                if (
                    unique_codes[0] < UNKNOWN_CODE
                    or unique_codes[-1] >= self.category_counts[column]
                ):
                    raise ValueError(
                        f"{column} has codes that the model was not made for"
                    )
                if len(unique_codes) >= _FEW_CODES:
                    yield _Covariate(name, None, codes, is_per_step)
                    continue
                one_hot = codes[:, None] == unique_codes[:, None]
                encoded = (
                    one_hot
                    if is_per_step
                    else one_hot.sum(axis=0, dtype=np.int32) / len(codes)
                )
                yield _Covariate(name, unique_codes, encoded, is_per_step)


def _tanh_in_place(values: np.ndarray) -> None:
    """Compute tanh as ``1 - 2 / (exp(2x) + 1)``; NumPy's ``tanh`` is much slower than ``exp``."""
    values *= 2
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(-2, values, out=values)
    values += 1


def _unique_codes(codes: np.ndarray) -> np.ndarray:
    """Return the sorted unique codes. ``np.unique`` is several times slower on small inputs."""
    ordered = np.sort(codes, axis=None)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _project_covariate(covariate: _Covariate, weights: np.ndarray) -> np.ndarray:
    """Project a step-invariant covariate onto the hidden layer, giving ``[units, examples]``."""
    if covariate.rows is None:
        return weights.take(covariate.values, axis=0).mean(axis=0).T
    return weights[covariate.rows].T @ covariate.values


def _accumulate_gradient(
    gradient: np.ndarray, covariate: _Covariate, grad_output: np.ndarray
) -> None:
    """Backpropagate through ``_project_covariate``, adding the weight gradient to ``gradient``."""
    if covariate.rows is None:
        steps = len(covariate.values)
        _add_rows(
            gradient,
            covariate.values.ravel(),
            np.tile(grad_output.T / steps, (steps, 1)),
        )
    else:
        gradient[covariate.rows] += covariate.values @ grad_output.T


def _add_rows(table: np.ndarray, codes: np.ndarray, updates: np.ndarray) -> None:
    """Scatter-add: like ``table[codes] += updates``, but accumulates over duplicate codes."""
    order = np.argsort(codes, kind="stable")
    unique_codes, starts = np.unique(codes[order], return_index=True)
    table[unique_codes] += np.add.reduceat(updates[order], starts)
