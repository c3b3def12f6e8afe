"""Model checkpoints, stored as Parquet weights and a JSON config.

Each save is a new commit log entry, so an interrupted save leaves the previous checkpoint readable.
"""

import itertools
import time
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import fields
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelwright.config import FEATURE_GROUPS, DatasetConfig, FeatureKind
from panelwright.models.forecaster import TrainedModel
from panelwright.models.linear import CovariateForecaster, LinearForecaster
from panelwright.operators.preprocessing import FittedState
from panelwright.sources import files
from panelwright.sources.ledger import Ledger

ARCHITECTURES = {
    model.architecture: model for model in (LinearForecaster, CovariateForecaster)
}
# This many linear models total about 25 MB, which is still cheap to ship to every task.
MAX_MODELS_PER_PASS = 256
_POLL_INTERVAL_SECONDS = 1.0


def write_model(
    spark: SparkSession, path: str, model: TrainedModel, **notes: Any
) -> None:
    """Write a model to a new directory, storing ``notes`` as metadata alongside its config."""
    forecaster = model.forecaster
    params = forecaster.unflatten(model.weights)
    rows = [
        {"name": name, "shape": v.shape, "values": v.ravel()}
        for name, v in params.items()
    ]
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist(rows), buffer)
    files.write_bytes(spark, f"{path}/weights.parquet", buffer.getvalue().to_pybytes())
    options = {
        f.name: getattr(forecaster, f.name) for f in fields(forecaster) if f.init
    }
    metadata = {
        "architecture": forecaster.architecture,
        "config": options.pop("config").to_dict(),
        "options": options,
        "notes": notes,
    }
    files.write_json(spark, f"{path}/model.json", metadata)


def read_model(spark: SparkSession, path: str) -> TrainedModel:
    """Read a model written by ``write_model``."""
    metadata = files.read_json(spark, f"{path}/model.json")
    config = DatasetConfig.from_dict(metadata["config"])
    forecaster = ARCHITECTURES[metadata["architecture"]](config, **metadata["options"])
    table = pq.read_table(
        pa.BufferReader(files.read_bytes(spark, f"{path}/weights.parquet"))
    )
    rows = table.to_pylist()
    if {row["name"]: tuple(row["shape"]) for row in rows} != forecaster.layout:
        raise ValueError(
            f"The weights in {path} do not fit the model described beside them"
        )
    return TrainedModel(
        forecaster, forecaster.flatten({row["name"]: row["values"] for row in rows})
    )


def save_checkpoint(
    spark: SparkSession, folder: str, model: TrainedModel, **notes: Any
) -> None:
    """Commit ``model`` as the latest checkpoint in ``folder``."""
    with Ledger(spark, folder).commit("checkpoint") as path:
        write_model(spark, path, model, **notes)


def load_checkpoint(
    spark: SparkSession, folder: str, wait_seconds: float = 0
) -> TrainedModel:
    """Load the latest committed checkpoint, polling up to ``wait_seconds`` if none exists yet."""
    commit_log = Ledger(spark, folder)
    deadline = time.monotonic() + wait_seconds
    while not commit_log.entries() and time.monotonic() < deadline:
        time.sleep(_POLL_INTERVAL_SECONDS)
    return read_model(spark, commit_log.latest().path)


def validate_model_config(model: TrainedModel, config: DatasetConfig) -> None:
    """Raise if the model's history, horizon or quantiles differ from those in ``config``."""

    def get_signature(cfg: DatasetConfig) -> Mapping[str, Any]:
        return {
            "history": cfg.shape.history,
            "horizon": cfg.shape.horizon,
            "quantiles": cfg.quantiles,
        }

    if get_signature(model.forecaster.config) != get_signature(config):
        raise ValueError(
            f"The model has {get_signature(model.forecaster.config)}, the data {get_signature(config)}"
        )


def validate_model_state(model: TrainedModel, state: FittedState) -> None:
    """Raise if the model's config, features or category codes do not match ``state``.

    Adding a category shifts the codes, so embeddings are only valid with the code tables they
    were trained on.
    """
    forecaster = model.forecaster
    validate_model_config(model, state.config)
    for group in forecaster.groups:
        expected = forecaster.config.group(group)
        actual = state.config.group(group)
        if expected != actual:
            raise ValueError(
                f"The model reads the features {expected} as {group}, not {actual}"
            )
    has_categoricals = any(
        FEATURE_GROUPS[group].kind == FeatureKind.CATEGORICAL
        for group in forecaster.groups
    )
    if has_categoricals and forecaster.vocabulary != state.vocabulary():
        raise ValueError(
            "The model was trained with other code tables than those of this data"
        )


def _build_linear_model(rows: Sequence[Row], config: DatasetConfig) -> TrainedModel:
    outputs = list(
        itertools.product(range(1, config.shape.horizon + 1), config.quantiles)
    )
    row_by_output = {(row.horizon, row.quantile): row for row in rows}
    lag_counts = {len(row.lag_weights) for row in rows}
    if row_by_output.keys() != set(outputs) or lag_counts != {config.encoder_length}:
        raise ValueError(
            f"{rows[0].model_name!r} does not fit the history, horizon and quantiles"
        )
    params = {
        "lags.bias": np.array([row_by_output[output].bias for output in outputs]),
        "lags.weight": np.array(
            [row_by_output[output].lag_weights for output in outputs]
        ).T,
    }
    forecaster = LinearForecaster(config)
    return TrainedModel(forecaster, forecaster.flatten(params))


def load_linear_models(
    weights_df: DataFrame, config: DatasetConfig
) -> dict[str, TrainedModel]:
    """Load linear models from a weights table, keyed by model name.

    The table has a ``bias`` and ``lag_weights`` for each model name, horizon and quantile.
    """
    max_rows = MAX_MODELS_PER_PASS * config.shape.horizon * len(config.quantiles)
    rows = weights_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Load at most {MAX_MODELS_PER_PASS} models at once")
    rows_by_model = defaultdict(list)
    for row in rows:
        rows_by_model[row.model_name].append(row)
    return {
        name: _build_linear_model(rows_by_model[name], config)
        for name in sorted(rows_by_model)
    }


def load_linear_model(
    weights_df: DataFrame, name: str, config: DatasetConfig
) -> TrainedModel:
    """Load a single model by name. See ``load_linear_models`` for the table layout."""
    models = load_linear_models(weights_df.filter(F.col("model_name") == name), config)
    if name not in models:
        raise ValueError(f"There is no model called {name!r}")
    return models[name]


def linear_weights_to_df(spark: SparkSession, **models: TrainedModel) -> DataFrame:
    """Return one weight column per linear model, keyed by horizon, quantile and ``input_no``.

    Input 0 is the bias.
    """
    forecaster = next(iter(models.values())).forecaster
    shape = forecaster.config.shape
    axes = {
        "horizon": np.arange(1, shape.horizon + 1, dtype=np.int32),
        "quantile": np.array(forecaster.config.quantiles),
        "input_no": np.arange(shape.history + 1, dtype=np.int32),
    }
    columns = dict(zip(axes, map(np.ravel, np.meshgrid(*axes.values(), indexing="ij"))))
    for name, model in models.items():
        params = forecaster.unflatten(model.weights)
        columns[name] = np.vstack(
            [params["lags.bias"], params["lags.weight"]]
        ).T.ravel()
    return spark.createDataFrame(pa.table(columns))
