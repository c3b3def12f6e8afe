"""Run model inference over chunks. This is the only backtest step that runs outside the JVM."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelwright.config import DatasetConfig
from panelwright.models.batches import (
    EXAMPLES_PER_BATCH,
    FORECAST_KEY,
    ExampleBatch,
    Model,
    split_batches,
    pinball_loss_and_gradient,
)
from panelwright.models.forecaster import TrainedModel


def forecast_batch(
    model: Model,
    batch: ExampleBatch,
    indices: np.ndarray,
    config: DatasetConfig,
    scaled: bool,
) -> np.ndarray:
    """Run a model on the examples at ``indices`` and validate the output shape."""
    is_trained = isinstance(model, TrainedModel)
    outputs = (
        model.apply(batch, indices) if is_trained else model(batch.inputs(indices))
    )
    expected_shape = (len(indices), config.shape.horizon, len(config.quantiles))
    output_shapes = {name: np.shape(values) for name, values in outputs.items()}
    if output_shapes.get(FORECAST_KEY) != expected_shape:
        raise ValueError(
            f"A model must return {FORECAST_KEY!r} of shape {expected_shape}, not {output_shapes}"
        )
    forecast = np.asarray(outputs[FORECAST_KEY], np.float64)
    return forecast if scaled else batch.unscale(forecast, indices)


def _to_list_array(values: pa.Array, n_rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.linspace(0, len(values), n_rows + 1, dtype=np.int32), values
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    flat = matrix.ravel()
    return _to_list_array(pa.array(flat, mask=~np.isfinite(flat)), len(matrix))


def predict_examples(
    chunks_df: DataFrame,
    config: DatasetConfig,
    model: Model,
    keep_columns: Sequence[str],
    extra_columns: Sequence[str] = (),
    scaled: bool = False,
    with_history: bool = False,
    flag_unknown: bool = False,
    batch_size: int = EXAMPLES_PER_BATCH,
) -> DataFrame:
    """Forecast every example in the chunks, in original units unless ``scaled``.

    Each row has the chunk's ``keep_columns``, the ``example`` index, and arrays over the horizon:
    ``targets``, one per quantile, and the packed columns in ``extra_columns``. ``with_history``
    adds ``past_targets``, and ``flag_unknown`` adds ``has_unknown``, which is true if any of the
    example's categories has no encoding. Missing and non-finite values are null.
    """
    numeric_columns = [
        "targets",
        *config.quantile_names,
        *(["past_targets"] if with_history else []),
    ]
    schema = StructType(
        [
            *(chunks_df.schema[name] for name in keep_columns),
            StructField("example", LongType()),
            *([StructField("has_unknown", BooleanType())] if flag_unknown else []),
            *(StructField(name, ArrayType(DoubleType())) for name in numeric_columns),
            *(
                StructField(
                    name, ArrayType(chunks_df.schema[name].dataType.elementType)
                )
                for name in extra_columns
            ),
        ]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_batch in split_batches(batches):
            batch = ExampleBatch(record_batch, config)
            for indices in batch.portions(size=batch_size):
                forecast = forecast_batch(model, batch, indices, config, scaled)
                matrices = [batch.labels(indices, scaled), *forecast.transpose(2, 0, 1)]
                matrices += [batch.history(indices, scaled)] if with_history else []
                columns = [
                    *(
                        record_batch[name].take(batch.chunk[indices])
                        for name in keep_columns
                    ),
                    pa.array(batch.example[indices], pa.int64()),
                    *([batch.has_unknown(indices)] if flag_unknown else []),
                    *map(_matrix_to_list_array, matrices),
                    *(
                        _to_list_array(
                            batch.horizon_values(name, indices), len(indices)
                        )
                        for name in extra_columns
                    ),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return chunks_df.mapInArrow(score_partition, schema)


def compute_loss_sums(
    chunks_df: DataFrame,
    config: DatasetConfig,
    models: Mapping[str, Model],
    by: Sequence[str] = (),
    scaled: bool = False,
) -> DataFrame:
    """Compute loss sums per ``model_name`` and ``by`` group, for use with ``operators.metrics``.

    All models are scored in one pass, and forecasts are pre-aggregated in the Python worker to one
    row per chunk and model. Missing targets are skipped.
    """
    count_columns = ["n_examples", "n_targets"]
    metric_columns = [
        *count_columns,
        "abs_target",
        *(f"loss_{name}" for name in config.quantile_names),
    ]
    schema = StructType(
        [
            *(chunks_df.schema[name] for name in by),
            StructField("model_name", StringType()),
            *(StructField(name, DoubleType()) for name in metric_columns),
        ]
    )

    def aggregate_batch(batch: ExampleBatch, model: Model, n_chunks: int) -> np.ndarray:
        totals = np.zeros((n_chunks, len(metric_columns)))
        for indices in batch.portions():
            labels = batch.labels(indices, scaled)
            forecast = forecast_batch(model, batch, indices, config, scaled)
            losses, _ = pinball_loss_and_gradient(forecast, labels, config.quantiles)
            target_stats = [
                np.ones(len(indices)),
                np.isfinite(labels).sum(1),
                np.nansum(np.abs(labels), 1),
            ]
            np.add.at(
                totals, batch.chunk[indices], np.column_stack([*target_stats, losses])
            )
        return totals

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_batch in split_batches(batches):
            batch = ExampleBatch(record_batch, config)
            for name, model in models.items():
                totals = aggregate_batch(batch, model, len(record_batch))
                columns = [
                    *(record_batch[key] for key in by),
                    pa.repeat(name, len(record_batch)),
                    *totals.T,
                ]
                yield pa.record_batch(columns, names=schema.names)

    sum_exprs = (
        F.sum(F.col(name).cast("long" if name in count_columns else "double")).alias(
            name
        )
        for name in metric_columns
    )
    return (
        chunks_df.mapInArrow(score_partition, schema)
        .groupBy(*by, "model_name")
        .agg(*sum_exprs)
    )
