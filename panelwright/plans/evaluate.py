"""Rolling-origin backtests: forecast from every example in a split and compute the q-risk."""

import time
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import DatasetConfig
from panelwright.models.batches import Model
from panelwright.models.forecaster import TrainedModel
from panelwright.operators import forecasts, metrics
from panelwright.operators.examples import chunk_rows
from panelwright.operators.features import non_finite_to_null
from panelwright.operators.runs import FINAL_LABEL
from panelwright.operators.scaling import fit_scalers, join_target_scaler
from panelwright.operators.scoring import predict_examples, compute_loss_sums
from panelwright.operators.splits import split_panel
from panelwright.session import materialize
from panelwright.sources.checkpoints import (
    load_checkpoint,
    validate_model_config,
    validate_model_state,
)
from panelwright.sources.datasets import PreparedDataset, write_sorted_by_series
from panelwright.sources.ledger import Ledger
from panelwright.sources.reports import publish_predictions
from panelwright.sources.run_logs import RunLog


def select_target_rows(
    panel: DataFrame,
    config: DatasetConfig,
    splits: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the rows of ``splits`` from a raw panel, with only the columns a backtest needs."""
    keys = config.id_columns
    columns = dict.fromkeys(
        [*keys, config.time, config.split_column, config.target, *extra_cols]
    )
    df = non_finite_to_null(panel.select(*columns))
    if config.valid_boundary is not None:
        # The relative split counts rows, so deduplicate first.
        df = df.distinct()
    return split_panel(df, config, keys, splits)


def fit_target_scalers(
    panel: DataFrame, config: DatasetConfig, deduplicate: bool = True
) -> DataFrame:
    """Fit the target scalers on a raw panel's train rows, deduplicating them by default."""
    train_df = select_target_rows(panel, config, ["train"])
    keys = config.id_columns if config.scale_per_id else []
    return fit_scalers(
        train_df.distinct() if deduplicate else train_df, keys, [config.target]
    )


def build_target_chunks(
    df: DataFrame,
    config: DatasetConfig,
    scalers: DataFrame | None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Chunk ``select_target_rows`` output for a target-only model, joining ``scalers`` if given."""
    chunks = chunk_rows(
        df, config, ["split", *config.id_columns], [config.target, *extra_cols]
    )
    if scalers is None:
        return chunks
    return join_target_scaler(chunks, scalers, config.target, "first_example")


def build_scaled_chunks(
    panel: DataFrame, config: DatasetConfig, split: str, deduplicate: bool = True
) -> DataFrame:
    """Build target chunks for one split of a raw panel, joined with scalers fitted on train."""
    scalers = fit_target_scalers(panel, config, deduplicate)
    return build_target_chunks(
        select_target_rows(panel, config, [split]), config, scalers
    )


def build_forecast_rows(
    chunks: DataFrame,
    config: DatasetConfig,
    model: Model,
    keys: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the target and forecasts in original units, per series, example and horizon."""
    predictions = predict_examples(chunks, config, model, keys, extra_cols)
    return forecasts.explode_by_horizon(predictions, config.quantile_names, extra_cols)


def report_q_risk(
    chunks: DataFrame,
    config: DatasetConfig,
    model: TrainedModel,
    log: RunLog,
    **log_fields: Any,
) -> DataFrame:
    """Score all chunks, log the q-risk as the run's final line, and return it by quantile."""
    validate_model_config(model, config)
    loss_sums = compute_loss_sums(chunks, config, {"tested": model})
    start_time = time.perf_counter()
    risks = F.struct(*metrics.q_risks(config.quantiles, total="sum")).alias("risks")
    totals = loss_sums.select("*", risks).toArrow()
    elapsed = time.perf_counter() - start_time
    for row in totals.to_pylist():
        timing_metrics = {
            "throughput": row["n_examples"] / elapsed,
            "total_seconds": elapsed,
        }
        log.write(FINAL_LABEL, {**row["risks"], **timing_metrics, **log_fields})
    return metrics.unpivot_quantile_metrics(
        chunks.sparkSession.createDataFrame(totals), config.quantiles
    )


def evaluate(
    spark: SparkSession,
    checkpoint: str,
    test_df: DataFrame,
    scalers_path: str,
    config: DatasetConfig,
    results_dir: str,
    wait_seconds: float = 0,
) -> DataFrame:
    """Backtest a target-only checkpoint on unscaled rows, using saved scalers.

    Waits up to ``wait_seconds`` for training to complete a checkpoint. The q-risk is appended to
    the logs in ``results_dir/logs``.
    """
    model = load_checkpoint(spark, checkpoint, wait_seconds)
    chunks = build_target_chunks(test_df, config, spark.read.parquet(scalers_path))
    return report_q_risk(chunks, config, model, RunLog(spark, f"{results_dir}/logs"))


def evaluate_dataset(
    dataset: PreparedDataset, checkpoint: str, results_dir: str, wait_seconds: float = 0
) -> DataFrame:
    """Backtest any checkpoint on the test split of a prepared dataset. See ``evaluate``."""
    spark = dataset.blocks.sparkSession
    model = load_checkpoint(spark, checkpoint, wait_seconds)
    validate_model_state(model, dataset.state)
    chunks = dataset.model_chunks("test", model.forecaster.columns)
    return report_q_risk(
        chunks, dataset.config, model, RunLog(spark, f"{results_dir}/logs")
    )


def forecast_test_split(
    dataset: PreparedDataset,
    model: Model,
    columns: Sequence[str],
    series_cols: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Run ``build_forecast_rows`` on a prepared test split, with the key as a ``series`` string.

    ``series_cols`` lists additional series-level columns to include, and ``extra_cols`` lists
    stored row-level columns to pass through to the forecast rows.
    """
    chunks = dataset.model_chunks("test", [*columns, *extra_cols])
    named_chunks = dataset.state.with_series_name(chunks, "first_example")
    return build_forecast_rows(
        named_chunks, dataset.config, model, ["series", *series_cols], extra_cols
    )


def export_forecasts(
    dataset: PreparedDataset, model: TrainedModel, results_dir: str
) -> None:
    """Publish test forecasts as CSV to ``results_dir/predictions``, along with chart data.

    ``results_dir/charts`` gets two Parquet tables. ``fan`` has each example's history and
    prediction interval. ``joint`` has each series' targets and its forecasts for all lead times on
    a shared axis.
    """
    validate_model_state(model, dataset.state)
    config = dataset.config
    quantile_names = config.quantile_names
    chunks = dataset.model_chunks("test", model.forecaster.columns)
    predictions = materialize(
        predict_examples(chunks, config, model, ["id"], with_history=True)
    )
    pivoted = forecasts.pivot_by_horizon(
        predictions, quantile_names, config.shape.horizon
    )
    publish_predictions(pivoted, ["id"], "example", f"{results_dir}/predictions")

    joint_chart = forecasts.build_forecast_chart(
        predictions, ["id"], "example", quantile_names, config.stride
    )
    with Ledger(predictions.sparkSession, f"{results_dir}/charts").commit(
        "charts"
    ) as path:
        forecasts.build_fan_chart(predictions, quantile_names).write.parquet(
            f"{path}/fan"
        )
        write_sorted_by_series(joint_chart, ["id"], "step", f"{path}/joint")
