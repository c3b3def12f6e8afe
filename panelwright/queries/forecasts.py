"""Queries that unscale, export, chart and evaluate a serving system's scored examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import quantile_name
from panelwright.operators import forecasts, metrics
from panelwright.operators.joins import lookup_join
from panelwright.queries.inputs import load_serving_scalers
from panelwright.session import create_scratch_dir
from panelwright.sources.datasets import write_sorted_by_series
from panelwright.sources.reports import publish_metrics, publish_predictions
from panelwright.sources.tables import read_table

QUANTILES = (0.1, 0.5, 0.9)
HORIZON = 24

_QUANTILE_COLUMNS = [quantile_name(quantile) for quantile in QUANTILES]
_VALUE_COLUMNS = ["target", *_QUANTILE_COLUMNS]
_EXAMPLE_KEYS = ["series_id", "example_no"]


def _load_scored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_examples").dropDuplicates(_EXAMPLE_KEYS)


def _load_examples_with_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated examples to their scaler's ``mean`` and ``scale``, dropping unmatched series."""
    return lookup_join(
        _load_scored_examples(spark, data_dir),
        load_serving_scalers(spark, data_dir),
        ["series_id"],
        "example_no",
    )


def _load_complete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.explode_by_horizon(
        _load_examples_with_scalers(spark, data_dir), _QUANTILE_COLUMNS
    ).filter(metrics.is_complete(QUANTILES))


def unscale_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert forecasts and targets back to the original units of their series."""
    points_df = forecasts.explode_by_horizon(
        _load_examples_with_scalers(spark, data_dir), _QUANTILE_COLUMNS
    )
    return forecasts.unscale(points_df, _VALUE_COLUMNS).select(
        *_EXAMPLE_KEYS, "horizon", *_VALUE_COLUMNS
    )


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back one CSV per series and label, with a row per example and a column per horizon."""
    horizon_columns = [f"t+{horizon}" for horizon in range(1, HORIZON + 1)]
    wide_df = forecasts.pivot_by_horizon(
        _load_examples_with_scalers(spark, data_dir), _QUANTILE_COLUMNS, HORIZON
    )
    predictions_df = forecasts.unscale(wide_df, horizon_columns).select(
        "series_id", "label", "example_no", *horizon_columns
    )
    exported_df = publish_predictions(
        predictions_df, ["series_id"], "example_no", create_scratch_dir(spark, "export")
    )
    return exported_df.withColumnsRenamed(
        {column: column.replace("+", "_") for column in horizon_columns}
    )


def realign_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each forecast with the step it predicts, so that all lead times share one time axis."""
    aligned_df = forecasts.align_forecasts(
        _load_examples_with_scalers(spark, data_dir), "example_no", _QUANTILE_COLUMNS
    )
    return forecasts.unscale(aligned_df, ["forecast"]).select(
        "series_id", "step", "label", "forecast"
    )


def stitch_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each series' actual values from its overlapping examples."""
    actuals_df = forecasts.reconstruct_actuals(
        _load_scored_examples(spark, data_dir), ["series_id"], "example_no"
    )
    with_scalers_df = lookup_join(
        actuals_df, load_serving_scalers(spark, data_dir), ["series_id"], "step"
    )
    return forecasts.unscale(with_scalers_df, ["target"]).select(
        "series_id", "step", "target"
    )


def joint_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' joint chart data: actual values and all lead times on one time axis."""
    scored_df = _load_examples_with_scalers(spark, data_dir)
    chart_df = forecasts.build_forecast_chart(
        scored_df, ["series_id", "mean", "scale"], "example_no", _QUANTILE_COLUMNS
    )
    path = f"{create_scratch_dir(spark, 'charts')}/joint"
    return write_sorted_by_series(
        forecasts.unscale(chart_df, ["value"]), ["series_id"], "step", path
    )


def fan_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each example's fan chart data: history, actual values and the quantile band."""
    chart_df = forecasts.build_fan_chart(
        _load_examples_with_scalers(spark, data_dir), _QUANTILE_COLUMNS
    )
    return forecasts.unscale(chart_df, _VALUE_COLUMNS).select(
        *_EXAMPLE_KEYS, "step", *_VALUE_COLUMNS
    )


def quantile_loss_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored batch's training objective: mean pinball loss per quantile, in scaled units."""
    points_df = forecasts.explode_by_horizon(
        _load_scored_examples(spark, data_dir), _QUANTILE_COLUMNS
    )
    n_examples = F.count_if(F.col("horizon") == 1).alias("n_examples")
    loss_sums_df = points_df.groupBy("batch_id").agg(
        n_examples, *metrics.loss_sums(QUANTILES)
    )
    loss_columns = metrics.mean_losses(QUANTILES, "loss_", "loss")
    return loss_sums_df.select(
        "batch_id", "n_examples", F.col("n_targets").alias("n_points"), *loss_columns
    )


def q_risk_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute q-risk by dataset and lead time."""
    points_df = forecasts.unscale(
        _load_complete_points(spark, data_dir), _VALUE_COLUMNS
    )
    loss_sums_df = points_df.groupBy("dataset_id", "horizon").agg(
        *metrics.loss_sums(QUANTILES)
    )
    risk_columns = metrics.q_risks(QUANTILES, "risk_", total="risk_sum")
    return loss_sums_df.select(
        "dataset_id", "horizon", F.col("n_targets").alias("n_points"), *risk_columns
    )


def custom_metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-defined metrics per series: interval coverage and width, quantile crossing and MAE."""
    target, p10, p50, p90 = map(F.col, _VALUE_COLUMNS)
    unscale = forecasts.in_original_units
    custom_metrics = {
        "coverage": F.avg(target.between(p10, p90).cast("double")),
        "crossing_rate": F.avg(((p10 > p50) | (p50 > p90)).cast("double")),
        "mean_width": F.avg(unscale(p90) - unscale(p10)),
        "mae": F.avg(F.abs(unscale(p50) - unscale(target))),
    }
    report_df = metrics.compute_custom_metrics(
        _load_complete_points(spark, data_dir), ["series_id"], custom_metrics
    )
    return publish_metrics(report_df, create_scratch_dir(spark, "metrics"))
