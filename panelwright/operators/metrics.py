"""Forecast accuracy metrics.

Quantile loss and q-risk are ratios of *loss sums*: ``n_targets``, ``abs_target`` and one
``loss_<quantile>`` per quantile. The sums are additive across any grouping, so every target has
equal weight regardless of how the examples were batched or partitioned.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.config import quantile_name
from panelwright.functions.numeric import sum_columns, pinball_loss


def is_complete(quantiles: Sequence[float]) -> Column:
    """Return whether a row has a non-null target and a forecast for every quantile."""
    return sum_columns(["target", *map(quantile_name, quantiles)]).isNotNull()


def loss_sums(quantiles: Sequence[float]) -> list[Column]:
    """Build the loss sum aggregates for rows exploded by horizon, ignoring incomplete rows."""
    target = F.when(is_complete(quantiles), F.col("target"))
    quantiles_by_name = {quantile_name(quantile): quantile for quantile in quantiles}
    return [
        F.count(target).alias("n_targets"),
        F.sum(F.abs(target)).alias("abs_target"),
        *(
            F.sum(pinball_loss(name, target, q)).alias(f"loss_{name}")
            for name, q in quantiles_by_name.items()
        ),
    ]


def mean_loss(quantile: float) -> Column:
    """Compute the mean pinball loss from loss sums; null if there are no targets."""
    return F.try_divide(f"loss_{quantile_name(quantile)}", "n_targets")


def q_risk(quantile: float) -> Column:
    """Compute twice the loss divided by the sum of absolute targets; null if all are zero."""
    return F.try_divide(2 * F.col(f"loss_{quantile_name(quantile)}"), "abs_target")


def mean_losses(quantiles: Sequence[float], prefix: str, total: str) -> list[Column]:
    """Compute each quantile's mean loss from loss sums, and the training objective as ``total``."""
    per_quantile = [
        mean_loss(quantile).alias(prefix + quantile_name(quantile))
        for quantile in quantiles
    ]
    return [*per_quantile, sum_columns(map(mean_loss, quantiles)).alias(total)]


def q_risks(
    quantiles: Sequence[float], prefix: str = "test_", total: str | None = None
) -> list[Column]:
    """Compute each quantile's q-risk from loss sums, and their sum as ``total`` if given."""
    per_quantile = [
        q_risk(quantile).alias(prefix + quantile_name(quantile))
        for quantile in quantiles
    ]
    return (
        [*per_quantile, sum_columns(map(q_risk, quantiles)).alias(total)]
        if total
        else per_quantile
    )


def unpivot_quantile_metrics(
    loss_sums_df: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Unpivot loss sums to one row per ``quantile``, with ``mean_loss`` and ``q_risk``.

    Groups with no targets are dropped.
    """
    metric_structs = (
        F.struct(
            F.lit(q).alias("quantile"),
            mean_loss(q).alias("mean_loss"),
            q_risk(q).alias("q_risk"),
        )
        for q in quantiles
    )
    return loss_sums_df.filter(F.col("n_targets") > 0).select(
        "*", F.inline(F.array(*metric_structs))
    )


def validate_metric_names(names: Iterable[str]) -> None:
    """Reject names that are empty or contain whitespace, as they become CSV headers and log keys."""
    invalid_names = [name for name in names if not re.fullmatch(r"\S+", name)]
    if invalid_names:
        raise ValueError(
            f"Metric names must not be empty or hold white space: {invalid_names}"
        )


def compute_custom_metrics(
    df: DataFrame, by: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Evaluate user-defined aggregate expressions per group, with the row count as ``n_points``."""
    validate_metric_names(metrics)
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return df.groupBy(*by).agg(F.count("*").alias("n_points"), *metric_columns)
