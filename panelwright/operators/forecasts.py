"""Reshape scored examples for evaluation and plotting.

A scored example is a row with series keys, an example index, and arrays over the horizon:
``targets`` and one per quantile, such as ``p10``. Some functions also require ``past_targets``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.numeric import finite_or_null, inverse_zscore
from panelwright.operators.series import get_array_columns


def in_original_units(scaled: Column | str) -> Column:
    """Unscale a value using the row's ``mean`` and ``scale``. Non-finite values become null."""
    return inverse_zscore(finite_or_null(scaled), F.col("mean"), F.col("scale"))


def unscale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` back to original units, then drop ``mean`` and ``scale``."""
    return df.withColumns({name: in_original_units(name) for name in columns}).drop(
        "mean", "scale"
    )


def _scalar_columns(scored_df: DataFrame) -> list[str]:
    array_columns = get_array_columns(scored_df)
    return [name for name in scored_df.columns if name not in array_columns]


def explode_by_horizon(
    scored_df: DataFrame, quantiles: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode to one row per example and 1-based ``horizon``, with ``target`` and each quantile.

    Failed or non-finite forecasts become null; their rows are kept.
    """
    exploded_df = scored_df.select(
        "*", F.posexplode("targets").alias("_place", "target")
    )
    return exploded_df.select(
        *_scalar_columns(scored_df),
        (F.col("_place") + 1).alias("horizon"),
        *(F.get(name, "_place").alias(name) for name in extra_columns),
        finite_or_null("target").alias("target"),
        *(finite_or_null(F.get(name, "_place")).alias(name) for name in quantiles),
    )


def _forecast_step(example_col: str, horizon: Column, stride: int) -> Column:
    return (F.col(example_col) * stride + horizon - 1).alias("step")


def align_forecasts(
    scored_df: DataFrame, example_col: str, quantiles: Sequence[str], stride: int = 1
) -> DataFrame:
    """Align each ``forecast`` to the ``step`` it predicts, with a ``label`` such as ``P50_t+3``.

    Step 0 is the first target of a series' first example.
    """
    horizon = F.col("horizon")
    forecast_structs = (
        F.struct(
            F.concat(F.lit(f"{name.upper()}_t+"), horizon).alias("label"),
            F.col(name).alias("forecast"),
        )
        for name in quantiles
    )
    forecasts_df = explode_by_horizon(scored_df, quantiles).select(
        *_scalar_columns(scored_df),
        _forecast_step(example_col, horizon, stride),
        F.inline(F.array(*forecast_structs)),
    )
    return forecasts_df.drop(example_col).filter(F.isnotnull("forecast"))


def reconstruct_actuals(
    scored_df: DataFrame, keys: Sequence[str], example_col: str, stride: int = 1
) -> DataFrame:
    """Reconstruct each series' actual ``target`` by ``step`` from its overlapping examples.

    Each example contributes its first ``stride`` targets; the last one contributes all of them.
    """
    exploded_targets = F.posexplode("targets").alias("_place", "target")
    heads_df = scored_df.withColumn("targets", F.slice("targets", 1, stride)).select(
        *keys, example_col, exploded_targets
    )
    last_example_df = scored_df.groupBy(*keys).agg(
        F.max(example_col).alias(example_col),
        F.max_by("targets", example_col).alias("targets"),
    )
    tails_df = last_example_df.select(*keys, example_col, exploded_targets).filter(
        F.col("_place") >= stride
    )
    return heads_df.union(tails_df).select(
        *keys, _forecast_step(example_col, F.col("_place") + 1, stride), "target"
    )


def build_forecast_chart(
    scored_df: DataFrame,
    keys: Sequence[str],
    example_col: str,
    quantiles: Sequence[str],
    stride: int = 1,
) -> DataFrame:
    """Union aligned forecasts and actuals into one ``value`` per ``step`` and ``label``.

    Actuals have the label ``targets``.
    """
    forecasts_df = align_forecasts(scored_df, example_col, quantiles, stride)
    actuals_df = reconstruct_actuals(scored_df, keys, example_col, stride)
    return forecasts_df.select(
        *keys, "step", "label", F.col("forecast").alias("value")
    ).union(actuals_df.select(*keys, "step", F.lit("targets"), "target"))


def build_fan_chart(scored_df: DataFrame, quantiles: Sequence[str]) -> DataFrame:
    """Return each example's history and horizon by ``step``, where 0 is the last history step.

    Quantiles start at the last observed value so that the band connects to the history line.
    """
    exploded_targets = F.posexplode(F.concat("past_targets", "targets")).alias(
        "_place", "target"
    )
    exploded_df = scored_df.withColumn("_history", F.size("past_targets")).select(
        "*", exploded_targets
    )
    step = F.col("_place") + 1 - F.col("_history")
    quantile_columns = (
        F.when(step == 0, F.col("target")).otherwise(F.get(name, step - 1)).alias(name)
        for name in quantiles
    )
    return exploded_df.select(
        *_scalar_columns(scored_df), step.alias("step"), "target", *quantile_columns
    )


def pivot_by_horizon(
    scored_df: DataFrame, quantiles: Sequence[str], horizon: int
) -> DataFrame:
    """Pivot to one row per example and ``label``, with columns ``t+1``, ``t+2``, and so on.

    The labels are ``targets`` and the uppercase quantile names, such as ``P10``.
    """
    columns_by_label = {
        "targets": "targets",
        **{name.upper(): name for name in quantiles},
    }
    labeled_arrays = (
        F.struct(F.lit(label).alias("label"), F.col(name).alias("values"))
        for label, name in columns_by_label.items()
    )
    stacked_df = scored_df.select(
        *_scalar_columns(scored_df), F.inline(F.array(*labeled_arrays))
    )
    horizon_columns = {
        f"t+{index + 1}": F.get("values", index) for index in range(horizon)
    }
    return stacked_df.withColumns(horizon_columns).drop("values")
