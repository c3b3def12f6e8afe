"""Compute throughput and latency from laps, the per-batch timings of a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.numeric import finite_or_null, integer_divide
from panelwright.operators.joins import lookup_join
from panelwright.operators.ordering import rank_values, value_at

TAIL_PERCENTILES = (90, 95, 99)


def clean_laps(laps: DataFrame) -> DataFrame:
    """Set non-finite or non-positive ``lap_seconds`` to null and deduplicate the laps."""
    seconds = F.when(finite_or_null("lap_seconds") > 0, F.col("lap_seconds"))
    return laps.select(
        "run_id", "step_no", "item_count", seconds.alias("lap_seconds")
    ).distinct()


def summarize_throughput(laps: DataFrame) -> DataFrame:
    """Summarize throughput per run, excluding the first (warm-up) and last (partial) batches."""
    step_bounds = laps.groupBy("run_id").agg(
        F.min("step_no").alias("first"), F.max("step_no").alias("last")
    )
    is_included = (F.col("step_no") > F.col("first")) & (
        F.col("step_no") < F.col("last")
    )
    seconds = F.when(is_included, F.col("lap_seconds"))
    items = F.when(seconds.isNotNull(), F.col("item_count"))
    return (
        lookup_join(laps, step_bounds, ["run_id"], "step_no")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_laps"),
            F.count(seconds).alias("n_included"),
            F.coalesce(F.sum(seconds), F.lit(0.0)).alias("total_seconds"),
            (F.sum(items) / F.sum(seconds)).alias("items_per_second"),
            F.avg(seconds).alias("mean_latency"),
        )
    )


def compute_tail_latency(
    laps: DataFrame, percentiles: Sequence[int] = TAIL_PERCENTILES
) -> DataFrame:
    """Compute exact latency percentiles per run, at zero-based rank ``floor(n * p / 100)``."""
    ranked = rank_values(laps, ["run_id"], F.col("lap_seconds"))
    return ranked.groupBy("run_id").agg(
        F.max("n_values").alias("n_laps"),
        *(
            value_at(integer_divide(F.col("n_values") * p, 100)).alias(f"p{p}")
            for p in percentiles
        ),
    )


def estimate_pooled_tail_latency(
    laps: DataFrame,
    percentiles: Sequence[int] = TAIL_PERCENTILES,
    relative_error: float = 1e-4,
) -> DataFrame:
    """Estimate latency percentiles per batch size across all runs, using mergeable sketches."""
    batch_sizes = laps.groupBy("run_id").agg(F.max("item_count").alias("batch_size"))
    valid_laps = lookup_join(
        laps.filter(F.isnotnull("lap_seconds")), batch_sizes, ["run_id"], "step_no"
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("lap_seconds", quantiles, int(1 / relative_error))
    return valid_laps.groupBy("batch_size").agg(
        F.count("*").alias("n_laps"),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
