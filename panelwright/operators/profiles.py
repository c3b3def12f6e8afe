"""Data profiling: summary statistics, category cardinality and time series quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.config import DatasetConfig, FeatureRole
from panelwright.functions.numeric import finite_or_null
from panelwright.operators.encoding import unpivot_categories
from panelwright.operators.ordering import (
    WindowAggregate,
    interpolated_quantile,
    rank_values,
    time_block,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each column's finite values."""
    finite_df = df.select(*(finite_or_null(name).alias(name) for name in columns))
    unpivoted_df = finite_df.unpivot([], list(columns), "column_name", "value")
    value = F.col("value")
    frequency = F.col("n_equal")
    ranked_df = rank_values(
        unpivoted_df,
        ["column_name"],
        value,
        summed=WindowAggregate(F.sum, value * frequency, "all"),
    )
    mean = F.col("summed") / F.col("n_values")
    sum_of_squares = F.sum(frequency * (value - mean) ** 2)
    return ranked_df.groupBy("column_name").agg(
        F.max("n_values").alias("n_values"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.max("n_values") - 1)).alias("std"),
        F.min(value).alias("min_value"),
        *(
            interpolated_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )


def describe_approx(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Profile each group and column in one pass, estimating quartiles with mergeable sketches.

    A quartile's rank is off by at most ``rank_error`` times the count. Other statistics are exact.
    """
    finite_df = df.select(
        *keys, *(finite_or_null(name).alias(name) for name in columns)
    )
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.avg(name).alias("mean"),
            F.min(name).alias("min_value"),
            F.percentile_approx(name, [*QUARTILES.values()], int(1 / rank_error)).alias(
                "sketch"
            ),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    aggregated_df = finite_df.groupBy(*keys).agg(F.array(*profiles).alias("profiles"))
    profiles_df = aggregated_df.select(*keys, F.inline("profiles")).filter(
        F.col("n_values") > 0
    )
    quartiles = (
        F.col("sketch")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return profiles_df.select(
        *keys, "column_name", "n_values", "mean", "min_value", *quartiles, "max_value"
    )


def estimate_categories(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    relative_error: float = 0.01,
) -> DataFrame:
    """Estimate the number of distinct categories per group and column with fixed-size sketches."""
    unpivoted_df = unpivot_categories(df, columns, keep=keys)
    approx_count = F.approx_count_distinct("category", relative_error)
    return unpivoted_df.groupBy(*keys, "column_name").agg(
        approx_count.alias("n_distinct")
    )


def _compute_block_stats(panel: DataFrame, config: DatasetConfig) -> DataFrame:
    """Compute the statistics that ``check_series`` needs, per series and time block."""
    keys = config.id_columns
    time_col = config.time
    step = config.time_step
    static_columns = config.columns(FeatureRole.STATIC)
    is_target_missing = finite_or_null(config.target).isNull().alias("missing")
    counts_df = panel.groupBy(
        *dict.fromkeys([*keys, time_col, *static_columns]), is_target_missing
    ).count()

    blocked_df = counts_df.withColumn("block", time_block(counts_df, time_col, step))
    block_window = Window.partitionBy(*keys, "block").orderBy(
        time_col, F.desc("missing")
    )
    time_deltas_df = blocked_df.withColumn(
        "distance", F.col(time_col) - F.lag(time_col).over(block_window)
    )
    is_new_timestamp = ~F.col("distance").eqNullSafe(0)
    # Nulls and NaN are orderable inside structs, so comparing min and max detects any variation.
    static_struct = F.struct(F.lit(0), *static_columns)
    return time_deltas_df.groupBy(*keys, "block").agg(
        F.count_if(is_new_timestamp).alias("n_rows"),
        F.sum("count").alias("n_given"),
        F.count_if(F.col("distance") > step).alias("n_gaps"),
        F.max("distance").alias("widest"),
        F.count_if(is_new_timestamp & F.col("missing")).alias("n_missing"),
        F.min(static_struct).alias("least"),
        F.max(static_struct).alias("greatest"),
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
    )


def check_series(panel: DataFrame, config: DatasetConfig) -> DataFrame:
    """Return one row per series with its data quality checks and an overall ``is_valid`` flag.

    A valid series has unique timestamps one ``time_step`` apart, no missing targets, constant
    static features and enough rows for one example. The time column must be numeric.
    """
    keys, step = config.id_columns, config.time_step
    block_stats_df = _compute_block_stats(panel, config)
    series_window = Window.partitionBy(*keys).orderBy("block")
    block_deltas_df = block_stats_df.withColumn(
        "distance", F.col("first") - F.lag("last").over(series_window)
    )
    max_time_delta = F.max(F.greatest("widest", "distance", F.lit(step)))
    series_stats_df = block_deltas_df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_given") - F.sum("n_rows")).alias("n_copies"),
        (F.sum("n_gaps") + F.count_if(F.col("distance") > step)).alias("n_gaps"),
        (F.ceil(max_time_delta / step) - 1).alias("longest_gap"),
        F.sum("n_missing").alias("n_missing_targets"),
        (F.min("least") != F.max("greatest")).alias("static_varies"),
        (F.sum("n_rows") < config.example_length).alias("too_short"),
    )
    n_violations = F.col("n_copies") + F.col("n_gaps") + F.col("n_missing_targets")
    is_flagged = F.col("static_varies") | F.col("too_short")
    return series_stats_df.withColumn("is_valid", (n_violations == 0) & ~is_flagged)
