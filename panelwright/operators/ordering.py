"""Running totals, row numbers and order statistics for groups too large for one task.

A window partitioned by a key sends all rows of that key to one task. This module instead splits
each group into *blocks* of consecutive rows. Only one partial aggregate per block is combined
across the group, so windows over the data rows never span more than one block.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelwright.functions.columns import as_column
from panelwright.functions.time import epoch_seconds
from panelwright.session import is_small_input, materialize, spread

BLOCK_STEPS = 1024

_BLOCK_COLUMN = "_block"
_IS_DATA_ROW_COLUMN = "_is_row"


class WindowAggregate(NamedTuple):
    """An ``aggregate`` (sum, min or max) of ``value`` over the preceding, following or all rows."""

    aggregate: Callable[[str], Column]
    value: Column
    reach: Literal["before", "after", "all"] = "before"


def time_block(df: DataFrame, time_col: str, step: float = 1) -> Column:
    """Bucket a numeric or date column into blocks of ``BLOCK_STEPS`` steps.

    For dates, ``step`` is in hours.
    """
    is_numeric = isinstance(df.schema[time_col].dataType, NumericType)
    numeric_time = (
        F.col(time_col)
        if is_numeric
        else epoch_seconds(F.col(time_col).cast("timestamp_ntz")) / 3600
    )
    # Keep this non-nullable, or a join on blocks would add a null filter that prevents shuffle reuse.
    return F.coalesce(F.floor(numeric_time / (step * BLOCK_STEPS)), F.lit(0))


def _apply_window_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, WindowAggregate],
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    carried: bool = False,
) -> DataFrame:
    """Evaluate the aggregates as window functions.

    If ``carried``, each partition starts with a carry row holding the other blocks' contribution.
    """
    window = Window.partitionBy(*partition_by)
    carry_row_order = [_IS_DATA_ROW_COLUMN] if carried else []

    def build_window_expr(name: str, spec: WindowAggregate) -> Column:
        if spec.reach == "all" and not carried:
            return spec.aggregate(name).over(window)
        sort_columns = (
            [column.desc() for column in order_by]
            if spec.reach == "after"
            else order_by
        )
        ordered_window = window.orderBy(*carry_row_order, *sort_columns)
        agg_func = F.first if spec.reach == "all" else spec.aggregate
        return agg_func(name).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return df.withColumns(
        {name: build_window_expr(name, spec) for name, spec in aggregates.items()}
    )


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add a column per aggregate, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``block`` must be non-decreasing in the sort order; a coarse time bucket is the usual choice.
    If it is omitted, a large input is range-partitioned into even blocks by sampling, which
    requires materializing it. An aggregate over an empty frame is null.
    """
    order_by = [as_column(column) for column in order_by]
    values_df = df.withColumns({name: spec.value for name, spec in aggregates.items()})
    if block is not None:
        blocked_df = values_df.withColumn(_BLOCK_COLUMN, block)
    elif is_small_input(df):
        return _apply_window_aggregates(values_df, aggregates, keys, order_by)
    else:
        # Sampled range boundaries are non-deterministic, so materialize before reading twice.
        partitioned_df = values_df.repartitionByRange(*keys, *order_by)
        blocked_df = materialize(
            partitioned_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )

    block_aggregates_df = blocked_df.groupBy(*keys, _BLOCK_COLUMN).agg(
        *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
    )
    carry_rows_df = _apply_window_aggregates(
        block_aggregates_df, aggregates, keys, [F.col(_BLOCK_COLUMN)]
    )
    data_rows_df = blocked_df.withColumn(_IS_DATA_ROW_COLUMN, F.lit(True))
    combined_df = spread(
        data_rows_df.unionByName(carry_rows_df, allowMissingColumns=True),
        *keys,
        _BLOCK_COLUMN,
    )
    windowed_df = _apply_window_aggregates(
        combined_df, aggregates, [*keys, _BLOCK_COLUMN], order_by, carried=True
    )
    return windowed_df.filter(F.col(_IS_DATA_ROW_COLUMN)).drop(
        _BLOCK_COLUMN, _IS_DATA_ROW_COLUMN
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    block: Column | None = None,
    weight: Column | None = None,
    total: str | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add a 0-based row number per group as ``name``, and the group size as ``total`` if given.

    A weighted row counts as ``weight`` rows and gets the first row number in that range.
    """
    weight = (F.lit(1) if weight is None else weight).cast("long")
    aggregates[name] = WindowAggregate(F.sum, weight)
    if total:
        aggregates[total] = WindowAggregate(F.sum, weight, "all")
    numbered_df = with_window_aggregates(df, keys, order_by, block, **aggregates)
    return numbered_df.withColumn(name, F.coalesce(name, F.lit(0)))


def rank_values(
    df: DataFrame, keys: Sequence[str], value: Column, **aggregates: WindowAggregate
) -> DataFrame:
    """Rank each group's distinct non-null values for use with ``value_at``.

    The columns are ``value``, its count ``n_equal``, the position ``n_below`` of its first
    occurrence, and the group's ``n_values``. Duplicates are pre-aggregated before the shuffle, so
    frequent values do not cause skew.
    """
    values_df = df.select(*keys, value.alias("value")).filter(
        F.col("value").isNotNull()
    )
    counts_df = values_df.groupBy(*keys, "value").agg(F.count("*").alias("n_equal"))
    return number_rows(
        counts_df,
        keys,
        ["value"],
        "n_below",
        weight=F.col("n_equal"),
        total="n_values",
        **aggregates,
    )


def value_at(position: Column) -> Column:
    """Aggregate ``rank_values`` output to the value at a 0-based position, clamped to the last."""
    return F.max(F.when(F.col("n_below") <= position, F.col("value")))


def interpolated_quantile(quantile: float) -> Column:
    """Aggregate ``rank_values`` output to an exact quantile, using linear interpolation."""
    position = (F.col("n_values") - 1) * quantile
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
