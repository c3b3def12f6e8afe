"""Numeric expressions for forecasts and measurements. Missing values are always null, never NaN."""

import functools
import math
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def sum_columns(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return functools.reduce(operator.add, map(as_column, columns))


def zscore(value: Column, mean: Column, scale: Column) -> Column:
    """Standardize a value with the given mean and scale."""
    return (value - mean) / scale


def inverse_zscore(z: Column, mean: Column, scale: Column) -> Column:
    """Convert a z-score back to its original units."""
    return z * scale + mean


def pinball_loss(
    prediction: Column | str, target: Column | str, quantile: float
) -> Column:
    """Weight under-prediction by ``quantile`` and over-prediction by ``1 - quantile``."""
    error = as_column(target) - as_column(prediction)
    return F.greatest(error * quantile, error * (quantile - 1))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative numbers, exact over the whole bigint range."""
    return F.call_function(
        "div", as_column(dividend).cast("long"), F.lit(divisor).cast("long")
    )


def integer_range(first: Column | int, last: Column | int) -> Column:
    """Return the array ``first, ..., last``, or null where ``sequence`` would be descending."""
    first, last = F.lit(first), F.lit(last)
    return F.when(first <= last, F.sequence(first, last))
