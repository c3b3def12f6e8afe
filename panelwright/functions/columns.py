"""General-purpose column helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for many integers without a JVM call per value."""
    in_list = ", ".join(f"{value:d}" for value in sorted(set(values)))
    return F.expr(f"`{column}` IN ({in_list})") if in_list else F.lit(False)


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` so it is evaluated once per row, however often it is referenced.

    The optimizer inlines a plain projection into every filter and lambda that references it,
    which would re-parse a large document each time. Generators are not inlined.
    """
    return F.explode(F.array(expression))
