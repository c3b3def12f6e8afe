"""Validate a panel against its config: declared columns, data types and unique timestamps."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from panelwright.config import DatasetConfig, FeatureKind, FeatureRole
from panelwright.functions.numeric import finite_or_null

_ACCEPTED_TYPES = {
    FeatureKind.CONTINUOUS: NumericType,
    FeatureKind.CATEGORICAL: AtomicType,
    FeatureKind.DATE: (TimestampNTZType, TimestampType, DateType, StringType),
    FeatureKind.TEXT: AtomicType,
}


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: finite_or_null(name) for name in float_columns})


def get_declared_columns(config: DatasetConfig) -> dict[str, FeatureKind]:
    """Map each column required by ``config`` to its feature kind."""
    keys = dict.fromkeys(config.id_columns, FeatureKind.CATEGORICAL)
    features = {f.name: f.kind for f in config.features if f.role != FeatureRole.ID}
    return {**keys, config.split_column: FeatureKind.CONTINUOUS, **features}


def _required_columns(config: DatasetConfig) -> list[str]:
    return [config.time, *(config.id_columns if config.drop_missing_ids else [])]


def find_invalid_rows(panel: DataFrame, config: DatasetConfig) -> DataFrame:
    """Return the rows that ``select_features`` drops, with a ``reason`` column."""
    required = _required_columns(config)
    reason = F.coalesce(*(F.when(F.isnull(name), f"no {name}") for name in required))
    invalid_df = panel.filter(functools.reduce(operator.or_, map(F.isnull, required)))
    return invalid_df.select(*get_declared_columns(config)).withColumn("reason", reason)


def select_features(
    panel: DataFrame, config: DatasetConfig, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the declared columns and parse dates; raise on a missing column or type mismatch.

    Rows with a null time are dropped, as are rows with a null ID if ``config.drop_missing_ids`` is
    set. Undeclared columns listed in ``extra_columns`` are passed through.
    """
    declared = get_declared_columns(config)
    actual_types = {field.name: field.dataType for field in panel.schema}
    schema_errors = [
        f"{name} is declared {kind} but is {dict(panel.dtypes).get(name, 'absent')}"
        for name, kind in declared.items()
        if not isinstance(actual_types.get(name), _ACCEPTED_TYPES[kind])
    ]
    if schema_errors:
        raise ValueError(
            f"The panel does not fit its config: {'; '.join(schema_errors)}"
        )

    def cast_column(name: str) -> Column:
        casts = {FeatureKind.DATE: "timestamp_ntz", FeatureKind.TEXT: "string"}
        return (
            F.col(name).cast(casts.get(declared[name], actual_types[name])).alias(name)
        )

    valid_df = panel.dropna(subset=_required_columns(config))
    return non_finite_to_null(
        valid_df.select(*map(cast_column, declared), *extra_columns)
    )


def validate_unique_timestamps(panel: DataFrame, config: DatasetConfig) -> None:
    """Raise if any series has duplicate timestamps."""
    counts_df = panel.groupBy(*config.id_columns, config.time).count()
    duplicate = counts_df.filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"A panel needs one row per series and time, but has {duplicate.asDict()}"
        )
