"""Standard scaling, per series or global.

Scalers are stored in a table with one row per series, or a single row if there are no keys. It has
a ``struct<n_values, mean, scale>`` for each scaled column, so one join covers all columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column
from panelwright.functions.numeric import finite_or_null, zscore
from panelwright.operators.joins import lookup_join

SCALERS_COLUMN = "scalers"


def is_missing_sentinel(column: Column | str, sentinel: float) -> Column:
    """Return whether a value equals the missing-data sentinel. The result is never null."""
    return as_column(column).eqNullSafe(sentinel)


def _build_scaler_agg(column: str, sentinel: float | None) -> Column:
    observed = (
        F.col(column) if sentinel is None else F.nullif(F.col(column), F.lit(sentinel))
    )
    n_values = F.count(column)
    is_non_constant = F.min(observed) < F.max(observed)
    # Sentinels are mean-imputed, so they add to the count but not to the squared deviations.
    variance = F.var_pop(observed) * F.try_divide(F.count(observed), n_values)
    # Use a constant column's value as its mean: rounding error in avg could give a nonzero z-score.
    mean = F.when(is_non_constant, F.avg(observed)).otherwise(
        F.coalesce(F.min(observed), F.min(column))
    )
    scale = F.when(is_non_constant & (variance > 0), F.sqrt(variance)).when(
        n_values > 0, 1.0
    )
    return F.struct(
        n_values.alias("n_values"), mean.alias("mean"), scale.alias("scale")
    )


def fit_scalers(
    train_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    missing_sentinels: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute the mean and population standard deviation of each column's finite values.

    A constant column has scale 1, and an empty column has null mean and scale.
    ``missing_sentinels`` maps columns to the number that marks missing data, which is mean-imputed.
    """
    sentinels = missing_sentinels or {}
    finite_df = train_df.select(
        *keys, *(finite_or_null(name).alias(name) for name in columns)
    )
    scaler_aggs = (
        _build_scaler_agg(name, sentinels.get(name)).alias(name) for name in columns
    )
    return finite_df.groupBy(*keys).agg(F.struct(*scaler_aggs).alias(SCALERS_COLUMN))


def join_scalers(df: DataFrame, scalers_df: DataFrame, salt_by: str) -> DataFrame:
    """Join scalers to each row. With per-series scalers, unmatched series are dropped."""
    join_keys = [name for name in scalers_df.columns if name != SCALERS_COLUMN]
    if join_keys:
        return lookup_join(df, scalers_df, join_keys, salt_by)
    return df.withColumn(SCALERS_COLUMN, scalers_df.scalar())


def compute_zscore(
    column: str, missing_sentinel: float | None = None, value: Column | None = None
) -> Column:
    """Compute the z-score of ``column``, or of ``value`` if given, using the column's joined scaler.

    The missing-data sentinel maps to 0, the scaled mean.
    """
    value = F.col(column) if value is None else value
    scaler = F.col(SCALERS_COLUMN)[column]
    z = zscore(finite_or_null(value), scaler["mean"], scaler["scale"])
    if missing_sentinel is None:
        return z
    return F.when(is_missing_sentinel(value, missing_sentinel), 0.0).otherwise(z)


def apply_scalers(
    df: DataFrame,
    scalers_df: DataFrame,
    salt_by: str,
    missing_sentinels: Mapping[str, float] | None = None,
) -> DataFrame:
    """Replace every column that has a scaler with its z-score."""
    sentinels = missing_sentinels or {}
    zscores = {
        name: compute_zscore(name, sentinels.get(name))
        for name in scalers_df.schema[SCALERS_COLUMN].dataType.names
    }
    return (
        join_scalers(df, scalers_df, salt_by).withColumns(zscores).drop(SCALERS_COLUMN)
    )


def join_target_scaler(
    df: DataFrame, scalers_df: DataFrame, target_col: str, salt_by: str
) -> DataFrame:
    """Add the target's ``mean`` and ``scale``, dropping series that have no target scaler."""
    scaler = F.col(SCALERS_COLUMN)[target_col]
    joined_df = join_scalers(df, scalers_df, salt_by)
    with_stats_df = joined_df.withColumns(
        {"mean": scaler["mean"], "scale": scaler["scale"]}
    )
    return with_stats_df.drop(SCALERS_COLUMN).filter(F.isnotnull("scale"))


def explode_scalers(scalers_df: DataFrame) -> DataFrame:
    """Unpivot scalers to one row per series and ``column_name``."""
    keys = [name for name in scalers_df.columns if name != SCALERS_COLUMN]
    unpivoted_df = scalers_df.select(*keys, f"{SCALERS_COLUMN}.*").unpivot(
        keys, None, "column_name", "scaler"
    )
    return unpivoted_df.select(*keys, "column_name", "scaler.*")
