"""Join lookup tables, such as scalers and category codes, on keys that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.session import (
    SHUFFLE_PARTITIONS_KEY,
    can_broadcast,
    has_known_size,
    estimate_input_bytes,
    materialize,
)

MIN_SALT_BUCKETS = 16
_SALT_COLUMN = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column | str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    A lookup table of unknown size is materialized first to measure it. If it fits the session's
    broadcast threshold, it is broadcast to avoid shuffling ``df``. Otherwise a shuffle join is
    used, salted by ``salt_by``, which should vary within a key. There is one salt bucket per
    shuffle partition, or fewer if the replicated lookup table would be larger than ``df``, with a
    minimum of ``MIN_SALT_BUCKETS``. Omit ``salt_by`` when there are few rows per key.
    """
    lookup_df = lookup_df if has_known_size(lookup_df) else materialize(lookup_df)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    if salt_by is None:
        return df.join(lookup_df, list(on), how)
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    n_buckets = max(
        MIN_SALT_BUCKETS,
        min(
            n_partitions,
            estimate_input_bytes(df) // max(estimate_input_bytes(lookup_df), 1),
        ),
    )
    salted_df = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(salt_by), F.lit(n_buckets)))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return salted_df.join(replicated_df, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``right_df``, where null equals null and NaN equals NaN."""
    right_keys_df = right_df.select(
        *(F.col(name).alias(f"_seen_{name}") for name in on)
    )
    join_conditions = [F.col(name).eqNullSafe(F.col(f"_seen_{name}")) for name in on]
    return left_df.join(right_keys_df, join_conditions, "left_anti")
