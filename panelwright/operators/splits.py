"""Split a panel by time into train, valid and test. A row appears once per split containing it."""

import itertools
import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.config import SPLITS, DatasetConfig
from panelwright.operators.ordering import WindowAggregate, number_rows, time_block

_PAST_TRAIN = "_past_train"


class LabelLeakWarning(UserWarning):
    """Adjacent splits overlap enough to share labels."""


def get_split_key_column(config: DatasetConfig) -> str:
    """Return the name of the ``with_split_key`` column that determines split membership."""
    return config.split_column if config.valid_boundary is None else _PAST_TRAIN


def split_contains(config: DatasetConfig, split: str, split_key: Column) -> Column:
    """Return a predicate for whether rows with this ``split_key`` belong to ``split``."""
    if config.valid_boundary is None:
        start, end = config.ranges[split]
    elif split == "train":
        return split_key < 0
    else:
        end = SPLITS.index(split) * config.shape.horizon
        start = end - config.shape.length
    return (split_key >= start) & (split_key < end)


def with_split_key(
    panel: DataFrame, config: DatasetConfig, keys: Sequence[str]
) -> DataFrame:
    """Return the panel with its split key. The relative split counts rows, so it deduplicates."""
    if config.valid_boundary is None:
        return panel
    return _add_boundary_offsets(panel.distinct(), config, keys).drop("pos")


def in_split(config: DatasetConfig, split: str) -> Column:
    """Return a predicate for a split's half-open range, which is pushed down to the file scan."""
    start, end = config.ranges[split]
    return (F.col(config.split_column) >= start) & (F.col(config.split_column) < end)


def _assign_splits(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    if len(predicates) == 1:
        [(split, predicate)] = predicates.items()
        return df.filter(predicate).select(F.lit(split).alias("split"), "*")
    split_names = F.array(
        *(F.when(predicate, split) for split, predicate in predicates.items())
    )
    return df.select(F.explode(split_names).alias("split"), "*").filter(
        F.isnotnull("split")
    )


def _add_boundary_offsets(
    panel: DataFrame, config: DatasetConfig, keys: Sequence[str]
) -> DataFrame:
    """Add each row's position ``pos`` in its series and its offset from the end of train."""
    is_train = (F.col(config.split_column) < config.valid_boundary).cast("long")
    block = time_block(panel, config.time, config.time_step)
    numbered = number_rows(
        panel,
        keys,
        [config.time],
        "pos",
        block,
        _n_train=WindowAggregate(F.sum, is_train, "all"),
    )
    return numbered.withColumn(_PAST_TRAIN, F.col("pos") - F.col("_n_train")).drop(
        "_n_train"
    )


def split_by_range(
    panel: DataFrame, config: DatasetConfig, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Split by the configured ranges, which may overlap. Rows outside ``splits`` are skipped."""
    starts, ends = zip(*(config.ranges[split] for split in splits))
    split_key = F.col(config.split_column)
    filtered = panel.filter((split_key >= min(starts)) & (split_key < max(ends)))
    return _assign_splits(
        filtered, {split: in_split(config, split) for split in splits}
    )


def split_at_boundary(
    panel: DataFrame, config: DatasetConfig, keys: Sequence[str]
) -> DataFrame:
    """Apply the relative split and add each row's position in its series as ``pos``.

    Train contains a series' rows before ``valid_boundary``. Valid is the single example whose
    labels cover the next horizon, and test is the one whose labels cover the horizon after that.
    """
    predicates = {
        split: split_contains(config, split, F.col(_PAST_TRAIN)) for split in SPLITS
    }
    return _assign_splits(_add_boundary_offsets(panel, config, keys), predicates).drop(
        _PAST_TRAIN
    )


def split_panel(
    panel: DataFrame,
    config: DatasetConfig,
    keys: Sequence[str],
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Return the rows of ``splits`` with a ``split`` column, using the configured strategy."""
    if config.valid_boundary is None:
        return split_by_range(panel, config, splits)
    if list(splits) == ["train"]:
        is_train = F.col(config.split_column) < config.valid_boundary
        return _assign_splits(panel.filter(is_train), {"train": is_train})
    return (
        split_at_boundary(panel, config, keys)
        .drop("pos")
        .filter(F.col("split").isin(*splits))
    )


def warn_on_label_leakage(config: DatasetConfig, rows_per_unit: int) -> None:
    """Warn if adjacent ranges overlap by more than the encoder length, given ``rows_per_unit``."""
    for (earlier, (_, end)), (later, (start, _)) in itertools.pairwise(
        config.ranges.items()
    ):
        overlap_rows = (end - start) * rows_per_unit
        if overlap_rows > config.encoder_length:
            warnings.warn(
                f"{earlier} and {later} overlap by {overlap_rows} rows, but the history needs only "
                f"{config.encoder_length}: they share labels",
                LabelLeakWarning,
                stacklevel=2,
            )


def count_overlapping_labels(
    panel: DataFrame, config: DatasetConfig, keys: Sequence[str]
) -> DataFrame:
    """Count, per series, each split's rows and the labels it shares with the previous split.

    A split's labels occupy a contiguous range of positions in the series. Counting the rows before
    the split's bounds gives that range without a sort.
    """
    split_key = F.col(config.split_column)
    predicates = {split: in_split(config, split) for split in config.ranges}

    def count_leaked(*splits: str) -> Column:
        starts, ends = zip(*(config.ranges[split] for split in splits))
        first_label = F.count_if(split_key < max(starts)) + config.encoder_length
        n_shared = F.greatest(F.count_if(split_key < min(ends)) - first_label, F.lit(0))
        min_split_rows = F.least(*(F.count_if(predicates[split]) for split in splits))
        return F.when(min_split_rows >= config.example_length, n_shared).otherwise(0)

    return panel.groupBy(*keys).agg(
        *(
            F.count_if(predicate).alias(f"n_{split}")
            for split, predicate in predicates.items()
        ),
        F.count_if(~F.greatest(*predicates.values())).alias("n_unused"),
        *(
            count_leaked(a, b).alias(f"leaked_{b}")
            for a, b in itertools.pairwise(predicates)
        ),
    )
