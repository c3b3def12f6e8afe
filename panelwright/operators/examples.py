"""Count sliding-window examples, slice them from chunks and arrange them by feature group."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.config import FEATURE_GROUPS, DatasetConfig, ExampleShape, FeatureKind
from panelwright.functions.numeric import integer_range
from panelwright.operators.ordering import BLOCK_STEPS, number_rows, time_block
from panelwright.operators.series import (
    get_array_columns,
    build_chunks,
    example_count,
    pack_blocks,
)
from panelwright.session import spread

ExampleGenerator = Callable[[pd.DataFrame], Iterable[Mapping[str, Any]]]


def chunk_rows(
    df: DataFrame, config: DatasetConfig, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build chunks of ``columns`` for each series in a panel, ignoring duplicate rows."""
    blocks_df = pack_blocks(df, keys, config.time, columns, config.time_step)
    return build_chunks(
        blocks_df.select(*keys, "block", "n_rows", *columns), keys, config.shape
    )


def compute_series_lengths(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the number of distinct time values in each series as ``n_rows``."""
    return df.groupBy(*keys).agg(F.count_distinct(time_col).alias("n_rows"))


def count_examples_by_stride(
    lengths_df: DataFrame,
    group_cols: Sequence[str],
    shape: ExampleShape,
    strides: Sequence[int],
) -> DataFrame:
    """Count series, short series and examples per stride from ``compute_series_lengths`` output."""

    def examples(stride: int, keep_last: bool) -> Column:
        strided_shape = replace(shape, stride=stride, keep_last=keep_last)
        return F.sum(example_count(F.col("n_rows"), strided_shape))

    counts = [
        F.struct(
            F.lit(stride).alias("stride"),
            F.count("*").alias("n_series"),
            F.count_if(F.col("n_rows") < shape.length).alias("n_short"),
            examples(stride, keep_last=False).alias("n_examples"),
            examples(stride, keep_last=True).alias("n_with_last"),
        )
        for stride in strides
    ]
    return (
        lengths_df.groupBy(*group_cols)
        .agg(F.array(*counts).alias("counts"))
        .select(*group_cols, F.inline("counts"))
    )


def slice_examples(chunks_df: DataFrame, shape: ExampleShape) -> DataFrame:
    """Explode chunks into one row per ``example``, slicing each array to that example's window."""
    array_cols = get_array_columns(chunks_df)
    scalar_cols = [
        c
        for c in chunks_df.columns
        if c not in (*array_cols, "first_example", "n_examples")
    ]
    exploded_df = chunks_df.withColumn(
        "_place", F.explode(integer_range(0, F.col("n_examples") - 1))
    )
    start = (F.col("_place") * shape.stride + 1).cast("int")
    return exploded_df.select(
        *scalar_cols,
        (F.col("first_example") + F.col("_place")).alias("example"),
        *(F.slice(name, start, shape.length).alias(name) for name in array_cols),
    )


def build_feature_tensors(config: DatasetConfig) -> dict[str, Column]:
    """Stack each input group's packed columns into a nested array of shape (steps, features)."""

    def stack_columns(columns: list[str], kind: FeatureKind) -> Column:
        def build_feature_vector(first_value: Column, index: Column) -> Column:
            values = [first_value, *(F.get(name, index) for name in columns[1:])]
            return F.array(
                *(
                    v.cast("double") if kind == FeatureKind.CONTINUOUS else v
                    for v in values
                )
            )

        return F.transform(columns[0], build_feature_vector)

    return {
        group: stack_columns(config.group(group), FEATURE_GROUPS[group].kind)
        for group in config.input_groups
    }


def slice_history(steps: Column | str, shape: ExampleShape) -> Column:
    """Return the history window, where targets and observed features are available to the model."""
    return F.slice(steps, 1, shape.history)


def slice_horizon(steps: Column | str, shape: ExampleShape) -> Column:
    """Return the forecast horizon, used for labels and features known in advance."""
    return F.slice(steps, shape.history + 1, shape.horizon)


def mark_example_rows(panel_df: DataFrame, config: DatasetConfig) -> DataFrame:
    """Flag rows that start an example and rows that serve as a label in any example."""
    shape = config.shape
    block = time_block(panel_df, config.time, config.time_step)
    numbered_df = number_rows(
        panel_df, config.id_columns, [config.time], "_pos", block, total="_rows"
    )
    n_examples = example_count(F.col("_rows"), shape)
    last_start = (n_examples - 1) * shape.stride
    pos = F.col("_pos")
    label_offset = F.col("_pos") - shape.history
    flags = {
        "starts_example": (pos <= last_start) & (pos % shape.stride == 0),
        "is_label": (n_examples > 0)
        & label_offset.between(0, last_start + shape.horizon - 1)
        & (label_offset % shape.stride < shape.horizon),
    }
    return numbered_df.withColumns(flags).drop("_pos", "_rows")


def generate_examples(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    generator: ExampleGenerator,
    schema: str,
    anchor: str,
    reach: int,
    span: int = 8 * BLOCK_STEPS,
) -> DataFrame:
    """Apply a user-defined ``generator`` to produce any number of examples from each series.

    The generator receives the deduplicated rows of one series sorted by time, with ``position``
    (within the series) and ``series_length`` columns added, and yields mappings matching ``schema``.
    Each example must hold a time in the field named by ``anchor`` and may depend only on rows within
    ``reach`` of that time. This allows a series longer than ``span`` to be split into overlapping
    segments, with the same result as processing it whole. An anchor outside the time range of the
    generator's input raises an error.
    """
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_segment(group_key: tuple, segment: pa.Table) -> pa.Table:
        *key_values, segment_id = (value.as_py() for value in group_key)
        segment_pdf = segment.drop_columns("_stretch").sort_by(time_col).to_pandas()
        earliest, latest = segment_pdf[time_col].iloc[[0, -1]]
        generated = list(generator(segment_pdf))
        if not all(earliest <= example[anchor] <= latest for example in generated):
            raise ValueError(
                f"An example's {anchor} is not from {earliest} to {latest}"
            )
        segment_examples = (
            example for example in generated if example[anchor] // span == segment_id
        )
        return pa.Table.from_pylist(
            [dict(zip(keys, key_values), **example) for example in segment_examples],
            arrow_schema,
        )

    first_segment, last_segment = (
        F.floor((F.col(time_col) + offset) / span) for offset in (-reach, reach)
    )
    block = time_block(df, time_col)
    numbered_df = number_rows(
        df.distinct(), keys, [time_col], "position", block, total="series_length"
    )
    segments_df = numbered_df.withColumn(
        "_stretch", F.explode(F.sequence(first_segment, last_segment))
    )
    return (
        spread(segments_df, *keys, "_stretch")
        .groupBy(*keys, "_stretch")
        .applyInArrow(process_segment, output_schema)
    )
