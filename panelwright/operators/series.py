"""Pack time series into arrays of bounded size.

A *block* is a contiguous segment of one series, stored as one time-ordered array per column. A
*chunk* holds the rows for a range of consecutive examples, so adjacent chunks overlap by up to
the example length minus one row.

Materializing examples would duplicate each row once per example that contains it. Instead, chunks
are shuffled, stored and sent to Python, and the consuming task slices the examples from them. A
long series is split into many chunks, which can be processed in parallel.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelwright.config import ExampleShape
from panelwright.functions.numeric import integer_divide, integer_range
from panelwright.operators.ordering import time_block
from panelwright.session import spread

CHUNK_ROWS = 1024


def get_array_columns(df: DataFrame) -> list[str]:
    """Return the names of the array-typed columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def pack_blocks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    step: float = 1,
) -> DataFrame:
    """Pack rows into ``block``, ``n_rows`` and an array for ``time_col`` and each of ``columns``.

    Rows are deduplicated before the shuffle. Null values keep their position in the arrays, but
    rows with a null key belong to no series and are dropped.
    """
    names = list(dict.fromkeys([time_col, *columns]))
    distinct_rows = F.collect_set(F.struct(*names))
    valid_df = functools.reduce(DataFrame.where, map(F.isnotnull, keys), df)
    blocks = valid_df.groupBy(*keys, time_block(df, time_col, step).alias("block")).agg(
        F.size(distinct_rows).alias("n_rows"),
        F.sort_array(distinct_rows).alias("_rows"),
    )
    return blocks.select(
        *keys, "block", "n_rows", *(F.col("_rows")[n].alias(n) for n in names)
    )


def unpack_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode blocks back into rows. This is the inverse of ``pack_blocks``."""
    return blocks.select(*keys, F.inline(F.arrays_zip(*get_array_columns(blocks))))


def _concat_arrays(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    columns = get_array_columns(df)
    grouped = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(order_col, *columns))).alias("_pieces")
    )
    return grouped.select(
        *keys, *(F.flatten(F.col("_pieces")[c]).alias(c) for c in columns)
    )


def collect_full_series(
    blocks: DataFrame, keys: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Return one row per series with at least ``min_rows`` rows, for tools that need full series.

    Each series must fit in a single row. This library's jobs use ``build_chunks`` instead.
    """
    columns = get_array_columns(blocks)
    n_rows = F.size(columns[0]).cast("long").alias("n_rows")
    series = _concat_arrays(blocks, keys, "block").select(*keys, n_rows, *columns)
    return series.filter(F.col("n_rows") >= min_rows)


def example_count(n_rows: Column, shape: ExampleShape) -> Column:
    """Return the number of examples in a series of ``n_rows`` rows."""
    n_windows = F.greatest(n_rows - (shape.length - 1), F.lit(0))
    return integer_divide(
        n_windows + (shape.stride - 1 if shape.keep_last else 0), shape.stride
    )


def examples_per_chunk(shape: ExampleShape) -> int:
    """Return the number of examples per chunk. The last chunk of a series may have fewer."""
    return max(1, CHUNK_ROWS // shape.stride)


def _add_block_offsets(
    blocks: DataFrame, keys: Sequence[str], shape: ExampleShape
) -> DataFrame:
    """Add each block's row range ``[_start, _end)`` and its series' example count ``_examples``."""
    series_window = Window.partitionBy(*keys)
    end = F.sum("n_rows").over(series_window.orderBy("block"))
    offsets = blocks.select(
        *keys,
        "block",
        (end - F.col("n_rows")).alias("_start"),
        end.alias("_end"),
        example_count(F.sum("n_rows").over(series_window), shape).alias("_examples"),
    )
    # Use a shuffle hash join so the blocks keep their partitioning and only offsets are shuffled.
    eligible_offsets = offsets.filter(F.col("_examples") > 0).hint("shuffle_hash")
    return blocks.join(eligible_offsets, [*keys, "block"])


def _assign_blocks_to_chunks(blocks: DataFrame, shape: ExampleShape) -> DataFrame:
    """Replicate each block once per chunk that has an example overlapping it."""
    per_chunk = examples_per_chunk(shape)
    lookback_start = F.greatest(F.col("_start") - shape.length + shape.stride, F.lit(0))
    earliest = integer_divide(lookback_start, shape.stride)
    latest = F.least(
        integer_divide(F.col("_end") - 1, shape.stride), F.col("_examples") - 1
    )
    chunks = integer_range(
        integer_divide(earliest, per_chunk), integer_divide(latest, per_chunk)
    )

    first_example = F.col("_chunk") * per_chunk
    n_examples = F.least(F.col("_examples") - first_example, F.lit(per_chunk))
    exploded = blocks.withColumn("_chunk", F.explode(chunks))
    return exploded.withColumns(
        {"first_example": first_example, "n_examples": n_examples}
    )


def build_chunks(
    blocks: DataFrame, keys: Sequence[str], shape: ExampleShape
) -> DataFrame:
    """Regroup blocks into chunks with ``first_example``, ``n_examples`` and the array columns.

    Example ``first_example + i`` starts at element ``i * stride``. Examples are row-based windows,
    so they span gaps in time. A series too short for one example produces no chunks.
    """
    assigned = _assign_blocks_to_chunks(_add_block_offsets(blocks, keys, shape), shape)

    last_example = F.col("first_example") + F.col("n_examples") - 1
    slice_start = F.greatest("_start", F.col("first_example") * shape.stride)
    slice_end = F.least("_end", last_example * shape.stride + shape.length)
    offset = (slice_start - F.col("_start") + 1).cast("int")
    size = (slice_end - slice_start).cast("int")
    arrays = (
        F.slice(name, offset, size).alias(name) for name in get_array_columns(blocks)
    )

    chunk_keys = [*keys, "first_example"]
    slices = assigned.filter(size > 0).select(
        *chunk_keys, "n_examples", "block", *arrays
    )
    return _concat_arrays(
        spread(slices, *chunk_keys), [*chunk_keys, "n_examples"], "block"
    )
