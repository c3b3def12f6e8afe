"""Compute an exponential moving average (EMA) with a parallel prefix scan.

Each row updates the EMA with the affine map ``keep * previous + add``, and affine maps compose.
Each block of a series is therefore reduced to a single map, a scan over those maps gives every
block's initial EMA, and all blocks are then expanded in parallel from their initial values.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelwright.functions.numeric import finite_or_null
from panelwright.operators.series import pack_blocks


def _scan_affine_maps(df: DataFrame, output_col: str) -> DataFrame:
    """Apply each partition's ``keep``/``add`` maps in row order; a ``keep`` of 0 resets the scan."""
    passthrough_cols = [
        column for column in df.columns if column not in ("keep", "add")
    ]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_value = 0.0
        for batch in batches:
            slope = np.array(batch["keep"])
            intercept = np.array(batch["add"])
            intercept[0] += slope[0] * last_value
            # Hillis-Steele scan: each pass doubles the number of rows composed into each map.
            for exponent in range((len(intercept) - 1).bit_length()):
                shift = 2**exponent
                intercept[shift:] += slope[shift:] * intercept[:-shift]
                slope[shift:] = slope[shift:] * slope[:-shift]
            last_value = intercept[-1]
            yield batch.select(passthrough_cols).append_column(
                output_col, pa.array(intercept)
            )

    schema = StructType(
        [*df.select(*passthrough_cols).schema, StructField(output_col, DoubleType())]
    )
    return df.mapInArrow(scan_partition, schema)


def _build_affine_map(slope: Column, intercept: Column) -> Column:
    return F.struct(slope.alias("keep"), intercept.alias("add"))


def _compose_affine_maps(first: Column, second: Column) -> Column:
    return _build_affine_map(
        first["keep"] * second["keep"], first["add"] * second["keep"] + second["add"]
    )


def _compute_block_initial_ema(
    blocks: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return each block's initial EMA (``entry``) and its series' first non-null time (``since``)."""
    observations = F.filter(
        F.arrays_zip(time_col, "x"), lambda row: row["x"].isNotNull()
    )
    summaries = blocks.select(
        *keys,
        "block",
        F.aggregate(
            "maps", _build_affine_map(F.lit(1.0), F.lit(0.0)), _compose_affine_maps
        ).alias("whole"),
        F.get(observations, 0).alias("first"),
    )
    series_window = Window.partitionBy(*keys)
    first_observation = F.min("first").over(series_window)
    previous_map = F.lag("whole").over(series_window.orderBy("block"))
    # Seeding with the first value is equivalent to the EMA having been constant at it until then.
    block_maps = summaries.select(
        *keys,
        "block",
        first_observation[time_col].alias("since"),
        F.coalesce(previous_map["keep"], F.lit(0.0)).alias("keep"),
        F.coalesce(previous_map["add"], first_observation["x"], F.lit(0.0)).alias(
            "add"
        ),
    )
    return _scan_affine_maps(block_maps.sortWithinPartitions(*keys, "block"), "entry")


def compute_ema(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    decay: float,
    restart: Column,
) -> DataFrame:
    """Compute ``ema = decay * previous + (1 - decay) * value`` for every distinct row.

    The EMA is null until a series' first value and is seeded with that value. It resets to the
    current value wherever ``restart`` is true. Missing values leave it unchanged.
    """

    def build_row_map(x: Column, is_restart: Column) -> Column:
        slope = F.when(x.isNull(), 1.0).when(is_restart, 0.0).otherwise(decay)
        return _build_affine_map(slope, F.coalesce((1 - slope) * x, F.lit(0.0)))

    inputs = df.select(
        *keys, time_col, finite_or_null(value_col).alias("x"), restart.alias("restart")
    )
    packed = pack_blocks(inputs, keys, time_col, ["x", "restart"])
    blocks = packed.withColumn("maps", F.zip_with("x", "restart", build_row_map))
    seeded = blocks.join(
        _compute_block_initial_ema(blocks, keys, time_col).hint("shuffle_hash"),
        [*keys, "block"],
    )

    # Start each block from its initial EMA, regardless of which row precedes it in the partition.
    first_row_map = _compose_affine_maps(
        _build_affine_map(F.lit(0.0), F.col("entry")), F.col("map")
    )
    row_maps = (
        seeded.select("*", F.posexplode("maps").alias("place", "map"))
        .withColumn(
            "map", F.when(F.col("place") == 0, first_row_map).otherwise(F.col("map"))
        )
        .select(*keys, F.get(time_col, "place").alias(time_col), "since", "map.*")
    )
    ema = F.when(F.col(time_col) >= F.col("since"), F.col("ema"))
    return _scan_affine_maps(row_maps, "ema").select(*keys, time_col, ema.alias("ema"))
