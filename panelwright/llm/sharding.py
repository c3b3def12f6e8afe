"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record always hashes to the same slot. Rebalancing, or changing the number of shards, reassigns
as few slots as possible. Records are processed only by built-in Spark functions; only the per-slot
totals, whose number is fixed, are collected to the driver.
"""

import bisect
import heapq
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.session import choose_partition_count
from panelwright.sources import files
from panelwright.sources.ledger import Ledger

VIRTUAL_SLOTS = 4096
MAX_VIRTUAL_SLOTS = 2**20


class SlotLoads(NamedTuple):
    """Total size in bytes and record count of each virtual slot."""

    sizes: list[int]
    records: list[int]


class ShardSet(NamedTuple):
    """One stored version: the slot-to-shard map (``owners``) and the sharded records."""

    version: int
    shards: int
    owners: list[int]
    records: DataFrame


def write_shards(
    df: DataFrame,
    folder: str,
    num_shards: int,
    key_cols: Sequence[str],
    size_col: Column,
    virtual_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> ShardSet:
    """Write ``df`` as the next version in ``folder``, in shards balanced by ``size_col``.

    The first version fixes the number of ``virtual_slots``; allow a few dozen per shard. Later
    versions update the previous slot map until every shard is within ``tolerance`` of the mean
    size, as far as slot granularity allows. Commits are atomic, and earlier versions stay readable.

    Adds the columns ``virtual_slot``, ``shard`` and ``position`` (zero-based within each shard),
    replacing any input columns with those names. A null key is hashed like any other value and a
    null size counts as 0. Records with the same key, such as duplicate rows, share a slot and get
    consecutive positions, so the key should be nearly unique. Records are never split, regardless
    of size. An empty input produces a version with a slot map and no records.
    """
    if not 1 <= num_shards <= virtual_slots <= MAX_VIRTUAL_SLOTS:
        raise ValueError(
            f"Expected 1 <= shards <= virtual_slots <= {MAX_VIRTUAL_SLOTS}"
        )
    spark = df.sparkSession
    commit_log = Ledger(spark, folder)
    previous = read_shards(spark, folder) if commit_log.entries() else None
    owners = previous.owners if previous else [None] * virtual_slots
    version = previous.version + 1 if previous else 1

    slot_col = F.pmod(F.xxhash64(*key_cols), F.lit(len(owners))).cast("int")
    loads = compute_slot_loads(df, slot_col, size_col, len(owners))
    owners = rebalance(owners, loads.sizes, num_shards, tolerance)
    sharded_df = _place(df, slot_col, key_cols, owners, loads)
    with commit_log.commit(f"v{version}") as path:
        sharded_df.write.partitionBy("shard").parquet(
            f"{path}/records", compression="zstd"
        )
        slot_map = {"version": version, "shards": num_shards, "owners": owners}
        files.write_json(spark, f"{path}/slot_map.json", slot_map)
        files.write_json(spark, f"{path}/schema.json", sharded_df.schema.jsonValue())
    return read_shards(spark, folder, version)


def read_shards(
    spark: SparkSession, folder: str, version: int | None = None
) -> ShardSet:
    """Read the given version of the shards in ``folder``, defaulting to the latest."""
    commit_log = Ledger(spark, folder)
    entry = commit_log.latest() if version is None else commit_log.find(f"v{version}")
    if entry is None:
        raise FileNotFoundError(f"{folder} has no version {version}")
    schema = StructType.fromJson(files.read_json(spark, f"{entry.path}/schema.json"))
    df = spark.read.schema(schema).parquet(f"{entry.path}/records")
    return ShardSet(**files.read_json(spark, f"{entry.path}/slot_map.json"), records=df)


def compute_slot_loads(
    df: DataFrame, slot_col: Column, size_col: Column, num_slots: int
) -> SlotLoads:
    """Compute the total size and record count for each of the ``num_slots`` slots."""
    loads = SlotLoads([0] * num_slots, [0] * num_slots)
    for slot, total, count in (
        df.groupBy(slot_col).agg(F.sum(size_col), F.count("*")).collect()
    ):
        loads.sizes[slot], loads.records[slot] = total or 0, count
    return loads


def rebalance(
    owners: Sequence[int | None],
    sizes: Sequence[int],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Return the slot-to-shard map rebalanced across ``num_shards`` shards.

    Slots that are unassigned or belong to a removed shard go to the least loaded shard, largest
    first. Slots then move from the most to the least loaded shard while either is outside the
    tolerance and the move reduces the imbalance.
    """
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    unassigned = []
    for slot, owner in enumerate(owners):
        (shard_slots[owner] if owner in range(num_shards) else unassigned).append(
            (sizes[slot], slot)
        )
    totals = [sum(size for size, _ in slots) for slots in shard_slots]
    load_heap = sorted(
        (totals[shard], len(shard_slots[shard]), shard) for shard in range(num_shards)
    )
    for size, slot in sorted(unassigned, reverse=True):
        shard = load_heap[0][2]
        shard_slots[shard].append((size, slot))
        totals[shard] += size
        heapq.heapreplace(load_heap, (totals[shard], len(shard_slots[shard]), shard))

    shard_slots = [sorted(slots) for slots in shard_slots]
    mean = sum(totals) / num_shards
    while True:
        source = totals.index(max(totals))
        target = totals.index(min(totals))
        excess = totals[source] - mean
        deficit = mean - totals[target]
        if max(excess, deficit) <= tolerance * mean:
            break
        # Pick the largest slot that pushes neither shard past the mean, falling back to the
        # smallest non-empty slot.
        best_fit_idx = (
            bisect.bisect_right(
                shard_slots[source], (min(excess, deficit), len(owners))
            )
            - 1
        )
        move_idx = max(
            best_fit_idx, bisect.bisect_right(shard_slots[source], (0, len(owners)))
        )
        size = shard_slots[source][move_idx][0]
        if size >= totals[source] - totals[target]:
            break
        bisect.insort(shard_slots[target], shard_slots[source].pop(move_idx))
        totals[source] -= size
        totals[target] += size

    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
    }
    return [slot_to_shard[slot] for slot in range(len(owners))]


def _place(
    df: DataFrame,
    slot_col: Column,
    key_cols: Sequence[str],
    owners: Sequence[int],
    loads: SlotLoads,
) -> DataFrame:
    """Range-partition the slots evenly across tasks and assign each record a shard and position."""
    num_tasks = choose_partition_count(df)
    total_load = sum(loads.sizes) + sum(loads.records) + 1
    slot_offsets = [0] * len(owners)
    slot_to_task = [0] * len(owners)
    shard_counts = dict.fromkeys(owners, 0)
    cumulative_load = 0
    for owner, slot in sorted(zip(owners, range(len(owners)))):
        slot_offsets[slot], slot_to_task[slot] = (
            shard_counts[owner],
            cumulative_load * num_tasks // total_load,
        )
        shard_counts[owner] += loads.records[slot]
        cumulative_load += loads.sizes[slot] + loads.records[slot]

    def lookup_by_slot(values: Sequence[int], dtype: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"array<{dtype}>")[
            F.col("virtual_slot")
        ]

    slot_window = Window.partitionBy("shard", "virtual_slot", "task")
    rank = F.row_number().over(
        slot_window.orderBy(*(F.col("record")[name] for name in key_cols))
    )
    added_cols = ["virtual_slot", "position", "shard"]
    input_cols = [
        F.col("record")[name].alias(name) for name in df.drop(*added_cols).columns
    ]
    return (
        df.select(F.struct("*").alias("record"), slot_col.alias("virtual_slot"))
        .withColumns(
            {
                "shard": lookup_by_slot(owners, "int"),
                "task": lookup_by_slot(slot_to_task, "int"),
            }
        )
        .repartitionById(num_tasks, "task")
        .withColumn("position", lookup_by_slot(slot_offsets, "long") + rank - 1)
        .select(*input_cols, *added_cols)
    )
