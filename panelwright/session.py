"""Spark session setup, shared scratch storage and partitioning helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from panelwright.sources import files

PACKED_ROW_GROUP_SIZE = 256
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_BYTES_PER_TASK = 16 * 2**20
# Rows take roughly 50 times their on-disk size in a hash table.
_BYTES_PER_HASH_TABLE = 2 * 2**20
_MAX_HASH_TABLES = 2**15
_UNKNOWN_SIZE = 2**62
# Logical plan nodes whose output row count never exceeds their input row count.
_NON_EXPANDING_OPERATORS = frozenset(
    {"Aggregate", "Filter", "Project", "Sort", "Union", "Window"}
)
_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat their stages; these settings let them hit the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect results."""
    conf = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("panelwright").config(map=conf).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    In local mode, fall back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelwright-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    scratch_dir = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )
    filesystem, path = files.resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    if (scoped_dirs := _scoped_scratch_dirs.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so they do not accumulate."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            filesystem, path = files.resolve_hadoop_path(spark, scratch_dir)
            filesystem.cancelDeleteOnExit(path)
            filesystem.delete(path, True)


def build_table_writer(
    rows: DataFrame, partition_by: Sequence[str], packed: bool
) -> DataFrameWriter:
    """Return a writer for Parquet output, using small row groups if ``packed`` is set.

    A packed row stores a segment of a series as arrays. Spark's reader decodes thousands of rows
    from a row group per batch, regardless of array length.
    """
    options = {"parquet.block.row.count.limit": PACKED_ROW_GROUP_SIZE} if packed else {}
    return rows.write.options(**options).partitionBy(*partition_by)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), packed: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table, which survives executor loss, and read it back.

    Downstream queries benefit from column pruning and accurate size statistics.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    build_table_writer(rows, partition_by, packed).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving partitioning and sort order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def _get_plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of ``rows``, or a very large value if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_get_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` is too small to be worth repartitioning."""
    return estimate_input_bytes(rows) <= _get_broadcast_threshold(
        rows
    ) or can_broadcast(rows)


def has_known_size(rows: DataFrame) -> bool:
    """Return whether the plan has only non-expanding operators, so input size bounds its output."""

    def is_non_expanding(plan: JavaObject) -> bool:
        children = plan.children()
        inputs = [children.apply(i) for i in range(children.size())]
        return (
            not inputs
            or plan.nodeName() in _NON_EXPANDING_OPERATORS
            and all(map(is_non_expanding, inputs))
        )

    return is_non_expanding(rows._jdf.queryExecution().optimizedPlan())


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the size of ``rows`` is known and within the broadcast join threshold."""
    size_bytes = _get_plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())
    return size_bytes <= _get_broadcast_threshold(rows) and has_known_size(rows)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        thread_targets = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def choose_partition_count(rows: DataFrame) -> int:
    """Choose one partition per core, or more for large inputs, up to the shuffle partition count."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        max_partitions = max(max_partitions, num_cores)
    return min(
        max(num_cores, estimate_input_bytes(rows) // _BYTES_PER_TASK), max_partitions
    )


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` before a step that is expensive relative to its input size.

    Adaptive query execution (AQE) sizes partitions by bytes read, so it would use too few tasks
    for compact rows that later expand 100x. AQE does not coalesce an explicit partition count.
    """
    return rows.repartition(choose_partition_count(rows), *keys)


def repartition_for_aggregation(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by a subset of the grouping keys before a high-cardinality aggregation.

    Otherwise, map-side partial aggregation holds every row of a scan task in a hash table for
    almost no reduction. The partition count scales with the input to bound each hash table's size.
    """
    input_bytes = estimate_input_bytes(rows)
    min_partitions = (
        min(input_bytes // _BYTES_PER_HASH_TABLE, _MAX_HASH_TABLES)
        if input_bytes < _UNKNOWN_SIZE
        else 0
    )
    return rows.repartition(max(choose_partition_count(rows), min_partitions), *keys)


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition expensive-to-parse documents if the scan would leave cores idle.

    Tiny inputs are not worth the shuffle, and large ones are already read with enough partitions.
    """
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        2**20 < estimate_input_bytes(documents) < num_cores * _BYTES_PER_TASK
    )
    return documents.repartition(num_cores) if needs_repartition else documents
