"""Numeric tables stored as many small CSV files in Hive-style partitions (``id=7/label=P50``).

Spark's built-in writer commits such files one at a time, and its reader lists them all in a single
process. Here each task writes its files directly and records them in a manifest, which other tasks
use to read them back.
"""

import csv
import io
import itertools
from collections.abc import Iterator, Sequence
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.session import materialize, choose_partition_count
from panelwright.sources.files import create_empty_dir, task_file

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_FILES_PER_BATCH = 4096
_BYTES_PER_BATCH = 4 * 2**20
_MAX_LINES_PER_FILE = 2**15
_KEY_TYPE = pa.list_(pa.string())


def write_partitioned_csv(
    df: DataFrame, keys: Sequence[str], sort_col: str, path: str
) -> DataFrame:
    """Write CSV to a new directory, partitioned by ``keys``, and return the rows as read back.

    Each partition is sorted by ``sort_col``. Large partitions are split into multiple files whose
    names sort in the same order.
    """
    num_partitions = choose_partition_count(df)
    uri = create_empty_dir(df.sparkSession, path)
    value_schema = df.drop(*keys).schema
    sorted_df = df.repartitionByRange(
        num_partitions, *keys, sort_col
    ).sortWithinPartitions(*keys, sort_col)
    lines_df = sorted_df.select(
        F.array(*(F.col(key).cast("string") for key in keys)).alias("key"),
        F.to_csv(F.struct(*value_schema.names)).alias("line"),
    )
    manifest_df = materialize(_write_lines(lines_df, value_schema.names, keys, uri))
    parsed_df = _read_rows(
        manifest_df.repartition(num_partitions, "file"), value_schema, uri
    )
    key_cols = (
        F.col("key")[i].cast(df.schema[k].dataType).alias(k) for i, k in enumerate(keys)
    )
    return parsed_df.select(*key_cols, "row.*").select(*df.columns)


def _iter_lines_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[str | None], bytes]]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["key_text"]).run_ends.to_pylist()
        lines = batch["line"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        for start, end in itertools.pairwise([0, *run_ends]):
            yield from zip(
                itertools.repeat(batch["key"][start].as_py()), lines[start:end]
            )


def _write_lines(
    lines_df: DataFrame, columns: Sequence[str], keys: Sequence[str], uri: str
) -> DataFrame:
    """Write pre-sorted lines and return a manifest with each file's ``key`` and ``file`` name."""
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="").writerow(columns)
    header = header_buffer.getvalue().encode()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, str]]:
        partition_id = TaskContext.get().partitionId()
        for key, group in itertools.groupby(_iter_lines_by_key(batches), itemgetter(0)):
            escaped_values = (
                quote(value, safe="") if value else _NULL_PARTITION_VALUE
                for value in key
            )
            partition_dir = "/".join(map("{}={}".format, keys, escaped_values))
            for file_index, file_rows in enumerate(
                itertools.batched(group, _MAX_LINES_PER_FILE)
            ):
                file_name = (
                    f"{partition_dir}/part-{partition_id:05d}-{file_index:05d}.csv"
                )
                with task_file(uri, file_name) as stream:
                    stream.write(
                        b"\n".join([header, *map(itemgetter(1), file_rows), b""])
                    )
                yield key, file_name

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_rows in itertools.batched(write_files(batches), _FILES_PER_BATCH):
            file_keys, file_names = zip(*manifest_rows)
            yield pa.record_batch(
                {"key": pa.array(file_keys, _KEY_TYPE), "file": pa.array(file_names)}
            )

    keyed_df = lines_df.withColumn("key_text", F.to_json("key"))
    return keyed_df.mapInArrow(write_partition, "key array<string>, file string")


def _read_rows(manifest_df: DataFrame, schema: StructType, uri: str) -> DataFrame:
    """Read the files in a ``_write_lines`` manifest into a ``key`` and parsed ``row`` per line."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = FileSystem.from_uri(uri)
        for batch in batches:
            lines, file_indices, num_bytes = [], [], 0
            for file_index, file_name in enumerate(batch["file"].to_pylist()):
                with filesystem.open_input_file(f"{base_dir}/{file_name}") as stream:
                    content = stream.read()
                file_lines = content.splitlines()[1:]
                lines += file_lines
                file_indices += [file_index] * len(file_lines)
                num_bytes += len(content)
                if num_bytes >= _BYTES_PER_BATCH or file_index == len(batch) - 1:
                    line_array = pa.array(lines, pa.string())
                    yield pa.record_batch(
                        {"key": batch["key"].take(file_indices), "line": line_array}
                    )
                    lines, file_indices, num_bytes = [], [], 0

    row = F.from_csv("line", schema.toDDL(), {"mode": "FAILFAST"}).alias("row")
    return manifest_df.mapInArrow(
        read_partition, "key array<string>, line string"
    ).select("key", row)
