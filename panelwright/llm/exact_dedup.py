"""Sort-based exact deduplication: sort by content, then compare adjacent texts in full."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.arrays import get_task_id_offset, frees_memory
from panelwright.llm.frames import (
    skew_safe_join,
    select_document_texts,
    filter_documents,
)
from panelwright.session import materialize

# Length of the text prefix in the range partition key. Bounds the size of the partitioner's sample.
RANGE_KEY_BYTES = 48

# Matches any whitespace sequence except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_RUN_SCHEMA = """doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string,
    open_run long, content binary"""
_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace to single spaces.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest ID in the group),
    ``group_size``, ``kept`` (whether this row is retained) and ``text_sha256`` of the normalized
    text. Equality is checked on the full content, so hash collisions cannot merge groups.

    Rows are range partitioned by a prefix of the normalized text, then by checksum and ID, so
    neither a common prefix nor a very large duplicate group causes partition skew.

    Null texts are treated as empty, and empty texts form one group. Texts are never truncated.
    Duplicate rows each count towards the group size, but only one is kept. Rows with a null ID are
    dropped. Empty input returns an empty result. Extra columns are ignored regardless of name.
    """
    normalized_content = F.regexp_replace(
        "text", _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    sorted_df = (
        select_document_texts(documents)
        .select("doc_id", normalized_content.alias("content"))
        .withColumn("opening", F.substring("content", 1, RANGE_KEY_BYTES))
        .withColumn("checksum", F.xxhash64("content"))
        .repartitionByRange("opening", "checksum", "doc_id")
        .sortWithinPartitions("opening", "checksum", "content", "doc_id")
    )
    runs = materialize(
        sorted_df.mapInArrow(frees_memory(_find_duplicate_runs), _RUN_SCHEMA)
    )
    is_boundary = F.col("open_run").isNotNull()
    return (
        runs.filter(~is_boundary)
        .select(_RESULT_COLUMNS)
        .union(_merge_boundary_runs(runs.filter(is_boundary)))
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, preserving all columns.

    Rows with the same ID are kept or dropped together, then deduplicated on ID and text.
    """
    keep_flags = materialize(find_exact_duplicates(documents).select("doc_id", "kept"))
    kept_df = filter_documents(documents, keep_flags, F.col("kept"))
    has_duplicate_ids = (
        keep_flags.groupBy("doc_id").count().filter("count > 1").count() > 0
    )
    return kept_df.dropDuplicates(["doc_id", "text"]) if has_duplicate_ids else kept_df


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of consecutive rows with identical content in each sorted batch.

    A run at a batch boundary may continue in another batch. It gets an ID in ``open_run``, and its
    first row retains the content so that the runs can be merged later.
    """
    run_id_offset = get_task_id_offset()
    for batch in filter(len, batches):
        content, checksums = batch["content"], batch["checksum"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[True], content_changed])
        run_starts, run_indices = (
            np.flatnonzero(is_run_start),
            np.cumsum(is_run_start) - 1,
        )
        is_boundary = (checksums == checksums[0]) | (checksums == checksums[-1])
        digests = [
            hashlib.sha256(content[start].as_buffer()).hexdigest()
            for start in run_starts
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "keep_id": batch["doc_id"].take(run_starts[run_indices]),
                "group_size": np.bincount(run_indices)[run_indices],
                "kept": is_run_start,
                "text_sha256": pa.array(digests).take(run_indices),
                "open_run": pa.array(run_id_offset + run_indices, mask=~is_boundary),
                "content": content.take(
                    pa.array(
                        run_starts[run_indices], mask=~(is_boundary & is_run_start)
                    )
                ),
            }
        )
        run_id_offset += len(run_starts)


def _merge_boundary_runs(boundary_rows: DataFrame) -> DataFrame:
    """Merge boundary runs with identical content. Each batch has about two boundary runs."""
    runs = boundary_rows.filter(F.col("content").isNotNull())
    groups = runs.groupBy("content").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min("open_run").alias("first_run"),
    )
    merged_runs = skew_safe_join(
        runs.select("open_run", "content"), groups, ["content"], "open_run"
    )
    return (
        boundary_rows.select("doc_id", "kept", "text_sha256", "open_run")
        .join(merged_runs.drop("content"), "open_run")
        .withColumn("kept", F.col("kept") & (F.col("open_run") == F.col("first_run")))
        .select(_RESULT_COLUMNS)
    )
