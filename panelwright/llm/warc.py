"""Read and write web pages as dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, which allows random access by offset. Content common to
the records goes in a compression dictionary, stored in a skippable frame that starts each archive.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.llm.frames import skew_safe_join, bounded_sample
from panelwright.llm.warc_records import (
    build_record,
    build_dictionary_frame,
    parse_archive,
)
from panelwright.session import materialize
from panelwright.sources.files import create_empty_dir, task_file

DICTIONARY_BYTES = 110 * 2**10
# The dictionary is trained on a sample of truncated records, at most 32 MB in total.
SAMPLE_RECORDS = 2_000
SAMPLE_RECORD_BYTES = 16 * 2**10

_INDEX_SCHEMA = "page_id long, archive string, offset long, length long"
_RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string, refers_to long,
    refers_to_record string, payload_bytes long, payload_digest string, payload binary"""
_RECORDS_PER_BATCH = 512


class _ArchiveWriter(NamedTuple):
    """Writes one partition of pages to WARC archives."""

    folder_uri: str
    date: str
    dictionary: bytes
    level: int
    archive_bytes: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write archives, rolling over at ``archive_bytes``, and yield the index rows of each."""
        frames = self._frames(batches)
        for archive_number, first_frame in enumerate(frames):
            filename = f"part-{TaskContext.get().partitionId():05d}-{archive_number:04d}.warc.zst"
            index_rows = []
            with task_file(self.folder_uri, filename) as out:
                out.write(build_dictionary_frame(self.dictionary))
                for page_id, frame in chain([first_frame], frames):
                    index_rows.append((page_id, filename, out.tell(), len(frame)))
                    out.write(frame)
                    if out.tell() >= self.archive_bytes:
                        break
            columns = [pa.array(column) for column in zip(*index_rows)]
            yield pa.record_batch(columns, ["page_id", "archive", "offset", "length"])

    def _frames(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        dictionary = (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True
        )
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                for page in batch.slice(start, _RECORDS_PER_BATCH).to_pylist():
                    yield page["page_id"], compressor.compress(
                        build_record(self.date, **page)
                    )


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 3,
    archive_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response record and the others as revisit records that refer to it. Returns
    the index (``page_id``, ``archive``, and the frame's ``offset`` and ``length``), which is also
    stored under ``_index`` once all archives are complete.

    Archives are committed atomically and task retries are idempotent, so losing an executor leaves
    no partial or duplicate archives.

    Null html becomes an empty payload, a null url becomes ``urn:page:<id>``, and characters that
    are invalid in a header are percent-encoded. Records are never split, even if larger than
    ``archive_bytes``. Duplicate rows each get a record of the same type, and rows with a null id
    are dropped. An empty input produces no archives, and an input too small to train a dictionary
    produces archives without one. Other columns are ignored. Raises ``FileExistsError`` if
    ``folder`` is not empty.
    """
    spark = pages_df.sparkSession
    folder_uri = create_empty_dir(spark, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages_df = pages_df.where(F.col("page_id").isNotNull())
    pages_df = pages_df.select(F.col("page_id").cast("long"), "url", payload)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(
        folder_uri,
        date,
        _train_dictionary(pages_df, date),
        compression_level,
        archive_bytes,
    )

    records_df = _with_revisit_targets(pages_df, min_revisit_bytes)
    sorted_df = records_df.sortWithinPartitions("page_id", "url", "payload")
    sorted_df.mapInArrow(writer.write, _INDEX_SCHEMA).write.parquet(
        f"{folder}/_index/rows"
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/_index/rows")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all ``.warc.zst`` files in ``folder``.

    ``payload_bytes`` and the hexadecimal SHA-1 ``payload_digest`` describe the full payload, which
    is stored only in response records. A revisit has that response's page id in ``refers_to`` and
    its record id in ``refers_to_record``. Each task loads one compressed archive at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in chain.from_iterable(batch["content"] for batch in batches):
            source = pa.BufferReader(content.as_buffer())
            for records in batched(parse_archive(source), _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    archives_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.zst")
    return archives_df.select("content").mapInArrow(parse_batches, _RECORD_SCHEMA)


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from the output of ``read_warc``.

    Revisit records take their html from the response they refer to.
    """
    responses_df = records_df.where(F.col("record_type") == "response")
    revisits_df = records_df.where(F.col("record_type") == "revisit")
    revisits_df = materialize(revisits_df.select("page_id", "url", "refers_to_record"))
    payloads_df = responses_df.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    referenced_ids_df = revisits_df.select("refers_to_record").distinct()
    payloads_df = payloads_df.join(
        referenced_ids_df, "refers_to_record"
    ).dropDuplicates(["refers_to_record"])
    resolved_df = skew_safe_join(
        revisits_df, materialize(payloads_df), ["refers_to_record"], "page_id", "left"
    )
    columns = ["page_id", "url", F.col("payload").cast("string").alias("html")]
    return responses_df.select(*columns).union(resolved_df.select(*columns))


def _with_revisit_targets(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original_id`` and ``original_url`` to pages that duplicate another page's payload.

    If payloads are shuffled at all, the shuffle key includes the page id.
    """
    digest = F.when(F.length("payload") >= min_bytes, F.unhex(F.sha2("payload", 256)))
    hashed_df = pages_df.withColumn("digest", digest)
    candidates_df = materialize(hashed_df.select("page_id", "url", "digest")).where(
        "digest IS NOT NULL"
    )
    page_ref = F.struct(
        F.col("page_id").alias("original_id"), F.col("url").alias("original_url")
    )
    max_page_ref = F.max(page_ref)
    groups_df = candidates_df.groupBy("digest").agg(
        max_page_ref.alias("last"), F.min("page_id").alias("first_id")
    )
    originals_df = groups_df.where("first_id < last.original_id").select(
        "digest", "last.*"
    )
    duplicates_df = skew_safe_join(
        candidates_df.drop("url"), originals_df, ["digest"], "page_id"
    )
    revisits_df = materialize(duplicates_df.where("page_id < original_id").distinct())
    return hashed_df.join(revisits_df, ["page_id", "digest"], "left").drop("digest")


def _train_dictionary(pages_df: DataFrame, date: str) -> bytes:
    truncated_df = pages_df.withColumns(
        {
            name: F.substring(name, 1, SAMPLE_RECORD_BYTES // 2)
            for name in ("url", "payload")
        }
    )
    samples = sorted(
        build_record(date, page_id, url, bytes(payload))
        for page_id, url, payload in bounded_sample(
            truncated_df, "page_id", SAMPLE_RECORDS
        ).collect()
    )
    # Every archive embeds the dictionary, so scale its size down for a small corpus.
    dictionary_size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 20)
    try:
        return zstandard.train_dictionary(
            dictionary_size, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""
