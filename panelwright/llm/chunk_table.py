"""Tokenize a corpus using a lookup table of its distinct chunks.

If no token spans the boundary between two chunks, such as words, a text's token ids are the
concatenation of its chunks' token ids. Chunks repeat so often that segmenting each distinct chunk
once is far cheaper than segmenting every text.

One row per chunk occurrence would be many times the size of the corpus, so the join is between
blocks of texts and hash buckets of chunks:

1. Each block is dictionary-encoded: it is stored as its distinct chunks plus a dictionary index
   for every position in its texts.
2. The distinct chunks are shuffled to their buckets, so even the most common word is sent only
   once per block. Each bucket segments its distinct chunks and responds to every block with the
   requested token ids.
3. Each block joins the responses back to its positions.

Texts are read once. Blocks are stored in a bucketed table, so positions are never shuffled.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelwright.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    assign_buckets,
    get_task_id_offset,
    frees_memory,
    hash_values,
    list_array,
    pack_arrays,
    release_memory,
    find_run_starts,
    slices,
    to_bytes_and_offsets,
    unpack_arrays,
)
from panelwright.llm.frames import select_document_texts, get_shuffle_partitions
from panelwright.session import (
    repartition_for_parsing,
    create_scratch_dir,
    choose_partition_count,
)

# Splits texts into a flat array of chunks and each text's offsets into that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
# Returns the token ids of each chunk.
Segmenter = Callable[[list[str]], Sequence[Sequence[int]]]

BLOCK_BYTES = 16 * 2**20

_BUCKETS_PER_PARTITION = 4
_CHUNKS_PER_CALL = 4096
_SLICE_BYTES = 2**20
# Each row holds either a block's request to one bucket, or the positions for a slice of its texts.
_BLOCK_SCHEMA = (
    "doc_ids array<long>, positions binary, bucket int, request binary, block long"
)
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


def encode_by_chunks(
    documents: DataFrame,
    splitter: Splitter,
    segmenter: Segmenter,
    block_bytes: int = BLOCK_BYTES,
    finish: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    schema: str = "doc_id long, ids array<int>",
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row with a non-null id.

    Null text is treated as empty. ``finish`` can post-process each output batch into a different
    ``schema`` within the same task, which avoids a second Python worker.
    """
    texts = repartition_for_parsing(select_document_texts(documents))
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(texts)
    num_partitions = choose_partition_count(texts)

    @frees_memory
    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            slices(batches, block_bytes), get_task_id_offset()
        ):
            rows = _dictionary_encode_block(block, splitter, num_buckets)
            yield from rows.append_column(
                "block", pa.repeat(block_id, len(rows))
            ).to_batches()

    def tokenize_bucket(requests: pa.Table) -> pa.Table:
        return _build_responses(requests, segmenter)

    def join_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        release_memory()
        return pa.Table.from_batches(map(finish, _join_by_position(block, responses)))

    blocks = _materialize_bucketed(
        texts.mapInArrow(encode_blocks, _BLOCK_SCHEMA), 2 * num_partitions
    )
    responses = (
        blocks.filter("bucket IS NOT NULL")
        .select("bucket", "block", "request")
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(tokenize_bucket, "asker long, bucket int, answer binary")
    )
    return (
        blocks.filter("bucket IS NULL")
        .select("block", "doc_ids", "positions")
        .groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(join_responses, schema)
    )


def _materialize_bucketed(df: DataFrame, num_partitions: int) -> DataFrame:
    """Materialize a DataFrame as a table bucketed by ``block``."""
    spark = df.sparkSession
    table_name = f"text_blocks_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(
        min(num_partitions, int(spark.conf.get(_MAX_BUCKETS_CONF))), "block"
    )
    # The blobs are already compressed, and a codec would buffer their large pages off-heap.
    path = f"{create_scratch_dir(spark, 'blocks')}/rows"
    writer.saveAsTable(table_name, "parquet", path=path, compression="none")
    bucketed_df = spark.table(table_name)
    # The catalog entry is only needed to declare the bucketing. Dropping it keeps the files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _dictionary_encode_block(
    block: pa.RecordBatch, splitter: Splitter, num_buckets: int
) -> pa.Table:
    """Dictionary-encode a block into position rows and one request row per non-empty bucket.

    A chunk's code is its index in the requests, concatenated in bucket order. Small slices are
    encoded separately first to bound memory usage.
    """
    parts = []
    for batch in slices([block], _SLICE_BYTES):
        chunks, offsets = splitter(batch["text"])
        parts.append(
            (batch["doc_id"].to_numpy(), np.diff(offsets), chunks.dictionary_encode())
        )
    doc_ids, counts, encoded_slices = zip(*parts)
    merged = pa.concat_arrays(
        [encoded.dictionary for encoded in encoded_slices]
    ).dictionary_encode()

    bucket_ids = assign_buckets(hash_values(merged.dictionary), num_buckets).astype(
        np.int32
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    bucket_chunks = (
        to_bytes_and_offsets(merged.dictionary.take(indices))
        for indices in np.split(order, starts)[1:]
    )
    requests = pa.array(
        [pack_arrays(np.diff(offsets), data) for data, offsets in bucket_chunks],
        pa.binary(),
    )

    codes = np.argsort(order).astype(np.int32)[merged.indices.to_numpy()]
    code_maps = np.split(
        codes, np.cumsum([len(encoded.dictionary) for encoded in encoded_slices])
    )
    positions = [
        pack_arrays(slice_counts, code_map[encoded.indices.to_numpy()])
        for slice_counts, encoded, code_map in zip(counts, encoded_slices, code_maps)
    ]
    tables = [
        pa.table({"doc_ids": doc_ids, "positions": positions}),
        pa.table({"bucket": bucket_ids[order[starts]], "request": requests}),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _segment_chunks(chunks: pa.Array, segmenter: Segmenter) -> pa.ListArray:
    counts, token_ids = [], []
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        batch = chunks[start : start + _CHUNKS_PER_CALL].cast(pa.large_string())
        segmented = segmenter(batch.to_numpy(zero_copy_only=False).tolist())
        counts += map(len, segmented)
        token_ids.append(np.fromiter(chain.from_iterable(segmented), np.int32))
    return list_array(np.concatenate(token_ids), lengths_to_offsets(counts))


def _build_responses(requests: pa.Table, segmenter: Segmenter) -> pa.Table:
    """Segment one bucket's distinct chunks and return the token ids for each request."""
    lengths, data = zip(
        *(
            unpack_arrays(blob.as_py(), np.int64, np.uint8)
            for blob in requests["request"]
        )
    )
    chunks = binary_array(
        np.concatenate(data), lengths_to_offsets(np.concatenate(lengths))
    )
    encoded = chunks.dictionary_encode()
    token_lookup = _segment_chunks(encoded.dictionary, segmenter)
    responses = []
    for start, end in pairwise(
        lengths_to_offsets([len(chunk_lengths) for chunk_lengths in lengths])
    ):
        token_ids = token_lookup.take(encoded.indices[start:end])
        responses.append(
            pack_arrays(
                np.diff(token_ids.offsets.to_numpy()), token_ids.flatten().to_numpy()
            )
        )
    return pa.table(
        {"asker": requests["block"], "bucket": requests["bucket"], "answer": responses}
    )


def _join_by_position(block: pa.Table, responses: pa.Table) -> Iterator[pa.RecordBatch]:
    unpacked = (
        unpack_arrays(blob.as_py(), np.int32, np.int32)
        for blob in responses.sort_by("bucket")["answer"]
    )
    counts, values = zip([np.empty(0, np.int32)] * 2, *unpacked)
    token_lookup = list_array(
        np.concatenate(values), lengths_to_offsets(np.concatenate(counts))
    )
    for doc_ids, positions in zip(block["doc_ids"], block["positions"]):
        chunks_per_text, chunk_codes = unpack_arrays(
            positions.as_py(), np.int64, np.int32
        )
        chunk_tokens = token_lookup.take(chunk_codes)
        token_ids = list_array(
            chunk_tokens.values,
            chunk_tokens.offsets.to_numpy()[lengths_to_offsets(chunks_per_text)],
        )
        yield pa.record_batch({"doc_id": doc_ids.values, "ids": token_ids})
