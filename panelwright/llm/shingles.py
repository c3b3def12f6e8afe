"""Count every word shingle in a corpus and profile each document by its shared shingles.

Shingles that occur in exactly the same documents are interchangeable in a set-similarity join, so
they are grouped into a *bundle*. A bundle's *weight* is its shingle count and its *frequency* is
its document count. Most shingles occur once and are only counted, and a shared passage collapses
to one bundle, so profiles are far smaller than the texts but still give every intersection size.

Texts are read once and are not shuffled between stages. Each block of texts pre-aggregates its
shingles before hash-partitioning them into buckets, so even a shingle found in a third of the
corpus is sent to its bucket only once per block. Each shingle is tagged with a *holder* id, which
identifies the document, or the group of documents in the block, that contains it. The buckets then
send each block the bundles for its holders.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from panelwright.llm.arrays import (
    lengths_to_offsets,
    assign_buckets,
    get_task_id_offset,
    frees_memory,
    hash_ngrams,
    hash_words,
    list_array,
    pack_arrays,
    find_run_starts,
    splitmix64,
    slices,
    split_words,
    unpack_arrays,
)
from panelwright.llm.frames import select_document_texts, get_shuffle_partitions
from panelwright.session import repartition_for_parsing, spread, choose_partition_count

BLOCK_BYTES = 8 * 2**20

_BUCKETS_PER_PARTITION = 8
_MIN_BUCKETS = 256
# Each block sends a ``packet`` per bucket and routes its ``documents`` metadata through one bucket.
_MESSAGE_SCHEMA = "block long, bucket int, packet binary, documents binary"
_SHINGLE_PROFILE_SCHEMA = """doc_id long, n_shingles long, fingerprint binary,
    bundles array<struct<bundle: long, frequency: long, weight: long>>"""
# Array dtypes for block-to-bucket packets, bucket-to-block packets and document metadata.
_SHINGLE_DTYPES = (np.uint64, np.uint32, np.uint32)
_BUNDLE_DTYPES = (np.uint32, np.uint64, np.int64, np.int64)
_DOCUMENT_DTYPES = (np.int64, np.int64, np.uint8, np.int64, np.uint32)


class _ShingleBundler:
    """Groups (shingle, holder) pairs by shingle, then bundles shared shingles by holder set."""

    def __init__(
        self, shingles: np.ndarray, holders: np.ndarray, documents: np.ndarray
    ) -> None:
        order = np.argsort(shingles)
        shingles = shingles[order]
        holders = holders[order]
        starts = find_run_starts(shingles)
        self.shingles = shingles[starts]
        self.first_holders = holders[starts]
        self.frequencies = np.add.reduceat(documents[order], starts, dtype=np.int64)
        self.shared = np.flatnonzero(self.frequencies > 1)

        counts = np.diff(starts, append=len(shingles))
        member_indices = _spans(starts[self.shared], counts[self.shared])
        member_offsets = lengths_to_offsets(counts[self.shared])
        signatures = np.add.reduceat(
            splitmix64(holders[member_indices]), member_offsets[:-1]
        )
        self.signatures, first_indices, self.bundles, self.weights = np.unique(
            signatures, return_index=True, return_inverse=True, return_counts=True
        )
        self.examples = self.shared[first_indices]
        self.member_bundles = np.repeat(
            np.arange(len(first_indices)), counts[self.examples]
        )
        self.member_holders = holders[
            _spans(starts[self.examples], counts[self.examples])
        ]


def compute_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``n``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``n`` words yields a single shingle
    of all its words, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    shingles = hash_ngrams(word_hashes, n)
    shingle_sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= n:
            sorted_shingles = np.sort(shingles[start : end - n + 1])
            shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
        else:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def build_shingle_profiles(
    documents: DataFrame, n: int, min_shared_percent: int
) -> DataFrame:
    """Build a profile of each document's set of ``n``-word shingles.

    Returns ``doc_id``, ``n_shingles``, a 128-bit ``fingerprint`` of the set, and its ``bundles``.
    ``bundles`` is empty if shared shingles make up less than ``min_shared_percent`` of the set.
    """
    num_buckets = max(
        _MIN_BUCKETS, _BUCKETS_PER_PARTITION * get_shuffle_partitions(documents)
    )

    @frees_memory
    def partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        holder_offset = get_task_id_offset()
        for block in slices(batches, BLOCK_BYTES):
            messages, num_holders = _partition_block(
                block, n, num_buckets, holder_offset
            )
            holder_offset += num_holders
            yield from messages.to_batches()

    def build_block_profiles(letters: pa.Table) -> pa.Table:
        return _profile_block(letters, min_shared_percent)

    # Sort so that a retried task produces the same blocks and holder ids.
    texts_df = repartition_for_parsing(
        select_document_texts(documents)
    ).sortWithinPartitions("doc_id", "text")
    return (
        texts_df.mapInArrow(partition_shingles, _MESSAGE_SCHEMA)
        .repartitionById(choose_partition_count(texts_df), "bucket")
        .groupBy("bucket")
        .applyInArrow(_bundle_bucket, _MESSAGE_SCHEMA)
        .transform(spread, "block")
        .groupBy("block")
        .applyInArrow(build_block_profiles, _SHINGLE_PROFILE_SCHEMA)
    )


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` for each start and count."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def _pack_runs(
    starts: np.ndarray, dtypes: Sequence[type], *columns: np.ndarray
) -> pa.Array:
    """Split ``columns`` at ``starts`` and serialize each run as one packet."""
    column_runs = (
        np.split(column.astype(dtype), starts)[1:]
        for column, dtype in zip(columns, dtypes)
    )
    return pa.array([pack_arrays(*run) for run in zip(*column_runs)], pa.binary())


def _unpack_all(
    packets: pa.ChunkedArray, dtypes: Sequence[type]
) -> tuple[np.ndarray, ...]:
    """Deserialize packets, returning their entry counts followed by the concatenated columns."""
    unpacked = [unpack_arrays(packet.as_py(), *dtypes) for packet in packets]
    columns = zip([np.empty(0, dtype) for dtype in dtypes], *unpacked)
    return np.array([len(arrays[0]) for arrays in unpacked], np.int64), *map(
        np.concatenate, columns
    )


def _partition_block(
    block: pa.RecordBatch, n: int, num_buckets: int, holder_offset: int
) -> tuple[pa.Table, int]:
    """Partition a block's shingles into buckets, returning the messages and the holder count.

    Holder ids start at ``holder_offset``, with single documents numbered before document groups.
    """
    shingle_sets = [
        hashes
        for chunk in slices([block], 2**20)
        for hashes in compute_shingle_sets(chunk["text"], n)
    ]
    set_sizes = np.array([len(hashes) for hashes in shingle_sets])
    row_ids = np.arange(len(shingle_sets), dtype=np.uint32)
    bundler = _ShingleBundler(
        np.concatenate(shingle_sets),
        np.repeat(row_ids, set_sizes),
        np.ones(set_sizes.sum(), np.uint8),
    )

    holders = bundler.first_holders
    holders[bundler.shared] = len(shingle_sets) + bundler.bundles
    bucket_ids = assign_buckets(bundler.shingles, num_buckets)
    starts = find_run_starts(bucket_ids)
    packets = _pack_runs(
        starts, _SHINGLE_DTYPES, bundler.shingles, holders, bundler.frequencies
    )

    doc_metadata = pack_arrays(
        block["doc_id"].to_numpy(),
        set_sizes,
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.uint8),
        np.concatenate([row_ids, len(shingle_sets) + bundler.member_bundles]),
        np.concatenate([row_ids, bundler.member_holders]),
    )
    metadata_bucket = xxhash.xxh32_intdigest(doc_metadata) % num_buckets
    messages = {
        "block": pa.repeat(holder_offset, len(starts) + 1),
        "bucket": np.append(bucket_ids[starts], metadata_bucket).astype(np.int32),
        "packet": pa.concat_arrays([packets, pa.nulls(1, pa.binary())]),
        "documents": [None] * len(starts) + [doc_metadata],
    }
    return pa.table(messages), len(shingle_sets) + len(bundler.signatures)


def _bundle_bucket(letters: pa.Table) -> pa.Table:
    """Bundle one bucket's shingles and return messages listing each block's holder bundles.

    Weights count only the shingles in this bucket. Document metadata passes through unchanged.
    """
    requests = letters.filter(letters["packet"].is_valid()).sort_by("block")
    counts, shingles, holders, doc_counts = _unpack_all(
        requests["packet"], _SHINGLE_DTYPES
    )
    holder_offsets = requests["block"].to_numpy()
    bundler = _ShingleBundler(
        shingles, np.repeat(holder_offsets, counts) + holders, doc_counts
    )

    order = np.argsort(bundler.member_holders)
    holders = bundler.member_holders[order]
    bundles = bundler.member_bundles[order]
    request_indices = np.searchsorted(holder_offsets, holders, side="right") - 1
    starts = find_run_starts(request_indices)
    bundle_cols = (
        bundler.signatures,
        bundler.frequencies[bundler.examples],
        bundler.weights,
    )
    packets = _pack_runs(
        starts,
        _BUNDLE_DTYPES,
        holders - holder_offsets[request_indices],
        *(col[bundles] for col in bundle_cols),
    )
    responses = requests.take(request_indices[starts]).set_column(2, "packet", packets)
    return pa.concat_tables([responses, letters.filter(letters["packet"].is_null())])


def _profile_block(letters: pa.Table, min_shared_percent: int) -> pa.Table:
    [doc_metadata] = letters["documents"].drop_null().to_pylist()
    doc_ids, set_sizes, fingerprints, holders, row_ids = unpack_arrays(
        doc_metadata, *_DOCUMENT_DTYPES
    )
    _, *columns = _unpack_all(letters["packet"].drop_null(), _BUNDLE_DTYPES)
    names = ["holder", "bundle", "frequency", "weight"]
    holder_bundles = pa.table([column.astype(np.int64) for column in columns], names)
    holder_bundles = holder_bundles.group_by(names[:3], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    holder_bundles = holder_bundles.rename_columns({"weight_sum": "weight"}).sort_by(
        "holder"
    )

    starts, ends = (
        np.searchsorted(holder_bundles["holder"], holders, side)
        for side in ("left", "right")
    )
    cumulative_weights = lengths_to_offsets(holder_bundles["weight"].to_numpy())
    shared_counts = np.bincount(
        row_ids, cumulative_weights[ends] - cumulative_weights[starts]
    )
    bundle_counts = (ends - starts) * (
        100 * shared_counts >= min_shared_percent * set_sizes
    )[row_ids]
    row_order = np.argsort(row_ids)
    doc_bundles = holder_bundles.take(
        _spans(starts[row_order], bundle_counts[row_order])
    )
    entries = pa.StructArray.from_arrays(
        [doc_bundles[name].combine_chunks() for name in names[1:]], names[1:]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": set_sizes,
            "fingerprint": [
                digest.tobytes() for digest in fingerprints.reshape(len(set_sizes), -1)
            ],
            "bundles": list_array(
                entries,
                lengths_to_offsets(
                    np.bincount(row_ids, bundle_counts).astype(np.int64)
                ),
            ),
        }
    )
