"""Tokenize documents and pack them into training sequences, splitting only oversized ones."""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelwright.llm.arrays import binary_array, lengths_to_offsets, split_words
from panelwright.llm.chunk_table import encode_by_chunks
from panelwright.llm.frames import get_shuffle_partitions
from panelwright.llm.packing_plan import PlacementRun, plan_packing
from panelwright.operators.ordering import number_rows
from panelwright.session import materialize

# Limits the size of the packing plan, which has a few runs per possible piece length.
MAX_CAPACITY = 2**17

_PROBE_TEXT = "One, two's\tthree  4\r\nfive."
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_to_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents with a ``tokenizers`` file and split them as in ``split_into_pieces``.

    Texts are not truncated, and the tokenizer adds no special tokens. Each distinct word in the
    corpus is tokenized once, so the tokenizer must discard whitespace; otherwise a ``ValueError``
    is raised. Null text is treated as empty, rows with a null id are dropped, and extra columns
    are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    probes = [_PROBE_TEXT, *_PROBE_TEXT.split()]
    text_encoding, *word_encodings = (
        tokenizer.encode(probe, add_special_tokens=False) for probe in probes
    )
    if text_encoding.ids != [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]:
        raise ValueError("This tokenizer does not encode a text word by word")
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_words(words: list[str]) -> list[list[int]]:
        encoding = broadcast_tokenizer.value.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids: list[list[int]] = [[] for _ in words]
        for word_index, token_id in zip(encoding.word_ids, encoding.ids):
            ids[word_index].append(token_id)
        return ids

    split_batch = functools.partial(_split_batch, capacity=capacity, end_id=end_id)
    return encode_by_chunks(
        documents, split_words, encode_words, finish=split_batch, schema=_PIECE_SCHEMA
    )


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split into pieces of up to ``capacity``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its
    ``length``, and its ``ids`` as little-endian 32-bit integers. Every piece except a document's
    last is full. Null or empty ids produce a single piece containing only ``end_id``.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_split_batch(batch, capacity, end_id) for batch in batches)

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
        split_batches, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 64, large_share: float = 0.25
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Extra columns are passed through,
    except that existing ``sequence_id`` and ``offset`` columns are overwritten. ``plan_packing``
    builds a plan from the length histogram; each piece is then joined to the plan by its length
    and its rank among pieces of that length.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are ordered by a
    hash of their keys, so results are deterministic. Duplicate rows are placed separately. Empty
    input returns an empty result. Raises ``ValueError`` if a length is null or not between 1 and
    ``capacity``.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must be from 1 to {MAX_CAPACITY}")
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    plan = np.array(plan_packing(histogram, capacity, groups, large_share), np.int64)
    runs = pa.table(
        list(plan.reshape(-1, len(PlacementRun._fields)).T), list(PlacementRun._fields)
    )

    key_hash = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(2**31))
    keyed = pieces.select("length", key_hash.alias("draw"), F.struct("*").alias("own"))
    # Rank in hash-range buckets to avoid skew, since most pieces may share one length.
    bucket = F.shiftright(F.col("draw") * get_shuffle_partitions(pieces), 31)
    ranked = number_rows(
        keyed, ["length"], ["draw", "own.doc_id", "own.piece"], "rank", bucket
    )

    index_in_run = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(pieces.sparkSession.createDataFrame(runs)), "length")
        .filter(
            (index_in_run >= 0) & (index_in_run < F.col("sequences") * F.col("copies"))
        )
        .select(
            "own.*",
            F.expr("first_sequence + (rank - first_rank) DIV copies").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + index_in_run % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.reduce(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _split_batch(encoded: pa.RecordBatch, capacity: int, end_id: int) -> pa.RecordBatch:
    doc_lengths = encoded["ids"].value_lengths().fill_null(0).to_numpy()
    ids = np.insert(encoded["ids"].flatten().to_numpy(), np.cumsum(doc_lengths), end_id)
    piece_counts = doc_lengths // capacity + 1
    doc_indices = np.repeat(np.arange(len(encoded)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] + 1 - piece_indices * capacity, capacity
    )
    serialized_ids = binary_array(
        ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(piece_lengths)
    )
    return pa.record_batch(
        {
            "doc_id": encoded["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": serialized_ids.cast(pa.binary()),
        }
    )
