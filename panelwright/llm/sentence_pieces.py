"""SentencePiece encoding via a lookup table of distinct marker-delimited words, and decoding."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelwright.llm.arrays import binary_array, release_memory, to_bytes_and_offsets
from panelwright.llm.chunk_table import BLOCK_BYTES, encode_by_chunks

WHITESPACE_MARKER = "▁"

_SPACE = ord(" ")
# Used to check that a model normalises a word the same way in isolation as in context.
_PROBE_TEXTS = [
    "one two",
    " one  two ",
    "one\t two\n three",
    f"one\xa0 two\u3000 three{WHITESPACE_MARKER} four",
]


class SentencePieceTokenizer:
    """A SentencePiece model, loaded once from ``model_path`` and broadcast to the executors.

    The model's pieces must not span a whitespace marker (the training default), and it must
    prepend a marker to each text. Raises ``ValueError`` otherwise.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        _validate_word_boundaries(model)
        self._begin_id = model.bos_id()
        self._end_id = model.eos_id()
        self._model = spark.sparkContext.broadcast(model)

    def encode(
        self,
        documents: DataFrame,
        add_begin: bool = True,
        add_end: bool = True,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``doc_id`` and ``ids``, matching SentencePiece's own encoding without sampling.

        Each distinct marker-delimited word in the corpus is encoded once. Null text is treated as
        empty, and empty text yields only the BOS and EOS ids. Texts are never truncated. Duplicate
        rows are preserved, rows with a null id are dropped, and empty input returns an empty
        result. Extra columns are ignored, regardless of name.
        """
        broadcast_model = self._model

        def encode_words(words: list[str]) -> list[list[int]]:
            return broadcast_model.value.encode(words, num_threads=1)

        bos = [F.array(F.lit(self._begin_id))] if add_begin else []
        eos = [F.array(F.lit(self._end_id))] if add_end else []
        encoded = encode_by_chunks(
            documents, split_marked_words, encode_words, block_bytes
        )
        return encoded.withColumn("ids", F.concat(*bos, "ids", *eos))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, skipping BOS and EOS. Null input returns null."""
        broadcast_model = self._model

        @F.arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = broadcast_model.value.decode
            release_memory()
            for batch in batches:
                texts = (
                    decode(row.values.to_numpy()) if row.is_valid else None
                    for row in batch
                )
                yield pa.array(texts, pa.string())
                release_memory()

        return decode_udf(ids)


def split_marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on the first space of each run of spaces, which the model restores as a marker.

    A piece may contain several markers, so the rest of the run stays with the following word. A
    space at the start or end of a text, or after a possible literal marker, is not a delimiter.
    """
    data, offsets = to_bytes_and_offsets(texts)
    has_text = np.diff(offsets) > 0
    starts = offsets[:-1][has_text]
    ends = offsets[1:][has_text]
    is_delimiter = data == _SPACE
    is_delimiter[1:] &= (data[:-1] != _SPACE) & (
        data[:-1] != WHITESPACE_MARKER.encode()[-1]
    )
    is_delimiter[starts] = is_delimiter[ends - 1] = False
    is_boundary = np.append(is_delimiter, True)
    is_boundary[1:] |= is_delimiter
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(~is_delimiter[boundaries[:-1]])
    return binary_array(data, boundaries).take(word_indices), np.searchsorted(
        boundaries[word_indices], offsets
    )


def _validate_word_boundaries(model: SentencePieceProcessor) -> None:
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if any(WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER) for piece in pieces):
        raise ValueError("This model has pieces that cross a whitespace marker")
    for probe in _PROBE_TEXTS:
        words = (
            split_marked_words(pa.array([probe]))[0].cast(pa.large_string()).to_pylist()
        )
        if [
            token_id for token_ids in model.encode(words) for token_id in token_ids
        ] != model.encode(probe):
            raise ValueError(f"This model does not encode {probe!r} word by word")
