import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from panelwright.llm.arrays import pack_arrays, split_words, unpack_arrays
from panelwright.llm.chunk_table import encode_by_chunks
from panelwright.llm.frames import read_corpus_table
from panelwright.llm.queries import sentencepiece_round_trip
from panelwright.llm.sentence_pieces import SentencePieceTokenizer, split_marked_words
from tests.compare import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@given(texts=st.lists(st.text("ab ▁\r\n.Á") | st.text(), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(library, texts):
    chunks, offsets = split_marked_words(pa.array(texts, pa.string()))
    encoded = [library.encode(chunk.decode()) for chunk in chunks.to_pylist()]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert sum(encoded[start:end], []) == library.encode(text)


@given(st.lists(st.integers(0, 2**64 - 1)), st.lists(st.integers(-(2**31), 2**31 - 1)))
def test_pack_arrays_round_trip(uint64_values, int32_values):
    packed = pack_arrays(
        np.array(uint64_values, np.uint64), np.array(int32_values, np.int32)
    )
    assert [array.tolist() for array in unpack_arrays(packed, np.uint64, np.int32)] == [
        uint64_values,
        int32_values,
    ]


def test_each_distinct_word_is_segmented_once(spark):
    rng = random.Random(7)
    corpus = [(doc_id, generate_text(rng, 30)) for doc_id in range(200)]
    segmented_count = spark.sparkContext.accumulator(0)

    def segment(chunks):
        segmented_count.add(len(chunks))
        return [[len(chunk)] for chunk in chunks]

    encoded_df = encode_by_chunks(
        documents(spark, corpus), split_words, segment, block_bytes=2000
    )
    assert sorted(encoded_df.collect()) == [
        (doc_id, list(map(len, text.split()))) for doc_id, text in corpus
    ]
    assert segmented_count.value == len(
        {word for _, text in corpus for word in text.split()}
    )


@pytest.mark.usefixtures("tiny_batches")
def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, piece_model, library
):
    corpus = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(8), 50_000)]),
        (4, "one"),
        (4, "other"),
    ]
    tokenizer = SentencePieceTokenizer(spark, piece_model)
    documents_df = with_colliding_columns(documents(spark, [*corpus, (None, "no id")]))
    actual = (
        tokenizer.encode(documents_df, block_bytes=100)
        .withColumn("text", tokenizer.decode("ids"))
        .collect()
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in corpus
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter((doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected)


def test_encode_and_decode_handle_empty_and_null_input(spark, piece_model):
    tokenizer = SentencePieceTokenizer(spark, piece_model)
    assert rows(tokenizer.encode(documents(spark, []))) == []
    assert rows(tokenizer.encode(documents(spark, [(1, None)]), False, False)) == [
        (1, [])
    ]
    ids_df = make_df(spark, "ids array<int>", [(None,), ([],)])
    assert rows(ids_df.select(tokenizer.decode("ids"))) == [(None,), ("",)]


def test_rejects_model_with_pieces_crossing_word_boundaries(
    spark, piece_model, monkeypatch
):
    monkeypatch.setattr(SentencePieceProcessor, "id_to_piece", lambda *_: ["▁of▁the"])
    with pytest.raises(ValueError, match="cross a whitespace marker"):
        SentencePieceTokenizer(spark, piece_model)


def test_round_trip_digests_match_sentencepiece(spark, small_tables, library):
    def sha256_hex(content):
        return hashlib.sha256(content).hexdigest()

    corpus = rows(read_corpus_table(spark, small_tables, "documents"), "doc_id", "text")
    encoded = [
        (doc_id, library.encode(text, add_bos=True, add_eos=True))
        for doc_id, text in corpus
    ]
    assert rows(sentencepiece_round_trip(spark, small_tables)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(np.array(ids, "<u4")),
            sha256_hex(library.decode(ids).encode()),
        )
        for doc_id, ids in encoded
    ]
