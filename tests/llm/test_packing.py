import bisect
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelwright.llm.frames import read_corpus_table
from panelwright.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    tokenize_to_pieces,
)
from panelwright.llm.packing_plan import plan_packing, linear_grouping
from panelwright.llm.queries import pack_documents, build_packing_manifest
from tests.compare import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)


def count_sequences(placements, capacity):
    """Count the sequences used by (sequence, offset, length) placements.

    Also asserts that the placements are contiguous and fit within ``capacity``.
    """
    next_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == next_offsets[sequence] and offset + length <= capacity
        next_offsets[sequence] += length
    assert sorted(next_offsets) == list(range(len(next_offsets)))
    return len(next_offsets)


def count_planned_sequences(lengths, capacity, **options):
    placements = []
    ranks_by_length = defaultdict(list)
    for run in plan_packing(Counter(lengths), capacity, **options):
        for i in range(run.sequences * run.copies):
            sequence, slot = divmod(i, run.copies)
            offset = run.first_offset + slot * run.length
            placements.append((run.first_sequence + sequence, offset, run.length))
            ranks_by_length[run.length].append(run.first_rank + i)
    assert {length: sorted(ranks) for length, ranks in ranks_by_length.items()} == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    return count_sequences(placements, capacity)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def compute_expected_pieces(corpus, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            pieces.append((doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids)))
    return sorted(pieces)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=200), st.integers(1, 12), st.floats(0, 1))
def test_plan_assigns_every_piece_exactly_once(lengths, groups, large_share):
    n_sequences = count_planned_sequences(
        lengths, 40, groups=groups, large_share=large_share
    )
    assert math.ceil(sum(lengths) / 40) <= n_sequences <= len(lengths)


def test_linear_grouping_rounds_equal_size_groups_up_to_max_length():
    histogram = np.bincount([2, 5, 6, 7, 7, 7, 7, 8, 9])
    assert [part.tolist() for part in linear_grouping(histogram, 5, 4)] == [
        [6, 7, 9],
        [2, 4, 2],
    ]


def test_plan_finds_optimum_missed_by_best_fit():
    lengths = [*[51] * 60, *[27] * 60, *[26] * 60, *[23] * 120]
    assert best_fit_decreasing(lengths, 100) == 110
    assert count_planned_sequences(lengths, 100, groups=10, large_share=0.2) == 90


@pytest.mark.parametrize("count", [1_000, 50_000])
def test_plan_is_near_optimal_for_typical_lengths(count):
    lengths = (
        np.random.default_rng(9).lognormal(6.5, 1.1, count).astype(int) % 4096 + 1
    ).tolist()
    assert (
        count_planned_sequences(lengths, 4096)
        <= 1.0005 * math.ceil(sum(lengths) / 4096) + 1
    )


def test_plan_stays_compact_for_100_billion_pieces():
    counts = {length: 10**11 // (length + 300) // 3 for length in range(1, 4097)}
    runs = plan_packing(counts, 4096)
    assert len(runs) < 30_000
    assert sum(run.sequences * run.copies for run in runs) == sum(counts.values())
    n_tokens = sum(length * count for length, count in counts.items())
    assert (
        max(run.first_sequence + run.sequences for run in runs)
        < 1.001 * n_tokens / 4096
    )


@pytest.mark.usefixtures("tiny_batches", "nothing_is_small")
def test_edge_cases_match_reference_tokenizer(spark, word_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(10), 9000),
        "a " * 4095,
        "a " * 4096,
    ]
    corpus = [*enumerate(texts), (4, "one")]
    manifest = build_packing_manifest(
        with_colliding_columns(documents(spark, [*corpus, (None, "no id")]))
    )
    assert rows(manifest, *manifest.columns[:5]) == compute_expected_pieces(
        corpus, word_tokenizer
    )
    count_sequences(rows(manifest, "sequence_id", "offset", "length"), 4096)


def test_assemble_sequences_concatenates_pieces(spark):
    encoded = make_df(
        spark, "doc_id long, ids array<int>", [(1, [5] * 6), (2, None), (3, [7, 7])]
    )
    packed = pack_pieces(
        with_colliding_columns(split_into_pieces(encoded, 5, end_id=9)), 5
    )
    assert sorted(
        (np.frombuffer(ids, "<u4").tolist(), doc_ids, offsets)
        for _, ids, doc_ids, offsets in assemble_sequences(packed).collect()
    ) == [([5] * 5, [1], [0]), ([7, 7, 9, 5, 9], [3, 1], [0, 3]), ([9], [2], [0])]


def test_empty_input_returns_no_rows(spark):
    assert rows(build_packing_manifest(documents(spark, []))) == []


def test_rejects_invalid_lengths_and_unsupported_tokenizers(spark):
    for length in (None, 0, 6):
        with pytest.raises(ValueError, match="from 1 to 5"):
            pack_pieces(
                make_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]),
                5,
            )
    byte_tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        tokenize_to_pieces(documents(spark, []), byte_tokenizer_path, 5, 1)


def test_pack_documents_uses_no_more_sequences_than_best_fit(
    spark, medium_tables, word_tokenizer
):
    manifest = pack_documents(spark, medium_tables)
    corpus = rows(
        read_corpus_table(spark, medium_tables, "documents"), "doc_id", "text"
    )
    pieces = compute_expected_pieces(corpus, word_tokenizer)
    assert rows(manifest, *manifest.columns[:5]) == pieces
    n_sequences = count_sequences(
        rows(manifest, "sequence_id", "offset", "length"), 4096
    )
    assert n_sequences <= best_fit_decreasing([piece[3] for piece in pieces], 4096)
