import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelwright.llm.frames import read_corpus_table
from panelwright.llm.queries import shard_documents
from panelwright.llm.sharding import read_shards, rebalance, write_shards
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_colliding_columns


def get_shard_totals(owners, sizes, num_shards):
    return [
        sum(size for owner, size in zip(owners, sizes) if owner == shard)
        for shard in range(num_shards)
    ]


def assert_contiguous_positions(shard_positions):
    by_shard = defaultdict(list)
    for shard, position in shard_positions:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


@given(st.lists(st.integers(0, 1000), min_size=8), st.integers(1, 8), st.integers(1, 8))
def test_rebalance_limits_skew_to_largest_slot_size(
    sizes, old_shard_count, new_shard_count
):
    owners = rebalance(
        rebalance([None] * len(sizes), sizes, old_shard_count, 0),
        sizes,
        new_shard_count,
        0,
    )
    shard_totals = get_shard_totals(owners, sizes, new_shard_count)
    assert sum(shard_totals) == sum(sizes) and set(owners) <= set(
        range(new_shard_count)
    )
    assert max(shard_totals) - min(shard_totals) <= max(sizes)


def test_adding_shard_moves_proportional_data_to_new_shard_only():
    sizes = random.Random(6).choices(range(500, 1500), k=4096)
    old_owners = rebalance([None] * 4096, sizes, 8, 0.01)
    new_owners = rebalance(old_owners, sizes, 9, 0.01)
    moved_slots = [slot for slot in range(4096) if old_owners[slot] != new_owners[slot]]
    assert {new_owners[slot] for slot in moved_slots} == {8}
    assert sum(sizes[slot] for slot in moved_slots) == pytest.approx(
        sum(sizes) / 9, rel=0.01
    )
    assert rebalance(new_owners, sizes, 9, 0.01) == new_owners


def test_resharding_preserves_records_and_virtual_slots(spark, tmp_path):
    corpus = [
        *enumerate(EDGE_CASE_TEXTS * 20),
        (3, "again"),
        (3, "again"),
        (None, "no id"),
    ]
    documents_df = with_colliding_columns(documents(spark, corpus))
    first = write_shards(
        documents_df, str(tmp_path), 3, ["doc_id"], F.length("text"), virtual_slots=64
    )
    second = write_shards(documents_df, str(tmp_path), 2, ["doc_id"], F.length("text"))
    assert (first.version, second.version, len(second.owners)) == (1, 2, 64)
    assert read_shards(spark, str(tmp_path), 1).owners == first.owners
    for dataset in (first, second):
        assert Counter(rows(dataset.records, "doc_id", "text")) == Counter(corpus)
        assert_contiguous_positions(rows(dataset.records, "shard", "position"))
        assignments = rows(dataset.records, "virtual_slot", "shard", "task")
        assert all(
            (dataset.owners[slot], "extra") == (shard, task)
            for slot, shard, task in assignments
        )
    assert rows(first.records, "doc_id", "virtual_slot") == rows(
        second.records, "doc_id", "virtual_slot"
    )


def test_empty_input_still_produces_shard_map(spark, tmp_path):
    dataset = write_shards(
        documents(spark, []), str(tmp_path), 4, ["doc_id"], F.length("text")
    )
    assert rows(dataset.records) == []
    assert Counter(dataset.owners) == dict.fromkeys(range(4), 1024)


def test_shard_documents_produces_eight_balanced_shards(spark, medium_tables):
    sharded_df = shard_documents(spark, medium_tables)
    corpus = rows(
        read_corpus_table(spark, medium_tables, "documents"), "doc_id", "text"
    )
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in corpus
    ]
    assert_contiguous_positions(rows(sharded_df, "shard", "slot"))
    shard_totals = get_shard_totals(*zip(*rows(sharded_df, "shard", "size")), 8)
    assert max(shard_totals) < 1.01 * min(shard_totals)
