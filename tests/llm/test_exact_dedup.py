import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelwright.llm import exact_dedup
from panelwright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)


def brute_force_dedup(corpus):
    groups = defaultdict(list)
    for doc_id, text in corpus:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids))
    )


def make_mixed_corpus():
    rng = random.Random(1)
    prefix = generate_text(rng, 50)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["the hot text"] * 150,
        *(f"{prefix} {n % 40}" for n in range(120)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), (0, texts[5]), (0, texts[5]), (None, "no id")]


@pytest.mark.usefixtures("tiny_batches", "nothing_is_small")
def test_groups_duplicates_across_batches_and_range_partitions(spark):
    corpus = make_mixed_corpus()
    result = find_exact_duplicates(with_colliding_columns(documents(spark, corpus)))
    assert rows(result) == brute_force_dedup(corpus)


@pytest.mark.usefixtures("tiny_batches")
def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    corpus = make_mixed_corpus()
    assert rows(find_exact_duplicates(documents(spark, corpus))) == brute_force_dedup(
        corpus
    )


def test_normalizes_only_whitespace_runs(spark):
    corpus = enumerate(["a b", "a \t\n b", " a b", "A b", "a\xa0b", None, ""])
    result = find_exact_duplicates(documents(spark, corpus))
    assert [keep_id for _, keep_id in rows(result, "doc_id", "keep_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
    ]


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    corpus = [(2, "a  b"), (1, "a b"), (1, "a b"), (3, None)]
    docs = with_colliding_columns(documents(spark, corpus))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text", "kept") == [
        (1, "a b", "extra"),
        (3, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []
