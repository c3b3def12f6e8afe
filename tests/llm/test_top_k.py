import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from panelwright.llm.top_k import (
    build_block_index,
    quantize,
    search_blocks,
    top_k_search,
)
from tests.compare import make_df, rows
from tests.llm.corpora import with_colliding_columns


def make_vectors_df(spark, values, id_column="vec_id"):
    return make_df(spark, f"{id_column} long, weights array<long>", values)


def brute_force_top_k(candidates, queries, k):
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, weights)), vec_id)
            for vec_id, weights in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


@given(arrays(np.int64, (23, 3), elements=st.integers(-2, 2)), st.integers(1, 30))
def test_block_pruning_preserves_results_and_ties(weights, k):
    ids = np.arange(23)[::-1]
    result_ids, scores, _ = search_blocks(
        build_block_index(ids, weights, 4), weights[0], k, ids[0]
    )
    candidates = list(zip(ids.tolist(), weights.tolist()))
    expected = [
        (vec_id, score)
        for *_, vec_id, score in brute_force_top_k(candidates, candidates[:1], k)
    ]
    assert list(zip(result_ids, scores)) == expected


def test_skips_blocks_without_query_terms():
    weights = np.kron(np.eye(50, dtype=np.int64), np.arange(1, 33)[:, None])
    index = build_block_index(np.arange(len(weights)), weights, 16)
    ids, _, blocks_scored = search_blocks(index, weights[700], 3)
    assert (ids.tolist(), blocks_scored) == ([703, 702, 701], 1)


def test_search_across_shards_and_batches_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    candidates = [
        (vec_id, rng.integers(-3, 4, rng.integers(0, 6)).tolist())
        for vec_id in range(-20, 300)
    ]
    candidates += [candidates[40], (301, [2**30, 2**30 + 1])]
    invalid_rows = [(None, [9]), (400, None), (500, [9, None])]
    queries = [*candidates[:-2:25], candidates[-1]]
    result_df = top_k_search(
        with_colliding_columns(make_vectors_df(spark, candidates + invalid_rows)),
        make_vectors_df(spark, [*queries, queries[0], *invalid_rows], "query_id"),
        k=4,
        block_size=4,
        shard_size=60,
        batch_size=5,
    )
    assert rows(result_df) == brute_force_top_k(candidates, queries, 4)


def test_handles_few_candidates_and_empty_input(spark):
    queries_df = make_vectors_df(spark, [(1, [1])], "query_id")
    assert rows(
        top_k_search(make_vectors_df(spark, [(1, [5]), (2, [-7])]), queries_df)
    ) == [(1, 1, 2, -7)]
    assert rows(top_k_search(make_vectors_df(spark, []), queries_df)) == []
    assert (
        rows(top_k_search(make_vectors_df(spark, [(1, [5])]), queries_df.limit(0)))
        == []
    )


def test_raises_on_int64_score_overflow(spark):
    large_vectors = [(1, [2**40]), (2, [2**40])]
    with pytest.raises(Exception, match="beyond 64 bits"):
        top_k_search(
            make_vectors_df(spark, large_vectors),
            make_vectors_df(spark, large_vectors, "query_id"),
        ).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    values = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = make_df(spark, "n int, x array<float>", enumerate(values))
    actual = rows(df.select("n", quantize(F.col("x"), 1024)))
    assert [weights for _, weights in actual] == [[512, -1], [], None, None, None, None]
