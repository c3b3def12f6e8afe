"""Exact top-k search by inner product, with block-max pruning (Mallia et al., SIGIR 2024).

Each dimension is treated as a term. Documents are grouped by id into blocks, each with a forward
index and the minimum and maximum weight of every term. These give an upper bound on a query's
score in the block, so blocks are scored in descending order of bound and the search stops at the
first block that cannot reach the current kth best score.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.session import spread


class BlockIndex(NamedTuple):
    """Block-max index. The last block is padded with duplicates, masked out by ``present``."""

    ids: np.ndarray
    present: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component as ``floor(scale * x)``; return null if any is null or non-finite."""
    is_invalid = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    )
    return F.when(
        ~is_invalid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    block_size: int = 16,
    shard_size: int = 16_384,
    batch_size: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, breaking ties by smallest id.

    ``vectors_df`` needs ``vec_id`` and ``queries_df`` needs ``query_id``; both need an integer
    ``weights`` array. The result has ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.
    Neither input has to fit in memory: each task searches about ``shard_size`` vectors for about
    ``batch_size`` queries.

    Rows with a null id, null weights or any null weight are dropped. Shorter vectors are
    zero-padded, so an empty vector scores 0. Duplicate vector rows are separate candidates; queries
    are deduplicated by id, keeping the greatest ``weights``. A query with fewer than ``k``
    candidates returns all of them, and the result is empty if either input is. Raises an error if
    the weights could overflow a 64-bit score. Other columns are ignored, regardless of name.
    """
    vectors_df = _select_valid_vectors(vectors_df, "vec_id")
    queries_df = (
        _select_valid_vectors(queries_df, "query_id")
        .groupBy("query_id")
        .agg(F.max("weights").alias("query"))
    )
    num_shards = math.ceil(vectors_df.count() / shard_size) or 1
    num_batches = math.ceil(queries_df.count() / batch_size) or 1

    def group_by_tile(df: DataFrame, shard: Column, batch: Column):
        tiled_df = df.withColumn("shard", shard.cast("int")).withColumn(
            "batch", batch.cast("int")
        )
        return spread(tiled_df.drop("copy"), "shard", "batch").groupBy("shard", "batch")

    def replicate(df: DataFrame, num_copies: int) -> DataFrame:
        return df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
        )

    def search(shard: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_tile(shard, batch, k, exclude_own_id, block_size)

    vector_shard = F.pmod(
        F.xxhash64(F.floor(F.col("vec_id") / block_size)), F.lit(num_shards)
    )
    query_batch = F.pmod(F.xxhash64("query_id"), F.lit(num_batches))
    hits_df = (
        group_by_tile(replicate(vectors_df, num_batches), vector_shard, F.col("copy"))
        .cogroup(
            group_by_tile(replicate(queries_df, num_shards), F.col("copy"), query_batch)
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def build_block_index(
    ids: np.ndarray, weights: np.ndarray, block_size: int
) -> BlockIndex:
    """Sort documents by id and index them in blocks of ``block_size``."""
    positions = np.arange(math.ceil(len(ids) / block_size) * block_size).reshape(
        -1, block_size
    )
    doc_indices = np.argsort(ids)[np.minimum(positions, len(ids) - 1)]
    forward = weights[doc_indices]
    return BlockIndex(
        ids[doc_indices], positions < len(ids), forward, forward.max(1), forward.min(1)
    )


def search_blocks(
    index: BlockIndex, query: np.ndarray, k: int, excluded_id: int | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top ``k`` documents, and the number of blocks scored.

    The number of blocks scored doubles each iteration, which keeps the loop short when bounds are
    loose. A block whose bound equals the kth score is still scored, as it may contain a smaller id.
    """
    upper_bounds = index.maxima @ np.maximum(query, 0) + index.minima @ np.minimum(
        query, 0
    )
    pending_blocks = np.argsort(-upper_bounds)
    ids = np.empty(0, np.int64)
    scores = np.empty(0, query.dtype)
    num_scored = 0
    while len(pending_blocks):
        current_blocks = pending_blocks[: num_scored + 1]
        pending_blocks = pending_blocks[num_scored + 1 :]
        num_scored += len(current_blocks)
        block_ids = index.ids[current_blocks]
        block_scores = index.forward[current_blocks] @ query
        is_candidate = index.present[current_blocks]
        if excluded_id is not None:
            is_candidate &= block_ids != excluded_id
        if len(scores) == k:
            is_candidate &= block_scores >= scores[-1]
        ids = np.append(ids, block_ids[is_candidate])
        scores = np.append(scores, block_scores[is_candidate])
        top_indices = np.lexsort((ids, -scores))[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
        if len(scores) == k:
            pending_blocks = pending_blocks[upper_bounds[pending_blocks] >= scores[-1]]
    return ids, scores, num_scored


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    is_valid = F.col(id_column).isNotNull() & ~F.exists("weights", F.isnull)
    return df.filter(is_valid).select(
        F.col(id_column).cast("long"), F.col("weights").cast("array<long>")
    )


def _to_dense_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_tile(
    shard: pa.Table, batch: pa.Table, k: int, exclude_own_id: bool, block_size: int
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(shard) and len(batch):
        weights = _to_dense_matrix(shard["weights"])
        queries = _to_dense_matrix(batch["query"])
        num_terms = min(weights.shape[1], queries.shape[1])
        weights = weights[:, :num_terms]
        queries = queries[:, :num_terms]
        score_bound = np.abs(weights, dtype=float).max(0) @ np.abs(
            queries, dtype=float
        ).max(0)
        if score_bound >= 2**63:
            raise OverflowError("These weights may give scores beyond 64 bits")
        # float64 multiplication is much faster, and is exact for integers below 2**53.
        dtype = np.float64 if score_bound < 2**52 else np.int64
        index = build_block_index(
            shard["vec_id"].to_numpy(), weights.astype(dtype), block_size
        )
        for query_id, query in zip(
            batch["query_id"].to_pylist(), queries.astype(dtype)
        ):
            ids, scores, _ = search_blocks(
                index, query, k, query_id if exclude_own_id else None
            )
            hits.append(
                np.stack([np.full_like(ids, query_id), ids, scores.astype(np.int64)])
            )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
