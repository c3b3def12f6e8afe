"""Select documents similar to a target corpus by importance resampling (Xie et al., NeurIPS 2023).

Two hashed bag-of-n-grams models are fitted, one to the target text and one to the raw corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to
their weights.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.arrays import (
    NON_WHITESPACE_TABLE,
    assign_buckets,
    hash_words,
    splitmix64,
    split_words,
)
from panelwright.llm.frames import bounded_sample, select_document_texts
from panelwright.llm.hashed_models import count_features, sum_weights
from panelwright.operators.ordering import number_rows
from panelwright.session import materialize

NUM_BUCKETS = 10_000
# Weights are normalised to this many tokens so that document length does not dominate the ranking.
PASSAGE_TOKENS = 128

_HOLDOUT_MODULUS = 5
# Fraction of each label class treated as outliers when estimating the quality threshold.
_TAIL_QUANTILE = 0.05
# A token is a run of letters and digits (class 1), or of punctuation (class 2).
_BYTE_CLASS_TABLE = bytes(
    NON_WHITESPACE_TABLE[b] * (1 if b > 127 or chr(b).isalnum() else 2)
    for b in range(256)
)
_DITTO, _BEGIN = np.uint64(1), np.uint64(2)


def token_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all unigrams and bigrams, and each text's offsets into them.

    All bigrams of a repeated token map to one feature, since with so few buckets they would
    otherwise be indistinguishable from ordinary bigrams.
    """
    tokens, offsets = split_words(texts, _BYTE_CLASS_TABLE)
    hashes = hash_words(tokens)
    prev_hashes = np.append(_BEGIN, hashes)
    prev_hashes[offsets] = _BEGIN
    bigram_hashes = np.where(
        hashes == prev_hashes[:-1], _DITTO, splitmix64(prev_hashes[:-1]) + hashes
    )
    return (
        assign_buckets(np.column_stack([hashes, bigram_hashes]).ravel(), NUM_BUCKETS),
        2 * offsets,
    )


def fit_log_ratios(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """Compute each bucket's log probability ratio between the ``text`` of ``target`` and ``raw``.

    The target distribution is smoothed towards the raw one, so an empty target yields all zeros.
    """
    labelled_target = target.select("text", F.lit("target").alias("label"))
    counts = count_features(
        labelled_target.union(raw.select("text", F.lit("raw"))),
        token_ngrams,
        NUM_BUCKETS,
    )
    raw_probs = counts.get("raw", np.zeros(NUM_BUCKETS)) + 1.0
    raw_probs /= raw_probs.sum()
    target_counts = (
        counts.get("target", np.zeros(NUM_BUCKETS)) + NUM_BUCKETS * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs).round(12)


def compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``log_weight``, scaled down to one passage if longer.

    Null, empty or blank text gets a null weight. Rows with a null id are dropped.
    """
    scored = sum_weights(
        select_document_texts(documents), token_ngrams, log_ratios[None]
    )
    num_passages = F.greatest(F.col("n_features") / (2 * PASSAGE_TOKENS), F.lit(1.0))
    log_weight = F.when(F.col("n_features") > 0, F.col("sums")[0] / num_passages)
    return materialize(scored.select("doc_id", log_weight.alias("log_weight")))


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample ``k`` rows by weight, adding ``rank`` and ``selected`` to every row.

    ``weighted`` must have ``doc_id`` and ``log_weight``. The noise is a hash of the id and
    ``seed``, so task retries are deterministic. Ranks start at 0, with ties going to the smaller
    id. Rows with a null weight rank last and are never selected.
    """
    random_bits = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12)
    noise = -F.log(-F.log((random_bits + 0.5) / 2**52))
    sort_key = F.coalesce(-(F.col("log_weight") + noise), F.lit(math.inf))
    keyed = weighted.select("doc_id", "log_weight", sort_key.alias("key"))
    ranked = number_rows(keyed, [], ["key", "doc_id"], "rank")
    is_selected = (F.col("rank") < k) & F.col("log_weight").isNotNull()
    return ranked.select("doc_id", "log_weight", "rank", is_selected.alias("selected"))


def resample_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_target_documents: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents similar to those with a ``quality`` of 1 in ``labels``.

    The target model is fitted to at most ``max_target_documents`` of these positive examples, and
    the raw model to all documents. If ``k`` is omitted, it is the estimated number of high-quality
    documents: those whose weight is closer to the lower tail of a held-out set of positives than to
    the upper tail of the negatives.

    Returns the ``gumbel_top_k`` output for every row with a non-null id. Texts are scored in full
    regardless of length, and null or blank texts are never selected. Duplicate rows get consecutive
    ranks. Null and duplicate labels are ignored. If there are no negative labels, every text counts
    as high quality. Empty input returns an empty result. Extra columns are ignored, regardless of
    name.
    """
    labels = (
        labels.select("doc_id", (F.col("quality") == 1).alias("is_good"))
        .dropna()
        .distinct()
    )
    labels = materialize(labels.join(documents.select("doc_id"), "doc_id", "semi"))
    is_train = F.col("is_good") & (
        F.pmod(F.hash("doc_id"), F.lit(_HOLDOUT_MODULUS)) > 0
    )
    train_labels = bounded_sample(
        labels.filter(is_train), "doc_id", max_target_documents
    )
    texts = select_document_texts(documents)
    target = texts.join(F.broadcast(train_labels.select("doc_id")), "doc_id", "semi")
    weighted = compute_importance_weights(texts, fit_log_ratios(target, texts))
    if k is None:
        k = _estimate_high_quality_count(weighted, labels.filter(~is_train))
    return gumbel_top_k(weighted, k, seed)


def _estimate_high_quality_count(weighted: DataFrame, holdout_labels: DataFrame) -> int:
    # Rounding reduces cardinality, which keeps the memory use of exact percentiles low.
    rounded_weight = F.round("log_weight")
    is_good = F.col("is_good")
    positive_lower_bound, negative_upper_bound = (
        weighted.join(holdout_labels, "doc_id")
        .agg(
            F.percentile(F.when(is_good, rounded_weight), _TAIL_QUANTILE),
            F.percentile(F.when(~is_good, rounded_weight), 1 - _TAIL_QUANTILE),
        )
        .first()
    )
    threshold = (
        -math.inf
        if negative_upper_bound is None
        else ((positive_lower_bound or 0) + negative_upper_bound) / 2
    )
    return weighted.filter(F.col("log_weight") >= threshold).count()
