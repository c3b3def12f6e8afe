import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelwright.llm.frames import bounded_sample, read_corpus_table
from panelwright.llm.quality import gumbel_top_k, resample_by_quality, token_ngrams
from panelwright.llm.queries import quality_resample
from tests.compare import make_df, rows
from tests.llm.corpora import documents, generate_text, with_colliding_columns


def labels(spark, values):
    return make_df(spark, "doc_id long, quality int", values)


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["Hello, world!!", None, " ", "again again", "x"]
    features, offsets = token_ngrams(pa.array(texts))
    assert offsets.tolist() == [0, 8, 8, 8, 12, 14]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected, _ = token_ngrams(pa.array([text], pa.string()))
        assert features[start:end].tolist() == expected.tolist()


def test_sampling_follows_weights_and_is_deterministic_per_seed(spark):
    log_weight = (
        F.when(F.col("id") % 2 == 0, math.log(3)).otherwise(0.0).alias("log_weight")
    )
    weighted = spark.range(100_000).select(F.col("id").alias("doc_id"), log_weight)

    def sample_ids(df, seed):
        return rows(gumbel_top_k(df, 2000, seed).filter("selected"), "doc_id")

    sample = sample_ids(weighted, 1)
    assert len(sample) == 2000
    assert sum(doc_id % 2 == 0 for doc_id, in sample) / 2000 == pytest.approx(
        0.75, abs=0.03
    )
    assert sample == sample_ids(weighted.repartition(3), 1) != sample_ids(weighted, 2)


@pytest.mark.usefixtures("tiny_batches", "nothing_is_small")
def test_selects_high_quality_texts_and_excludes_junk_and_blanks(spark):
    rng = random.Random(12)
    good_rows = [(n, generate_text(rng, 200)) for n in range(60)]
    # Synthetic junk documents. The longest one starts with clean text and only then degrades.
    junk_rows = [
        (n, generate_text(rng, 200).replace(" ", " $$$ ")) for n in range(60, 80)
    ]
    junk_rows += [
        (80, f"{generate_text(rng, 500)} {'$$$ ' * 20_000}"),
        (81, None),
        (82, ""),
        (83, " \n"),
    ]
    docs = with_colliding_columns(
        documents(spark, [*good_rows, good_rows[0], *junk_rows, (None, "no id")])
    )
    label_rows = [(n, int(n < 60)) for n in range(0, 80, 2)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    result = rows(
        resample_by_quality(docs, labels(spark, label_rows)), "doc_id", "selected"
    )
    assert result == [(0, True), *((n, n < 60) for n in range(84))]


def test_handles_empty_labels_or_documents(spark):
    docs = documents(spark, [(1, "a b"), (2, "c"), (3, None)])
    empty_labels = labels(spark, [])
    result = resample_by_quality(docs, empty_labels)
    assert rows(result, "doc_id", "selected") == [(1, True), (2, True), (3, False)]
    assert resample_by_quality(docs, empty_labels, k=1).filter("selected").count() == 1
    assert rows(resample_by_quality(docs.limit(0), labels(spark, [(1, 1)]))) == []


def test_bounded_sample_approaches_but_never_exceeds_limit(spark):
    assert 900 < bounded_sample(spark.range(50_000), "id", 1000).count() <= 1000
    assert bounded_sample(spark.range(10), "id", 1000).count() == 10


def test_selection_agrees_with_held_out_labels(spark, medium_tables):
    labels_df = read_corpus_table(spark, medium_tables, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    docs = read_corpus_table(spark, medium_tables, "documents")
    result = resample_by_quality(docs, labels_df.filter(~is_held_out))
    held_out = result.join(labels_df.filter(is_held_out), "doc_id")
    selection_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.15


def test_every_document_gets_a_rank(spark, small_tables):
    count = read_corpus_table(spark, small_tables, "documents").count()
    assert rows(quality_resample(spark, small_tables), "rank") == [
        (n,) for n in range(count)
    ]
