import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelwright.llm.frames import read_corpus_table
from panelwright.session import materialize
from panelwright.sources.ledger import Ledger
from panelwright.sources.tables import table_path
from tests.compare import assert_same_rows, make_df, rows
from tests.llm.corpora import generate_text, with_colliding_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def get_ids_by_stage(spark, docs, data_dir):
    """Return the doc IDs after each stage, asserting that only packing changes the schema."""
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes or name == "packing"
        docs, ids_by_stage[name] = result, [
            doc_id for doc_id, in rows(result, "doc_id")
        ]
    return ids_by_stage


def test_each_stage_filters_expected_documents(spark, tmp_path):
    rng = random.Random(13)
    clean_texts = [generate_text(rng, 200) for _ in range(39)] + [
        generate_text(rng, 3000)
    ]
    # Synthetic documents that the pipeline should filter out.
    bad_texts = {
        40: None,
        41: "",
        42: "1234 5678",
        **{n: generate_text(rng, 200).replace(" ", " $$$ ") for n in range(50, 60)},
        60: clean_texts[0].replace(" ", "\n "),
        70: f"{clean_texts[1]} kalo mire",
    }
    corpus = [
        *enumerate(clean_texts),
        *bad_texts.items(),
        (2, clean_texts[2]),
        (None, clean_texts[3]),
    ]
    doc_rows = [
        (n, text, *(("xx", "a", 1) if n != 5 else (None,) * 3)) for n, text in corpus
    ]
    label_rows = [(n, int(n < 40)) for n in [*range(0, 40, 2), *range(50, 60, 2)]]
    labels = make_df(spark, "doc_id long, quality int", label_rows)
    labels.write.parquet(table_path(str(tmp_path), "labels"))

    ids_by_stage = get_ids_by_stage(
        spark,
        with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, doc_rows)),
        str(tmp_path),
    )
    assert ids_by_stage == {
        "language_id": sorted([*range(40), 2, *range(50, 61), 70]),
        "quality": sorted([*range(40), 2, 60, 70]),
        "exact_dedup": [*range(40), 70],
        "near_dedup": [*range(40)],
        "packing": [*range(40), 39],
    }


def test_every_stage_handles_empty_input(spark, small_tables):
    assert not any(
        get_ids_by_stage(
            spark, make_df(spark, DOCUMENTS_SCHEMA, []), small_tables
        ).values()
    )


def test_language_filter_keeps_all_documents_without_labels(spark, small_tables):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "some words", None, None, None)])
    assert rows(
        corpus_pipeline.keep_known_languages(spark, docs, small_tables)
    ) == rows(docs)


def test_run_keeps_high_quality_documents_and_skips_completed_stages_on_resume(
    spark, medium_tables, tmp_path, monkeypatch
):
    packed = corpus_pipeline.run(spark, medium_tables, str(tmp_path))
    filtered = spark.read.parquet(Ledger(spark, str(tmp_path)).find("quality").path)
    labeled = read_corpus_table(spark, medium_tables, "labels").join(
        filtered, "doc_id", "left"
    )
    retention_rates = dict(
        labeled.groupBy("quality").agg(F.count("text") / F.count("*")).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in stage_names]
    )
    assert_same_rows(corpus_pipeline.run(spark, medium_tables, str(tmp_path)), packed)
