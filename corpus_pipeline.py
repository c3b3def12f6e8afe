"""Build packed training sequences from raw documents: filter, deduplicate, tokenize and pack.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last return the retained documents with their columns unchanged. See each stage's operator for how
it handles null, empty, very long and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm.exact_dedup import drop_exact_duplicates
from panelwright.llm.frames import filter_documents, read_corpus_table
from panelwright.llm.jaccard_join import drop_near_duplicates
from panelwright.llm.language import (
    extract_document_signals,
    fit_text_model,
    identify_languages,
)
from panelwright.llm.quality import resample_by_quality
from panelwright.llm.queries import build_packing_manifest
from panelwright.session import create_scratch_dir, scratch_scope
from panelwright.sources.ledger import Ledger


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Labels train the text model but are not used as evidence for their own document, so a null
    ``lang`` or ``source`` needs no special handling. Texts without letters and null ids are
    dropped. Rows that share an id are all kept if any is accepted. If there are no labels,
    language filtering is skipped.
    """
    model = fit_text_model(docs)
    if len(model.languages) == 1:
        return docs.dropna(subset="doc_id")
    predictions = identify_languages(extract_document_signals(docs), model)
    return filter_documents(docs, predictions, predictions["accepted"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by their similarity to the high-quality examples in the ``labels`` table.

    Blank texts and null ids are dropped. Rows that share an id are all kept if any is selected.
    """
    resampled = resample_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_documents(docs, resampled, resampled["selected"])


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping one row with the smallest id.

    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle similarity and keep the smallest id in each cluster.

    Blank texts are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=75)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document with a non-null id into training sequences. Null text is one token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as Parquet for the next.

    Pass the ``output_dir`` of an interrupted run to resume after its last committed stage.
    """
    commit_log = Ledger(spark, output_dir or create_scratch_dir(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if commit_log.find(name) is None:
            with commit_log.commit(name) as path, scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(commit_log.find(name).path)
    return docs
