"""Predefined corpus jobs, each taking a SparkSession and the directory of input tables."""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.exact_dedup import find_exact_duplicates
from panelwright.llm.frames import read_corpus_table
from panelwright.llm.jaccard_join import find_near_duplicate_groups
from panelwright.llm.language import (
    extract_document_signals,
    fit_text_model,
    identify_languages,
    extract_page_signals,
)
from panelwright.llm.packing import pack_pieces, tokenize_to_pieces
from panelwright.llm.quality import resample_by_quality
from panelwright.llm.sentence_pieces import SentencePieceTokenizer
from panelwright.llm.sharding import write_shards
from panelwright.llm.top_k import quantize, top_k_search
from panelwright.llm.warc import read_warc, write_warc
from panelwright.session import create_scratch_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical duplicate, comparing whitespace-normalised text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 5-word shingles have a Jaccard similarity of 0.75 or more."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, shingle_words=5, percent=75)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("weights")
    )
    queries = vectors.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_search(vectors, queries, k=10)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page with a model fitted to the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    page_signals = extract_page_signals(read_corpus_table(spark, data_dir, "pages"))
    signals = extract_document_signals(documents).unionByName(
        page_signals, allowMissingColumns=True
    )
    return identify_languages(
        signals, fit_text_model(documents), keys=["doc_id", "page_id"]
    )


def quality_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to positive examples and sample the high-quality fraction."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return resample_by_quality(documents, read_corpus_table(spark, data_dir, "labels"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards balanced by byte size and list each shard's records."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("long") + 1
    documents = read_corpus_table(spark, data_dir, "documents")
    shards = write_shards(
        documents, create_scratch_dir(spark, "shards"), 8, ["doc_id"], size
    )
    return shards.records.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash the ids and decoded text."""
    tokenizer = SentencePieceTokenizer(
        spark, _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    return tokenizer.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_of_ids("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack them into as few training sequences as possible."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence, offset and token id checksum of each piece of ``documents``."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    pieces = tokenize_to_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC, with revisit records for large duplicates, and read them back."""
    warc_dir = create_scratch_dir(spark, "warc")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=1000
    )
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, file_name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def _sha256_of_ids(ids_col: str) -> Column:
    @F.arrow_udf("string")
    def sha256_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_arrays = (row.values.to_numpy().astype("<u4") for row in batch)
            yield pa.array(
                [hashlib.sha256(ids).hexdigest() for ids in id_arrays], pa.string()
            )

    return sha256_udf(ids_col)
