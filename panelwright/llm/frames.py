"""DataFrame utilities shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.session import SHUFFLE_PARTITIONS_KEY, can_broadcast, materialize
from panelwright.sources.tables import table_path

_SALT_COLUMN = "_salt"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which serves as a proxy for workload size."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string.

    Rows with a null ID are dropped because results cannot refer to them.
    """
    return documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has roughly one row per join key.

    Broadcasts ``lookup_df`` if it fits within the session's broadcast threshold. Otherwise, salts
    the join key by hashing ``salt_by`` into one bucket per shuffle partition. Lookup rows are
    replicated only for salt values that occur, so rare keys add no overhead. The salted join scans
    ``df`` twice.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    salted_df = df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    salted_lookup_df = (
        salted_df.select(*on, _SALT_COLUMN).distinct().join(lookup_df, list(on))
    )
    return salted_df.join(salted_lookup_df, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def filter_documents(
    documents: DataFrame, decisions: DataFrame, keep_condition: Column
) -> DataFrame:
    """Keep documents whose ``doc_id`` has a row in ``decisions`` that meets ``keep_condition``.

    Filters usually drop a minority of documents, so this anti-joins on the dropped IDs. The text
    is not shuffled as long as those IDs are small enough to broadcast.
    """
    keep_flags = decisions.groupBy("doc_id").agg(
        F.bool_or(keep_condition).alias("stays")
    )
    dropped_ids = materialize(keep_flags.filter("NOT stays").select("doc_id"))
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    return valid_df.join(
        dropped_ids, valid_df["doc_id"] == dropped_ids["doc_id"], "anti"
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic uniform sample of at most ``limit`` rows by hashing ``key``."""
    row_count = df.count()
    if row_count <= limit:
        return df
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(row_count))
    return df.filter(hash_bucket < limit).orderBy(hash_bucket, key).limit(limit)
