"""Compare corpus queries with their reference SQL on the sample tables and on corrupted copies."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from panelwright.llm import queries, queries_sql
from panelwright.llm.frames import read_corpus_table
from panelwright.sources.tables import table_path
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def faulty_tables(spark, small_tables, tmp_path_factory):
    """Copy the sample tables, injecting nulls, duplicates and non-finite values."""
    data_dir = str(tmp_path_factory.mktemp("faulty"))
    replacements = {
        "documents": ("doc_id", "text", F.lit("Same  words in\tevery one of these")),
        "pages": ("page_id", "html", F.lit("<p>copy</p>" * 100)),
        "embeddings": (
            "vec_id",
            "embedding",
            F.lit([0.5, math.nan]).cast("array<float>"),
        ),
    }
    for name, (key, column, replacement) in replacements.items():
        bucket = F.col(key) % 7
        value = F.when(bucket == 1, replacement).when(bucket != 2, F.col(column))
        corrupted = read_corpus_table(spark, small_tables, name).withColumn(
            column, value
        )
        corrupted.write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize(
    ("tables", "files"), [("medium_tables", ""), ("faulty_tables", "/*.parquet")]
)
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.exact_dedup, queries_sql.EXACT_DEDUP, id="exact_dedup"),
        pytest.param(
            queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="near_duplicates"
        ),
        pytest.param(
            queries.nearest_vectors, queries_sql.NEAREST_VECTORS, id="nearest_vectors"
        ),
        pytest.param(
            queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP, id="warc_round_trip"
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, tables, files, query, sql):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}{files}'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
