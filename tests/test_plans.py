"""Tests for the physical plan properties that the jobs rely on to scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from panelwright.operators.encoding import encode_categories, fit_categories
from panelwright.operators.examples import chunk_rows
from panelwright.operators.series import CHUNK_ROWS
from panelwright.presets import METERS
from panelwright.queries import (
    dumps,
    examples,
    experiments,
    panels,
    raw_bars,
)
from panelwright.sources.datasets import write_code_tables
from panelwright.sources.tables import read_table


def get_final_plan(df) -> str:
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().rpartition("== Initial Plan ==")[0]


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during the test, since writes trigger the jobs' work."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


def filter_by_input_path(dfs, path_substring: str) -> list:
    return [df for df in dfs if any(path_substring in path for path in df.inputFiles())]


def test_small_code_table_is_broadcast_and_large_one_is_sort_merge_joined(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    df = session.range(30_000).selectExpr(
        "'train' split", "id % 3 AS few", "id AS many", "id"
    )
    fitted_categories = fit_categories(df, ["few", "many"])
    code_tables = write_code_tables(
        fitted_categories, ["few", "many"], str(tmp_path / "codes")
    )
    plan = get_final_plan(encode_categories(df, code_tables, ["few", "many"], "id"))
    assert re.findall(r"\w+Join", plan) == ["SortMergeJoin", "BroadcastHashJoin"]


@pytest.mark.parametrize(
    ("query", "times"),
    [(dumps.read_dump, 0), (dumps.check_dump_alignment, 0), (dumps.dump_metrics, 1)],
)
def test_tensor_contents_are_materialized_only_when_needed(
    spark, small_tables, written, query, times
):
    query(spark, small_tables)
    assert sum("array<double>" in df.schema.simpleString() for df in written) == times


def test_ema_smoothing_scans_input_once(spark, small_tables):
    assert (
        get_final_plan(panels.ema_smoothing(spark, small_tables)).count("FileScan") == 1
    )


def test_preview_applies_group_limit_before_shuffle(spark, small_tables):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(raw_bars.preview_bars(spark, small_tables)),
    )


def test_long_series_is_split_into_bounded_chunks_across_partitions(spark):
    series_df = spark.range(200_000).selectExpr(
        "id DIV 200000 AS meter_id", "id AS hours_from_start", "1d AS load_kw"
    )
    chunks_df = chunk_rows(series_df, METERS, ["meter_id"], ["load_kw"])
    partition_stats = (
        chunks_df.groupBy(F.spark_partition_id())
        .agg(F.sum("n_examples"), F.max(F.size("load_kw")))
        .collect()
    )
    _, example_counts, max_chunk_sizes = zip(*partition_stats)
    assert sum(example_counts) == 200_000 - 191
    assert max(example_counts) < 2 * sum(example_counts) / 8
    assert max(max_chunk_sizes) == CHUNK_ROWS + 191
