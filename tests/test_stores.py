"""Tests that stores and jobs are idempotent when interrupted and restarted."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright import session
from panelwright.plans.ingest import ingest_responses, ingest_run_logs
from panelwright.sources import files
from panelwright.sources.ledger import (
    Ledger,
    AppendTable,
    UpsertTable,
    read_committed_loads,
)
from panelwright.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, get_scanned_files, make_df, rows
from tests.stops import SimulatedInterruption, stopped_before_commit

KEY_VALUE_SCHEMA = "key string, x int"


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = AppendTable(
        Ledger(spark, str(tmp_path)), StructType.fromDDL(KEY_VALUE_SCHEMA)
    )
    assert table.read().isEmpty()
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "first")
    with stopped_before_commit("second"), pytest.raises(SimulatedInterruption):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]), "second")
    assert rows(table.read()) == [("a", 1)]
    for load_name in ("second", "second", "first"):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [("b", 3)]), load_name)
        table.compact()
    assert rows(table.read()) == [("a", 1), ("b", 3)]


def test_upsert_replaces_only_matching_keys_across_compaction(spark, tmp_path):
    commit_log = Ledger(spark, str(tmp_path))
    table = UpsertTable(
        commit_log,
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        keys=["key"],
        salt_by="x",
        max_loads=2,
    )
    for load_rows in (
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [("c", 4)],
        [("c", 5), ("c", 5)],
    ):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, load_rows))
    assert rows(table.read()) == [("a", 3), ("b", 1), ("c", 5), ("c", 5)]
    assert all("compacted" in path for path in get_scanned_files(table.read()))


def test_compaction_limits_scanned_directories_and_write_amplification(spark, tmp_path):
    commit_log = Ledger(spark, str(tmp_path))
    table = AppendTable(commit_log, StructType.fromDDL(KEY_VALUE_SCHEMA), max_loads=3)
    for i in range(13):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", i)]), f"load{i}")
    assert rows(table.append(make_df(spark, KEY_VALUE_SCHEMA, []), "load2")) == [
        ("a", 2)
    ]
    assert rows(table.read()) == [("a", i) for i in range(13)]
    assert len({Path(path).parent for path in get_scanned_files(table.read())}) == 3
    assert spark.read.parquet(str(tmp_path)).count() == 13 + 12 + 9


def test_scratch_scope_deletes_only_its_own_directories(spark):
    def exists(directory):
        filesystem, path = files.resolve_hadoop_path(spark, directory)
        return filesystem.exists(path)

    unscoped_dir = session.create_scratch_dir(spark, "trial")
    with session.scratch_scope(spark):
        [scoped_dir] = session.run_concurrently(
            spark, lambda: session.create_scratch_dir(spark, "trial")
        )
        assert exists(scoped_dir)
    assert exists(unscoped_dir) and not exists(scoped_dir)


def test_commit_rejects_path_traversal_in_name(spark, tmp_path):
    with pytest.raises(ValueError, match="folder name"), Ledger(
        spark, str(tmp_path)
    ).commit("../up"):
        pass


def test_scratch_dirs_are_unique_empty_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        session.create_scratch_dir(spark, "trial") for _ in range(2)
    )
    checkpoint_dir = (
        spark.conf.get(session.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)
    assert files.list_dir(spark, first_dir) == []


def test_ingest_responses_is_idempotent_after_interruption(spark, odd_tables, tmp_path):
    source_path = table_path(odd_tables, "fetches")
    store_path = str(tmp_path)
    with stopped_before_commit("/lines/"), pytest.raises(SimulatedInterruption):
        ingest_responses(spark, source_path, store_path)
    assert [
        ingest_responses(spark, source_path, store_path).count() for _ in range(2)
    ] == [9, 9]
    assert rows(
        read_committed_loads(spark, f"{store_path}/quarantine")
        .groupBy("reason")
        .count()
    ) == [
        ("no body", 1),
        ("not bars", 4),
        ("repeated column", 1),
        ("unreadable close", 4),
        ("unreadable open", 2),
        ("unreadable time", 3),
        ("unreadable volume", 2),
        ("wrong number of fields", 4),
    ]


def test_ingest_run_logs_deduplicates_overlapping_loads(spark, odd_tables, tmp_path):
    logs_df = read_table(spark, odd_tables, "run_logs")
    ingest_run_logs(logs_df.where("run_id < 2"), str(tmp_path / "stepwise"))
    incremental_df = ingest_run_logs(
        logs_df.where("run_id > 0"), str(tmp_path / "stepwise")
    )
    assert_same_rows(
        incremental_df, ingest_run_logs(logs_df, str(tmp_path / "at_once"))
    )
    assert (
        read_committed_loads(spark, str(tmp_path / "stepwise" / "quarantine")).count()
        == 6
    )
