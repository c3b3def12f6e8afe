"""Tests for exports partitioned into one directory per series, across many series."""

import pytest

from panelwright.sources import reports
from panelwright.sources.csv import read_csv
from panelwright.sources.ledger import Ledger
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark):
    return spark.range(240).selectExpr(
        "nullif(id % 20, 0) AS series",
        "IF(id % 3 = 0, 'P50', 'a/b c') AS label",
        "id AS example",
        "nullif(id % 7, 0) / 3d AS `t+1`",
    )


def test_export_is_read_back_without_listing_files(spark, tmp_path, table):
    exported_df = reports.publish_predictions(
        table, ["series"], "example", str(tmp_path)
    )
    assert not [name for name in exported_df.inputFiles() if name.endswith(".csv")]
    assert_same_rows(exported_df, table)
    csv_df = read_csv(spark, Ledger(spark, str(tmp_path)).latest().path, table.schema)
    assert_same_rows(csv_df.select(*table.columns), table)


def test_export_falls_back_to_spark_writer(tmp_path, table, monkeypatch):
    monkeypatch.setattr(reports, "tasks_can_open", lambda *_: False)
    exported_df = reports.publish_predictions(
        table, ["series"], "example", str(tmp_path)
    )
    assert_same_rows(exported_df, table)
