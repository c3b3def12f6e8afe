import csv
import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelwright.operators import results
from panelwright.sources.ledger import Ledger
from panelwright.sources.reports import publish_predictions
from panelwright.sources.tables import read_table
from tests.compare import rows


def latest(spark, directory: Path) -> Path:
    return Path(Ledger(spark, str(directory)).latest().path)


def csv_lines(directory: Path) -> list[dict[str, str]]:
    part_lines = (
        path.read_text().splitlines() for path in sorted(directory.glob("part-*"))
    )
    return [record for lines in part_lines for record in csv.DictReader(lines)]


def test_new_export_replaces_previous_and_preserves_example_order(spark, tmp_path):
    def export(series_id: int, n_rows: int):
        predictions_df = spark.range(n_rows).selectExpr(
            f"{series_id} AS series", "'P50' AS label", f"{n_rows} - id AS example"
        )
        return publish_predictions(predictions_df, ["series"], "example", str(tmp_path))

    export(1, 5)
    assert rows(export(2, 300).groupBy("series").count()) == [(2, 300)]
    records = csv_lines(latest(spark, tmp_path) / "series=2" / "label=P50")
    assert [int(record["example"]) for record in records] == list(range(1, 301))


def test_skipped_result_files_and_lines_have_reasons(spark, odd_tables):
    files_df = read_table(spark, odd_tables, "result_files").filter(
        "result_type = 'other'"
    )
    assert rows(
        results.find_skipped_inputs(files_df), "file_name", "line_no", "reason"
    ) == [
        ("a.csv", 3, "empty line"),
        ("a.csv", 4, "repeated header"),
        ("a.csv", 7, "wrong number of fields"),
        ("c.csv", None, "no body"),
        ("g.json", None, "not records of text"),
        ("h.json", None, "not records of text"),
        ("i.json", None, "not records of text"),
        ("k.log", None, "unknown format"),
    ]
