from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelwright.sources.csv import read_panel_csv, write_panel_csv
from tests.compare import make_df, rows
from tests.odd_tables import EDGE_CASE_STRINGS, make_bar_row, write_table

BARS = [
    make_bar_row("A", "2024-01-01 09:15:00", 10.0),
    make_bar_row("A", "2024-01-01 09:45:00", 12.0),
    make_bar_row("A", "2024-01-01 09:45:00", 12.0, fetched=datetime(2024, 2, 1)),
    make_bar_row("A", "2024-01-01 12:00:00", 14.0),
    make_bar_row("A", "2024-01-01 13:00:00", 0.0),
    make_bar_row("A", "2024-01-02 08:30:00", 20.0),
    make_bar_row("A", "2024-01-02 09:30:00", 22.0),
    make_bar_row("A", "soon", 1.0),
]
REVISED_BAR = make_bar_row("A", "2024-01-01 12:00:00", 14.0, volume=6)


def test_csv_round_trip_preserves_strings_and_precision(spark, tmp_path):
    strings = [*EDGE_CASE_STRINGS, "\r", "a\rb", '""', "#x", "\x00"]
    data = [
        (text, 0.1 + i / 3, datetime(2024, 3, 10, 2, 30, 0, 7))
        for i, text in enumerate(strings)
    ]
    panel_df = make_df(spark, "text string, x double, at timestamp_ntz", data)
    write_panel_csv(panel_df, str(tmp_path / "panel"))
    assert rows(
        read_panel_csv(spark, str(tmp_path / "panel"), panel_df.schema)
    ) == rows(panel_df)


@pytest.mark.parametrize("index", [True, False])
def test_reads_pandas_csv_with_or_without_index(spark, tmp_path, index):
    pd.DataFrame({"id": ["a", "b"], "y": [1.5, None]}).to_csv(
        tmp_path / "panel.csv", index=index
    )
    assert rows(read_panel_csv(spark, str(tmp_path / "panel.csv"))) == [
        ("a", 1.5),
        ("b", None),
    ]
