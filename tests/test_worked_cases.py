"""Query tests on small synthetic inputs with hand-computed expected results."""

import json
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from panelwright.queries import (
    dumps,
    experiments,
    forecasts,
    panels,
    preprocessing,
    raw_bars,
)
from panelwright.sources.tables import SCHEMAS, table_path
from tests.compare import make_arrow_table, rows
from tests.odd_tables import NAN, make_bar_row

NINE, TEN, NOON = (datetime(2023, 5, 1, hour) for hour in (9, 10, 12))
SEPTEMBER = datetime(2023, 9, 1)
DECEMBER = datetime(2023, 12, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as lists of rows."""

    def run_query(query, **tables):
        for name, table_rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], table_rows),
                table_path(str(tmp_path), name),
            )
        return query(spark, str(tmp_path))

    return run_query


def make_dump_file_row(backend, kind, *batches):
    data = [
        {
            name: {"content": content, "shape": shape, "dtype": "x"}
            for name, (content, shape) in batch.items()
        }
        for batch in batches
    ]
    return 1, backend, f"{kind}-000000000000.json", json.dumps({"data": data})


def test_slice_manifest(run):
    bars = [
        make_bar_row("A", TEN, 1.0),
        make_bar_row("A", NINE, 1.0),
        make_bar_row("A", None, 1.0),
        make_bar_row("B", "09:00", 1.0),
    ]
    file_name = "A_60min_year1month1_2023-05-01-09-00-00.parquet.gzip"
    assert rows(run(raw_bars.slice_manifest, bars=bars)) == [
        ("A", "V", "60min", "year1month1", SEPTEMBER, 3, 1, NINE, TEN, file_name),
        ("B", "V", "60min", "year1month1", SEPTEMBER, 1, 1, None, None, None),
    ]


def test_price_history(run):
    bars = [
        make_bar_row("A", TEN, NAN),
        make_bar_row("A", TEN, 0.0),
        make_bar_row("A", NINE, 7.0),
        make_bar_row("a", NOON, 1.0),
    ]
    assert rows(
        run(
            raw_bars.price_history, bars=[*bars, make_bar_row("A", NINE, 7.0, DECEMBER)]
        )
    ) == [
        ("A", 0, NINE, 7.0),
        ("A", 1, TEN, 0.0),
        ("A", 2, TEN, None),
        ("a", 0, NOON, 1.0),
    ]


def test_conflicting_bars(run):
    duplicate_bars = [
        make_bar_row("A", NINE, 1.0),
        make_bar_row("A", NINE, 1.0, DECEMBER),
    ]
    revised_bars = [make_bar_row("A", TEN, 2.0), make_bar_row("A", TEN, 2.0, volume=6)]
    multi_venue_bars = [
        make_bar_row("A", NOON, 3.0),
        make_bar_row("A", NOON, 4.0, venue="W"),
    ]
    assert rows(
        run(
            raw_bars.conflicting_bars,
            bars=duplicate_bars + revised_bars + multi_venue_bars,
        )
    ) == [
        ("A", TEN, 2, 1, True, 2.0, 2.0),
        ("A", NOON, 2, 2, False, 3.0, 4.0),
    ]


def test_stack_price_series(run):
    bars = [
        make_bar_row("A", NINE, 4.0),
        make_bar_row("A", TEN - timedelta(seconds=1), 0.0),
        make_bar_row("A", TEN, NAN),
    ]
    assert rows(run(raw_bars.stack_price_series, bars=bars)) == [
        ("A", "close_price", NINE, 2, 2.0),
        ("A", "low_price", NINE, 2, 2.0),
        ("A", "open_price", NINE, 2, 1.0),
        ("A", "open_price", TEN, 1, 1.0),
    ]


def test_snapshot_runs(run):
    initial_bars = [
        make_bar_row("A", NINE, 1.0),
        make_bar_row("A", TEN, 2.0),
        make_bar_row("B", NINE, 5.0),
    ]
    revisions = [("A", TEN, 4.0), ("A", NOON, 1.0), ("B", NINE, -5.0)]
    revised_bars = [make_bar_row(*revision, DECEMBER) for revision in revisions]
    assert rows(run(panels.snapshot_runs, bars=initial_bars + revised_bars)) == [
        ("A", 2, 4, 2, 0, 1),
        ("B", 1, 0, 0, 1, 0),
    ]


def test_standardize_panel_carried(run):
    bars = [
        make_bar_row("A", NINE, 1.0),
        make_bar_row("A", NINE, 3.0),
        make_bar_row("A", TEN, 0.0),
        make_bar_row("A", NOON, 5.0),
    ]
    panel_df = run(
        panels.standardize_panel_carried, bars=[*bars, make_bar_row("B", NOON, 9.0)]
    )
    assert rows(panel_df, "symbol", "hours_from_start", "closing_price") == [
        ("A", 0, 2.0),
        ("A", 1, 2.0),
        ("A", 2, 2.0),
        ("A", 3, 5.0),
        ("B", 3, 9.0),
    ]


def test_validate_common_format(run):
    def make_reading(meter_id, hour, load=1.0, segment="home"):
        return (
            meter_id,
            "s",
            1,
            NINE,
            hour,
            0,
            0,
            0,
            load,
            9.0,
            "ok",
            "flat",
            segment,
            5.0,
        )

    invalid_readings = [
        make_reading(1, 0),
        make_reading(1, 0),
        make_reading(1, 2, NAN),
        make_reading(1, 7, segment=None),
    ]
    valid_readings = [make_reading(2, hour) for hour in range(192)]
    assert rows(
        run(panels.validate_common_format, readings=invalid_readings + valid_readings)
    ) == [
        (1, 3, 1, 2, 4, 1, True, True, False),
        (2, 192, 0, 0, 0, 0, False, False, True),
    ]


def test_split_label_overlap(run):
    full_range_bars = [
        make_bar_row("A", NINE, 1.0),
        make_bar_row("A", NINE + timedelta(days=720), 1.0),
    ]
    late_start_bars = [
        make_bar_row("B", NINE + timedelta(days=690, hours=hour), 1.0)
        for hour in (0, 199)
    ]
    assert rows(
        run(preprocessing.split_label_overlap, bars=full_range_bars + late_start_bars)
    ) == [
        ("A", 12_936, 8_160, 2_880, 1, 4_128, 2_232),
        ("B", 0, 200, 200, 0, 0, 32),
    ]


def test_fan_and_joint_chart_tables(run):
    def make_example(series_id, example_no):
        targets = [float(example_no + step) for step in range(24)]
        history = [-1.0] * 167 + [3.0]
        medians = [0.5] + [NAN] * 23
        return series_id, example_no, 0, NINE, history, targets, None, medians, None

    tables = {
        "scored_examples": [
            make_example(1, 0),
            make_example(1, 0),
            make_example(1, 2),
            make_example(9, 0),
        ],
        "series_scalers": [(1, 1, 0, 100.0, 2.0)],
    }
    fan_chart_df = run(forecasts.fan_chart_table, **tables)
    assert fan_chart_df.count() == 2 * 192
    assert rows(fan_chart_df.filter("example_no = 0 AND step IN (-167, 0, 1, 24)")) == [
        (1, 0, -167, 98.0, None, None, None),
        (1, 0, 0, 106.0, 106.0, 106.0, 106.0),
        (1, 0, 1, 100.0, None, 101.0, None),
        (1, 0, 24, 146.0, None, None, None),
    ]
    assert rows(run(forecasts.joint_chart_table).filter("step < 4 OR step > 24")) == [
        (1, 0, "P50_t+1", 101.0),
        (1, 0, "targets", 100.0),
        (1, 2, "P50_t+1", 101.0),
        (1, 2, "targets", 104.0),
        (1, 3, "targets", 106.0),
        (1, 25, "targets", 150.0),
    ]


def test_compare_backends(run):
    local_batches = [
        {"target__0": ([1, 2, 3, 4], [2, 2])},
        {"target__0": ([1], [1, 1])},
    ]
    served_batches = [
        {"target__0": ([1, 2.5, 3, 2.5], [2, 2])},
        {"target__0": ([1], [1])},
        local_batches[0],
    ]
    files = [
        make_dump_file_row("local", "outputs", *local_batches),
        make_dump_file_row("served", "outputs", *served_batches),
    ]
    assert rows(run(dumps.compare_backends, dump_files=files)) == [
        (1, 3, 1, 4, 2, 1.5, 0.5)
    ]


def test_check_dump_alignment(run):
    two_row_tensor = ([1, 2], [2, 1])
    files = [
        make_dump_file_row(
            "local",
            "ids",
            {"ids": two_row_tensor},
            {"ids": two_row_tensor},
            {"ids": ([1], [2, 1])},
        ),
        make_dump_file_row(
            "local",
            "inputs",
            {"a": two_row_tensor},
            {"a": two_row_tensor, "b": ([1, 2, 3], [3, 1])},
        ),
    ]
    assert rows(run(dumps.check_dump_alignment, dump_files=files)) == [
        (1, "local", 1, 3, 2, 3, 1, 0),
        (1, "local", 2, 1, 2, 2, 0, 1),
    ]


def test_total_latency(run):
    body = "Batch,Concurrency,Server Queue,Client Recv,p50 latency\n8,x,30,12,999\n16,2,,5,999"
    files = [
        (1, 1, "performance_online", "a.csv", body),
        (2, 1, "accuracy", "b.csv", body),
    ]
    first_row, second_row = rows(run(experiments.total_latency, result_files=files))
    assert (first_row[0], first_row[2:], second_row[2:]) == (
        1,
        (8, None, 42),
        (16, 2, None),
    )


def test_peak_throughput(run):
    body = "Batch,Inferences/Second\n1,99.5\n2,100\n4,100\n8,n/a"
    result_df = run(
        experiments.peak_throughput,
        result_files=[(n, n, "performance_offline", "a.csv", body) for n in (1, 2, 3)],
        experiment_params=[(1, "device", "cpu"), (2, "device", "cpu")],
    )
    columns = [
        "device",
        "format",
        "n_records",
        "file_id",
        "inferences_per_second",
        "batch",
    ]
    assert rows(result_df, *columns) == [
        ("cpu", "unknown", 6, 1, 100.0, "2"),
        ("unknown", "unknown", 3, 3, 100.0, "2"),
    ]
