"""Small synthetic input tables covering edge cases. Invalid rows are intentional."""

import json
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

from panelwright.sources.tables import SCHEMAS, table_path
from tests.compare import make_arrow_table

NAN, INF = math.nan, math.inf
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "ok",
    "OK",
    "ok ",
    "<UNK>",
    'a,"b"',
    "x\r\ny",
    "\\N",
    "工房",
    "￮",
    "😀",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-02-29 10:00:00",
    "2023-03-01 24:00:00",
    "2023-03-01 10:00:60",
    "2023-03-01T10:00:00",
    "2023-3-1 10:00:00",
    "2023-03-01 10:00:00\n",
    " 2023-03-01 10:00:00",
    "2023-03-01 10:00:00.0",
]


def make_bar_row(
    symbol,
    time,
    close,
    fetched=datetime(2023, 9, 1),
    venue="V",
    interval="60min",
    volume=5,
):
    time_str = time if time is None else str(time)
    return (
        symbol,
        venue,
        interval,
        "year1month1",
        fetched,
        time_str,
        1.0,
        None,
        close,
        close,
        volume,
    )


def _make_bar_rows(rng: random.Random) -> list[tuple]:
    start = datetime(2022, 1, 3, 9, 30)
    fetch_times = [datetime(2023, month, 5) for month in (9, 10, 11, 12)]
    rows = [
        make_bar_row(
            symbol,
            start + timedelta(hours=hour),
            rng.choice([*range(10, 30), 0.0, NAN, INF, None]),
            fetched_at,
        )
        for symbol, start_hour, end_hour in [
            ("A", 12_000, 14_700),
            ("a", 12_800, 14_650),
            ("", 14_000, 14_700),
        ]
        for hour in range(start_hour, end_hour, 7)
        for fetched_at in rng.choices(fetch_times, k=rng.choice([1, 1, 2]))
    ]
    rows += [
        make_bar_row("HOT", "2023-03-12 02:30:00", 7.0, fetched_at)
        for fetched_at in fetch_times
    ] * 100
    rows += [
        make_bar_row("HOT", "2023-03-12 02:30:00", 7.0, venue="W"),
        make_bar_row("HOT", "2023-11-05 01:30:00", 8.0),
    ]
    rows += [
        make_bar_row("HOT", "2023-11-05 01:30:00", 8.0, interval="30min", volume=None)
    ]
    # Late-arriving bars: one with a null price shifts the time origin, and another cancels out
    # the only hour in its series.
    rows += [make_bar_row("ORIGIN", start, None, fetch_times[3])]
    rows += [
        make_bar_row("GONE", "2023-01-02 10:00:00", 3.0),
        make_bar_row("GONE", "2023-01-02 10:59:59", -3.0, fetch_times[3]),
    ]
    rows += [
        make_bar_row("ZERO", "2023-01-02 10:00:00", zero, fetched_at)
        for zero, fetched_at in zip([0.0, -0.0] * 2, fetch_times)
    ]
    return rows + [
        make_bar_row(symbol, time, 1.0)
        for symbol in ("A", "NO TIME")
        for time in INVALID_TIMESTAMPS
    ]


def _make_fetch_rows() -> list[tuple]:
    lines = [
        "2023-06-01 10:00:00,1.5,2,-0.5,3,100",
        "2023-06-01 10:00:00,1.5,2,-0.5,3,100",
        "",
        "2023-06-01 11:00:00,,,,,",
        "2023-06-01 12:00:00,1e3,2,3,4,5",
        "2023-06-01 13:00:00,1,2,3, 4,5",
        "2023-06-01 14:00:00,1,2,3,4.,5",
        "2023-06-01 15:00:00,1,2,3,4,1234567890123456789",
        "2023-06-01 16:00:00,1,2,3,4,007",
        "2023-06-01 17:00:00,1,2,3,4",
        "2023-06-31 10:00:00,1,2,3,4,5",
    ]
    header = "time,open,high,low,close,volume"
    bodies = [
        "\n".join([header, *lines]),
        "\r\n".join([header, *lines, ""]),
        "close,note,time\n9,x,2023-06-02 10:00:00\n8,y,2023-06-02 11:00:00\r",
        header,
        "time,close\r",
        "time,close,close\n2023-06-02 10:00:00,1,2",
        "Time,close\n2023-06-02 10:00:00,1",
        '{"error": "slow down"}',
        "",
        None,
    ]
    slices = [f"year1month{month}" for month in (1, 2, 3, 4, 5, 6, 6, 6)] + [
        "year3month1",
        "year2month12",
    ]
    return [
        (
            fetch_id,
            "AN"[fetch_id % 2],
            "V",
            "60min",
            lag_slice,
            datetime(2024, 1, 1),
            body,
        )
        for fetch_id, (lag_slice, body) in enumerate(zip(slices, bodies))
    ]


def make_reading_row(
    meter_id,
    hour,
    load,
    site="s",
    channel=1,
    temperature=5.0,
    status="ok",
    tariff="day",
    segment="shop",
):
    time_fields = (
        datetime(2023, 11, 6) + timedelta(hours=hour),
        hour,
        hour // 24,
        hour % 24,
        hour // 24 % 7,
    )
    return (
        meter_id,
        site,
        channel,
        *time_fields,
        load,
        temperature,
        status,
        tariff,
        segment,
        10.0,
    )


def _make_reading_rows(rng: random.Random) -> list[tuple]:
    def sample_load(hour: int) -> float | None:
        load = 10 + 4 * math.sin(hour * math.pi / 12) + rng.gauss(0, 1)
        return rng.choices([load, None, NAN, -INF], [400, 1, 1, 1])[0]

    def make_noisy_row(meter_id: int, hour: int) -> tuple:
        site, status, tariff, segment = rng.choices(EDGE_CASE_STRINGS, k=4)
        effective_tariff = (
            f"new {hour // 100}" if hour > 480 and hour % 5 == 0 else tariff
        )
        temperature = rng.choice([-999.0, None, NAN, rng.gauss(5, 3), rng.gauss(5, 3)])
        return make_reading_row(
            meter_id,
            hour,
            sample_load(hour),
            site,
            rng.choice([2, 10, -1, None]),
            temperature,
            status,
            effective_tariff,
            segment,
        )

    rows = [make_noisy_row(10, hour) for hour in range(768) if hour % 97]
    rows += [
        make_reading_row(
            2, h, sample_load(h), status="reset" if h in (40, 2100) else "ok"
        )
        for h in range(3300)
    ]
    rows += [
        make_reading_row(2, h, sample_load(h)) for h in (*range(8000, 8400), 20_000)
    ]
    rows += [
        make_reading_row(-3, hour, 0.1, temperature=-999.0) for hour in range(280, 730)
    ]
    rows += [
        make_reading_row(2**62 + 1, hour, sample_load(hour), temperature=None)
        for hour in range(470, 665)
    ]
    rows += [
        make_reading_row(5, hour, sample_load(hour) if hour > 1100 else None)
        for hour in range(400, 1200)
    ]
    rows += [
        make_reading_row(6, hour, sample_load(hour), tariff="only here")
        for hour in range(500, 740)
    ]
    rows += [make_reading_row(7, 3, 1.0), make_reading_row(1, 750, 1.0)]
    return rows + rng.sample(rows, 200) + [rows[450]] * 2000


def _make_model_weight_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            name,
            horizon,
            quantile,
            2.5 * (quantile - 0.5),
            [rng.gauss(0, 0.02) for _ in range(168)],
        )
        for name in ("deployed", "legacy")
        for horizon in range(1, 25)
        for quantile in (0.1, 0.5, 0.9)
    ]


def _make_scored_example_rows(rng: random.Random) -> list[tuple]:
    def sample_values(count: int, *invalid_values: float | None) -> list:
        return [
            rng.choice([rng.gauss(0, 1)] * 30 + list(invalid_values))
            for _ in range(count)
        ]

    def make_example_row(series_id: int, example_no: int) -> tuple:
        forecasts = [
            None if example_no == 7 else sample_values(24, NAN, INF, None)
            for _ in range(3)
        ]
        targets = [0.0] * 24 if series_id == 3 else sample_values(24)
        return (
            series_id,
            example_no,
            example_no,
            datetime(2024, 1, 1, rng.randrange(24)),
            sample_values(168),
            targets,
            *forecasts,
        )

    rows = [
        make_example_row(series_id, example_no)
        for series_id in (1, 2, 3, 99)
        for example_no in (0, 1, 2, 5, 7)
    ]
    return rows + rng.choices(rows, k=10)


def make_dump_json(
    name: str, *shapes: list[int], short_by: int = 0, seed: int = 0
) -> str:
    rng = np.random.default_rng(seed)

    def make_tensor(shape: list[int]) -> dict:
        count = math.prod(shape) - short_by
        content = np.arange(count) if name == "ids" else rng.normal(size=count)
        return {
            "content": content.tolist(),
            "shape": shape,
            "dtype": str(content.dtype),
        }

    return json.dumps(
        {"data": [{name: make_tensor(shape)} for shape in shapes]},
        indent=seed % 2 or None,
    )


def _make_dump_file_rows() -> list[tuple]:
    def make_forecast_json(*batch_sizes: int, **options: int) -> str:
        return make_dump_json(
            "target__0", *([size, 24, 3] for size in batch_sizes), **options
        )

    files = {
        "ids-000000000000.json": make_dump_json("ids", [3, 1], [2, 1]),
        "ids-000000000005.json": '{"data": [{}]}',
        "ids-000000900000.json": make_dump_json("ids", [1, 1], [0, 1]),
        "labels-000000000000.json": make_forecast_json(3, 1, 2, 1),
        "labels-000000000009.json": make_forecast_json(2)[:-2],
        "labels-000000000010.json": make_forecast_json(2) + " x",
        "labels-000000000011.json": make_forecast_json(2, short_by=1),
        "inputs-000000000000.json": make_dump_json("target__6", [2, 192, 1], [2, 192]),
        "outputs-000000000020.json": None,
        "outputs-0.json": make_forecast_json(1),
        "notes.txt": "nothing",
    }
    rows = [
        (1, backend, name, body)
        for backend in ("local", "served")
        for name, body in files.items()
    ]
    output_batch_sizes = {
        (1, "local"): (3, 2, 2, 1),
        (1, "served"): (3, 2, 1, 1),
        (2, "served"): (1,),
    }
    return rows + [
        (
            *dump_key,
            "outputs-000000000000.json",
            make_forecast_json(*batch_sizes, seed=seed),
        )
        for seed, (dump_key, batch_sizes) in enumerate(output_batch_sizes.items(), 1)
    ]


def _make_run_log_rows() -> list[tuple]:
    def make_validation_lines(*losses: object) -> list[tuple]:
        return [
            (f"00{step}", json.dumps({"val_loss": loss}))
            for step, loss in enumerate(losses)
        ]

    hparams_line = ("HPARAMS", '{"dataset": "a", "batch_size": 64, "lr": 1e-3}')
    runs = [
        [
            hparams_line,
            *make_validation_lines(0.9, 0.7, 0.7, 0.8, 0.6),
            ("", '{"sum": 0.5}'),
            ("", '{"sum": 0.1'),
        ],
        [
            ("HPARAMS", '{"dataset": "a", "batch_size": 64, "lr": 0.0010}'),
            ("", '{"sum": 0.5, "Sum": [1]}'),
        ],
        [
            hparams_line,
            *make_validation_lines("nan", "0.1", None, 2, 1, 1, 1),
            ("", '{"sum": "nan"}'),
        ],
        [
            hparams_line,
            ("HPARAMS", '{"dataset": 5, "batch_size": 64, "lr": 1}'),
            *make_validation_lines("nan"),
        ],
        [
            ("HPARAMS", '{"dataset": "a", "batch_size": 6.5, "lr": 1}'),
            ("1", "{}"),
            ("-1", '{"val_loss": 1}'),
        ],
        [
            ("1", text)
            for text in (
                None,
                "",
                "[]",
                '{"a": 1} x',
                "{'a': 1}",
                '{"a": true, "b.c": {"d": 1}}',
            )
        ],
    ]
    rows = [
        (run_id, line_no * 700, datetime(2024, 1, 1), label, payload)
        for run_id, lines in enumerate(runs)
        for line_no, (label, payload) in enumerate(lines)
    ]
    return rows + rows[::2]


def _make_lap_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            run_id,
            step * 3,
            rng.choice([8, 64]),
            rng.choice([rng.random()] * 9 + [0.5, 0.0, -1.0, NAN, INF, None]),
        )
        for run_id, count in enumerate([1, 2, 3, 100, 3000])
        for step in range(count)
    ]
    return rows + rows[::7] + [(9, 0, 4, None)]


def _make_result_file_rows() -> list[tuple]:
    header = "Batch,Device,Inferences/Second,Server Queue,server_queue,Client Send"
    lines = [
        "1,b10,10.5,1,2,3",
        "",
        header,
        "2,b2,10.50,1,n/a,3",
        "2,b02,7,1,,3",
        "cut,1",
        ",,1e3,1,2,3",
    ]
    bodies = {
        "a.csv": "\r\n".join([header, *lines, lines[0], ""]),
        "b.csv": header,
        "c.csv": None,
        "d.csv": "",
        "e.json": '[{"Batch": "007", "Inferences/Second": "3", "BATCH": "8"}, {"Format": ""}]',
        "f.json": ' {"Batch": "b", "Device": "10", "Inferences/Second": "3", "p99 latency": "5"}',
        "g.json": '[{"Batch": "1"}, {"Batch": 1}]',
        "h.json": '[{"Batch": "1"}, {"Ba',
        "i.json": '{"Batch": "1"}, {"Batch": "2"}',
        "j.json": "[]",
        "k.log": "Batch\n1",
    }
    files = [
        (kind, *file)
        for kind in ("performance_offline", "performance_online", "other")
        for file in bodies.items()
    ]
    return [(file_id, file_id % 3, *file) for file_id, file in enumerate(files)]


def write_table(data_dir: str, name: str, rows: list[tuple]) -> str:
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), table_path(data_dir, name))
    return table_path(data_dir, name)


def write_edge_case_tables(data_dir: str) -> None:
    rng = random.Random(7)
    events = [
        (
            i // 2,
            rng.choice(
                [datetime(2024, 3, 1, 5, 20) + timedelta(minutes=29 * i)] * 20 + [None]
            ),
            rng.choice([1, 2, None]) if i > 100 else 3,
            rng.choice(["view", "View", None]),
            rng.choice([rng.uniform(1, 9)] * 9 + [0.0, NAN, None]),
            None,
        )
        for i in range(1500)
    ]
    params = {"batch": "all", "device": None, "format": "graph", "dataset": "é9"}
    tables = {
        "bars": _make_bar_rows(rng),
        "fetches": _make_fetch_rows(),
        "readings": _make_reading_rows(rng),
        "events": events + events[::9],
        "model_weights": _make_model_weight_rows(rng),
        "series_scalers": [
            (1, 1, 0, 5.0, 2.0),
            (2, 1, 1, -1.0, 0.5),
            (3, 2, 0, 0.0, 1.0),
        ],
        "scored_examples": _make_scored_example_rows(rng),
        "dump_files": _make_dump_file_rows(),
        "run_logs": _make_run_log_rows(),
        "laps": _make_lap_rows(rng),
        "experiment_params": [
            (0, "format", "traced"),
            *((1, *param) for param in params.items()),
        ],
        "result_files": _make_result_file_rows(),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))
