from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelwright.functions import text, time
from panelwright.functions.numeric import finite_or_null, pinball_loss
from tests.compare import make_df
from tests.odd_tables import INVALID_TIMESTAMPS, INF, NAN


def evaluate_expression(spark, expression, dtype, values):
    df = make_df(spark, f"x {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_parse_timestamp_accepts_only_valid_times_in_feed_format(spark):
    texts = ["2024-02-29 23:59:59", "0000-01-01 00:00:00", *INVALID_TIMESTAMPS]
    parsed = evaluate_expression(spark, time.parse_timestamp("x"), "string", texts)
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * (len(texts) - 1)


def test_epoch_hours_ignores_dst_and_supports_pre_1970_timestamps(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59)]
    hour_starts = evaluate_expression(
        spark, time.from_epoch_hours(time.epoch_hours("x")), "timestamp_ntz", timestamps
    )
    assert hour_starts == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_to_utc_ntz_returns_utc_wall_clock_time(spark):
    utc_timestamp = time.to_utc_ntz(F.timestamp_micros("x"))
    assert evaluate_expression(
        spark, utc_timestamp, "bigint", [1_700_000_000_000_001]
    ) == [datetime(2023, 11, 14, 22, 13, 20, 1)]


def test_non_finite_values_become_null(spark):
    assert evaluate_expression(
        spark, finite_or_null("x"), "double", [0.0, NAN, INF, -INF, None]
    ) == [0.0, *[None] * 4]


def test_pinball_loss_is_asymmetric(spark):
    losses = evaluate_expression(
        spark, pinball_loss("x", F.lit(10.0), 0.9), "double", [8.0, 13.0, None]
    )
    assert losses == [pytest.approx(1.8), pytest.approx(0.3), None]


def test_natural_sort_key_compares_digit_sequences_numerically(spark):
    expected = [
        None,
        "",
        "0",
        "9",
        "1" + "0" * 40,
        "a",
        "a0",
        "a1",
        "a1b",
        "b2",
        "b10",
        "b10.5",
        "ba",
    ]
    df = make_df(spark, "x string", [(value,) for value in reversed(expected)])
    assert [
        row.x for row in df.orderBy(text.natural_sort_key("x")).collect()
    ] == expected
    unpadded_key, padded_key = evaluate_expression(
        spark, text.natural_sort_key("x"), "string", ["b2", "b002"]
    )
    assert unpadded_key == padded_key


def test_parse_json_requires_single_complete_document_matching_schema(spark):
    # All documents except the first are intentionally invalid.
    documents = [
        "[1, 2]",
        "[1, 2",
        "[1, 2] 3",
        '[1, "2"]',
        "[NaN]",
        "[1],[2]",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark,
        text.json_value(text.parse_json("x", "array<double>")),
        "string",
        documents,
    )
    assert parsed == [[1.0, 2.0]] + [None] * 7


def test_format_header_capitalizes_each_word():
    assert (
        text.format_header("network+server_send/recv time")
        == "Network+server Send/recv Time"
    )
