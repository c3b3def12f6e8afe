"""Check that approximate queries match exact results within their error tolerances."""

import math

import pytest

from panelwright.queries.experiments import latency_percentiles_approx
from panelwright.queries.inputs_sql import READINGS_CTES
from panelwright.queries.preprocessing import category_sizes_approx
from panelwright.queries.raw_bars import describe_bars_approx
from tests.compare import run_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(sql: str, data_dir: str) -> dict:
    return {
        tuple(key): value
        for *key, value in map(dict.values, run_sql(sql, data_dir).to_pylist())
    }


def assert_within_rank_tolerance(
    estimate: float, values: list[float], quantile: float, tolerance: float
) -> None:
    low = max(math.floor(len(values) * (quantile - tolerance)) - 1, 0)
    high = min(math.ceil(len(values) * (quantile + tolerance)), len(values) - 1)
    assert values[low] <= estimate <= values[high]


def test_describe_bars_approx_is_within_tolerance(spark, data_dir):
    sql = """
        SELECT symbol, name, list(x ORDER BY x)
        FROM (SELECT * REPLACE (volume::DOUBLE AS volume) FROM bars)
        UNPIVOT (x FOR name IN (open_price, high_price, low_price, close_price, volume))
        WHERE isfinite(x) GROUP BY ALL"""
    values_by_key = exact(sql, data_dir)
    for row in describe_bars_approx(spark, data_dir).collect():
        values = values_by_key.pop((row.symbol, row.column_name))
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.mean == pytest.approx(sum(values) / len(values))
        for percentile in (25, 50, 75):
            assert_within_rank_tolerance(
                row[f"p{percentile}"], values, percentile / 100, 0.005
            )
    assert not values_by_key


def test_latency_percentiles_approx_is_within_tolerance(spark, data_dir):
    sql = """
        SELECT size, list(lap_seconds ORDER BY lap_seconds)
        FROM (SELECT DISTINCT *, max(item_count) OVER (PARTITION BY run_id) AS size FROM laps)
        WHERE isfinite(lap_seconds) AND lap_seconds > 0 GROUP BY size"""
    latencies_by_batch_size = exact(sql, data_dir)
    for row in latency_percentiles_approx(spark, data_dir).collect():
        latencies = latencies_by_batch_size.pop((row.batch_size,))
        assert row.n_laps == len(latencies)
        for percentile in (90, 95, 99):
            assert_within_rank_tolerance(
                row[f"p{percentile}"], latencies, percentile / 100, 0.001
            )
    assert not latencies_by_batch_size


def test_category_sizes_approx_is_within_tolerance(spark, data_dir):
    sql = f"""
        WITH {READINGS_CTES} SELECT split, name, count(DISTINCT coalesce(x, 'nan'))
        FROM (SELECT * REPLACE (meter_id::VARCHAR AS meter_id) FROM splits)
        UNPIVOT INCLUDE NULLS (x FOR name IN (meter_id, site_code, segment, tariff, meter_status))
        GROUP BY ALL"""
    estimates = {
        (split, name): n
        for split, name, n in category_sizes_approx(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact(sql, data_dir), rel=0.05, abs=2)
