"""Compare blockwise operators with plain Python references on groups spanning many blocks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwright.operators.joins import lookup_join, null_safe_anti_join
from panelwright.operators.ordering import WindowAggregate, number_rows
from panelwright.operators.profiles import describe
from panelwright.operators.smoothing import compute_ema
from tests.compare import make_df, rows
from tests.odd_tables import NAN


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
@pytest.mark.parametrize("block_width", [None, 1, 37])
def test_window_aggregates_match_per_group_reference(spark, block_width):
    rng = random.Random(1)
    data = [
        (rng.choice(["hot"] * 8 + ["cold", None]), t, rng.choice([None, *range(99)]))
        for t in range(400)
    ]
    value_col = F.col("x")
    numbered_df = number_rows(
        make_df(spark, "key string, t int, x bigint", data),
        ["key"],
        ["t"],
        "pos",
        block=block_width and F.floor(F.col("t") / block_width),
        total="n",
        lowest=WindowAggregate(F.min, value_col),
        rest=WindowAggregate(F.sum, value_col, "after"),
    )
    expected = []
    for key, t, _ in data:
        group = [(time, x) for row_key, time, x in data if row_key == key]
        preceding = [x for time, x in group if time < t and x is not None]
        following = [x for time, x in group if time > t and x is not None]
        position = sum(time < t for time, _ in group)
        expected.append(
            (
                t,
                position,
                len(group),
                min(preceding, default=None),
                sum(following) if following else None,
            )
        )
    assert rows(numbered_df, "t", "pos", "n", "lowest", "rest") == expected


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
def test_quartiles_are_exact_on_skewed_data(spark):
    values = [*np.random.default_rng(2).normal(1e6, 1, 301).tolist(), *[1e6] * 200]
    df = make_df(
        spark, "x double, one double", [(x, None) for x in values] + [(NAN, 4.0)]
    )
    single_value_stats, skewed_stats = rows(describe(df, ["x", "one"]))
    assert single_value_stats == ("one", 1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)
    expected = [
        501,
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert skewed_stats[1:] == pytest.approx(expected, rel=1e-12)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("decay", [0.0, 0.5, 0.999])
def test_ema_matches_recurrence(spark, decay):
    rng, data, expected = random.Random(4), [], []
    for key in (1, 2):
        level = None
        for t in range(0, 30_000, 101):
            x = (
                None
                if t < 3000 or 9000 < t < 12_000
                else rng.choice([rng.gauss(0, 5)] * 9 + [None])
            )
            restart = rng.random() < 0.02
            if x is not None:
                level = (
                    x if level is None or restart else decay * level + (1 - decay) * x
                )
            data.append((key, t, x, restart))
            expected.append(level)
    df = make_df(spark, "key int, t bigint, x double, fresh boolean", data)
    smoothed_rows = rows(compute_ema(df, ["key"], "t", "x", decay, F.col("fresh")))
    assert [ema for *_, ema in smoothed_rows] == pytest.approx(expected, abs=1e-11)


@pytest.mark.usefixtures("nothing_is_small", "many_partitions")
def test_salted_lookup_join_distributes_hot_key_and_preserves_rows(spark):
    facts_df = make_df(
        spark,
        "key string, t int",
        [("hot", t) for t in range(800)] + [("lone", 0), (None, 0)],
    )
    lookup_df = make_df(spark, "key string, code int", [("hot", 1), ("unused", 2)])
    joined_df = lookup_join(facts_df, lookup_df, ["key"], "t", "left")
    assert rows(joined_df.groupBy("key", "code").count()) == [
        (None, None, 1),
        ("hot", 1, 800),
        ("lone", None, 1),
    ]
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 400
    )


def test_null_safe_anti_join_matches_null_and_nan_keys(spark):
    new_df = make_df(
        spark, "a string, x double", [(None, NAN), ("a", None), ("a", -0.0), ("b", 1.0)]
    )
    existing_df = make_df(
        spark, "a string, x double", [(None, NAN), ("a", None), ("a", 0.0)]
    )
    assert rows(null_safe_anti_join(new_df, existing_df, ["a", "x"])) == [("b", 1.0)]
