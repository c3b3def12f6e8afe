import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelwright.config import ExampleShape
from panelwright.operators import examples, series
from panelwright.queries.examples import sample_examples, shuffle_train_batches
from panelwright.queries.examples_sql import EXAMPLE_INDEX
from tests.compare import make_df, rows, run_sql
from tests.tiny import TINY_CONFIG

TIME_STEPS_BY_SERIES = {
    "dense": range(-40, 2500),
    "sparse": range(0, 90_000, 701),
    "exact": range(9),
    "short": range(8),
}


def get_window_starts(length: int, shape: ExampleShape) -> range:
    num_windows = max(length - shape.length + 1, 0)
    count = (
        math.ceil(num_windows / shape.stride)
        if shape.keep_last
        else num_windows // shape.stride
    )
    return range(0, count * shape.stride, shape.stride)


@pytest.mark.parametrize(
    "shape",
    [
        ExampleShape(6, 3),
        ExampleShape(6, 3, 2),
        ExampleShape(6, 3, 13, keep_last=True),
        ExampleShape(1100, 1, 400),
    ],
    ids=str,
)
def test_examples_sliced_from_chunks_match_python_slices(spark, shape):
    data = [(name, t) for name, times in TIME_STEPS_BY_SERIES.items() for t in times]
    blocks_df = series.pack_blocks(
        make_df(spark, "name string, t bigint", data + data[::3]), ["name"], "t", []
    )
    examples_df = examples.slice_examples(
        series.build_chunks(blocks_df, ["name"], shape), shape
    )
    assert rows(examples_df) == sorted(
        (name, example_no, list(times[start : start + shape.length]))
        for name, times in TIME_STEPS_BY_SERIES.items()
        for example_no, start in enumerate(get_window_starts(len(times), shape))
    )


@pytest.mark.parametrize("stride", [1, 5])
def test_mark_example_rows_flags_window_starts_and_labels(spark, stride):
    config = replace(TINY_CONFIG, stride=stride)
    panel_df = make_df(
        spark,
        "name string, step bigint",
        [("a", step) for step in range(21)] + [("b", 0)],
    )
    marked_df = examples.mark_example_rows(panel_df, config)
    window_starts = get_window_starts(21, config.shape)
    assert rows(marked_df.where("starts_example"), "step") == [
        (start,) for start in window_starts
    ]
    assert rows(marked_df.where("is_label"), "step") == sorted(
        {(s + h,) for s in window_starts for h in (6, 7, 8)}
    )


def test_generate_examples_overlaps_chunks_without_duplicating_examples(spark):
    def count_neighbors(chunk):
        times = set(chunk["t"])
        return (
            {"at": t, "near": sum(t + step in times for step in range(-3, 4))}
            for t in times
        )

    df = make_df(spark, "name string, t bigint", [("a", t) for t in range(-20, 30)])
    examples_df = examples.generate_examples(
        df, ["name"], "t", count_neighbors, "at bigint, near int", "at", 3, span=7
    )
    assert rows(examples_df, "at", "near") == [
        (t, min(t + 24, 33 - t, 7)) for t in range(-20, 30)
    ]


def test_generate_examples_exposes_series_position_and_rejects_out_of_range_times(
    spark,
):
    def run_generator(generator):
        df = make_df(
            spark, "name string, t bigint", [("a", 3 * t) for t in range(20)] * 2
        )
        schema = "at bigint, to_go bigint"
        examples_df = examples.generate_examples(
            df, ["name"], "t", generator, schema, "at", 0, span=7
        )
        return rows(examples_df, "at", "to_go")

    def select_every_eighth_row(chunk):
        selected_rows = chunk[chunk["position"] % 8 == 0].itertuples()
        return (
            {"at": row.t, "to_go": row.series_length - row.position}
            for row in selected_rows
        )

    assert run_generator(select_every_eighth_row) == [(0, 20), (24, 12), (48, 4)]
    with pytest.raises(PythonException, match="at is not from"):
        run_generator(lambda chunk: [{"at": 1000}])


def test_sample_examples_is_uniform_without_replacement_and_has_exact_size(
    spark, medium_tables
):
    index = run_sql(EXAMPLE_INDEX, medium_tables).to_pandas()
    for split, sample in (
        sample_examples(spark, medium_tables).toPandas().groupby("split")
    ):
        population = index[index["split"] == split]
        assert sorted(sample["draw_no"]) == list(range(len(population) // 10))
        assert len(
            sample[["meter_id", "example"]].drop_duplicates().merge(population)
        ) == len(sample)
        sample_counts = Counter(sample["meter_id"])
        for meter_id, count in Counter(population["meter_id"]).items():
            assert (
                abs(sample_counts[meter_id] - count / 10)
                <= 6 * math.sqrt(count / 10) + 3
            )


def test_train_batches_are_balanced_full_and_reshuffled_each_epoch(
    spark, medium_tables
):
    n_examples = run_sql(
        f"FROM ({EXAMPLE_INDEX}) WHERE split = 'train'", medium_tables
    ).num_rows
    assignments = (
        shuffle_train_batches(spark, medium_tables)
        .toPandas()
        .sort_values(["meter_id", "example"])
    )
    batch_ids_by_epoch = []
    for _, epoch in assignments.groupby("epoch"):
        assert (
            len(epoch[["meter_id", "example"]].drop_duplicates())
            == len(epoch)
            == n_examples
        )
        shard_sizes = epoch.groupby("worker").size()
        assert len(shard_sizes) == 8 and shard_sizes.max() - shard_sizes.min() <= 1
        for _, shard in epoch.groupby("worker"):
            assert sorted(shard["batch_no"]) == [
                position // 64 for position in range(len(shard))
            ]
        batch_ids_by_epoch.append((epoch["batch_no"] * 8 + epoch["worker"]).to_numpy())
        assert (batch_ids_by_epoch[-1][1:] == batch_ids_by_epoch[-1][:-1]).mean() < 0.05
    assert (batch_ids_by_epoch[0] == batch_ids_by_epoch[1]).mean() < 0.05
