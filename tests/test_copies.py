"""Deduplication must not hold all rows of a scan task in a hash table."""

from panelwright import session
from panelwright.queries import panels
from panelwright.sources.csv import write_panel_csv
from panelwright.sources.tables import read_table
from tests.test_plans import get_final_plan


def test_aggregation_partition_count_scales_with_input_size(
    spark, odd_tables, monkeypatch
):
    readings_df = read_table(spark, odd_tables, "readings")
    monkeypatch.setattr(
        session,
        "_BYTES_PER_HASH_TABLE",
        session.estimate_input_bytes(readings_df) // 30,
    )
    assert (
        session.repartition_for_aggregation(
            readings_df, "meter_id"
        ).rdd.getNumPartitions()
        == 30
    )


def test_panel_is_shuffled_before_deduplication(spark, odd_tables, monkeypatch):
    plans = []

    def capture_plan_and_write(panel_df, path):
        plans.append(get_final_plan(panel_df))
        write_panel_csv(panel_df, path)

    monkeypatch.setattr(panels, "write_panel_csv", capture_plan_and_write)
    panels.panel_csv_roundtrip(spark, odd_tables)
    after_shuffle, before_shuffle = plans[0].split("Exchange")
    assert "Aggregate" in after_shuffle
    assert "Aggregate" not in before_shuffle
