"""Ingest feed responses and run logs into tables. Both jobs are safe to rerun if interrupted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import feeds, runs
from panelwright.session import materialize
from panelwright.sources.ledger import Ledger, AppendTable, quarantine
from panelwright.sources.tables import SCHEMAS


def ingest_responses(
    spark: SparkSession, source_path: str, output_dir: str
) -> DataFrame:
    """Parse new responses at ``source_path`` into ``output_dir/lines`` and return the full table.

    The table is gzip-compressed Parquet, sorted so that filters on symbol, interval and slice can
    skip most of the data. Rejected responses and invalid lines are written to
    ``output_dir/quarantine`` with the rejection reason.
    """
    responses = spark.read.schema(SCHEMAS["fetches"]).parquet(source_path)
    table = AppendTable(
        Ledger(spark, f"{output_dir}/lines"),
        feeds.good_lines(feeds.parse_responses(responses)).schema,
        sort_by=["symbol", "bar_interval", "lag_slice", "fetch_id", "line_no"],
        compression="gzip",
    )
    ingested_ids = table.read().select(F.col("fetch_id")).distinct()
    parsed = materialize(
        feeds.parse_responses(responses.join(ingested_ids, "fetch_id", "left_anti"))
    )
    # Quarantine invalid lines first, because an ingested response is never parsed again.
    quarantine(feeds.bad_lines(parsed), f"{output_dir}/quarantine")
    table.append(feeds.good_lines(parsed))
    return table.read()


def ingest_run_logs(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append the metrics from new log lines to ``output_dir/metrics`` and return the full table.

    Lines with an unparseable payload are written to ``output_dir/quarantine``.
    """
    parsed = runs.parse_log(lines)
    quarantine(runs.unreadable_lines(parsed), f"{output_dir}/quarantine")
    metrics = runs.list_metrics(parsed)
    table = AppendTable(
        Ledger(lines.sparkSession, f"{output_dir}/metrics"), metrics.schema
    )
    table.append_unseen(metrics, ["run_id", "line_no", "metric"])
    return table.read()
