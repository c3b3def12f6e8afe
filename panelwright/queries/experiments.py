"""Reports on serving experiments, training runs and batch timings."""

from pyspark.sql import DataFrame, SparkSession

from panelwright.operators import results, runs, timings
from panelwright.plans.ingest import ingest_run_logs
from panelwright.plans.serving import SUMMARY_ORDER, summarize_results
from panelwright.session import create_scratch_dir
from panelwright.sources.ledger import quarantine
from panelwright.sources.tables import read_table


def _load_performance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "result_files")
    return results.read_records(files_df.filter(results.is_performance_result()))


def _load_clean_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timings.clean_laps(read_table(spark, data_dir, "laps"))


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the result files into one row per record and field, including experiment settings."""
    files_df = read_table(spark, data_dir, "result_files")
    params_df = read_table(spark, data_dir, "experiment_params")
    quarantine(
        results.find_skipped_inputs(files_df), create_scratch_dir(spark, "skipped")
    )
    return results.explode_fields(
        results.attach_experiment_settings(results.read_records(files_df), params_df)
    )


def summarize_serving_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary per result type and return the performance records in natural sort order."""
    files_df = read_table(spark, data_dir, "result_files")
    params_df = read_table(spark, data_dir, "experiment_params")
    summary_df = summarize_results(
        files_df, params_df, create_scratch_dir(spark, "summaries")
    )
    sort_columns = (
        results.field(key).alias(key.replace("/", "_per_")) for key in SUMMARY_ORDER
    )
    return summary_df.select(
        "result_type", "sort_no", "file_id", "row_no", *sort_columns
    )


def total_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summed latency components and batch size of each serving measurement."""
    return results.compute_total_latency(_load_performance_records(spark, data_dir))


def peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-throughput measurement for each device, model format and dataset."""
    params_df = read_table(spark, data_dir, "experiment_params")
    records_df = results.attach_experiment_settings(
        _load_performance_records(spark, data_dir), params_df
    )
    return results.get_peak_throughput_records(
        records_df,
        by=["device", "format", "dataset"],
        details=["batch", "concurrency", "p99_latency"],
    )


def run_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the training logs into a long-format metrics table that supports appending later runs."""
    return ingest_run_logs(
        read_table(spark, data_dir, "run_logs"), create_scratch_dir(spark, "metrics")
    )


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best epoch and early-stopping epoch for a patience of 2, 5 and 1000."""
    log_df = runs.parse_log(read_table(spark, data_dir, "run_logs"))
    return runs.replay_early_stopping(log_df, (2, 5, 1000))


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the runs' final test q-risk by dataset, batch size and learning rate."""
    return runs.compare_settings(read_table(spark, data_dir, "run_logs"))


def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's throughput and mean latency, excluding the warm-up and last batches."""
    return timings.summarize_throughput(_load_clean_laps(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact p90, p95 and p99 batch latency."""
    return timings.compute_tail_latency(_load_clean_laps(spark, data_dir))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail latency for each batch size, pooled across runs."""
    return timings.estimate_pooled_tail_latency(_load_clean_laps(spark, data_dir))
