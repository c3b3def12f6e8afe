"""Parse CSV and JSON result files of serving experiments, in any layout, into a common schema.

A record is a row with ``file_id``, ``row_no`` and ``fields``, a map of normalised keys to strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import evaluate_once
from panelwright.functions.numeric import sum_columns
from panelwright.functions.text import (
    json_text,
    json_value,
    natural_sort_key,
    normalize_key,
    parse_json,
    parse_decimal,
    split_lines,
    parse_unsigned_integer,
)
from panelwright.operators.joins import lookup_join
from panelwright.operators.ordering import number_rows
from panelwright.session import repartition_for_parsing

PERFORMANCE_TYPES = ("performance_offline", "performance_online")
THROUGHPUT = "inferences/second"
# Request latency components, in microseconds, as named by the load generator.
LATENCY_COMPONENTS = (
    "client_send",
    "network+server_send/recv",
    "server_queue",
    "server_compute",
    "server_compute_input",
    "server_compute_infer",
    "server_compute_output",
    "client_recv",
)
_LATENCY_DIGITS = 15
_FILE_KEYS = ["file_id", "experiment_id", "result_type"]


def is_performance_result() -> Column:
    """Return whether a file or record has a performance result type."""
    return F.col("result_type").isin(*PERFORMANCE_TYPES)


def _parse_json_files(files_df: DataFrame) -> DataFrame:
    """Add ``objects`` for JSON files containing a string-valued object or an array of them."""
    body = F.when(F.col("file_name").endswith(".json"), F.col("body"))
    is_array = body.rlike(r"\A\s*\[")
    json_array = F.when(is_array, body).otherwise(
        F.concat(F.lit("["), body, F.lit("]"))
    )

    def extract_strings(record: Column) -> Column:
        return F.transform_values(record, lambda _, value: json_text(value))

    has_only_strings = F.forall(
        "objects", lambda record: F.forall(F.map_values(record), F.isnotnull)
    )
    is_single_document = is_array | (F.array_size("objects") == 1)
    return (
        files_df.withColumn(
            "json", evaluate_once(parse_json(json_array, "array<map<string, variant>>"))
        )
        .withColumn(
            "objects", evaluate_once(F.transform(json_value("json"), extract_strings))
        )
        .withColumn(
            "objects", F.when(has_only_strings & is_single_document, F.col("objects"))
        )
    )


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Add ``objects`` for JSON files, and ``lines`` and a normalised ``header`` for CSV files."""
    lines = F.when(F.col("file_name").endswith(".csv"), split_lines("body"))
    return (
        _parse_json_files(repartition_for_parsing(files_df))
        .withColumn("lines", evaluate_once(lines))
        .withColumn(
            "header", evaluate_once(F.split(normalize_key(F.col("lines")[0]), ","))
        )
    )


def _line_rejection_reason(line: Column) -> Column:
    return (
        F.when(line == F.col("lines")[0], "repeated header")
        .when(line == "", "empty line")
        .when(F.size(F.split(line, ",")) != F.size("header"), "wrong number of fields")
    )


def _build_map_last_wins(keys: Column, values: Column) -> Column:
    """Build a map, keeping the last value for each duplicate key."""

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    deduplicated = F.filter(
        F.arrays_zip(keys.alias("key"), values.alias("value")), is_last_occurrence
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(deduplicated)).otherwise(
        F.map_from_arrays(keys, values)
    )


def read_records(files_df: DataFrame) -> DataFrame:
    """Parse every readable file into records, numbered from 1 within each file."""

    def build_record(keys: Column, values: Column) -> Column:
        return F.struct(keys.alias("keys"), values.alias("values"))

    csv_records = F.transform(
        F.filter("lines", lambda line: _line_rejection_reason(line).isNull()),
        lambda line: build_record(F.col("header"), F.split(line, ",")),
    )
    json_records = F.transform(
        "objects",
        lambda obj: build_record(
            F.transform(F.map_keys(obj), normalize_key), F.map_values(obj)
        ),
    )
    records_df = _parse_files(files_df).select(
        *_FILE_KEYS,
        F.posexplode(F.coalesce(csv_records, json_records)).alias("place", "record"),
    )
    return records_df.select(
        *_FILE_KEYS,
        (F.col("place").cast("long") + 1).alias("row_no"),
        evaluate_once(
            _build_map_last_wins(F.col("record.keys"), F.col("record.values"))
        ).alias("fields"),
    )


def find_skipped_inputs(files_df: DataFrame) -> DataFrame:
    """Return the skipped files and CSV lines with a ``reason``. ``line_no`` is null for files."""
    file_reason = (
        F.when(F.isnull("body"), "no body")
        .when(~F.col("file_name").endswith(".json"), "unknown format")
        .when(F.isnull("objects"), "not records of text")
    )
    reasons = F.coalesce(
        F.transform("lines", _line_rejection_reason), F.array(file_reason)
    )
    parsed_df = _parse_files(files_df).withColumn("is_csv", F.isnotnull("lines"))
    exploded_df = parsed_df.select(
        "file_id", "file_name", "is_csv", F.posexplode(reasons).alias("place", "reason")
    )
    line_no = F.when(F.col("is_csv"), F.col("place") + 1).alias("line_no")
    reasons_df = exploded_df.select("file_id", "file_name", line_no, "reason")
    return reasons_df.filter(F.isnotnull("reason") & ~F.col("line_no").eqNullSafe(1))


def attach_experiment_settings(
    records_df: DataFrame, params_df: DataFrame
) -> DataFrame:
    """Merge experiment settings into each record's ``fields``; ``own_keys`` has the original keys.

    The record's value takes precedence on a key conflict. The ``batch`` setting is excluded because
    it lists every batch size tried, not the one that the record measured.
    """
    entries = F.collect_list(F.struct("param_name", "param_value"))
    settings_df = (
        params_df.filter(F.col("param_name") != "batch")
        .groupBy("experiment_id")
        .agg(F.map_from_entries(F.sort_array(entries)).alias("settings"))
    )
    joined_df = lookup_join(
        records_df,
        settings_df,
        ["experiment_id"],
        F.struct("file_id", "row_no"),
        "left",
    )
    inherited_settings = F.map_filter(
        "settings", lambda key, _: F.col("fields")[key].isNull()
    )
    merged_fields = F.coalesce(F.map_concat(inherited_settings, "fields"), "fields")
    return joined_df.withColumns(
        {"fields": merged_fields, "own_keys": F.map_keys("fields")}
    ).drop("settings")


def explode_fields(records_df: DataFrame) -> DataFrame:
    """Explode the output of ``attach_experiment_settings`` to one row per field."""
    counted_df = records_df.withColumn(
        "n_inherited", F.size("fields") - F.size("own_keys")
    )
    fields_df = counted_df.select(
        "*", F.posexplode("fields").alias("place", "field_name", "field_value")
    )
    from_settings = (F.col("place") < F.col("n_inherited")).alias("from_settings")
    return fields_df.select(
        "file_id", "row_no", "field_name", "result_type", "field_value", from_settings
    )


def field(key: str) -> Column:
    """Return a record's string value for a normalised key, or null if the key is missing."""
    return F.col("fields")[key]


def compute_total_latency(records_df: DataFrame) -> DataFrame:
    """Sum each record's latency components. A missing one counts as 0; a malformed one gives null."""
    components = (
        F.coalesce(field(component), F.lit("0")) for component in LATENCY_COMPONENTS
    )
    return records_df.select(
        "file_id",
        "row_no",
        *(
            parse_unsigned_integer(field(key), _LATENCY_DIGITS).alias(key)
            for key in ("batch", "concurrency")
        ),
        sum_columns(
            parse_unsigned_integer(component, _LATENCY_DIGITS)
            for component in components
        ).alias("avg_latency"),
    )


def get_peak_throughput_records(
    records_df: DataFrame, by: Sequence[str], details: Sequence[str]
) -> DataFrame:
    """Return the highest-throughput record per result type and ``by`` group; the first on a tie."""
    throughput = parse_decimal(field(THROUGHPUT), signed=False)
    ranking_struct = F.struct(
        (-throughput).alias("slowness"),
        "file_id",
        "row_no",
        throughput.alias("inferences_per_second"),
        *(field(key).alias(key) for key in details),
    )
    group_columns = (F.coalesce(field(key), F.lit("unknown")).alias(key) for key in by)
    peaks_df = (
        records_df.filter(throughput.isNotNull())
        .groupBy("result_type", *group_columns)
        .agg(F.count("*").alias("n_records"), F.min(ranking_struct).alias("best"))
    )
    return peaks_df.select("*", "best.*").drop("best", "slowness")


def add_natural_sort_order(records_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a 1-based ``sort_no`` within each result type, in natural sort order of ``by``."""
    keyed_df = records_df.withColumn(
        "_key", F.struct(*(natural_sort_key(field(key)) for key in by))
    )
    numbered_df = number_rows(
        keyed_df, ["result_type"], ["_key", "file_id", "row_no"], "sort_no"
    )
    return numbered_df.withColumn("sort_no", F.col("sort_no") + 1).drop("_key")
