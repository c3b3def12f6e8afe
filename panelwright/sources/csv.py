"""Lossless CSV I/O: nulls, empty strings, whitespace and line breaks all survive a round trip."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Multiline CSV files are not splittable, so each file is read by a single task.
MAX_LINES_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gzip: bool = False
) -> None:
    """Write UTF-8 CSV files with a header. The output directory must not already exist."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    if gzip:
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
    writer.option("maxRecordsPerFile", MAX_LINES_PER_FILE).partitionBy(
        *partition_by
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on values of the wrong type."""
    # Spark reads an unquoted empty field as ``nullValue``. Setting it to a sentinel that never
    # occurs in the data keeps nulls distinct from quoted empty strings.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")


def write_panel_csv(panel_df: DataFrame, path: str) -> None:
    """Write a panel with a leading unnamed index column of unique IDs, as pandas expects."""
    write_csv(panel_df.select(F.monotonically_increasing_id().alias(""), "*"), path)


def read_panel_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the columns in ``schema`` by name, dropping the index and any extra columns.

    If no schema is given, it is inferred for all named columns, which requires an extra pass.
    """
    if schema is None:
        inferred_df = spark.read.options(**_CSV_OPTIONS).csv(
            path, multiLine=True, inferSchema=True
        )
        schema = inferred_df.drop("_c0").schema
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    dtypes = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [StructField(name, dtypes.get(name, StringType())) for name in header]
    )
    return read_csv(spark, path, file_schema).select(*schema.names)
