"""Helpers to build small tables and compare results, ignoring row order, with a float tolerance."""

from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.sources.tables import SCHEMAS, table_path


def make_arrow_table(schema: str, values: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in values], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, values), schema)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    exact_columns = [
        f.name
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    float_columns = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    return table.sort_by(
        [(name, "ascending") for name in exact_columns + float_columns]
    )


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} is null in different rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    actual_values, expected_values = (
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-10,
) -> None:
    actual_table = _to_sorted_table(actual)
    expected_table = _to_sorted_table(expected)
    assert actual_table.column_names == expected_table.column_names
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for name in actual_table.column_names:
        _assert_same_values(
            actual_table[name].combine_chunks(),
            expected_table[name].combine_chunks(),
            name,
            tolerance,
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small result as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected.orderBy(*range(1, len(selected.columns) + 1)).collect()
    ]


def get_scanned_files(df: DataFrame) -> list[str]:
    """Return the Parquet files that the physical plan scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    partitions = (
        partition for scan in scans for partition in scan.inputRDD().partitions()
    )
    return [
        file.filePath().toString()
        for partition in partitions
        for file in partition.files()
    ]
