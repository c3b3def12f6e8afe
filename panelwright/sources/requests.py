"""Serving requests as JSON Lines, with each example's ``inputs`` and ``labels`` as named tensors."""

import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.json
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import (
    FEATURE_GROUPS,
    SERVING_INPUT_NAMES,
    SERVING_OUTPUT_NAME,
    DatasetConfig,
    FeatureKind,
)
from panelwright.functions.columns import evaluate_once
from panelwright.functions.numeric import integer_range
from panelwright.functions.tensors import shape_text, tensor_type

# JSON fragments to concatenate in one call. Nested concats would copy the string at every level.
_JsonFragments = list[Column | str]
_LINES_PER_BATCH = 64


def _tensor_json(
    content: Column | str, shape: Sequence[int], dtype: str
) -> _JsonFragments:
    return ['{"content":[', content, f'],"shape":{list(shape)},"dtype":"{dtype}"}}']


def _object_json(members: Mapping[str, _JsonFragments]) -> _JsonFragments:
    fragments = [
        fragment
        for key, value in members.items()
        for fragment in (",", f'"{key}":', *value)
    ]
    return ["{", *fragments[1:], "}"]


def _concat_fragments(fragments: _JsonFragments) -> Column:
    columns = []
    for is_literal, group in itertools.groupby(
        fragments, lambda fragment: isinstance(fragment, str)
    ):
        columns += (
            [F.lit("".join(group))]
            if is_literal
            else [col.cast("string") for col in group]
        )
    return F.concat(*columns)


def _format_steps(columns: Sequence[str]) -> Column:
    """Format packed array columns as one comma-separated string per time step."""

    def format_step(_: Column, step: Column) -> Column:
        return F.concat_ws(
            ",", *(F.coalesce(F.get(name, step), F.lit(0)) for name in columns)
        )

    return F.transform(columns[0], format_step)


def _add_fixed_width_text(
    chunks_df: DataFrame, name: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``<name>_text``, with each time step of ``columns`` padded to ``<name>_width`` bytes."""
    steps_col = f"{name}_steps"
    width_col = f"{name}_width"
    padded_steps = F.transform(
        steps_col, lambda text: F.lpad(text, F.col(width_col) - 1, " ")
    )
    return (
        chunks_df.withColumn(steps_col, _format_steps(columns))
        .withColumn(
            width_col, evaluate_once(F.array_max(F.transform(steps_col, F.length)) + 1)
        )
        .withColumn(f"{name}_text", F.array_join(padded_steps, ",").cast("binary"))
    )


def write_requests(
    chunks_df: DataFrame, config: DatasetConfig, path: str, compression: str = "lz4"
) -> None:
    """Write one JSON line per example in the prepared chunks.

    Missing values are written as 0, an empty feature group as the single value 1.0, and each label
    is repeated once per quantile. Because example windows overlap, each chunk is serialized only
    once and its examples are sliced from that string.
    """
    shape = config.shape
    columns_by_group = {group: config.group(group) for group in config.input_groups}
    columns_by_group["labels"] = [config.target] * len(config.quantiles)
    for name, columns in columns_by_group.items():
        chunks_df = _add_fixed_width_text(chunks_df, name, columns)
    examples_df = chunks_df.withColumn(
        "place", F.explode(integer_range(0, F.col("n_examples") - 1))
    )

    def slice_tensor(name: str, first_step: int, num_steps: int, dtype: str) -> Column:
        width = F.col(f"{name}_width")
        start = ((F.col("place") * shape.stride + first_step) * width + 1).cast("int")
        content = F.substring(f"{name}_text", start, num_steps * width - 1).cast(
            "string"
        )
        return _tensor_json(content, [num_steps, len(columns_by_group[name])], dtype)

    def build_input_tensor(group: str) -> Column:
        dtype = (
            "int64"
            if FEATURE_GROUPS[group].kind == FeatureKind.CATEGORICAL
            else "float32"
        )
        if group == "id":
            leading_ids = F.repeat(F.concat("id", F.lit(",")), shape.length - 1)
            return _tensor_json(F.concat(leading_ids, "id"), [shape.length, 1], dtype)
        if group in columns_by_group:
            return slice_tensor(group, 0, shape.length, dtype)
        return _tensor_json("1.0", [1], "float64")

    labels = slice_tensor("labels", shape.history, shape.horizon, "float32")
    request = {
        "id": [F.col("id")],
        "example": [F.col("first_example") + F.col("place")],
        "inputs": _object_json(
            {
                name: build_input_tensor(group)
                for group, name in SERVING_INPUT_NAMES.items()
            }
        ),
        "labels": _object_json({SERVING_OUTPUT_NAME: labels}),
    }
    examples_df.select(_concat_fragments(_object_json(request))).write.text(
        path, compression=compression
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests, with ``inputs`` and ``labels`` as maps from name to tensor."""
    tensor_map_type = f"map<string, {tensor_type()}>"
    schema = (
        f"id bigint, example bigint, inputs {tensor_map_type}, labels {tensor_map_type}"
    )
    return spark.read.json(path, schema, mode="FAILFAST")


def _parse_lines(lines: pa.Array) -> Iterator[pa.RecordBatch]:
    tensor_struct = pa.struct(
        {
            "content": pa.list_(pa.float64()),
            "shape": pa.list_(pa.int64()),
            "dtype": pa.string(),
        }
    )
    inputs_struct = pa.struct(
        dict.fromkeys(SERVING_INPUT_NAMES.values(), tensor_struct)
    )
    schema = pa.schema(
        {"id": pa.int64(), "example": pa.int64(), "inputs": inputs_struct}
    )
    parse_options = pyarrow.json.ParseOptions(
        schema, unexpected_field_behavior="ignore"
    )
    binary_lines = lines.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_lines.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_lines) + 1, 8 * binary_lines.offset
    ).tolist()
    # Complete JSON objects need no delimiter, so parse them in place from the Arrow data buffer.
    for start, end in itertools.pairwise([*offsets[:-1:_LINES_PER_BATCH], offsets[-1]]):
        read_options = pyarrow.json.ReadOptions(
            use_threads=False, block_size=end - start + 1
        )
        reader = pa.BufferReader(data_buffer.slice(start, end - start))
        yield from pyarrow.json.read_json(
            reader, read_options, parse_options
        ).to_batches()


def _compute_input_checksums(
    requests: pa.RecordBatch, input_name: str
) -> pa.RecordBatch:
    content, shape, dtype = requests["inputs"].field(input_name).flatten()
    abs_values = np.abs(content.flatten().to_numpy()).reshape(len(requests), -1)
    columns = {
        "id": requests["id"],
        "example": requests["example"],
        "input_name": pa.repeat(input_name, len(requests)),
        "shape": shape,
        "dtype": dtype,
        "checksum": abs_values @ np.arange(1.0, abs_values.shape[1] + 1),
    }
    return pa.record_batch(columns)


def compute_request_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``shape``, ``dtype`` and ``checksum`` of each input of the requests at ``path``.

    The checksum is the sum of absolute values weighted by 1-based position, so it is
    order-sensitive. Requests are mostly numeric, which Arrow parses faster than the JVM does.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for requests in _parse_lines(batch["value"]):
                yield from (
                    _compute_input_checksums(requests, name)
                    for name in SERVING_INPUT_NAMES.values()
                )

    schema = """id bigint, example bigint, input_name string, shape array<bigint>, dtype string,
        checksum double"""
    checksums_df = spark.read.text(path).mapInArrow(compute_checksums, schema)
    return checksums_df.withColumn("shape", shape_text(F.col("shape")))
