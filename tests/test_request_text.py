"""Tests for building and parsing request JSON, which is large and should be copied sparingly."""

import json

import pyarrow as pa

from panelwright.sources import requests


def test_nested_json_is_built_with_single_concat(spark):
    tensor = requests._tensor_json("1.0", [1], "float64")
    json_col = requests._concat_fragments(
        requests._object_json({"inputs": requests._object_json({"a": tensor})})
    )
    assert str(json_col).count("concat") == 1
    assert json.loads(spark.range(1).select(json_col).first()[0]) == {
        "inputs": {"a": {"content": [1.0], "shape": [1], "dtype": "float64"}}
    }


def test_each_line_of_sliced_array_is_parsed_once():
    lines = pa.array([json.dumps({"id": 1, "example": i}) for i in range(200)])
    parsed = pa.Table.from_batches(requests._parse_lines(lines.slice(5, 130)))
    assert parsed["example"].to_pylist() == list(range(5, 135))
