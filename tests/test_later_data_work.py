"""Scoring new data processes each raw row once, despite duplicates and overlapping examples."""

import numpy as np
import pyarrow as pa

from panelwright.models.batches import ExampleBatch
from panelwright.models.linear import CovariateForecaster
from panelwright.operators.series import pack_blocks
from tests.tiny import TINY_CONFIG


def test_flags_unknown_categories_without_materializing_windows(monkeypatch):
    def make_chunk_with_null(column, step):
        codes = {name: [0] * 20 for name in ("family", "phase", "mood")}
        codes[column][step] = None
        return {"first_example": 0, "n_examples": 12, "y": [1.0] * 20, **codes}

    null_steps = {"family": 0, "phase": 19, "mood": 9}
    batch = ExampleBatch(
        pa.RecordBatch.from_pylist(
            [make_chunk_with_null(*item) for item in null_steps.items()]
        ),
        TINY_CONFIG,
    )
    monkeypatch.setattr(ExampleBatch, "_windows", None)
    expected = [
        start <= step < start + 9 for step in null_steps.values() for start in range(12)
    ]
    assert batch.has_unknown(np.arange(36)).tolist() == expected
