"""Adapter for scoring with an externally trained model exported to ONNX."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

import numpy as np

from panelwright.config import (
    FEATURE_GROUPS,
    SERVING_INPUT_NAMES,
    SERVING_OUTPUT_NAME,
    DatasetConfig,
    FeatureKind,
)
from panelwright.models.batches import (
    FORECAST_KEY,
    UNKNOWN_CODE,
    fill_missing_with_zero,
)

_ONNX_DTYPES = {
    "tensor(float16)": np.float16,
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
    "tensor(int32)": np.int32,
    "tensor(int64)": np.int64,
}


@dataclass
class PortableModel:
    """Runs inference on a serialized ONNX model, loaded once per task. Requires ``onnxruntime``."""

    content: bytes = field(repr=False)
    config: DatasetConfig
    _session: Any = field(default=None, init=False, repr=False)

    def __call__(self, inputs: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        self._session = self._session or self._open()
        group_by_input = {name: group for group, name in SERVING_INPUT_NAMES.items()}
        feed = {
            spec.name: self._served(inputs, group_by_input[spec.name]).astype(
                _ONNX_DTYPES[spec.type]
            )
            for spec in self._session.get_inputs()
        }
        return {FORECAST_KEY: self._session.run([SERVING_OUTPUT_NAME], feed)[0]}

    def __getstate__(self) -> dict[str, Any]:
        return {**vars(self), "_session": None}

    def _open(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        options.log_severity_level = 3
        return onnxruntime.InferenceSession(self.content, options)

    def _served(self, inputs: Mapping[str, np.ndarray], group: str) -> np.ndarray:
        """Pad a feature group to the full example length by repeating its last visible step."""
        if group != "id" and not self.config.group(group):
            return np.ones((len(inputs["target"]), 1))
        values = inputs[group]
        if (
            FEATURE_GROUPS[group].kind == FeatureKind.CATEGORICAL
            and (values == UNKNOWN_CODE).any()
        ):
            raise ValueError(
                f"{group} has values without a code; prepare with unknown_token"
            )
        pad_steps = self.config.example_length - values.shape[1]
        return np.pad(
            fill_missing_with_zero(values), ((0, 0), (0, pad_steps), (0, 0)), "edge"
        )
