"""Dataset configuration: features, splits, example size and preprocessing options."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields
from enum import StrEnum
from typing import Any, NamedTuple

SPLITS = ("train", "valid", "test")


class FeatureRole(StrEnum):
    """A column's role, which determines the time steps at which it is a model input."""

    ID = "id"  # identifies the series; never an input
    TIME = "time"  # orders the rows; an input only if it is also declared as known
    TARGET = "target"  # an input over the history and the label over the horizon
    OBSERVED = "observed"  # an input over the history only
    KNOWN = "known"  # an input over history and horizon, e.g. calendar features
    STATIC = "static"  # one value per series, taken from an example's first row


class FeatureKind(StrEnum):
    """A column's feature type. Continuous columns are scaled; categorical columns are encoded."""

    CONTINUOUS = "continuous"
    CATEGORICAL = "categorical"
    DATE = "date"
    TEXT = "text"


class FeatureGroup(NamedTuple):
    """The role and kind of the features that share a tensor."""

    role: FeatureRole
    kind: FeatureKind


# The tensors of an example, in the input order expected by a served model.
FEATURE_GROUPS = {
    "s_cat": FeatureGroup(FeatureRole.STATIC, FeatureKind.CATEGORICAL),
    "s_cont": FeatureGroup(FeatureRole.STATIC, FeatureKind.CONTINUOUS),
    "k_cat": FeatureGroup(FeatureRole.KNOWN, FeatureKind.CATEGORICAL),
    "k_cont": FeatureGroup(FeatureRole.KNOWN, FeatureKind.CONTINUOUS),
    "o_cat": FeatureGroup(FeatureRole.OBSERVED, FeatureKind.CATEGORICAL),
    "o_cont": FeatureGroup(FeatureRole.OBSERVED, FeatureKind.CONTINUOUS),
    "target": FeatureGroup(FeatureRole.TARGET, FeatureKind.CONTINUOUS),
    "id": FeatureGroup(FeatureRole.ID, FeatureKind.CATEGORICAL),
}
SERVING_INPUT_NAMES = {
    group: f"{group}__{index}" for index, group in enumerate(FEATURE_GROUPS)
}
SERVING_OUTPUT_NAME = "target__0"


def quantile_name(quantile: float) -> str:
    """Return a quantile's forecast column name: ``p10`` for 0.1, ``p97_5`` for 0.975."""
    return f"p{quantile * 100:g}".replace(".", "_")


@dataclass(frozen=True)
class Feature:
    """A feature declaration. A column may be declared several times with different roles."""

    name: str
    role: FeatureRole
    kind: FeatureKind


@dataclass(frozen=True)
class ExampleShape:
    """A sliding window of ``history + horizon`` consecutive rows that advances by ``stride`` rows.

    A series of ``n`` rows yields ``(n - length + 1) // stride`` examples. With a stride above one
    this can omit the last full window; set ``keep_last`` to include it.
    """

    history: int
    horizon: int
    stride: int = 1
    keep_last: bool = False

    @property
    def length(self) -> int:
        return self.history + self.horizon


@dataclass(frozen=True)
class DatasetConfig:
    """Settings for converting a panel into model examples.

    Splits are half-open ranges of ``split_column`` and may overlap. Setting ``valid_boundary``
    switches to the relative split, in which valid and test each add one horizon to a series'
    train rows. ``time_step`` is the typical interval between rows in the units of the time column
    (hours for a date column); it only sizes units of work and never affects results.
    """

    features: tuple[Feature, ...]
    split_column: str = "days_from_start"
    train_range: tuple[int, int] = (0, 539)
    valid_range: tuple[int, int] = (360, 700)
    test_range: tuple[int, int] = (600, 720)
    valid_boundary: int | None = None
    example_length: int = 192
    encoder_length: int = 168
    stride: int = 1
    keep_last_window: bool = False
    quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)
    scale_per_id: bool = True
    drop_missing_ids: bool = False
    unknown_token: bool = False
    combine_ids: tuple[str, ...] = ()
    missing_label: float | None = None
    time_step: float = 1

    def __post_init__(self) -> None:
        column_kinds = {(feature.name, feature.kind) for feature in self.features}
        rules = {
            "exactly one time feature": len(self.columns(FeatureRole.TIME)) == 1,
            "one id feature, or combine_ids": self.combine_ids
            or len(self.columns(FeatureRole.ID)) == 1,
            "a continuous target": self.columns(
                FeatureRole.TARGET, FeatureKind.CONTINUOUS
            ),
            "one kind per column": len(column_kinds) == len(self.columns()),
            "0 < encoder_length < example_length": 0
            < self.encoder_length
            < self.example_length,
            "a positive stride and time step": self.stride > 0 and self.time_step > 0,
            "distinct quantiles between 0 and 1": (
                0 < len(self.quantiles) == len({q for q in self.quantiles if 0 < q < 1})
            ),
            "ranges that start before they end": all(
                lo < hi for lo, hi in self.ranges.values()
            ),
        }
        violations = [rule for rule, passed in rules.items() if not passed]
        if violations:
            raise ValueError(f"A data set config needs {'; '.join(violations)}")

    def columns(
        self, role: FeatureRole | None = None, kind: FeatureKind | None = None
    ) -> list[str]:
        """Return the distinct column names matching a role and kind, in declaration order."""
        names = (
            f.name
            for f in self.features
            if role in (None, f.role) and kind in (None, f.kind)
        )
        return list(dict.fromkeys(names))

    def group(self, name: str) -> list[str]:
        """Return the columns of the named tensor in ``FEATURE_GROUPS``."""
        return self.columns(*FEATURE_GROUPS[name])

    @property
    def input_groups(self) -> list[str]:
        """The names of the non-empty feature groups used as model inputs."""
        return [name for name in FEATURE_GROUPS if name != "id" and self.group(name)]

    @property
    def id_columns(self) -> list[str]:
        """The key columns that identify a series."""
        return list(self.combine_ids) or self.columns(FeatureRole.ID)

    @property
    def time(self) -> str:
        return self.columns(FeatureRole.TIME)[0]

    @property
    def target(self) -> str:
        """The column to forecast. Any additional targets are inputs over the history only."""
        return self.group("target")[0]

    @property
    def ranges(self) -> dict[str, tuple[int, int]]:
        return dict(zip(SPLITS, (self.train_range, self.valid_range, self.test_range)))

    @property
    def shape(self) -> ExampleShape:
        horizon = self.example_length - self.encoder_length
        return ExampleShape(
            self.encoder_length, horizon, self.stride, self.keep_last_window
        )

    @property
    def quantile_names(self) -> list[str]:
        """The names of the forecast columns, such as ``p10``."""
        return [quantile_name(quantile) for quantile in self.quantiles]

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, settings: dict[str, Any]) -> DatasetConfig:
        """Build a config from the output of ``to_dict``, including after a JSON round trip."""
        unknown_keys = settings.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(f"Unknown data set settings: {sorted(unknown_keys)}")
        kwargs = {
            k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()
        }
        features = (
            Feature(f["name"], FeatureRole(f["role"]), FeatureKind(f["kind"]))
            for f in kwargs["features"]
        )
        return cls(**{**kwargs, "features": tuple(features)})

    def with_overrides(self, overrides: str) -> DatasetConfig:
        """Return a copy with the JSON overrides applied. Derived sizes reflect the new values."""
        return self.from_dict({**self.to_dict(), **json.loads(overrides)})
