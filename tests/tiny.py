"""Small synthetic datasets that keep end-to-end job tests fast."""

import math
import random
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from panelwright.config import DatasetConfig, Feature, FeatureKind, FeatureRole
from panelwright.presets import PRICING
from panelwright.sources.tables import SCHEMAS
from tests.compare import make_df
from tests.odd_tables import make_bar_row

TINY_CONFIG = DatasetConfig(
    features=(
        Feature("name", FeatureRole.ID, FeatureKind.CATEGORICAL),
        Feature("step", FeatureRole.TIME, FeatureKind.CONTINUOUS),
        Feature("y", FeatureRole.TARGET, FeatureKind.CONTINUOUS),
        Feature("family", FeatureRole.STATIC, FeatureKind.CATEGORICAL),
        Feature("size", FeatureRole.STATIC, FeatureKind.CONTINUOUS),
        Feature("phase", FeatureRole.KNOWN, FeatureKind.CATEGORICAL),
        Feature("push", FeatureRole.KNOWN, FeatureKind.CONTINUOUS),
        Feature("mood", FeatureRole.OBSERVED, FeatureKind.CATEGORICAL),
        Feature("noise", FeatureRole.OBSERVED, FeatureKind.CONTINUOUS),
    ),
    split_column="step",
    train_range=(0, 120),
    valid_range=(114, 150),
    test_range=(144, 180),
    example_length=9,
    encoder_length=6,
)
THREE_DAY_CONFIG = replace(
    PRICING,
    train_range=(0, 1),
    valid_range=(1, 2),
    test_range=(2, 3),
    example_length=6,
    encoder_length=4,
)
CATEGORY_COUNTS = {"family": 2, "phase": 3, "mood": 2}
TINY_SCHEMA = """name string, step bigint, y double, family string, size double, phase int, push double,
    mood string, noise double"""


def make_tiny_rows() -> list[tuple]:
    """Generate three series whose target depends on ``push``, a random known-future covariate."""
    rng, rows = random.Random(3), []
    for level, name in enumerate(["b", "a", None]):
        for step in range(180):
            push = rng.gauss(0, 1)
            y = (
                math.nan
                if step % 50 == 49
                else 10 * level + 3 * push + rng.gauss(0, 0.3)
            )
            rows.append(
                (
                    name,
                    step,
                    y,
                    "xy"[level % 2],
                    1.0,
                    step % 3,
                    push,
                    rng.choice("uv"),
                    rng.random(),
                )
            )
    return rows


def make_tiny_panel(spark: SparkSession) -> DataFrame:
    return make_df(spark, TINY_SCHEMA, make_tiny_rows())


def make_three_day_bars_df(spark: SparkSession, symbol: str) -> DataFrame:
    start = datetime(2024, 1, 1)
    bars = [
        make_bar_row(symbol, start + timedelta(hours=hour), 1.0 + hour % 5)
        for hour in range(72)
    ]
    return make_df(spark, SCHEMAS["bars"], bars)
