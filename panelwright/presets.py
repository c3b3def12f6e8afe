"""Named dataset config presets."""

from dataclasses import replace

from panelwright.config import DatasetConfig, Feature, FeatureKind, FeatureRole

# Two years of hourly closing prices, forecast one day ahead from one week of history.
PRICING = DatasetConfig(
    features=(
        Feature("id", FeatureRole.ID, FeatureKind.CATEGORICAL),
        Feature("hours_from_start", FeatureRole.TIME, FeatureKind.CONTINUOUS),
        Feature("closing_price", FeatureRole.TARGET, FeatureKind.CONTINUOUS),
        Feature("hour", FeatureRole.KNOWN, FeatureKind.CONTINUOUS),
        Feature("day_of_week", FeatureRole.KNOWN, FeatureKind.CONTINUOUS),
        Feature("hours_from_start", FeatureRole.KNOWN, FeatureKind.CONTINUOUS),
        Feature("categorical_id", FeatureRole.STATIC, FeatureKind.CATEGORICAL),
    )
)

# Splits for one month. Adjacent splits overlap only by the week of history, so no labels leak.
_ONE_MONTH_SPLIT_RANGES = {
    "train_range": (0, 20),
    "valid_range": (13, 25),
    "test_range": (18, 30),
}

# Hourly load readings from electricity meters.
METERS = DatasetConfig(
    features=(
        Feature("meter_id", FeatureRole.ID, FeatureKind.CATEGORICAL),
        Feature("hours_from_start", FeatureRole.TIME, FeatureKind.CONTINUOUS),
        Feature("load_kw", FeatureRole.TARGET, FeatureKind.CONTINUOUS),
        Feature("hour_of_day", FeatureRole.KNOWN, FeatureKind.CONTINUOUS),
        Feature("day_of_week", FeatureRole.KNOWN, FeatureKind.CONTINUOUS),
        Feature("hours_from_start", FeatureRole.KNOWN, FeatureKind.CONTINUOUS),
        Feature("segment", FeatureRole.STATIC, FeatureKind.CATEGORICAL),
        Feature("tariff", FeatureRole.KNOWN, FeatureKind.CATEGORICAL),
        Feature("meter_status", FeatureRole.OBSERVED, FeatureKind.CATEGORICAL),
    ),
    **_ONE_MONTH_SPLIT_RANGES,
)

# METERS extended to cover every input role. Missing temperatures use the sentinel value -999.
METERS_WITH_WEATHER = replace(
    METERS,
    features=(
        *METERS.features,
        Feature("capacity_kw", FeatureRole.STATIC, FeatureKind.CONTINUOUS),
        Feature("temperature", FeatureRole.OBSERVED, FeatureKind.CONTINUOUS),
    ),
    missing_label=-999.0,
)

# The hourly mean value of each user's events.
EVENTS = DatasetConfig(
    features=(
        Feature("user_id", FeatureRole.ID, FeatureKind.CATEGORICAL),
        Feature("hours_from_start", FeatureRole.TIME, FeatureKind.CONTINUOUS),
        Feature("target", FeatureRole.TARGET, FeatureKind.CONTINUOUS),
    ),
    **_ONE_MONTH_SPLIT_RANGES,
)

PRESETS = {
    "pricing": PRICING,
    "meters": METERS,
    "meters_with_weather": METERS_WITH_WEATHER,
    "events": EVENTS,
}


def get_preset_config(name: str, overrides: str = "{}") -> DatasetConfig:
    """Return the named preset with ``overrides``, a JSON object of settings, applied."""
    if name not in PRESETS:
        raise ValueError(f"Unknown data set {name!r}; choose one of {sorted(PRESETS)}")
    return PRESETS[name].with_overrides(overrides)
