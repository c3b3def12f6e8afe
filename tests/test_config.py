import json
from dataclasses import replace

import pytest

from panelwright.config import (
    DatasetConfig,
    ExampleShape,
    Feature,
    FeatureKind,
    FeatureRole,
    quantile_name,
)
from panelwright.presets import METERS_WITH_WEATHER, PRICING, get_preset_config


def test_config_json_round_trip():
    serialized = json.dumps(METERS_WITH_WEATHER.to_dict())
    assert DatasetConfig.from_dict(json.loads(serialized)) == METERS_WITH_WEATHER


def test_overrides_update_shape_and_quantile_names():
    config = get_preset_config(
        "pricing", '{"example_length": 72, "encoder_length": 48, "quantiles": [0.29]}'
    )
    assert config.shape == ExampleShape(history=48, horizon=24)
    assert config.quantile_names == ["p29"]


def test_quantile_name_preserves_fractional_percentiles():
    assert [quantile_name(q) for q in (0.1, 0.07, 0.975)] == ["p10", "p7", "p97_5"]


def test_column_can_have_multiple_roles():
    assert PRICING.time == "hours_from_start"
    assert PRICING.group("k_cont") == ["hour", "day_of_week", "hours_from_start"]


@pytest.mark.parametrize(
    "change",
    [
        {"encoder_length": 192},
        {"stride": 0},
        {"quantiles": (0.5, 0.5)},
        {"quantiles": (1.0,)},
        {"test_range": (5, 5)},
        {"features": PRICING.features[1:]},
        {
            "features": (
                *PRICING.features,
                Feature("hour", FeatureRole.KNOWN, FeatureKind.CATEGORICAL),
            )
        },
    ],
)
def test_rejects_invalid_config(change):
    with pytest.raises(ValueError, match="config needs"):
        replace(PRICING, **change)


def test_rejects_unknown_preset_or_override_key():
    with pytest.raises(ValueError, match="Unknown data set 'tides'"):
        get_preset_config("tides")
    with pytest.raises(ValueError, match="colour"):
        get_preset_config("pricing", '{"colour": 1}')
