import pytest

from tallyward.settings import DEFAULTS, Settings


def test_overlay_changes_only_the_given_keys():
    settings = DEFAULTS.overlay(
        {"min_amount": 5, "compliance": {"structuring_window_days": 2}}
    )
    assert settings == Settings(min_amount=5, structuring_window_days=2)


def test_empty_ratings_use_default_but_empty_jurisdictions_stay_empty():
    settings = DEFAULTS.overlay(
        {"valid_risk_ratings": [], "high_risk_jurisdictions": []}
    )
    assert settings.valid_risk_ratings == ("LOW", "MEDIUM", "HIGH")
    assert settings.high_risk_jurisdictions == ()


@pytest.mark.parametrize(
    "overrides",
    [
        {"min_amout": 1},
        {"validation": {"max_null_rate": 2}},
        {"structuring_window_days": 0},
        {"structuring_txn_count_threshold": 0},
        {"high_risk_jurisdictions": "KP"},
    ],
)
def test_rejects_invalid_overrides(overrides):
    with pytest.raises(ValueError):
        DEFAULTS.overlay(overrides)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("settings.json", '{"validation": {"min_amount": 3}}'),
        ("settings.yaml", "validation:\n  min_amount: 3\ncompliance:\n"),
    ],
)
def test_config_file_overrides_defaults(tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert Settings.from_file(str(tmp_path / name)) == Settings(min_amount=3)


def test_rejects_country_code_parsed_as_yaml_boolean(tmp_path):
    (tmp_path / "settings.yaml").write_text("high_risk_jurisdictions: [KP, NO]\n")
    with pytest.raises(ValueError, match="lists of codes"):
        Settings.from_file(str(tmp_path / "settings.yaml"))
