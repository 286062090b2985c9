"""Configurable thresholds shared by validation, quarantine and compilation."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

# Optional top-level sections for grouping keys in a settings file.
SECTIONS = ("validation", "compliance")
# Spark config key from which the built-in queries read overrides, as a JSON object.
SETTINGS_CONF_KEY = "spark.tallyward.settings"


@dataclass(frozen=True)
class Settings:
    """Configurable thresholds and their defaults.

    Attributes:
        max_null_rate: maximum fraction of missing values allowed by a null-rate check.
        min_amount: minimum valid amount, in the transaction currency.
        valid_risk_ratings: allowed account risk ratings; an empty list falls back to the default.
        large_transaction_usd_threshold: transactions at or above this amount are large; those
            below it are structuring candidates.
        high_risk_jurisdictions: country codes that flag an account or a counterparty.
        structuring_window_days: length of the trailing window, in units of 24 hours.
        structuring_txn_count_threshold: minimum number of candidates within one window that
            triggers a structuring flag.
    """

    max_null_rate: float = 0.02
    min_amount: float = 0.01
    valid_risk_ratings: tuple[str, ...] = ("LOW", "MEDIUM", "HIGH")
    large_transaction_usd_threshold: float = 10000
    high_risk_jurisdictions: tuple[str, ...] = ("KP", "IR", "SY", "MM", "AF")
    structuring_window_days: float = 1
    structuring_txn_count_threshold: int = 3

    def __post_init__(self) -> None:
        ratings = self.valid_risk_ratings or Settings.valid_risk_ratings
        countries = self.high_risk_jurisdictions or ()
        for codes in (ratings, countries):
            if isinstance(codes, str) or not all(
                isinstance(code, str) for code in codes
            ):
                raise ValueError(
                    f"ratings and jurisdictions must be lists of codes, not {codes!r}"
                )
        object.__setattr__(self, "valid_risk_ratings", tuple(ratings))
        object.__setattr__(self, "high_risk_jurisdictions", tuple(countries))
        if not 0 <= self.max_null_rate <= 1:
            raise ValueError("max_null_rate must lie between 0 and 1")
        if self.structuring_window_days <= 0:
            raise ValueError("structuring_window_days must be positive")
        if self.structuring_txn_count_threshold < 1:
            raise ValueError("structuring_txn_count_threshold must be at least 1")

    def overlay(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy of these settings with ``overrides`` applied.

        Unknown keys raise ``ValueError``, so a misspelled threshold is never silently ignored.
        """
        changes = {
            key: value for key, value in overrides.items() if key not in SECTIONS
        }
        for section in SECTIONS:
            changes |= overrides.get(section) or {}
        unknown_keys = changes.keys() - {field.name for field in fields(self)}
        if unknown_keys:
            raise ValueError(f"unknown settings: {sorted(unknown_keys)}")
        return replace(self, **changes)

    def to_json(self) -> str:
        """Serialize to the JSON format accepted by ``SETTINGS_CONF_KEY`` and ``from_file``."""
        return json.dumps(asdict(self))

    @classmethod
    def from_session(cls, spark: SparkSession) -> Settings:
        """Return the defaults with any overrides from the session's ``SETTINGS_CONF_KEY``."""
        return cls().overlay(json.loads(spark.conf.get(SETTINGS_CONF_KEY, "{}")))

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load overrides from a JSON or YAML file. YAML requires the optional PyYAML package."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return cls().overlay(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                "install PyYAML, or give the settings as a .json file"
            ) from error
        return cls().overlay(yaml.safe_load(text) or {})


DEFAULTS = Settings()
