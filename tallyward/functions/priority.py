"""Explainable, points-based scoring of an account's compliance priority.

The expressions read columns from the account summary. Transaction flags are scored by rate rather
than count, because almost every high-volume account has at least one flagged transaction.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.logic import ColumnOrName, column, case_when

# Points per risk factor, the minimum flag rate that scores, and the minimum score for each band.
RISK_FACTOR_POINTS = {
    "high_rating": 3,
    "large_rate": 2,
    "high_risk_rate": 2,
    "kyc_not_verified": 1,
}
FLAG_RATE_THRESHOLD = 0.15
BAND_THRESHOLDS = {"LOW": 0, "MEDIUM": 1, "HIGH": 3}


def flag_rates() -> dict[str, Column]:
    """Return an account's rates of large and high-risk-counterparty transactions."""
    transaction_count = F.greatest("transaction_count", F.lit(1))
    return {
        "large_rate": F.col("large_transaction_count") / transaction_count,
        "high_risk_rate": F.col("high_risk_counterparty_count") / transaction_count,
    }


def risk_factors() -> dict[str, Column]:
    """Return a non-null predicate for each factor in ``RISK_FACTOR_POINTS``.

    A null KYC status counts as not verified.
    """
    return {
        "high_rating": F.col("risk_rating").eqNullSafe("HIGH"),
        **{name: rate >= FLAG_RATE_THRESHOLD for name, rate in flag_rates().items()},
        "kyc_not_verified": ~F.col("kyc_status").eqNullSafe("VERIFIED"),
    }


def risk_factor_points(factors: Mapping[str, Column]) -> dict[str, Column]:
    """Return the points for each risk factor, or 0 where it does not apply."""
    return {
        name: F.when(condition, RISK_FACTOR_POINTS[name]).otherwise(0)
        for name, condition in factors.items()
    }


def score(factors: Mapping[str, Column]) -> Column:
    """Return the total risk score, from 0 to 8."""
    return sum(risk_factor_points(factors).values())


def priority(factors: Mapping[str, Column]) -> Column:
    """Return the highest priority band whose threshold the score meets."""
    total = score(factors)
    return case_when(
        {
            band: total >= min_score
            for band, min_score in reversed(BAND_THRESHOLDS.items())
        }
    )


def priority_rank(band: ColumnOrName) -> Column:
    """Return a sort key that orders bands as LOW, MEDIUM, HIGH rather than alphabetically."""
    return F.array_position(F.lit(list(BAND_THRESHOLDS)), column(band))


def highest_priority(band: ColumnOrName) -> Column:
    """Return the highest priority band in the group, or null if there is none."""
    return F.get(
        F.lit(list(BAND_THRESHOLDS)), F.max(priority_rank(band)).cast("int") - 1
    )
