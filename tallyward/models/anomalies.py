"""Detect transactions that deviate from their account's usual behaviour.

Each transaction is compared with the account's *other* transactions (leave-one-out), so it cannot
bias its own baseline. Short histories are smoothed towards a global prior. Each feature's score is
the natural log of the likelihood ratio of the account's most typical transaction to this one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when, null_to_zero
from tallyward.operators.fact import is_flagged
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.joins import lookup_join
from tallyward.operators.skew import find_hot_keys, materialize_unless_tiny

HOURS_PER_BAND = 4
# Weight of the global prior, as a pseudo-count of the account's own transactions.
PRIOR_WEIGHT = 5
# Prior variance of an account's log amounts.
PRIOR_VARIANCE = 1.5
# At or above this score, a transaction is roughly 3000 times less likely than a typical one.
REVIEW_THRESHOLD = 8.0
# Sum logarithms as exact decimals so that scores do not depend on partitioning.
_EXACT_SUM_TYPE = "decimal(18,6)"
# Target rows per task. Each task sorts its rows once per categorical feature.
ROWS_PER_TASK = 200_000

CATEGORICAL_FEATURES = ("hour", "type", "country")


def score_anomalies(
    fact: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Score every fact row by amount, hour, type and country.

    ``main_cause`` is the highest-scoring feature. ``needs_review`` marks rows that reach
    ``review_threshold`` but have no compliance flag set.

    All four features share one shuffle by account. To avoid skew, rows of hot accounts skip that
    shuffle and get their account statistics through lookup joins.
    """
    output_cols = (
        "ledger_seq",
        "transaction_id",
        "account_id",
        "txn_time",
        "amount_usd",
    )
    derived_cols = alias_columns(
        is_flagged=is_flagged(),
        size=F.log1p(F.abs("amount_usd")),
        **_categorical_feature_columns(),
    )
    df = materialize_unless_tiny(fact.select(*output_cols, *derived_cols))
    row_count = df.count()
    share = (F.count("*") / row_count).alias("share")
    priors = materialize_unless_tiny(
        _unpivot_features(df).groupBy("habit", "value").agg(share)
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK
    )
    hot_keys = find_hot_keys(df, ["account_id"])
    non_skewed = df.filter(~hot_keys.is_hot()) if hot_keys else df
    enriched = _score_with_windows(
        non_skewed.repartition(num_partitions, "account_id"), priors
    )
    if hot_keys:
        enriched = union_all(
            [enriched, _score_with_joins(df.filter(hot_keys.is_hot()), priors)]
        )

    feature_scores = {"amount": _amount_anomaly_score()}
    feature_scores |= {
        feature: F.col(f"{feature}_surprise") for feature in CATEGORICAL_FEATURES
    }
    rounded_scores = {
        f"{name}_score": _round_to_thousandths(null_to_zero(score))
        for name, score in feature_scores.items()
    }
    scored = enriched.select(
        *output_cols, "is_flagged", *alias_columns(**rounded_scores)
    )

    total_score = _round_to_thousandths(sum(F.col(name) for name in rounded_scores))
    max_score = F.nullif(F.greatest(*rounded_scores), F.lit(0))
    causes = {name: F.col(f"{name}_score") == max_score for name in feature_scores}
    return scored.withColumns(
        {
            "anomaly_score": total_score,
            "main_cause": case_when(causes),
            "needs_review": (total_score >= review_threshold) & ~F.col("is_flagged"),
        }
    )


def _round_to_thousandths(value: Column) -> Column:
    return F.rint(value * 1000) / 1000


def _categorical_feature_columns() -> dict[str, Column]:
    """Return the features as string columns. Null and each unknown code are distinct categories."""
    hour_bucket = F.floor(F.hour("txn_time") / HOURS_PER_BAND).cast("string")
    return dict(
        zip(
            CATEGORICAL_FEATURES,
            (hour_bucket, F.col("transaction_type"), F.col("counterparty_country")),
        )
    )


def _score_with_windows(df: DataFrame, priors: DataFrame) -> DataFrame:
    """Add per-account amount statistics and categorical feature scores using window functions."""
    by_account = Window.partitionBy("account_id")
    for feature in CATEGORICAL_FEATURES:
        value_count = F.count("*").over(Window.partitionBy("account_id", feature))
        with_prior = lookup_join(df, _select_feature(priors, feature), [feature])
        df = with_prior.withColumn(
            f"{feature}_weight", _smoothed_count(value_count)
        ).drop("share")
    weights = {
        f"{feature}_surprise": F.col(f"{feature}_weight")
        for feature in CATEGORICAL_FEATURES
    }
    scores = {
        name: F.log(F.max(weight).over(by_account) / weight)
        for name, weight in weights.items()
    }
    return df.withColumns(scores | _amount_profile(lambda agg: agg.over(by_account)))


def _score_with_joins(df: DataFrame, priors: DataFrame) -> DataFrame:
    """Score like ``_score_with_windows``, without shuffling each account into one partition."""
    profiles = df.groupBy("account_id").agg(*alias_columns(**_amount_profile()))
    enriched = lookup_join(df, materialize_unless_tiny(profiles), ["account_id"])
    scores = materialize_unless_tiny(_score_categorical_features(df, priors))
    for feature in CATEGORICAL_FEATURES:
        feature_scores = _select_feature(scores, feature).withColumnRenamed(
            "surprise", f"{feature}_surprise"
        )
        enriched = lookup_join(
            enriched, feature_scores, ["account_id", feature], profile=df
        )
    return enriched


def _unpivot_features(df: DataFrame) -> DataFrame:
    return df.unpivot("account_id", list(CATEGORICAL_FEATURES), "habit", "value")


def _select_feature(df: DataFrame, feature: str) -> DataFrame:
    return (
        df.filter(F.col("habit") == feature)
        .drop("habit")
        .withColumnRenamed("value", feature)
    )


def _smoothed_count(value_count: Column) -> Column:
    """Return an account's leave-one-out count of a value, smoothed by its global ``share``."""
    return value_count - 1 + PRIOR_WEIGHT * F.col("share")


def _amount_profile(
    apply_window: Callable[[Column], Column] = lambda agg: agg,
) -> dict[str, Column]:
    log_amount = F.col("size")
    return {
        "sizes": apply_window(F.count(log_amount)),
        "size_sum": apply_window(F.sum(log_amount.cast(_EXACT_SUM_TYPE))).cast(
            "double"
        ),
        "square_sum": apply_window(
            F.sum((log_amount * log_amount).cast(_EXACT_SUM_TYPE))
        ).cast("double"),
    }


def _amount_anomaly_score() -> Column:
    """Return half the squared leave-one-out z-score of the log amount."""
    log_amount = F.col("size")
    num_others = F.nullif(F.col("sizes") - 1, F.lit(0))
    mean = (F.col("size_sum") - log_amount) / num_others
    sum_sq_deviations = (
        F.col("square_sum") - log_amount * log_amount - num_others * mean * mean
    )
    variance = (sum_sq_deviations + PRIOR_WEIGHT * PRIOR_VARIANCE) / (
        num_others - 1 + PRIOR_WEIGHT
    )
    return (log_amount - mean) ** 2 / (2 * variance * (1 + 1 / num_others))


def _score_categorical_features(df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the anomaly score of each observed (account, feature, value) combination."""
    grouped = _unpivot_features(df).groupBy("account_id", "habit", "value")
    value_counts = materialize_unless_tiny(grouped.agg(F.count("*").alias("uses")))
    weight = _smoothed_count(F.col("uses"))
    with_priors = materialize_unless_tiny(
        lookup_join(value_counts, priors, ["habit", "value"], spread_by="account_id")
    )
    max_weights = with_priors.groupBy("account_id", "habit").agg(
        F.max(weight).alias("most_usual")
    )
    return lookup_join(
        with_priors, max_weights, ["account_id", "habit"], spread_by="value"
    ).select(
        "account_id",
        "habit",
        "value",
        F.log(F.col("most_usual") / weight).alias("surprise"),
    )
