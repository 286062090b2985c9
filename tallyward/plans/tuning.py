"""Parameter sweeps, backtests and ML models for tuning thresholds and weights."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyward.models import anomalies, escalation, segments, weights
from tallyward.operators import calibration
from tallyward.plans.books import Books, create_warehouse
from tallyward.sources.store import TableWrite

logger = logging.getLogger(__name__)

MODEL_QUALITY_TABLE = "escalation_model_quality"


def structuring_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare structuring alerts for 1, 3 and 7-day windows at 3, 5 and 10 transactions.

    Lets a team estimate its workload before changing the settings.
    """
    sources = Books(spark, data_dir)
    return calibration.sweep_structuring_settings(sources.fact, sources.settings)


def large_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare large transactions, priorities and structuring flags at four reporting thresholds.

    The threshold is a trade-off: raising it flags fewer transactions as large but makes more of
    them structuring candidates.
    """
    sources = Books(spark, data_dir)
    return calibration.sweep_large_thresholds(
        sources.slim_fact(), sources.accounts, sources.settings
    )


def priority_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current priorities with a rule where one flagged transaction is enough to score.

    Shows why the score uses flag rates: a presence-based rule would rate most busy accounts HIGH.
    """
    return calibration.compare_with_presence_rule(Books(spark, data_dir).summary)


def priority_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's priority per quarter, with the direction of change.

    Quarters are scored independently, so a change in behaviour is not diluted by a long history.
    """
    sources = Books(spark, data_dir)
    return calibration.compute_priority_migration(sources.fact, sources.accounts)


def priority_review_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute analyst escalation rates per priority, with and without a structuring flag.

    Uses each account's latest closed review. If the rules are effective, escalations are
    concentrated in high-priority accounts.
    """
    sources = Books(spark, data_dir)
    fact = sources.slim_fact()
    summary, flags = sources.summary_and_flags(fact)
    return calibration.backtest_priorities(
        summary, flags, sources.table("account_reviews")
    )


def priority_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the escalation odds ratio for each factor in the point score.

    Validates the manually assigned weights with a model that is as explainable as the score.
    """
    sources = Books(spark, data_dir)
    labelled = calibration.with_review_decisions(
        sources.summary, sources.table("account_reviews")
    )
    return weights.fit_factor_weights(labelled)


def escalation_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active account's escalation probability, and store and log holdout metrics.

    This is a challenger model for the point score. 25% of reviewed accounts are held out from
    training so that the two can be compared fairly.
    """
    scored = _compute_escalation_scores(spark, data_dir)
    store = create_warehouse(spark).store
    store.commit(
        TableWrite(MODEL_QUALITY_TABLE, escalation.evaluate_holdout_auc(scored))
    )
    logger.info(
        "held-out quality, kept in %s: %s",
        store.root,
        store.read(MODEL_QUALITY_TABLE).collect(),
    )
    return scored.drop("point_score")


def escalation_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ROC AUC of the escalation model and the point score on the holdout set.

    The model is harder to interpret, so it is only worth using if its AUC is clearly higher.
    """
    return escalation.evaluate_holdout_auc(_compute_escalation_scores(spark, data_dir))


def account_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five behavioural segments for per-segment threshold review.

    The features are activity, typical amount and the two flag rates.
    """
    return segments.cluster_accounts_by_behaviour(Books(spark, data_dir).summary)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score and mark unflagged anomalies for review.

    Detects what fixed rules miss: an amount, hour, type or country that is common overall but
    unusual for the account.
    """
    return anomalies.score_anomalies(Books(spark, data_dir).fact)


def _compute_escalation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Books(spark, data_dir)
    fact = sources.slim_fact("transaction_type")
    features = escalation.build_account_features(
        fact, sources.accounts, sources.settings
    )
    return escalation.score_accounts(features, sources.table("account_reviews"))
