import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.models import anomalies, escalation, segments, weights
from tallyward.operators.summary import account_summary
from tallyward.plans import tuning
from tallyward.plans.books import Books
from tallyward.scratch import materialize
from tests.helpers import (
    account,
    time_after_start,
    run_reference_sql,
    make_fact_df,
    make_source_df,
    collect_as_dict,
    collect_sorted_rows,
    txn,
)


def load_labelled_accounts(data_dir):
    scores = run_reference_sql(data_dir, "priority_scores").to_pandas()
    return scores.merge(run_reference_sql(data_dir, "latest_decisions").to_pandas())


def area_under_roc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def squared_centroid_distances(points, labels):
    """Return the squared distance from each point to each non-empty cluster's centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_factor_weights_minimise_regularised_loss(spark, awkward_dir):
    fitted = tuning.priority_weight_fit(spark, awkward_dir).toPandas()
    examples = load_labelled_accounts(awkward_dir).assign(always=1)
    columns = [
        "always",
        "rating_points",
        "large_points",
        "counterparty_points",
        "kyc_points",
    ]
    design = (examples[columns] > 0).to_numpy(float)
    labels = examples.escalated.to_numpy(float)
    assert fitted.example_count.tolist() == design.sum(axis=0).tolist()
    assert fitted.escalated_count.tolist() == (labels @ design).tolist()

    coefs = np.log(fitted.odds_ratio.to_numpy())
    gradient = (1 / (1 + np.exp(-design @ coefs)) - labels) @ design + coefs * [
        0,
        1,
        1,
        1,
        1,
    ]
    assert np.abs(gradient).max() < 1e-6


def test_factor_weights_handle_single_class_and_perfect_separation(spark):
    summary_df = spark.range(100_000).withColumns(
        {
            "risk_rating": F.when(F.col("id") < 100, "HIGH"),
            "kyc_status": F.lit("VERIFIED"),
            "transaction_count": F.lit(1),
            "large_transaction_count": F.lit(0),
            "high_risk_counterparty_count": F.lit(0),
        }
    )
    single_class_df = weights.fit_factor_weights(
        summary_df.withColumn("escalated", F.lit(False))
    )
    assert collect_sorted_rows(single_class_df, "odds_ratio") == [(None,)] * 5
    separated_df = weights.fit_factor_weights(
        summary_df.withColumn("escalated", F.col("id") < 100)
    )
    odds_ratios = collect_as_dict(separated_df, "factor", "odds_ratio")
    assert 1e3 < odds_ratios["high_rating"] < 1e6
    assert odds_ratios["large_rate"] == 1


def test_model_outperforms_point_score_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = tuning.escalation_model_scores(spark, data_dir).toPandas()
    assert scores.escalation_probability.between(0, 1).all()
    labelled = load_labelled_accounts(data_dir).merge(scores.drop(columns="escalated"))
    holdout_mask = [
        hashlib.sha256(key.encode()).hexdigest() < "4" for key in labelled.account_id
    ]
    assert labelled.data_split.tolist() == [
        "test" if is_holdout else "train" for is_holdout in holdout_mask
    ]

    holdout = labelled[holdout_mask]
    auc_by_scorer = {
        "escalation_probability": area_under_roc(
            holdout.escalation_probability, holdout.escalated
        ),
        "point_score": area_under_roc(holdout.score, holdout.escalated),
    }
    assert auc_by_scorer["escalation_probability"] > auc_by_scorer["point_score"]
    assert holdout.escalation_probability.mean() == pytest.approx(
        holdout.escalated.mean(), abs=0.05
    )
    metrics_df = tuning.escalation_model_quality(spark, data_dir)
    assert collect_as_dict(metrics_df, "scorer", "area_under_roc") == pytest.approx(
        auc_by_scorer
    )


def test_scoring_ignores_holdout_labels_and_handles_missing_labels(spark, awkward_dir):
    sources = Books(spark, awkward_dir)
    features_df = materialize(
        escalation.build_account_features(sources.fact, sources.accounts)
    )

    def predict_probabilities(label_col):
        reviews_df = sources.table("account_reviews").withColumn("escalated", label_col)
        scored_df = escalation.score_accounts(features_df, reviews_df)
        return collect_as_dict(scored_df, "account_id", "escalation_probability")

    flipped_if_holdout = F.col("escalated") != (F.sha2("account_id", 256) < "4")
    assert predict_probabilities(flipped_if_holdout) == predict_probabilities(
        F.col("escalated")
    )
    assert set(predict_probabilities(F.lit(None).cast("boolean")).values()) == {0.5}
    assert min(predict_probabilities(F.lit(True)).values()) > 0.9


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clustering_cost_is_close_to_best_kmeans_restart(spark, data_root, scale):
    result = tuning.account_behavior_segments(spark, str(data_root / scale)).toPandas()
    assert set(result.segment_id) == set(range(5))
    points = result[
        ["log_count", "log_average", "large_rate", "high_risk_rate"]
    ].to_numpy()
    points = points / points.std(axis=0)

    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        distances = ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2).sum(
            axis=2
        )
        for _ in range(30):
            distances = squared_centroid_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())

    labels = result.segment_id.to_numpy()
    distances = squared_centroid_distances(points, labels)
    assert distances[range(len(points)), labels].sum() <= 1.15 * min(costs)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97


@pytest.mark.parametrize("amounts", [[], [5.0], [5.0, 5.0, None]])
def test_clustering_handles_fewer_accounts_than_clusters(spark, amounts):
    accounts = [account(str(n)) for n in range(len(amounts))]
    ledger = [
        txn(n, account_id=str(n), amount=amount) for n, amount in enumerate(amounts)
    ]
    summary_df = account_summary(
        make_fact_df(spark, ledger, accounts),
        make_source_df(spark, "accounts", accounts),
    )
    rows = collect_sorted_rows(
        segments.cluster_accounts_by_behaviour(summary_df), "log_average", "segment_id"
    )
    assert len(rows) == len(amounts)
    assert len(set(rows)) == len({segment for _, segment in rows}) == len(set(amounts))


def test_injected_anomalies_score_highest_and_report_their_cause(spark):
    rng = random.Random(0)
    baseline_txns = [
        txn(n, txn_time=time_after_start(24 * n + 10), amount=rng.uniform(50, 200))
        for n in range(200)
    ]
    nightly_txns = [
        txn(n, account_id="B", txn_time=time_after_start(24 * n + 2))
        for n in range(200, 300)
    ]
    overrides_by_cause = {
        "amount": {"amount": 9000.0},
        "hour": {"txn_time": time_after_start(2)},
        "type": {"transaction_type": "CARD"},
        "country": {"counterparty_country": "BR"},
    }
    anomalous_txns = [
        txn(-n, **{"txn_time": time_after_start(10)} | overrides)
        for n, overrides in enumerate(overrides_by_cause.values(), 1)
    ]
    flagged_txn = txn(-9, txn_time=time_after_start(10), amount=50000.0)
    scored_df = anomalies.score_anomalies(
        make_fact_df(
            spark, [*baseline_txns, *nightly_txns, *anomalous_txns, flagged_txn]
        )
    )

    top_df = scored_df.orderBy(F.desc("anomaly_score")).limit(5)
    causes = collect_as_dict(top_df, "ledger_seq", "main_cause")
    assert causes == {-9: "amount", -1: "amount", -2: "hour", -3: "type", -4: "country"}
    review_seqs = {
        seq
        for (seq,) in collect_sorted_rows(scored_df.where("needs_review"), "ledger_seq")
    }
    assert {-1, -3, -4} <= review_seqs <= {-1, -2, -3, -4}


def test_unseen_transaction_type_scores_high_among_nulls(spark):
    ledger = [txn(n, transaction_type=None) for n in range(50)] + [
        txn(50, transaction_type="odd")
    ]
    scores = collect_as_dict(
        anomalies.score_anomalies(make_fact_df(spark, ledger)),
        "ledger_seq",
        "type_score",
    )
    assert scores[0] == 0 and scores[50] > 5


def test_every_edge_case_row_gets_a_finite_score(large_spark, awkward_dir):
    scored_df = tuning.transaction_anomaly_scores(large_spark, awkward_dir)
    scores = collect_as_dict(scored_df, "ledger_seq", "anomaly_score")
    fact_table = run_reference_sql(awkward_dir, "fact_transactions")
    assert list(scores) == sorted(fact_table["ledger_seq"].to_pylist())
    assert all(0 <= score < 1000 for score in scores.values())
