"""A challenger model to the point score, predicting which accounts analysts will escalate."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when, null_to_zero
from tallyward.functions.money import sum_cents
from tallyward.functions.priority import flag_rates, risk_factors, score
from tallyward.functions.times import day_of
from tallyward.operators.calibration import with_review_decisions
from tallyward.operators.frames import alias_columns
from tallyward.operators.structuring import is_hit, reaches_threshold
from tallyward.operators.summary import account_summary
from tallyward.scratch import materialize
from tallyward.settings import DEFAULTS, Settings

# Accounts whose SHA-256 starts with one of these hex digits form the 25% holdout set.
TEST_SPLIT_DIGITS = ["0", "1", "2", "3"]
# Minimum fraction of the reporting threshold for an amount to count as near-threshold.
NEAR_THRESHOLD = 0.8
# Ridge penalty on the standardised weights, in units of training examples.
REGULARIZATION_STRENGTH = 20
# Probabilities are rounded to this many decimal places.
ROUNDING_DIGITS = 6

FEATURES = (
    "high_rating",
    "kyc_not_verified",
    "many_large",
    "many_high_risk",
    "large_rate",
    "high_risk_rate",
    "cash_rate",
    "near_threshold_rate",
    "has_split_day",
    "log_count",
    "log_average",
    "point_score",
)


def build_account_features(
    fact: DataFrame, accounts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build non-null ``FEATURES`` for every active account. Scans ``fact`` twice."""
    factors = risk_factors()
    features = {
        "high_rating": factors["high_rating"],
        "kyc_not_verified": factors["kyc_not_verified"],
        "many_large": factors["large_rate"],
        "many_high_risk": factors["high_risk_rate"],
        **flag_rates(),
        "cash_rate": F.col("cash_rows") / F.col("row_count"),
        "near_threshold_rate": F.col("near_rows") / F.col("row_count"),
        "has_split_day": F.col("has_split_day"),
        "log_count": F.log1p("transaction_count"),
        "log_average": F.log1p(F.greatest("avg_transaction_usd", F.lit(0))),
        "point_score": score(factors),
    }
    account_stats = account_summary(fact, accounts).join(
        _aggregate_behaviour_features(fact, settings), "account_id"
    )
    numeric_features = {
        name: null_to_zero(features[name].cast("double")) for name in FEATURES
    }
    return account_stats.select("account_id", *alias_columns(**numeric_features))


def score_accounts(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fit on the ``train`` split and predict ``escalation_probability`` for every account."""
    split_conditions = {
        "unlabelled": F.col("escalated").isNull(),
        "test": F.sha2("account_id", 256).substr(1, 1).isin(TEST_SPLIT_DIGITS),
    }
    data_split = case_when(split_conditions, otherwise="train")
    examples = materialize(
        with_review_decisions(features, reviews).withColumn("data_split", data_split)
    )
    probability = _fit_probability_model(
        examples.filter(F.col("data_split") == "train")
    )
    return examples.select(
        "account_id",
        "escalated",
        "data_split",
        F.round(probability, ROUNDING_DIGITS).alias("escalation_probability"),
        "point_score",
    )


def evaluate_holdout_auc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model and of the point score on the ``test`` split.

    Accounts are pre-aggregated by score, whose cardinality is bounded by rounding. Ties count as
    half. The AUC is null unless both classes are present.
    """
    scores = scored.filter(F.col("data_split") == "test").unpivot(
        "escalated", ["escalation_probability", "point_score"], "scorer", "score"
    )
    counts_by_score = scores.groupBy("scorer", "score").agg(
        *alias_columns(
            positives=F.count_if("escalated"), negatives=F.count_if(~F.col("escalated"))
        )
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("scorer").orderBy("score")
    )
    ranked = counts_by_score.withColumn(
        "outranked", cumulative_negatives - F.col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_pairs = F.sum(F.col("positives") * F.col("outranked"))
    return ranked.groupBy("scorer").agg(
        (positives + negatives).alias("test_accounts"),
        positives.alias("escalated_accounts"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )


def _aggregate_behaviour_features(fact: DataFrame, settings: Settings) -> DataFrame:
    """Count cash and near-threshold transactions per account, and flag same-day structuring."""
    threshold = settings.large_transaction_usd_threshold
    sub_threshold_amount = F.when(F.col("amount_usd") < threshold, F.col("amount_usd"))
    daily = fact.groupBy("account_id", day_of("txn_time").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("transaction_type") == "CASH_EQUIVALENT").alias("cash_rows"),
        F.count_if(sub_threshold_amount >= NEAR_THRESHOLD * threshold).alias(
            "near_rows"
        ),
        F.count(sub_threshold_amount).alias("transactions_in_window"),
        sum_cents(sub_threshold_amount).alias("small_cents"),
    )
    is_structuring_day = is_hit(settings) & reaches_threshold("small_cents", settings)
    return daily.groupBy("account_id").agg(
        *[F.sum(name).alias(name) for name in ("row_count", "cash_rows", "near_rows")],
        F.bool_or(F.col("day").isNotNull() & is_structuring_day).alias("has_split_day"),
    )


def _fit_probability_model(train: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the smoothed base rate if either class is missing.
    """
    total, positives = train.agg(F.count("*"), F.count_if("escalated")).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train)
    labelled = assembled.withColumn("label", F.col("escalated").cast("double"))
    model = LogisticRegression(regParam=REGULARIZATION_STRENGTH / total).fit(labelled)
    terms = [
        float(weight) * F.col(name)
        for name, weight in zip(FEATURES, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
