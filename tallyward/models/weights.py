"""Estimate the weight of each point-score risk factor from analyst review decisions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import null_to_zero
from tallyward.functions.priority import risk_factors
from tallyward.operators.frames import alias_columns, aggregate_report_rows
from tallyward.scratch import materialize

MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-9


def fit_factor_weights(labelled: DataFrame) -> DataFrame:
    """Fit a logistic regression of ``escalated`` on the risk factors and report their odds ratios.

    The factors are boolean, so Spark can losslessly aggregate any number of accounts into at most
    sixteen rows of counts. Odds ratios are null unless both classes are present.

    Args:
        labelled: the account summary with an ``escalated`` column, null for unlabelled accounts.
    """
    factors = {"intercept": F.lit(True), **risk_factors()}
    count_aggs = alias_columns(
        examples=F.count("escalated"), escalations=F.count_if("escalated")
    )
    factor_counts = materialize(
        labelled.groupBy(*alias_columns(**factors)).agg(*count_aggs)
    )

    matrix = np.array(sorted(factor_counts.collect()), dtype=float).reshape(
        -1, len(factors) + 2
    )
    design = matrix[:, :-2]
    examples = matrix[:, -2]
    escalations = matrix[:, -1]
    if 0 < escalations.sum() < examples.sum():
        odds_ratios = np.exp(
            _fit_l2_logistic_regression(design, examples, escalations)
        ).tolist()
    else:
        odds_ratios = [None] * len(factors)

    report_rows = [
        {
            "factor": F.lit(name),
            "example_count": null_to_zero(
                F.sum(F.when(F.col(name), F.col("examples")))
            ),
            "escalated_count": null_to_zero(
                F.sum(F.when(F.col(name), F.col("escalations")))
            ),
            "odds_ratio": F.lit(odds_ratio).cast("double"),
        }
        for name, odds_ratio in zip(factors, odds_ratios)
    ]
    return aggregate_report_rows(factor_counts, report_rows)


def _fit_l2_logistic_regression(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimise the log loss plus half the squared L2 norm of the weights, excluding the intercept.

    Newton steps are clipped to an L1 norm of 1 to prevent overshooting when the classes are
    almost perfectly separable.
    """
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (trials * probability - successes) + penalty @ weights
        hessian = (
            design.T * (trials * probability * (1 - probability))
        ) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).sum()
        weights -= step / max(step_norm, 1)
        if step_norm < TOLERANCE:
            break
    return weights
