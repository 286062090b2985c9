import pytest
from pyspark.errors import PySparkException

from tallyward.operators import quarantine
from tallyward.operators.fact import build_fact_from_raw
from tallyward.operators.reconciliation import reconcile_ledger
from tests.helpers import collect_sorted_rows, make_source_dfs, txn

AMOUNTS = [0.1, 0.2, -5.0, 0.006, float("nan"), float("inf"), 1e308, None]


@pytest.fixture(scope="module")
def sides(spark):
    source_dfs = make_source_dfs(
        spark, [txn(n, amount=amount) for n, amount in enumerate(AMOUNTS)]
    )
    return (
        source_dfs[0],
        build_fact_from_raw(*source_dfs),
        quarantine.quarantined(quarantine.screen_ledger(*source_dfs)),
    )


def test_row_counts_and_finite_amounts_reconcile(sides):
    assert collect_sorted_rows(reconcile_ledger(*sides)) == [
        ("USD", 8, 6, 2, -4.69, 0.3, -4.99, 0.3)
    ]


@pytest.mark.parametrize(
    "tamper",
    [
        lambda df: df.filter("amount IS NOT NULL"),
        lambda df: df.withColumn("amount", df.amount + 0.01),
    ],
    ids=["lost row", "changed amount"],
)
def test_imbalance_raises_despite_column_pruning(sides, tamper):
    ledger_df, fact_df, rejected_df = sides
    with pytest.raises(PySparkException, match="does not balance in currency USD"):
        reconcile_ledger(ledger_df, tamper(fact_df), rejected_df).select(
            "currency"
        ).collect()
