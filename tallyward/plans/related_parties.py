"""Related-party analysis on the graph of linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import links
from tallyward.plans.books import Books
from tallyward.settings import Settings
from tallyward.sources.tables import read_tables


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components so related parties can be reviewed together.

    Accounts are linked by shared owners, signatories, addresses or clearing. Each group is
    identified by its lowest account id, and an unlinked account forms its own group.
    """
    return links.find_account_groups(
        *read_tables(spark, data_dir, "account_links", "accounts")
    )


def linked_group_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups whose combined sub-threshold transactions reach the threshold within a day.

    Splitting a payment across related accounts evades the per-account rule. Returns each group's
    earliest matching window.
    """
    sources = Books(spark, data_dir)
    groups = links.find_account_groups(sources.table("account_links"), sources.accounts)
    return links.detect_group_structuring(sources.fact, groups, sources.settings)


def high_risk_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each account to the nearest high-risk account.

    Proximity to an account with a HIGH rating or in a high-risk country is a risk that the
    account's own record does not show. The distance is null if no path exists.
    """
    account_links, accounts = read_tables(spark, data_dir, "account_links", "accounts")
    return links.compute_distance_to_high_risk(
        account_links, accounts, Settings.from_session(spark)
    )


def ultimate_owner_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure by ultimate owner, the root of each ownership chain.

    Resolves ownership through layers of holding accounts. Ownership cycles are flagged and
    attributed to the lowest account id in the cycle.
    """
    sources = Books(spark, data_dir)
    owners = links.find_ultimate_owners(
        sources.table("account_links"), sources.accounts
    )
    return links.aggregate_owner_exposure(sources.summary, owners)
