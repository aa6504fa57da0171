"""Graph jobs on loans connected by shared holders, which the one-to-one link does not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.graph import (
    group_accounts,
    build_person_account_edges,
    find_nearest_sources,
)
from loanloom.plans.features import load_labelled_accounts
from loanloom.schemas import LABEL, RELATIONS
from loanloom.sources.tables import load_extract


def borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's connected component, keyed by its lowest account key, and its size."""
    return group_accounts(
        build_person_account_edges(load_extract(spark, data_dir, RELATIONS))
    )


def delinquency_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shared-holder hops from each loan to the nearest delinquent loan.

    ``hops`` and ``nearest_account_key`` are null if no delinquent loan is reachable.
    """
    edges = build_person_account_edges(load_extract(spark, data_dir, RELATIONS))
    labelled = load_labelled_accounts(spark, data_dir, "account_key")
    delinquent = labelled.where(f"{LABEL} = 1 AND account_key IS NOT NULL").select(
        "account_key"
    )
    distances = find_nearest_sources(edges, delinquent.distinct())
    accounts = edges.select("account_key").distinct()
    return accounts.join(distances, "account_key", "left").select(
        "account_key", "hops", "nearest_account_key"
    )
