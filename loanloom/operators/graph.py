"""The graph of people and the loans they hold.

No step pairs up the loans of one holder: a guarantor of a million loans costs a million edges,
not a trillion. Every iteration is stored, so plans stay small and lost executors lose little.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from loanloom.operators import sizing
from loanloom.operators.joins import skew_join
from loanloom.sources.storage import materialize

# Searches of ordinary loan books end well before this many hops.
LONG_SEARCH = 16


def build_person_account_edges(relations: DataFrame) -> DataFrame:
    """The distinct pairs of a person and an account, stored. Null keys connect nothing."""
    return materialize(
        relations.select("person_key", "account_key").dropna().distinct(), "pairs"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """One ``component`` id for every ``node`` of the undirected edges ``(node, neighbour)``.

    Local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): every node merges into the node of
    lowest random rank within two steps, and the merged graph is contracted in turn. A hub and its
    spokes merge at once, and a chain of any length in logarithmically many steps, on ever smaller
    tables.
    """
    merges = []
    edges = materialize(_symmetrize_edges(edges), "edges")
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(merges)), "leaders")
        merges.append(leaders)
        for end, other in (("node", "neighbour"), ("neighbour", "node")):
            edges = _replace(edges, end, leaders, spread_by=other)
        edges = materialize(edges.where("node != neighbour").distinct(), "edges")
    if not merges:
        return edges.selectExpr("node", "neighbour AS component")
    components = merges.pop()
    for leaders in reversed(merges):
        components = _replace(leaders, "leader", components, spread_by="node")
    return components.withColumnRenamed("leader", "component")


def group_accounts(pairs: DataFrame) -> DataFrame:
    """The connected groups of the accounts in distinct ``(person_key, account_key)`` pairs.

    A person is represented by their lowest account, their anchor. Tying their other accounts to
    it keeps the groups and leaves most accounts, which share nobody, out of the search.
    """
    anchors = pairs.groupBy("person_key").agg(F.min("account_key").alias("anchor"))
    ties = skew_join(pairs, anchors, ["person_key"], spread_by="account_key")
    ties = materialize(
        ties.selectExpr("account_key AS node", "anchor AS neighbour"), "ties"
    )
    members = (
        ties.groupBy("node")
        .agg(expr("count_if(node = neighbour) AS anchored_persons"))
        .join(connected_components(ties), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    members = materialize(members, "members")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_key"),
        F.count("*").alias("group_accounts"),
        F.sum("anchored_persons").alias("group_persons"),
    )
    return skew_join(members, groups, ["component"], spread_by="node").selectExpr(
        "node AS account_key", "group_key", "group_accounts", "group_persons"
    )


def find_nearest_sources(pairs: DataFrame, sources: DataFrame) -> DataFrame:
    """``nearest_account_key`` and ``hops`` of every account that a source account can reach.

    Breadth-first search from all sources at once; the lowest source wins a tie. A search that
    goes on for long is following chains, one job per loan, so from time to time the groups that
    are left and fit a task are searched to their end there.
    """
    frontier = materialize(
        sources.selectExpr("account_key", "account_key AS nearest_account_key"),
        "frontier",
    )
    levels, previous = [], frontier
    for hops in count():
        levels.append(frontier.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        if hops >= LONG_SEARCH and hops.bit_count() == 1:
            finished, pairs = _search_small_groups(pairs, frontier, previous)
            levels.append(finished.withColumn("hops", col("hops") + hops))
        holders = materialize(
            _propagate_sources(pairs, frontier, "account_key", "person_key"), "holders"
        )
        # The neighbours of a level lie in the level before it, in itself or in the next one.
        known = previous.union(frontier).select("account_key")
        neighbours = _propagate_sources(pairs, holders, "person_key", "account_key")
        reached = neighbours.join(known, "account_key", "anti")
        previous = frontier
        frontier = materialize(reached, "frontier")


def _propagate_sources(
    pairs: DataFrame, reached: DataFrame, start: str, end: str
) -> DataFrame:
    """Pass the lowest source along the pairs, from accounts to persons or back."""
    passed = skew_join(pairs, reached, [start], spread_by=end)
    return passed.groupBy(end).agg(
        F.min("nearest_account_key").alias("nearest_account_key")
    )


def _search_small_groups(
    pairs: DataFrame, frontier: DataFrame, previous: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The accounts beyond the frontier in groups that fit a task, and the other groups' pairs.

    Taking out the previous level cuts the searched part of the graph off from the frontier.
    """
    ahead = materialize(
        skew_join(pairs, previous, ["account_key"], "anti", "person_key"), "pairs"
    )
    accounts = group_accounts(ahead).select("account_key", "group_key")
    accounts = accounts.join(frontier, "account_key", "left")
    ahead = materialize(
        skew_join(ahead, accounts, ["account_key"], spread_by="person_key"), "pairs"
    )
    groups = ahead.groupBy("group_key").agg(
        (F.count("*") <= sizing.rows_per_task(pairs.sparkSession)).alias("is_small"),
        (F.count("nearest_account_key") > 0).alias("is_reached"),
    )
    small, large = (
        skew_join(
            ahead,
            groups.where(f"is_reached AND {size}"),
            ["group_key"],
            "semi",
            "account_key",
        )
        for size in ("is_small", "NOT is_small")
    )
    schema = "account_key bigint, nearest_account_key bigint, hops int"
    finished = small.groupBy("group_key").applyInArrow(_search_group, schema)
    return finished, materialize(large.select(*pairs.columns), "pairs")


def _search_group(pairs: pa.Table) -> pa.Table:
    """Continue the search in one group. A queue that starts in source order settles the ties."""
    accounts_of = defaultdict(list)
    holders_of = defaultdict(list)
    reached = {}
    for pair in pairs.to_pylist():
        accounts_of[pair["person_key"]].append(pair["account_key"])
        holders_of[pair["account_key"]].append(pair["person_key"])
        if pair["nearest_account_key"] is not None:
            reached[pair["account_key"]] = (pair["nearest_account_key"], 0)
    queue = sorted(reached, key=reached.get)
    for account in queue:
        source, hops = reached[account]
        for other in (
            a for person in holders_of[account] for a in accounts_of.pop(person, ())
        ):
            if other not in reached:
                reached[other] = (source, hops + 1)
                queue.append(other)
    found = [
        {"account_key": account, "nearest_account_key": source, "hops": hops}
        for account, (source, hops) in reached.items()
        if hops
    ]
    types = {
        "account_key": pa.int64(),
        "nearest_account_key": pa.int64(),
        "hops": pa.int32(),
    }
    return pa.Table.from_pylist(found, pa.schema(types))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forth = "struct(node, neighbour)"
    back = "struct(neighbour AS node, node AS neighbour)"
    return edges.where("node != neighbour").selectExpr(
        f"inline(array({forth}, {back}))"
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, the one of lowest random rank within two steps of it."""

    def lowest(candidates: DataFrame) -> DataFrame:
        leader = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
        return candidates.groupBy("node").agg(leader.alias("leader"))

    within_one = lowest(
        edges.withColumn("neighbour", explode(array("node", "neighbour")))
    )
    return lowest(_replace(edges, "neighbour", within_one, spread_by="node"))


def _replace(
    rows: DataFrame, column: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` by their leaders, where they have one."""
    mapping = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = skew_join(rows, mapping, [column], "left", spread_by)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
