"""Connected components over verified edges."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from loanloom.operators.graph import connected_components
from loanloom.sources.storage import materialize


class UnionFind:
    """Disjoint sets of integers, each represented by its smallest member."""

    def __init__(self):
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        parents = self._parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def union(self, node: int, other: int) -> None:
        min_root, max_root = sorted((self.find(node), self.find(other)))
        self._parents[max_root] = min_root

    def nodes(self) -> list[int]:
        return list(self._parents)


def components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return the ``component`` of every ``node`` in a materialized ``(node, neighbour)`` edge list.

    A component's id is one of its nodes. The edges are hash-partitioned into bounded groups, and
    each group is reduced to star graphs with a local union-find. If there are multiple groups,
    their stars are merged with distributed connected components.
    """
    num_groups = links.count() // links_per_task + 1
    grouped_edges = links.withColumn(
        "share", pmod(xxhash64("node"), lit(num_groups))
    ).groupBy("share")
    stars_df = grouped_edges.applyInArrow(_to_star_edges, "node long, neighbour long")
    components_df = (
        stars_df.toDF("node", "component")
        if num_groups == 1
        else connected_components(stars_df)
    )
    return materialize(components_df, "components")


def _to_star_edges(links: pa.Table) -> pa.Table:
    union_find = UnionFind()
    for node, neighbour in zip(
        links["node"].to_pylist(), links["neighbour"].to_pylist()
    ):
        union_find.union(node, neighbour)
    nodes = union_find.nodes()
    return pa.table(
        {"node": nodes, "neighbour": [union_find.find(node) for node in nodes]}
    )
