"""Connected components."""

from pyspark.sql import DataFrame

from rollbook.functions.columns import aliased_columns
from rollbook.operators.joins import spread_lookup
from rollbook.operators.reshape import project, explode_records
from rollbook.sources.workspace import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the smallest node reachable from it, as ``component``.

    ``links`` is an edge list with columns ``one`` and ``other``, of any orderable type. Each node tracks a
    parent. Every iteration hooks a node and its parent onto the minimum grandparent among the node's
    neighbours, so the iteration count is logarithmic in the length of the longest chain (Zhang, Azad and Hu,
    "FastSV", 2020). Joins on parent and neighbour are salted across all tasks, so large components and
    high-degree nodes do not cause skew.
    """
    directions = [
        {"node": "one", "neighbour": "other"},
        {"node": "other", "neighbour": "one"},
    ]
    edges = stage(explode_records(links, [], directions).distinct())
    parents = stage(
        edges.groupBy("node").agg(
            *aliased_columns(parent="least(node, min(neighbour))")
        )
    )
    while True:
        grandparents = project(parents, grandparent="parent", parent="node")
        ancestors = spread_lookup(parents, grandparents, "parent", spread_by="node")
        neighbour_grandparents = project(
            ancestors, neighbour="node", offer="grandparent"
        )
        messages = spread_lookup(
            edges, neighbour_grandparents, "neighbour", spread_by="node"
        )
        candidates = ancestors.join(
            messages.groupBy("node").agg(*aliased_columns(offer="min(offer)")), "node"
        )
        parent_updates = [
            {
                "node": "node",
                "parent": "least(offer, grandparent)",
                "previous": "parent",
            },
            {"node": "parent", "parent": "offer", "previous": "grandparent"},
        ]
        grouped = explode_records(candidates, [], parent_updates).groupBy("node")
        parents = stage(
            grouped.agg(
                *aliased_columns(
                    moved="min(parent) < min(previous)", parent="min(parent)"
                )
            )
        )
        if parents.filter("moved").isEmpty():
            return project(parents, "node", component="parent")
        parents = parents.drop("moved")
