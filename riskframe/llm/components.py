"""Distributed connected components for graphs that need not fit in a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from riskframe.llm.keyed import SaltedGroups
from riskframe.sources.workspace import materialize


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a small graph, updating ``labels`` in place to each component's minimum node."""
    while len(left):
        left, right = labels[left], labels[right]
        left, right = (
            np.minimum(left, right)[left != right],
            np.maximum(left, right)[left != right],
        )
        np.minimum.at(labels, right, left)
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, the smallest node in its component.

    Edges must have ``high > low``. Large-star and small-star steps alternate until every component
    is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count
    never increases, and a long chain converges in a logarithmic number of steps.
    """
    edges = materialize(edges.distinct())
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        by_node = SaltedGroups(symmetric_edges, ["node"], spread_by=["other"])
        node_stats = by_node.summarize(
            {"smallest": F.min("other"), "degree": count("*")}
        )
        if node_stats.filter("smallest < node AND degree > 1").count() == 0:
            return node_stats.select("node", least("node", "smallest").alias("root"))
        large_star = (
            by_node.join(node_stats)
            .filter("other > node")
            .selectExpr("other AS high", "least(node, smallest) AS low")
        )
        by_high = SaltedGroups(large_star, ["high"], spread_by=["low"])
        small_star = by_high.join(
            by_high.summarize({"smallest": F.min("low")})
        ).selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        edges = materialize(small_star.distinct())
