"""Connected components, computed locally within a task with NumPy or globally by graph contraction in Spark."""

import numpy as np
from pyspark.sql import DataFrame

from staycourse.llm.corpus import stored
from staycourse.llm.skew import count_by_key, salted_join
from staycourse.operators.frames import with_columns, summarise


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a (2, n) edge array to star edges that link each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]


def _follow_pointers(df: DataFrame, pointers: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` with its parent from ``pointers`` and flag changed rows in ``moved``."""
    result = with_columns(df, moved="false")
    for column in columns:
        parent_lookup = pointers.selectExpr(f"node AS {column}", "root AS target")
        joined = salted_join(
            result, parent_lookup, [column], count_by_key(df, [column]), "left"
        )
        updates = {
            column: f"coalesce(target, {column})",
            "moved": "moved OR target IS NOT NULL",
        }
        result = with_columns(joined, **updates).drop("target")
    return result


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration hooks nodes to their smallest neighbor, compresses paths by pointer jumping and contracts the trees.
    Every two iterations at least halve the node count. Joins are salted to handle skew from very large components.
    """
    labels = edges.selectExpr("a AS node", "b AS root").limit(0)
    while True:
        edges = stored(
            edges.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            return labels
        pointers = stored(
            summarise(
                edges.selectExpr("a AS node", "b"),
                ["node"],
                root="min(b)",
                moved="true",
            )
        )
        while not pointers.filter("moved").isEmpty():
            pointers = stored(_follow_pointers(pointers, pointers, "root"))
        labels = stored(
            _follow_pointers(labels, pointers, "root")
            .unionByName(pointers)
            .select("node", "root")
        )
        edges = _follow_pointers(edges, pointers, "a", "b")
