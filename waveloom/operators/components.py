"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the lowest hash. This shrinks any graph by
a constant factor, so a path of a million edges takes a few dozen iterations where label propagation would take a
million. Neighbourhoods are aggregated to a minimum and never collected, so high-degree nodes add no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from waveloom.runtime.storage import stage


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return stage(canonical_edges.filter(col("a") != col("b")).distinct(), "edges")


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return the sort key used to choose parents, based on a per-iteration hash of the node ID.

    The first iteration uses the raw ID, which resolves any component whose nodes are all adjacent to its lowest ID.
    """
    priority = xxhash64(lit(iteration), node_col) if iteration else col(node_col)
    return struct(priority.alias("draw"), col(node_col).alias("id"))


def _contract_edges(edges: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return the ``node``-to-``parent`` mapping and the remaining edges between parents."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    assignments = symmetric_edges.groupBy("a").agg(
        least(F.min(_node_priority("b", iteration)), _node_priority("a", iteration))[
            "id"
        ]
    )
    parents = stage(assignments.toDF("node", "parent"), "parents")
    for node_col in "ab":
        edges = (
            edges.join(parents.toDF(node_col, "parent"), node_col)
            .drop(node_col)
            .withColumnRenamed("parent", node_col)
        )
    return parents, _distinct_edges(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` in ``bigint`` edges ``a``-``b`` to its ``component``, identified by a member's ID."""
    edges = _distinct_edges(edges)
    parent_mappings = []
    while not edges.isEmpty():
        parents, edges = _contract_edges(edges, len(parent_mappings))
        parent_mappings.append(parents)
    components = (parent_mappings.pop() if parent_mappings else edges).toDF(
        "node", "component"
    )
    for parents in reversed(parent_mappings):
        resolved = parents.join(
            components.toDF("parent", "component"), "parent", "left"
        )
        components = resolved.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return components
