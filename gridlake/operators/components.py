"""Connected components of a graph of any diameter.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), whose iteration count grows logarithmically with component size.
Edges are also merged within each partition between iterations. When adjacent nodes have similar IDs,
as grid cells do, this resolves most of the graph before the first iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.union_find import link_to_lowest
from gridlake.runtime.storage import materialize


def with_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Add `component`, the minimum node ID reachable from `node_col` through the two-column `edges`.

    Node IDs can be numbers or strings. `partitions` sets the partition count, which otherwise
    depends on the size of the graph.
    """
    links = _merge_within_partitions(edges.toDF("node", "parent"), partitions)
    while not _has_converged(links):
        links = _merge_within_partitions(
            _small_star(materialize(_large_star(links))), partitions
        )
    components = links.distinct().toDF(node_col, "component")
    return nodes.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _merge_within_partitions(links: DataFrame, partitions: int | None) -> DataFrame:
    repartition_args = (
        ["parent", "node"] if partitions is None else [partitions, "parent", "node"]
    )
    return materialize(
        links.repartitionByRange(*repartition_args).mapInArrow(
            link_to_lowest, links.schema
        )
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to its parent's minimum parent, if any. A parent always has the lower ID."""
    min_parents = links.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return links.join(min_parents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("lowest"))
    return (
        links.join(min_parents, "node")
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and that parent is a root."""
    endpoints = links.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    unconverged_sql = (
        "min(parent) != max(parent) OR count(parent) BETWEEN 1 AND count(*) - 1"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr(unconverged_sql).alias("open"))
        .filter("open")
        .isEmpty()
    )
