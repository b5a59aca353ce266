"""Detect rings that cross or touch themselves, using a spatial grid to avoid comparing all edge pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.rings import (
    ring_edges,
    point_orientation,
    remove_repeated_points,
)
from gridlake.functions.values import with_pushdown_barrier

# Bucket width of each ring's grid, as a multiple of the ring's mean edge length.
_EDGES_PER_BUCKET = 3
# Much shorter edges use finer grids. Each level divides the bucket width by this factor.
_GRID_REFINEMENT_FACTOR = 16
# Padding around each edge, in degrees, so it is also assigned to buckets that it barely touches.
_MARGIN = 1e-11


def self_crossing(shapes: DataFrame, key: str) -> DataFrame:
    """Return the `key` of each shape with a closed ring in which two non-adjacent edges intersect.

    Consecutive duplicate points are dropped first, and coordinates are treated as planar. Two edges are
    compared at the longer one's grid level, so dense clusters of tiny edges are never paired in a large bucket.
    """
    join_keys = [key, "ring_no", "depth", "across", "up", "edge_count"]
    # Both sides of the self-join reuse one shuffle, provided neither side's filter is pushed below it.
    edges = (
        _bucket_edges(shapes, key)
        .repartition(*join_keys)
        .withColumn("at_home", with_pushdown_barrier(F.col("at_home")))
    )
    non_adjacent = "abs(a.edge_no - b.edge_no) BETWEEN 2 AND edge_count - 2 AND (a.edge_no < b.edge_no OR NOT b.at_home)"
    # The merge hint prevents a broadcast join based on the size of the shapes rather than the exploded edges.
    pairs = (
        edges.filter("at_home")
        .alias("a")
        .join(edges.alias("b").hint("merge"), join_keys)
        .filter(non_adjacent)
    )
    return pairs.filter(_edges_intersect_sql("a.edge", "b.edge")).select(key).distinct()


def _bucket_edges(shapes: DataFrame, key: str) -> DataFrame:
    """Assign each edge to the buckets it crosses at its own and coarser grid levels, segmenting long edges."""
    length = "greatest(abs(edge.head.lon - edge.tail.lon), abs(edge.head.lat - edge.tail.lat))"
    perimeter = f"aggregate(edges, 0D, (total, edge) -> total + {length})"

    def explode_buckets_sql(axis: str) -> str:
        start = f"edge.tail.{axis}"
        stride = f"(edge.head.{axis} - edge.tail.{axis}) / steps"
        endpoints = f"{start} + {stride} * (step - 1), {start} + {stride} * step"
        return f"""explode(sequence(
            floor((least({endpoints}) - {_MARGIN}) / width),
            floor((greatest({endpoints}) + {_MARGIN}) / width)))"""

    return (
        shapes.select(key, F.posexplode("rings.points").alias("ring_no", "points"))
        .selectExpr(key, "ring_no", f"{remove_repeated_points('points')} AS points")
        .select(
            key,
            "ring_no",
            with_pushdown_barrier(F.expr(ring_edges("points"))).alias("edges"),
        )
        .selectExpr(
            "*",
            # Keep this non-nullable, or Spark adds a null filter to only one join side and shuffles the edges twice.
            "coalesce(size(edges), 0) AS edge_count",
            f"{_MARGIN} + try_divide({perimeter} * {_EDGES_PER_BUCKET}, size(edges)) AS width",
        )
        .selectExpr(
            key,
            "ring_no",
            "edge_count",
            "width",
            "posexplode(edges) AS (edge_no, edge)",
        )
        .selectExpr(
            "*",
            f"greatest(int(log({_GRID_REFINEMENT_FACTOR}, width / (2 * {length} + 8 * {_MARGIN}))), 0) AS own_depth",
        )
        .selectExpr("*", "explode(sequence(0, own_depth)) AS depth")
        .withColumns(
            {
                "width": F.expr(f"width / pow({_GRID_REFINEMENT_FACTOR}, depth)"),
                "at_home": F.expr("depth = own_depth"),
            }
        )
        .selectExpr("*", f"greatest(ceil({length} / width), 1) AS steps")
        .selectExpr("*", "explode(sequence(1L, steps)) AS step")
        .selectExpr("*", f"{explode_buckets_sql('lon')} AS across")
        .selectExpr("*", f"{explode_buckets_sql('lat')} AS up")
        .select(
            key,
            "ring_no",
            "depth",
            "across",
            "up",
            "edge_count",
            "edge_no",
            "edge",
            "at_home",
        )
    )


def _edges_intersect_sql(a: str, b: str) -> str:
    """Build an intersection predicate: bounding boxes overlap and each edge crosses or touches the other's line."""
    pairs = ((a, b), (b, a))
    boxes_overlap = [
        f"least({edge}.tail.{axis}, {edge}.head.{axis}) <= greatest({other}.tail.{axis}, {other}.head.{axis})"
        for edge, other in pairs
        for axis in ("lon", "lat")
    ]
    straddles = [
        f"{point_orientation(other, f'{edge}.tail')} * {point_orientation(other, f'{edge}.head')} <= 0"
        for edge, other in pairs
    ]
    return " AND ".join(boxes_overlap + straddles)
