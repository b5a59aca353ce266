"""Spatial joins on tiles: shapes with shapes, and points with shapes.

Both are equi-joins on the grid cell, and look only at the part of each outline inside that cell.
There, only what overlaps from west to east can interact. So the cell is cut into nested upright
strips, each segment belongs to the narrowest depth of strips that is as wide as it is, and two
things meet in a strip of the wider one's depth. The work follows the number of segments, however
they crowd.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.geo import (
    CELL_KEY,
    cell_of,
    cell_side_km,
    is_located,
    plane_x,
    plane_y,
)
from gridlake.operators.raster import (
    EDGE_TOLERANCE,
    crossing_sql,
    height_sql,
    on_segment_sql,
    tile_shapes,
)
from gridlake.runtime.storage import materialize, materialize_all

# Each depth cuts a strip into this many. The deepest strips of a 2 km cell are micrometres wide.
_STRIP_FANOUT = 8
_MAX_DEPTH = 9
_STRIP_KEY = [*CELL_KEY, "depth", "strip"]


def compute_intersection_areas(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, level: int = 0
) -> DataFrame:
    """The exact `overlap_km2` of every left and right shape that reach a common cell.

    `level` affects the cost alone: go coarser for very large shapes.
    """
    left_tiles, right_tiles = materialize_all(
        tile_shapes(left, [left_key], level), tile_shapes(right, [right_key], level)
    )
    return compute_tile_intersection_areas(
        left_tiles, left_key, right_tiles, right_key, level
    )


def compute_tile_intersection_areas(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, level: int = 0
) -> DataFrame:
    """`intersection_areas` for shapes that are already cut into tiles of `level`.

    In a cell, each shape is a whole number of full covers plus the signed ground beneath its
    segments. The overlap is the product of the two, so segments have to be compared only where
    both shapes have a border.
    """
    pair = [left_key, right_key]
    a, b = (
        side.selectExpr(
            key, *CELL_KEY, f"fraction AS {name}_fraction", f"base AS {name}_base"
        )
        for name, side, key in (("a", left, left_key), ("b", right, right_key))
    )
    full_covers = a.join(b, CELL_KEY).selectExpr(
        *pair, "a_base * b_fraction + b_base * a_fraction - a_base * b_base AS area"
    )
    # At its own depth a segment is the host, and at the wider ones a guest. Between equals, the left one hosts.
    a = _replicate_segments_across_depths(
        left, left_key, "a", left_hosts="array(depth = own_depth)"
    )
    b = _replicate_segments_across_depths(
        right,
        right_key,
        "b",
        left_hosts="if(depth = own_depth, array(true, false), array(true))",
    )
    # The hint stops a broadcast that was judged by the size of the tiles, not of their visits.
    met = a.join(b.hint("merge"), [*_STRIP_KEY, "left_hosts"])
    return (
        full_covers.unionByName(_compute_area_under_both(met, pair))
        .groupBy(*pair)
        .agg((F.sum("area") * cell_side_km(level) ** 2).alias("overlap_km2"))
    )


def _depth_sql(segment: str) -> str:
    width = (
        f"greatest(abs({segment}.x1 - {segment}.x0), {_STRIP_FANOUT**-_MAX_DEPTH!r}D)"
    )
    return f"greatest(int(floor(-log({_STRIP_FANOUT}, {width}))), 0)"


def _strip_sql(x: str) -> str:
    return f"floor(({x}) * pow({_STRIP_FANOUT}, depth))"


def _extract_segments(cut_shapes: DataFrame, key: str, name: str) -> DataFrame:
    segments = cut_shapes.select(key, *CELL_KEY, F.explode("segments").alias(name))
    return segments.selectExpr("*", f"{_depth_sql(name)} AS own_depth")


def _assign_strips(segments: DataFrame, name: str, margin: float = 0.0) -> DataFrame:
    west = f"least({name}.x0, {name}.x1) - {margin}D"
    east = f"greatest({name}.x0, {name}.x1) + {margin}D"
    return segments.selectExpr(
        "*", f"explode(sequence({_strip_sql(west)}, {_strip_sql(east)})) AS strip"
    )


def _replicate_segments_across_depths(
    cut_shapes: DataFrame, key: str, name: str, left_hosts: str
) -> DataFrame:
    """Each segment that isn't upright, in the one or two strips that it reaches at its own and every wider depth."""
    at_depths = (
        _extract_segments(cut_shapes, key, name)
        .filter(f"{name}.x0 != {name}.x1")
        .selectExpr("*", "explode(sequence(0, own_depth)) AS depth")
        .selectExpr(
            key, *CELL_KEY, name, "depth", f"explode({left_hosts}) AS left_hosts"
        )
    )
    return _assign_strips(at_depths, name).filter(f"strip < {_strip_sql('1D')}")


def _compute_area_under_both(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The signed area under the lower of segments `a` and `b`, using min = (sum - distance) / 2.

    A pair that meets in two strips counts in the one where its overlap begins.
    """
    mean_distance = """if(
        gap_west * gap_east < 0,
        try_divide(gap_west * gap_west + gap_east * gap_east, abs(gap_west - gap_east)),
        abs(gap_west + gap_east)) / 2"""
    return (
        segments.selectExpr(
            "*",
            "greatest(least(a.x0, a.x1), least(b.x0, b.x1)) AS west",
            "least(greatest(a.x0, a.x1), greatest(b.x0, b.x1)) AS east",
        )
        .filter(f"west < east AND strip = {_strip_sql('west')}")
        .selectExpr(
            *keys,
            "signum(a.x0 - a.x1) * signum(b.x0 - b.x1) * (east - west) AS width",
            *(
                f"{height_sql(f'{s}.', x)} AS {s}_{x}"
                for s in "ab"
                for x in ("west", "east")
            ),
        )
        .selectExpr(
            *keys,
            "width",
            "(a_west + b_west + a_east + b_east) / 2 AS mean_sum",
            "a_west - b_west AS gap_west",
            "a_east - b_east AS gap_east",
        )
        .selectExpr(*keys, f"width * (mean_sum - {mean_distance}) / 2 AS area")
    )


def join_points_to_shapes(
    points: DataFrame, shapes: DataFrame, key: str, level: int = 0
) -> DataFrame:
    """Each point (`lon`, `lat`) with the `key` of every shape that holds it, edges included.

    No two rows of `points` may be equal.
    """
    return join_points_to_tiles(
        points, materialize(tile_shapes(shapes, [key], level)), key, level
    )


def join_points_to_tiles(
    points: DataFrame, cut_shapes: DataFrame, key: str, level: int = 0
) -> DataFrame:
    """`points_in_shapes` for shapes that are already cut into tiles of `level`."""
    side = cell_side_km(level)
    placed = points.filter(is_located()).select("*", *cell_of("lon", "lat", level))
    placed = placed.withColumns(
        {
            "_x": plane_x("lon") / side - F.col("ix"),
            "_y": plane_y("lat") / side - F.col("iy"),
        }
    )
    depths = f"array_distinct(transform(segments, s -> {_depth_sql('s')})) AS depths"
    in_tiles = placed.join(
        cut_shapes.selectExpr(key, *CELL_KEY, "base", depths), CELL_KEY
    )
    asked = in_tiles.selectExpr("*", "explode(depths) AS depth").selectExpr(
        "*", f"{_strip_sql('_x')} AS strip"
    )
    segments = _assign_strips(
        _extract_segments(cut_shapes, key, "s").withColumnRenamed("own_depth", "depth"),
        "s",
        EDGE_TOLERANCE,
    )
    covers = f"""base + sum(CASE
        WHEN s.real AND {on_segment_sql("s.", "_x", "_y")} THEN double('infinity')
        WHEN {height_sql("s.", "_x")} > _y THEN {crossing_sql("s.", "_x")}
        ELSE 0 END)"""
    on_borders = (
        asked.join(segments.hint("merge"), [key, *_STRIP_KEY], "left")
        .groupBy(*points.columns, key, "base")
        .agg(F.expr(covers).alias("covers"))
        .filter("covers > 0")
    )
    found = [*points.columns, key]
    return (
        in_tiles.filter("size(depths) = 0 AND base > 0")
        .select(*found)
        .union(on_borders.select(*found))
    )
