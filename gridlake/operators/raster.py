"""Exact rasterisation of shapes onto the equal-area grid.

Boundaries are split at the grid lines into segments that each lie in one cell. With outer rings
oriented counter-clockwise, a westward segment adds the area under it and an eastward one subtracts
it. A running sum down each grid column therefore gives every cell's overlap, and the cells
between two border cells are fully inside or fully outside. The cost scales with boundary length
and the number of output cells, and large shapes are partitioned across tasks by grid column.

Shapes must have correctly oriented `rings`. Cell-local coordinates range from 0 to 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.geo import cell_side_km, plane_x, plane_y
from gridlake.functions.rings import ring_edges

# Point-on-boundary tolerance, as a fraction of the cell side: two micrometres at level 0.
EDGE_TOLERANCE = 1e-9


def rasterise(
    shapes: DataFrame, keys: Sequence[str], level: int | Column = 0
) -> DataFrame:
    """Return one row per shape and intersecting cell, with `ix`, `iy`, `overlap_km2` and `centre_inside`.

    If `level` is a column, it must be one of the `keys`.
    """
    crossing = crossing_sql("", "0.5D")
    border_cells = _aggregate_border_cells(
        _split_edges_by_cell(shapes, keys, level),
        keys,
        F.expr(f"sum({crossing}) AS crossings"),
        F.expr(
            f"sum(if({height_sql('', '0.5D')} > 0.5D, {crossing}, 0)) AS over_centre"
        ),
        F.expr(f"bool_or({on_segment_sql('', '0.5D', '0.5D')}) AS through_centre"),
    )
    return _fill_interior_cells(border_cells, keys, crossed=F.sum("crossings")).select(
        *keys,
        "ix",
        "iy",
        (F.col("fraction") * cell_side_km(level) ** 2).alias("overlap_km2"),
        F.expr(
            "if(on_border, through_centre OR crossed - crossings + over_centre > 0, crossed > 0)"
        ).alias("centre_inside"),
    )


def tile_shapes(
    shapes: DataFrame,
    keys: Sequence[str],
    level: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Split each shape into self-contained tiles, one per grid cell.

    `fraction` is the share of cell (`ix`, `iy`) that the shape covers. A point's winding number is
    `base` plus the signed count of the `segments` above it. Interior cells have no segments.
    Where the boundary crosses the top of the cell, a synthetic segment (`real` = false) along
    the top edge represents its continuation above the cell.

    `partitions` fixes the number of partitions, which otherwise scales with boundary length.
    """
    real_and_synthetic_segments = """filter(array(
        named_struct('x0', x0, 'y0', y0, 'x1', x1, 'y1', y1, 'real', true),
        if(leaves_top, named_struct('x0', x1, 'y0', 1D, 'x1', 0D, 'y1', 1D, 'real', false), NULL),
        if(enters_top, named_struct('x0', 0D, 'y0', 1D, 'x1', x0, 'y1', 1D, 'real', false), NULL)
    ), segment -> segment IS NOT NULL)"""
    # collect_list is bounded: each group holds edges of one shape, which already fit in a single input row.
    border_cells = _aggregate_border_cells(
        _split_edges_by_cell(shapes, keys, level),
        keys,
        F.expr(f"flatten(collect_list({real_and_synthetic_segments})) AS segments"),
        F.expr("sum(if(leaves_top, x1, 0D) - if(enters_top, x0, 0D)) AS lid_width"),
        partitions=partitions,
    )
    return _fill_interior_cells(border_cells, keys).selectExpr(
        *keys,
        "ix",
        "iy",
        "fraction",
        "if(on_border, rint(shaded - width - lid_width), fraction) AS base",
        "if(on_border, segments, array()) AS segments",
    )


def crossing_sql(prefix: str, x: str) -> str:
    """Build SQL giving 1 if a segment crosses `x` westward, -1 eastward, else 0. `prefix` qualifies its fields."""
    return f"(int({prefix}x0 > {x}) - int({prefix}x1 > {x}))"


def height_sql(prefix: str, x: str) -> str:
    """Build SQL for the y-coordinate of a segment's line at `x`, or null if the segment is vertical."""
    s = prefix
    return f"({s}y0 + ({s}y1 - {s}y0) * try_divide({x} - {s}x0, nullif({s}x1 - {s}x0, 0D)))"


def on_segment_sql(prefix: str, x: str, y: str) -> str:
    """Build a SQL predicate for whether the point (`x`, `y`) lies on a segment."""
    s = prefix
    return f"""(
        {x} BETWEEN least({s}x0, {s}x1) - {EDGE_TOLERANCE} AND greatest({s}x0, {s}x1) + {EDGE_TOLERANCE}
        AND {y} BETWEEN least({s}y0, {s}y1) - {EDGE_TOLERANCE} AND greatest({s}y0, {s}y1) + {EDGE_TOLERANCE}
        AND abs(({s}x1 - {s}x0) * ({y} - {s}y0) - ({s}y1 - {s}y0) * ({x} - {s}x0))
            <= {EDGE_TOLERANCE} * (abs({s}x1 - {s}x0) + abs({s}y1 - {s}y0)))"""


def _split_edges_by_cell(
    shapes: DataFrame, keys: Sequence[str], level: int | Column
) -> DataFrame:
    """Split every edge into segments from (`x0`, `y0`) to (`x1`, `y1`), each within one cell (`ix`, `iy`)."""
    side_km = cell_side_km(level)
    edges = (
        shapes.select(*keys, F.explode("rings.points").alias("points"))
        .selectExpr(*keys, f"inline({ring_edges('points')})")
        .select(
            *keys,
            (plane_x("tail.lon") / side_km).alias("x0"),
            (plane_y("tail.lat") / side_km).alias("y0"),
            (plane_x("head.lon") / side_km).alias("x1"),
            (plane_y("head.lat") / side_km).alias("y1"),
        )
    )
    column_segments = _split_at_grid_lines(edges, "x", "y", *keys)
    return _split_at_grid_lines(
        column_segments,
        "y",
        "x",
        *keys,
        "ix",
        "y0 >= iy + 1 AS enters_top",
        "y1 >= iy + 1 AS leaves_top",
    )


def _split_at_grid_lines(
    segments: DataFrame, a: str, b: str, *passthrough_exprs: str
) -> DataFrame:
    """Split segments at the grid lines of axis `a`, making `a` relative to each part's lower grid line."""

    def interpolate_sql(end: int) -> str:
        # Never interpolate an original vertex, so that adjacent edges still meet exactly after the split.
        return f"""CASE cut{end}
            WHEN {a}{end} THEN {b}{end}
            WHEN {a}{1 - end} THEN {b}{1 - end}
            ELSE {b}0 + ({b}1 - {b}0) * try_divide(cut{end} - {a}0, {a}1 - {a}0)
        END AS {b}{end}"""

    grid_indices = (
        f"sequence(int(floor(least({a}0, {a}1))), int(floor(greatest({a}0, {a}1))))"
    )
    return (
        segments.selectExpr("*", f"explode({grid_indices}) AS i{a}")
        .selectExpr(
            "*",
            *(
                f"least(greatest({a}{end}, i{a}), i{a} + 1) AS cut{end}"
                for end in (0, 1)
            ),
        )
        .selectExpr(
            *passthrough_exprs,
            f"i{a}",
            *(interpolate_sql(end) for end in (0, 1)),
            *(f"cut{end} - i{a} AS {a}{end}" for end in (0, 1)),
        )
    )


def _aggregate_border_cells(
    segments: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    partitions: int | None = None,
) -> DataFrame:
    """Aggregate segments per border cell, partitioned by grid column for the downstream running sum.

    `beneath` is the signed area under the segments within the cell. `width` is their net westward
    extent, which is the coverage that they add to every cell below in the same grid column.
    """
    repartition_args = (
        ["ix", *keys] if partitions is None else [partitions, "ix", *keys]
    )
    return (
        segments.repartition(*repartition_args)
        .groupBy("ix", *keys, "iy")
        .agg(
            F.expr("sum(x0 - x1) AS width"),
            F.expr("sum((x0 - x1) * (y0 + y1) / 2) AS beneath"),
            *agg_exprs,
        )
    )


def _fill_interior_cells(
    border_cells: DataFrame, keys: Sequence[str], **running_aggs: Column
) -> DataFrame:
    """Add the interior cells below each border cell, and compute every cell's covered `fraction`.

    `shaded` is the running sum of `width`: the share of a border cell's bottom edge that is inside
    the shape. Any other `running_aggs` are accumulated down the grid column in the same way.
    """
    column_window = Window.partitionBy("ix", *keys).orderBy(F.desc("border_iy"))
    running_window = column_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggs["shaded"] = F.sum("width")
    min_iy = "if(rint(shaded) = 0, border_iy, next_border_iy + 1)"
    return (
        border_cells.withColumnRenamed("iy", "border_iy")
        .select(
            "*",
            F.lead("border_iy").over(column_window).alias("next_border_iy"),
            *(
                agg_expr.over(running_window).alias(name)
                for name, agg_expr in running_aggs.items()
            ),
        )
        .selectExpr("*", f"explode(sequence(border_iy, {min_iy}, -1)) AS iy")
        .selectExpr(
            "*",
            "iy = border_iy AS on_border",
            "if(iy = border_iy, shaded - width + beneath, rint(shaded)) AS fraction",
        )
    )
