"""Tests for polygon validation and tessellation into square and hexagonal cells."""

import numpy as np
import pytest

from gridlake.cleaning import boundaries
from gridlake.operators.overlay import compute_intersection_areas, join_points_to_shapes
from gridlake.spatial import cells, solar_layer
from tests import plain_geometry
from tests.plain_spatial import SpatialReferenceQueries, summed
from tests.support import assert_tables_equal, make_df, collect_sorted_rows


def make_bbox_ring(west: float, south: float, east: float, north: float) -> str:
    return f"({west} {south}, {east} {south}, {east} {north}, {west} {north}, {west} {south})"


def judged(spark, wkt_by_code: dict):
    rows = [
        (index, "postcode", 2021, code, wkt)
        for index, (code, wkt) in enumerate(wkt_by_code.items())
    ]
    return boundaries.validate_boundaries(make_df(spark, "boundaries", rows))


def postcodes(spark, **wkt_by_code: str):
    return boundaries.select_layer(
        boundaries.shapes(judged(spark, wkt_by_code)), "postcode", 2021, "postcode"
    )


# Synthetic WKT inputs: invalid geometries, and valid edge cases that could be mistaken for invalid.
WKT_CASES_BY_STATUS = {
    "unreadable": [
        None,
        "POLYGON EMPTY",
        "POLYGON (())",
        "POINT (1 1)",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)",
        "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
        "POLYGON ((0 0, 1 0, NaN 1, 0 0))",
        "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)) more",
    ],
    "out_of_range": [
        "POLYGON ((0 0, 181 0, 1 1))",
        "POLYGON ((0 0, 1 0, 1 1e999, 0 0))",
    ],
    "unclosed": [f"POLYGON ({make_bbox_ring(0, 0, 0, 9)}, (1 1, 2 1, 2 2))"],
    "degenerate": [
        "POLYGON ((1 1))",
        "POLYGON ((136.1 -36.2, 136.2 -36.5, 136.4 -37.1, 136.1 -36.2))",
    ],
    "self_crossing": [
        "POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))",
        "POLYGON ((0 0, 2 0, 1 1, 2 2, 0 2, 1 1, 0 0))",
        "POLYGON ((0 0, 1 0, 3 0, 1 0, 1 1, 0 0))",
        "POLYGON ((136.1 -36.2, 136.4 -37.1, 138 -37, 136.2 -36.5, 138 -36, 136.1 -36.2))",
        f"POLYGON ({make_bbox_ring(-5, -5, 5, 5)}, (0 0, 1 1, 1 0, 0 1, 0 0))",
    ],
    "valid": [
        " polygon((0 0,1 0,\t+1.  .1e1 ,-0 0.0))\n",
        "POLYGON ((0 0, 0 0, 1 0, 2 0, 3 0, 3 0, 3 1, 0 0, 0 0))",
        f"POLYGON ({make_bbox_ring(-180, -90, 180, 90)})",
        f"MULTIPOLYGON (({make_bbox_ring(0, 0, 2, 2)}), ({make_bbox_ring(1, 1, 3, 3)}))",
    ],
}


def test_validation_assigns_first_matching_status(spark):
    cases = {
        f"{status} {wkt}": wkt
        for status, wkts in WKT_CASES_BY_STATUS.items()
        for wkt in wkts
    }
    actual = collect_sorted_rows(judged(spark, cases), "area_code", "verdict")
    assert actual == [(case, case.split()[0]) for case in sorted(cases)]


def test_self_intersection_check_handles_long_edge_against_many_short_edges(spark):
    zigzag = [f"{step / 1000} {1 + step % 2 / 1000}" for step in range(20_000)]
    intersecting = [*zigzag[:9000], "9 -0.001", *zigzag[9001:]]
    wkt_by_code = {
        code: f"POLYGON ((0 0, {', '.join(vertices)}, 20 0, 0 0))"
        for code, vertices in (("a", zigzag), ("b", intersecting))
    }
    assert collect_sorted_rows(judged(spark, wkt_by_code), "area_code", "verdict") == [
        ("a", "valid"),
        ("b", "self_crossing"),
    ]


def test_self_intersection_check_scales_to_densely_clustered_edges(spark):
    zigzag = [
        f"{1 + step * 1e-8:.9f} {1 + step % 2 * 1e-8:.9f}" for step in range(30_000)
    ]
    intersecting = [
        *zigzag[:9000],
        zigzag[9003],
        zigzag[9002],
        zigzag[9001],
        *zigzag[9004:],
    ]
    wkt_by_code = {
        code: f"POLYGON ((0 0, {', '.join(vertices)}, 90 0, 0 0))"
        for code, vertices in (("a", zigzag), ("b", intersecting))
    }
    assert collect_sorted_rows(judged(spark, wkt_by_code), "area_code", "verdict") == [
        ("a", "valid"),
        ("b", "self_crossing"),
    ]


def test_intersection_area_is_exact_for_high_vertex_count_polygons_in_one_cell(spark):
    angles = np.linspace(0, 2 * np.pi, 20_000, endpoint=False).tolist()

    def make_circle_wkt(center_x: float) -> str:
        points = [
            "{} {}".format(
                *plain_geometry.unproject(center_x + np.cos(a) / 2, 1 + np.sin(a) / 2)
            )
            for a in angles
        ]
        return f"POLYGON (({', '.join(points + points[:1])}))"

    shapes_df = postcodes(spark, west=make_circle_wkt(0.75), east=make_circle_wkt(1.25))
    actual_df = compute_intersection_areas(
        shapes_df, "postcode", shapes_df.withColumnRenamed("postcode", "other"), "other"
    )
    circle_area = np.pi / 4
    overlap_area = (2 * np.pi / 3 - np.sqrt(3) / 2) / 4
    assert_tables_equal(
        actual_df,
        [
            (a, b, circle_area if a == b else overlap_area)
            for a in ("west", "east")
            for b in ("west", "east")
        ],
    )


def test_compaction_reduces_cell_count_and_preserves_coverage(spark):
    shape_df = postcodes(
        spark,
        outback="POLYGON ((-2 -2, 2 -1.5, 1.7 2, -2 1, -2 -2), (0 0, 0.3 0, 0 0.3, 0 0))",
    )
    cells_df = cells.compute_covering_cells(shape_df)
    compacted = collect_sorted_rows(
        cells.compact(cells_df), "cell_level", "ix", "iy", "overlap_km2"
    )
    expanded = [
        ((ix << level) + dx, (iy << level) + dy)
        for level, ix, iy, _ in compacted
        for dx, dy in np.ndindex(2**level, 2**level)
    ]
    assert sorted(expanded) == collect_sorted_rows(cells_df, "ix", "iy")
    assert len(compacted) < len(expanded) / 20
    assert sum(row[3] for row in compacted) == pytest.approx(
        shape_df.first().area_km2, abs=1e-4
    )


@pytest.mark.parametrize("level", [-1, 3])
def test_intersection_area_is_independent_of_level_and_zero_for_shared_borders(
    spark, level
):
    wkt_by_code = {
        "framed": f"POLYGON ({make_bbox_ring(-0.1, -0.1, 0.1, 0.1)}, {make_bbox_ring(-0.03, -0.03, 0.03, 0.03)})",
        "filling": f"POLYGON ({make_bbox_ring(-0.03, -0.03, 0.03, 0.03)})",
        "wedge": "POLYGON ((0 0, 0 0.2, 0.15 -0.01, 0 0))",
    }
    shapes_df = postcodes(spark, **wkt_by_code)
    actual_df = compute_intersection_areas(
        shapes_df,
        "postcode",
        shapes_df.withColumnRenamed("postcode", "other"),
        "other",
        level,
    )
    ref_shapes = {
        code: plain_geometry.to_shape(wkt) for code, wkt in wkt_by_code.items()
    }
    assert_tables_equal(
        actual_df,
        [
            (a, b, plain_geometry.intersection_area(ref_shapes[a], ref_shapes[b]))
            for a in ref_shapes
            for b in ref_shapes
        ],
    )


def make_grid_aligned_polygon(rng: np.random.Generator, origin: np.ndarray) -> str:
    """Return a random WKT polygon with every vertex on a grid line or cell centre, up to rounding error."""
    angles = (np.arange(8) + rng.uniform(0, 0.9, 8)) * np.pi / 4
    vertices = origin + np.rint(
        rng.uniform(1, 6, (8, 1)) * np.column_stack([np.cos(angles), np.sin(angles)])
    )
    points = [
        "{} {}".format(*plain_geometry.unproject(*vertex))
        for vertex in vertices.tolist()
    ]
    return f"POLYGON (({', '.join(points + points[:1])}))"


def test_areas_are_exact_for_grid_aligned_and_coincident_edges(spark):
    rng = np.random.default_rng(3)
    origins = np.repeat([(0, 0), (15000, -3800), (-9000, 5000)], 12, axis=0)
    wkt_by_code = {
        f"p{index}": make_grid_aligned_polygon(rng, origin)
        for index, origin in enumerate(origins)
    }
    shapes_df = postcodes(spark, **wkt_by_code)
    ref_shapes = {
        code: plain_geometry.to_shape(wkt_by_code[code])
        for (code,) in collect_sorted_rows(shapes_df, "postcode")
    }
    assert len(ref_shapes) > 25

    expected = [
        (code, *cell, km2)
        for code in ref_shapes
        for cell, km2 in plain_geometry.compute_cell_overlaps(ref_shapes[code]).items()
    ]
    assert_tables_equal(
        cells.compute_covering_cells(shapes_df).select(
            "postcode", "ix", "iy", "overlap_km2"
        ),
        expected,
    )

    overlaps_df = compute_intersection_areas(
        shapes_df, "postcode", shapes_df.withColumnRenamed("postcode", "other"), "other"
    )
    expected = [
        (a, b, plain_geometry.intersection_area(ref_shapes[a], ref_shapes[b]))
        for a in ref_shapes
        for b in ref_shapes
    ]
    assert_tables_equal(
        overlaps_df.filter("overlap_km2 > 1e-6"),
        [row for row in expected if row[2] > 1e-6],
    )


def test_point_in_polygon_join_includes_boundary_and_excludes_holes(spark):
    shape_df = postcodes(
        spark,
        framed=f"POLYGON ({make_bbox_ring(0, 0, 1, 1)}, {make_bbox_ring(0.25, 0.25, 0.5, 0.5)})",
    )
    inside = [
        (0.0, 0.0),
        (0.0, 0.7),
        (0.25, 0.3),
        (0.5, 0.5),
        (0.7, 0.7),
        (0.7, 1.0),
        (1.0, 1.0),
    ]
    outside = [
        (0.3, 0.3),
        (1.00001, 0.5),
        (0.5, -0.00001),
        (None, 0.5),
        (-999.0, -999.0),
    ]
    points_df = make_df(spark, "lon double, lat double", inside + outside)
    assert (
        collect_sorted_rows(
            join_points_to_shapes(points_df, shape_df, "postcode"), "lon", "lat"
        )
        == inside
    )


def test_invariants_detect_unconserved_capacity_and_cells_outside_polygon(spark):
    shape_df = postcodes(
        spark, town=f"POLYGON ({make_bbox_ring(0.001, 0.001, 0.017, 0.017)})"
    )
    capacity_df = make_df(
        spark, "postcode string, capacity_kw double", [("town", 10.0)]
    )
    layer_df = make_df(
        spark,
        "postcode string, ix int, iy int, solar_kw double",
        [("town", 0, 0, 6.0), ("town", 9, 9, 1.0)],
    )
    report_df = solar_layer.check_invariants(layer_df, shape_df, capacity_df)
    assert collect_sorted_rows(
        report_df, "allocated_kw", "conserved", "cells", "stray_cells", "area_ok"
    ) == [(7.0, False, 2, 1, True)]
