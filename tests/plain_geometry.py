"""Slow reference geometry for verifying the Spark operators, using independent algorithms."""

import ast
import math
import re
from collections.abc import Iterable
from decimal import Decimal
from itertools import pairwise

import numpy as np

RADIUS_KM = 6371.0

Point = tuple[float, float]
# Planar rings as (sign, ring) pairs, where sign is 1 for an exterior ring and -1 for a hole.
Shape = list[tuple[int, list[Point]]]

_NUMBER_PATTERN = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def parse_wkt(
    wkt: str | None,
) -> list[tuple[int, list[tuple[Decimal, Decimal]]]] | None:
    """Parse WKT into signed rings with exact decimal coordinates, or return None if parsing fails."""
    match = re.fullmatch(
        r"\s*(MULTI)?POLYGON\s*(\(.*\))\s*", wkt or "", re.IGNORECASE | re.DOTALL
    )
    if not match or re.search(r"[(,]\s*\)", wkt):
        return None
    body = re.sub(
        rf"({_NUMBER_PATTERN})\s+({_NUMBER_PATTERN})", r"{'\1': '\2'}", match[2]
    )
    try:
        coordinates = ast.literal_eval(body.replace("(", "[").replace(")", "]"))
        return [
            (
                -1 if ring_index else 1,
                [tuple(map(Decimal, *point.items())) for point in ring],
            )
            for polygon in (coordinates if match[1] else [coordinates])
            for ring_index, ring in enumerate(polygon)
        ]
    except (SyntaxError, ValueError, AttributeError, TypeError):
        return None


def validate_wkt(wkt: str | None) -> str:
    signed_rings = parse_wkt(wkt)
    if signed_rings is None:
        return "unreadable"
    rings = [ring for _, ring in signed_rings]
    if any(abs(lon) > 180 or abs(lat) > 90 for ring in rings for lon, lat in ring):
        return "out_of_range"
    if any(ring[0] != ring[-1] for ring in rings):
        return "unclosed"
    for ring in rings:
        distinct_point = next((point for point in ring if point != ring[0]), ring[0])
        if all(_cross_product(ring[0], distinct_point, point) == 0 for point in ring):
            return "degenerate"
    return "self_crossing" if any(map(_is_self_intersecting, rings)) else "valid"


def _cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _is_self_intersecting(ring) -> bool:
    edges = [(a, b) for a, b in pairwise(ring) if a != b]
    endpoints = np.array(edges, dtype=float)
    low = endpoints.min(axis=1)
    high = endpoints.max(axis=1)
    bboxes_overlap = ((low[:, None] <= high[None]) & (low[None] <= high[:, None])).all(
        axis=2
    )
    for i, j in zip(*np.nonzero(np.triu(bboxes_overlap, 2)), strict=True):
        (a, b), (c, d) = edges[i], edges[j]
        intersects = (
            _cross_product(a, b, c) * _cross_product(a, b, d) <= 0
            and _cross_product(c, d, a) * _cross_product(c, d, b) <= 0
        )
        if intersects and j - i < len(edges) - 1:
            return True
    return False


def project(lon: float, lat: float) -> Point:
    return RADIUS_KM * math.radians(lon), RADIUS_KM * math.sin(math.radians(lat))


def unproject(x: float, y: float) -> Point:
    return math.degrees(x / RADIUS_KM), math.degrees(math.asin(y / RADIUS_KM))


def to_shape(wkt: str) -> Shape:
    return [
        (sign, [project(*map(float, point)) for point in ring])
        for sign, ring in parse_wkt(wkt)
    ]


def area(shape: Shape) -> float:
    return sum(
        sign * abs(sum(_cross_product(ring[0], a, b) for a, b in pairwise(ring))) / 2
        for sign, ring in shape
    )


def _clip(shape: Shape, axis: int, low: float, high: float) -> Shape:
    """Clip a shape to an axis-aligned strip using the Sutherland-Hodgman algorithm."""

    def clip_to_half_plane(ring: list[Point], limit: float, side: int) -> list[Point]:
        clipped = []
        for a, b in pairwise(ring + ring[:1]):
            a_inside = (a[axis] - limit) * side >= 0
            b_inside = (b[axis] - limit) * side >= 0
            if a_inside:
                clipped.append(a)
            if a_inside != b_inside:
                t = (limit - a[axis]) / (b[axis] - a[axis])
                clipped.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
        return clipped

    return [
        (sign, clip_to_half_plane(clip_to_half_plane(ring, low, 1), high, -1))
        for sign, ring in shape
    ]


def _split_into_strips(
    shape: Shape, axis: int, width: float
) -> Iterable[tuple[int, Shape]]:
    coordinates = [point[axis] for _, ring in shape for point in ring] or [0.0]
    for index in range(
        math.floor(min(coordinates) / width), math.floor(max(coordinates) / width) + 1
    ):
        yield index, _clip(shape, axis, index * width, (index + 1) * width)


def compute_cell_overlaps(
    shape: Shape, side: float = 2.0
) -> dict[tuple[int, int], float]:
    overlaps = {
        (ix, iy): area(part)
        for ix, column in _split_into_strips(shape, 0, side)
        for iy, part in _split_into_strips(column, 1, side)
    }
    return {cell: km2 for cell, km2 in overlaps.items() if km2 > 1e-6}


def _edges(rings: Iterable[list[Point]]) -> np.ndarray:
    return np.array([(*a, *b) for ring in rings for a, b in pairwise(ring) if a != b]).T


def contains(shape: Shape, points: list[Point]) -> np.ndarray:
    """Return a point-in-polygon mask using eastward ray casting. Boundary points count as inside."""
    x, y = np.array(points).reshape(-1, 2).T[:, :, None]
    depth, on_edge = 0, False
    for sign, ring in shape:
        x0, y0, x1, y1 = _edges([ring])
        orientation = (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)
        crossings = ((y0 > y) != (y1 > y)) & (orientation * (y1 - y0) > 0)
        depth = depth + sign * (crossings.sum(axis=1) % 2)
        between_endpoints = (x - x0) * (x - x1) + (y - y0) * (y - y1) <= 0
        on_edge = on_edge | ((orientation == 0) & between_endpoints).any(axis=1)
    return (depth > 0) | on_edge


def bounds(shape: Shape) -> tuple[float, float, float, float]:
    xs, ys = zip(*(point for _, ring in shape for point in ring), strict=True)
    return min(xs), min(ys), max(xs), max(ys)


def intersection_area(a: Shape, b: Shape) -> float:
    """Compute the intersection area by vertical slab decomposition.

    Slabs contain no vertices or edge crossings, so each contributes its width times the overlap along its midline.
    """
    edges_a, edges_b = (_edges(ring for _, ring in shape) for shape in (a, b))
    ax0, ay0, ax1, ay1 = edges_a[:, :, None]
    bx0, by0, bx1, by1 = edges_b
    with np.errstate(all="ignore"):
        determinant = (ax1 - ax0) * (by1 - by0) - (ay1 - ay0) * (bx1 - bx0)
        t = ((bx0 - ax0) * (by1 - by0) - (by0 - ay0) * (bx1 - bx0)) / determinant
        u = ((bx0 - ax0) * (ay1 - ay0) - (by0 - ay0) * (ax1 - ax0)) / determinant
        crossings = (ax0 + t * (ax1 - ax0))[(t > 0) & (t < 1) & (u > 0) & (u < 1)]
    slab_xs = np.unique(np.concatenate([edges_a[0], edges_b[0], crossings]))
    slab_xs = slab_xs[
        (slab_xs >= max(edges_a[0].min(), edges_b[0].min()))
        & (slab_xs <= min(edges_a[0].max(), edges_b[0].max()))
    ]
    x0, y0, x1, y1 = np.concatenate([edges_a, edges_b], axis=1)
    is_from_a = np.arange(len(x0)) < edges_a.shape[1]
    total = 0.0
    for west, east in pairwise(slab_xs):
        mid_x = (west + east) / 2
        active = np.flatnonzero((x0 > mid_x) != (x1 > mid_x))
        heights = y0[active] + (y1[active] - y0[active]) * (mid_x - x0[active]) / (
            x1[active] - x0[active]
        )
        sorted_is_from_a = is_from_a[active][np.argsort(heights)]
        in_both = (np.cumsum(sorted_is_from_a) % 2 == 1) & (
            np.cumsum(~sorted_is_from_a) % 2 == 1
        )
        total += (east - west) * np.diff(np.sort(heights))[in_both[:-1]].sum()
    return float(total)


def distance_km(a: Point, b: Point) -> float:
    """Return the great-circle distance in km, computed from the chord between the points' unit vectors."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, float, float]:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * RADIUS_KM
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def nearest(point: Point, sites: dict[int, Point], k: int) -> list[tuple[float, int]]:
    return sorted(
        (distance_km(point, position), site_id) for site_id, position in sites.items()
    )[:k]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Find the connected components of an undirected graph using breadth-first search."""
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } & unvisited
            unvisited -= frontier
            component |= frontier
        components.append(component)
    return components
