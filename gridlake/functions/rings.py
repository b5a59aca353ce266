"""Polygon ring expressions: WKT parsing, edges, orientation and area.

A geometry is an array of rings, each `struct<hole, points>`, and a point is `struct<lon, lat>`. These
functions take and return SQL strings, which are easier to nest inside SQL lambdas than Columns.
"""

from gridlake.functions.geo import EARTH_RADIUS_KM

RINGS_TYPE = (
    "array<struct<hole: boolean, points: array<struct<lon: double, lat: double>>>>"
)

# Tolerance in degrees, slightly above the rounding error of storing a decimal coordinate as a double.
COORDINATE_NOISE = 1e-13


def _list_pattern(item: str) -> str:
    # Possessive quantifiers prevent a regex stack overflow on long rings.
    return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"


_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+"
_POLYGON_PATTERN = _list_pattern(
    _list_pattern(rf"{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}")
)
_WKT_PATTERN = rf"(?i)\A\s*+(?:POLYGON\s*+{_POLYGON_PATTERN}|MULTIPOLYGON\s*+{_list_pattern(_POLYGON_PATTERN)})\s*+\z"
# An exterior ring follows an opening parenthesis; a hole follows a comma.
_RING_PATTERN = r"[(,] ?\([^()]++(?=\))"


def parse_rings(wkt: str) -> str:
    """Parse a non-empty 2D WKT POLYGON or MULTIPOLYGON into rings. Any other input yields null."""
    return rf"""if({wkt} RLIKE r'{_WKT_PATTERN}', transform(
        regexp_extract_all(regexp_replace({wkt}, r'\s\s++|[^\S ]', ' '), r'{_RING_PATTERN}', 0),
        ring -> named_struct(
            'hole', startswith(ring, ','),
            'points', transform(split(substring_index(ring, '(', -1), ','), pair -> named_struct(
                'lon', double(substring_index(trim(pair), ' ', 1)),
                'lat', double(substring_index(trim(pair), ' ', -1)))))), NULL)"""


def remove_repeated_points(points: str) -> str:
    """Remove consecutive duplicate points."""
    return f"filter({points}, (point, index) -> NOT point <=> get({points}, index - 1))"


def ring_edges(points: str) -> str:
    """Pair consecutive points into `struct<tail, head>` edges."""
    point_type = "struct<lon: double, lat: double>"
    return f"""CAST(
        arrays_zip(slice({points}, 1, size({points}) - 1), slice({points}, 2, size({points}) - 1))
        AS array<struct<tail: {point_type}, head: {point_type}>>)"""


def point_orientation(edge: str, point: str) -> str:
    """Return 1 if `point` is left of the line through `edge`, -1 if right of it, and 0 if collinear.

    Collinear decimal coordinates rarely stay exactly collinear as doubles, so a cross product
    within the rounding tolerance is treated as zero.
    """
    edge_dx, edge_dy, point_dx, point_dy = (
        f"({end}.{axis} - {edge}.tail.{axis})"
        for end in (f"{edge}.head", point)
        for axis in ("lon", "lat")
    )
    cross_product = f"({edge_dx} * {point_dy} - {edge_dy} * {point_dx})"
    tolerance = f"{COORDINATE_NOISE} * (abs{edge_dx} + abs{edge_dy} + abs{point_dx} + abs{point_dy})"
    return f"if(abs{cross_product} > {tolerance}, signum{cross_product}, 0D)"


def is_collinear(points: str) -> str:
    """Check whether all points lie on one line."""
    # Wrap the min and max in a single-element array to compute them once rather than per point.
    return f"""exists(
        array(named_struct('tail', array_min({points}), 'head', array_max({points}))),
        line -> forall({points}, point -> {point_orientation("line", "point")} = 0))"""


def signed_area_km2(points: str) -> str:
    """Compute a closed ring's signed area in the equal-area projection, positive if counter-clockwise."""
    return f"""{EARTH_RADIUS_KM**2}D * aggregate({ring_edges(points)}, 0D, (swept, edge) -> swept
        + radians(edge.tail.lon - edge.head.lon)
        * (sin(radians(edge.tail.lat)) + sin(radians(edge.head.lat))) / 2)"""


def orient_rings(rings: str) -> str:
    """Orient exterior rings counter-clockwise and holes clockwise."""
    needs_reversal = f"({signed_area_km2('ring.points')} > 0) = ring.hole"
    return f"""transform({rings}, ring -> named_struct(
        'hole', ring.hole, 'points', if({needs_reversal}, reverse(ring.points), ring.points)))"""


def area_km2(oriented_rings: str) -> str:
    """Compute the area of the exterior rings minus the holes. Rings must already be oriented."""
    return f"aggregate({oriented_rings}, 0D, (area, ring) -> area + {signed_area_km2('ring.points')})"
