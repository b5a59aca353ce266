"""Parsing and validating postcode and region boundaries.

Invalid geometry silently produces wrong areas downstream, so every boundary is validated before
use. An area keeps its latest valid geometry even if a later delivery is invalid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.rings import area_km2, is_collinear, parse_rings, orient_rings
from gridlake.functions.values import with_pushdown_barrier
from gridlake.operators.crossings import self_crossing
from gridlake.runtime.storage import materialize
from gridlake.runtime.tasks import repartition_across_cores

AREA_KEY = ("layer", "edition", "area_code")

# Geometry errors that can be detected without comparing edges.
_BASIC_GEOMETRY_ERROR_SQL = f"""CASE
    WHEN rings IS NULL THEN 'unreadable'
    WHEN exists(flatten(rings.points), p -> abs(p.lon) > 180 OR abs(p.lat) > 90) THEN 'out_of_range'
    WHEN exists(rings.points, ring -> ring[0] != element_at(ring, -1)) THEN 'unclosed'
    WHEN exists(rings.points, ring -> {is_collinear("ring")}) THEN 'degenerate'
END"""


def validate_boundaries(raw: DataFrame) -> DataFrame:
    """Return every boundary row with a `verdict` and, if valid, its oriented `rings` and `area_km2`.

    `verdict` is the first of `unreadable`, `out_of_range`, `unclosed`, `degenerate` and
    `self_crossing` that applies to any ring, otherwise `valid`. Rings aren't compared with each other.
    """
    parsed = materialize(
        repartition_across_cores(raw, "boundary_id")
        .select(
            "boundary_id",
            *AREA_KEY,
            with_pushdown_barrier(F.expr(parse_rings("wkt"))).alias("rings"),
        )
        .withColumn("fault", F.expr(_BASIC_GEOMETRY_ERROR_SQL))
        .withColumn(
            "rings", F.expr(f"if(fault IS NULL, {orient_rings('rings')}, NULL)")
        )
        .withColumn("area_km2", F.expr(area_km2("rings")))
    )
    self_intersecting = self_crossing(parsed, "boundary_id").withColumn(
        "crossed", F.lit("self_crossing")
    )
    return parsed.join(self_intersecting, "boundary_id", "left").selectExpr(
        "boundary_id",
        *AREA_KEY,
        "coalesce(fault, crossed, 'valid') AS verdict",
        "rings",
        "area_km2",
    )


def shapes(validation_results: DataFrame) -> DataFrame:
    """Return the latest valid row per layer, edition and code. Only IDs are shuffled to select it.

    The selected IDs are materialized, so the result can be reread without revalidating the boundaries.
    """
    valid = validation_results.filter("verdict = 'valid' AND area_code IS NOT NULL")
    latest_ids = materialize(
        valid.groupBy(*AREA_KEY)
        .agg(F.max("boundary_id").alias("boundary_id"))
        .drop(*AREA_KEY)
    )
    return validation_results.drop("verdict").join(
        latest_ids, "boundary_id", "left_semi"
    )


def get_rejected_rows(validation_results: DataFrame) -> DataFrame:
    """Return rows with invalid geometry or no area code, each with a rejection `reason`."""
    return validation_results.filter(
        "verdict != 'valid' OR area_code IS NULL"
    ).selectExpr(
        "boundary_id",
        *AREA_KEY,
        "if(verdict = 'valid', 'no_area_code', verdict) AS reason",
    )


def add_shape_stats(area_shapes: DataFrame) -> DataFrame:
    """Add each shape's exterior ring count, hole count and bounding box."""
    bbox_exprs = (
        f"array_{bound}(flatten(rings.points).{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in ("lon", "lat")
    )
    return area_shapes.selectExpr(
        "*",
        "size(filter(rings.hole, hole -> NOT hole)) AS polygons",
        "size(filter(rings.hole, hole -> hole)) AS holes",
        *bbox_exprs,
    )


def select_layer(
    area_shapes: DataFrame, layer: str, edition: int, code_col: str
) -> DataFrame:
    """Return the shapes of one layer and edition, with `area_code` renamed to `code_col`."""
    layer_shapes = area_shapes.filter(
        (F.col("layer") == layer) & (F.col("edition") == edition)
    )
    return layer_shapes.select(F.col("area_code").alias(code_col), "area_km2", "rings")
