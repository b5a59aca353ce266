"""Mass-preserving smoothing of the capacity surface, based on Tobler's pycnophylactic method (1979)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.geo import CELL_KEY
from gridlake.runtime.storage import materialize
from gridlake.spatial.solar_layer import PIECE_KEY

_SELF_AND_NEIGHBOURS = """inline(array(
    struct(0 AS dx, 0 AS dy), struct(1 AS dx, 0 AS dy), struct(-1 AS dx, 0 AS dy),
    struct(0 AS dx, 1 AS dy), struct(0 AS dx, -1 AS dy)))"""


def smooth(overlaps: DataFrame, capacity: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the area-weighted (`start_kw`) and smoothed (`smoothed_kw`) capacity per postcode and cell.

    Each iteration averages every cell's density with its edge neighbours, then reallocates each
    postcode's capacity by area times density. This reduces discontinuities at postcode borders and preserves
    postcode totals. Each iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    overlaps_with_capacity = materialize(
        overlaps.join(capacity.filter("capacity_kw > 0"), "postcode").select(
            *PIECE_KEY, "overlap_km2", "capacity_kw"
        )
    )
    cell_areas = overlaps_with_capacity.groupBy(*CELL_KEY).agg(
        F.sum("overlap_km2").alias("cell_km2")
    )
    initial_surface = materialize(
        _allocate_by_weight(
            overlaps_with_capacity.withColumn("weight", F.col("overlap_km2"))
        )
        .join(cell_areas, CELL_KEY)
        .selectExpr(*overlaps_with_capacity.columns, "cell_km2", "kw AS start_kw")
    )
    surface = initial_surface.withColumn("kw", F.col("start_kw"))
    for _ in range(iterations):
        density = materialize(_smoothed_density(surface))
        weighted = initial_surface.join(density, CELL_KEY).withColumn(
            "weight", F.expr("overlap_km2 * density")
        )
        surface = _allocate_by_weight(weighted)
    return surface.selectExpr(*PIECE_KEY, "start_kw", "kw AS smoothed_kw")


def _allocate_by_weight(weighted: DataFrame) -> DataFrame:
    totals = weighted.groupBy("postcode").agg(F.sum("weight").alias("all_weights"))
    return weighted.join(totals, "postcode").withColumn(
        "kw", F.expr("capacity_kw * try_divide(weight, all_weights)")
    )


def _smoothed_density(surface: DataFrame) -> DataFrame:
    """Compute each cell's neighbourhood mean density in one shuffle. Each row is exploded to its cell
    and four neighbours, adding its partial density to the sum and its area fraction to the cell count.
    """
    return (
        surface.selectExpr("*", _SELF_AND_NEIGHBOURS)
        .groupBy(F.expr("ix + dx AS ix"), F.expr("iy + dy AS iy"))
        .agg(
            F.expr("sum(kw / cell_km2) / rint(sum(overlap_km2 / cell_km2)) AS density")
        )
    )
