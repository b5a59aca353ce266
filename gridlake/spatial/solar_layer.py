"""Build the solar layer by allocating each postcode's rooftop capacity to the grid cells it overlaps.

Rooftop panels are installed on buildings, so capacity is weighted by dwellings (dasymetric weighting).
Area weighting is the fallback only for a postcode with no dwellings in any of its cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.geo import CELL_KEY, ancestor_cell, cell_of, is_located
from gridlake.operators.components import with_components
from gridlake.operators.raster import rasterise
from gridlake.operators.selection import union_by_name
from gridlake.runtime.storage import materialize
from gridlake.spatial.cells import SLIVER_KM2, TOP_LEVEL

PIECE_KEY = ["postcode", "ix", "iy"]

CONSERVATION_TOLERANCE_KW = 0.001


def allocate_capacity(
    overlaps: DataFrame, capacity: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return `solar_kw` per postcode and cell, with its weighting `basis` and an area-weighted baseline."""
    dwellings = blocks.filter(is_located()).select(
        "postcode", "dwellings", *cell_of("lon", "lat")
    )
    return allocate_by_dwellings(overlaps, CELL_KEY, capacity, dwellings)


def allocate_by_dwellings(
    overlaps: DataFrame,
    cell_key: Sequence[str],
    capacity: DataFrame,
    dwellings: DataFrame,
) -> DataFrame:
    """Generalise `allocate_capacity` to any grid. `cell_key` lists the cell columns of `overlaps` and `dwellings`."""
    overlap_key = ["postcode", *cell_key]
    weighted = materialize(
        overlaps.join(capacity, "postcode")
        .join(
            dwellings.groupBy(*overlap_key).agg(F.sum("dwellings").alias("dwellings")),
            overlap_key,
            "left",
        )
        .selectExpr(
            *overlap_key,
            "overlap_km2",
            "capacity_kw",
            "coalesce(dwellings, 0) AS dwellings",
        )
    )
    # Use a join to avoid skew: a window would send all rows of a very large postcode to one task.
    totals = weighted.groupBy("postcode").agg(
        F.sum("dwellings").alias("all_dwellings"), F.sum("overlap_km2").alias("all_km2")
    )
    area_weighted_expr = "capacity_kw * (overlap_km2 / all_km2)"
    return weighted.join(totals, "postcode").selectExpr(
        *overlap_key,
        "overlap_km2",
        "dwellings",
        f"if(all_dwellings > 0, capacity_kw * (dwellings / all_dwellings), {area_weighted_expr}) AS solar_kw",
        "if(all_dwellings > 0, 'dwellings', 'area') AS basis",
        f"{area_weighted_expr} AS area_weighted_kw",
    )


def sum_capacity_by_cell(
    layer: DataFrame, cell_key: Sequence[str] = CELL_KEY
) -> DataFrame:
    return layer.groupBy(*cell_key).agg(F.sum("solar_kw").alias("solar_kw"))


def compare_weightings(layer: DataFrame) -> DataFrame:
    """Compute the difference between area-weighted and dwelling-weighted capacity for each cell."""
    return (
        layer.groupBy(*CELL_KEY)
        .agg(
            F.count("*").alias("postcodes"),
            F.sum("overlap_km2").alias("covered_km2"),
            F.sum("area_weighted_kw").alias("area_weighted_kw"),
            F.sum("solar_kw").alias("dwelling_weighted_kw"),
        )
        .withColumn("difference_kw", F.expr("area_weighted_kw - dwelling_weighted_kw"))
    )


def roll_up(layer: DataFrame, top_level: int = TOP_LEVEL) -> DataFrame:
    """Aggregate the layer by cell at every grid level. Totals are the same at each level."""
    exploded_level = F.explode(F.sequence(F.lit(0), F.lit(top_level))).alias(
        "cell_level"
    )
    ancestor_cols = ["cell_level", *ancestor_cell("cell_level")]
    sums = [
        F.sum("solar_kw").alias("solar_kw"),
        F.sum("dwellings").alias("dwellings"),
        F.sum("covered_km2").alias("covered_km2"),
    ]
    base_cells = (
        layer.withColumnRenamed("overlap_km2", "covered_km2")
        .groupBy(*CELL_KEY)
        .agg(*sums)
    )
    union_inputs = [
        base_cells.select("*", exploded_level).select(
            *ancestor_cols, "solar_kw", "dwellings", "covered_km2"
        ),
        layer.select("*", exploded_level).select(*ancestor_cols, "postcode").distinct(),
    ]
    return (
        union_by_name(union_inputs)
        .groupBy("cell_level", *CELL_KEY)
        .agg(
            *sums,
            F.count("solar_kw").alias("base_cells"),
            F.count("postcode").alias("postcodes"),
        )
    )


def reconcile_capacity(layer: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compare each postcode's source capacity (`source_kw`) with the total allocated to its `cells`."""
    allocated = layer.groupBy("postcode").agg(
        F.sum("solar_kw").alias("allocated_kw"), F.count("*").alias("cells")
    )
    return (
        capacity.withColumnRenamed("capacity_kw", "source_kw")
        .join(allocated, "postcode", "left")
        .fillna(0, ["allocated_kw", "cells"])
        .withColumn(
            "conserved",
            F.expr("abs(source_kw - allocated_kw)") <= CONSERVATION_TOLERANCE_KW,
        )
    )


def check_invariants(
    layer: DataFrame,
    shapes: DataFrame,
    capacity: DataFrame,
    min_area_ratio: float = 0.9,
) -> DataFrame:
    """Validate a layer against its sources, per postcode: capacity is conserved, its cells intersect the
    shape, and the cells centred inside the shape cover at least `min_area_ratio` of its area.
    """
    rasterised = rasterise(shapes, ["postcode"])
    coverage = (
        union_by_name([layer.selectExpr(*PIECE_KEY, "1 AS in_layer"), rasterised])
        .groupBy(*PIECE_KEY)
        .agg(
            F.expr("if(count(overlap_km2) = 0, count(in_layer), 0) AS strays"),
            F.expr(
                f"sum(overlap_km2) FILTER (WHERE centre_inside AND overlap_km2 > {SLIVER_KM2}) AS kept"
            ),
        )
        .groupBy("postcode")
        .agg(
            F.sum("strays").alias("stray_cells"), F.sum("kept").alias("round_trip_km2")
        )
    )
    return (
        reconcile_capacity(layer, capacity)
        .join(shapes.select("postcode", "area_km2"), "postcode")
        .join(coverage, "postcode", "left")
        .fillna(0, ["stray_cells", "round_trip_km2"])
        .select(
            "postcode",
            "source_kw",
            "allocated_kw",
            "conserved",
            "cells",
            "stray_cells",
            "area_km2",
            "round_trip_km2",
            (F.col("round_trip_km2") >= F.col("area_km2") * min_area_ratio).alias(
                "area_ok"
            ),
        )
    )


def find_hotspots(layer: DataFrame, threshold_kw: float = 50.0) -> DataFrame:
    """Find clusters of adjacent cells with at least `threshold_kw` each, identified by their minimum (ix, iy)."""
    # Cell IDs sort in (ix, iy) order, and neighbouring cells have fixed ID offsets.
    stride = 2**32
    layer_with_ids = layer.withColumn(
        "cell", F.col("ix").cast("long") * stride + F.col("iy")
    )
    hotspot_cells = materialize(
        layer_with_ids.groupBy("cell", *CELL_KEY)
        .agg(F.sum("solar_kw").alias("cell_kw"))
        .filter(F.round("cell_kw", 6) >= threshold_kw)
    )
    forward_neighbours = F.array(
        *(F.col("cell") + offset for offset in (1, stride - 1, stride, stride + 1))
    )
    edges = hotspot_cells.select(
        F.explode(forward_neighbours).alias("other"), "cell"
    ).join(hotspot_cells.selectExpr("cell AS other"), "other", "left_semi")
    clustered_cells = with_components(hotspot_cells, "cell", edges)
    postcodes = (
        layer_with_ids.join(clustered_cells, "cell")
        .select("component", "postcode")
        .distinct()
    )
    return (
        union_by_name([clustered_cells, postcodes])
        .groupBy("component")
        .agg(
            F.min_by("ix", "cell").alias("anchor_ix"),
            F.min_by("iy", "cell").alias("anchor_iy"),
            F.count("cell").alias("cells"),
            F.sum("cell_kw").alias("solar_kw"),
            F.max("cell_kw").alias("peak_kw"),
            F.count("postcode").alias("postcodes"),
        )
        .drop("component")
    )
