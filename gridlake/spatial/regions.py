"""Allocate postcode solar capacity to market regions, where a postcode can span several regions.

Three methods are available: exact area overlap, census dwelling counts, and the solar layer's grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.geo import CELL_KEY
from gridlake.functions.market_time import in_hours, month_of
from gridlake.functions.values import or_zero, rounded
from gridlake.metrics.demand import with_suppression
from gridlake.operators.overlay import compute_intersection_areas, join_points_to_shapes
from gridlake.operators.selection import union_by_name, top_k
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import REGION_KEY, ROOFTOP
from gridlake.spatial.cells import compute_covering_cells
from gridlake.spatial.editions import MIN_OVERLAP_KM2
from gridlake.spatial.solar_layer import sum_capacity_by_cell


def allocate_by_area(
    postcodes: DataFrame, regions: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Return each postcode-region intersection with its area-weighted share of the postcode's capacity."""
    return (
        compute_intersection_areas(postcodes, "postcode", regions, "network_region")
        .filter(F.col("overlap_km2") > MIN_OVERLAP_KM2)
        .join(postcodes.select("postcode", "area_km2"), "postcode")
        .join(capacity, "postcode", "left")
        .withColumn("area_share", F.try_divide("overlap_km2", "area_km2"))
        .selectExpr(
            "postcode",
            "network_region",
            "overlap_km2",
            "area_share",
            "capacity_kw * area_share AS solar_kw",
        )
    )


def dwelling_shares(blocks: DataFrame, regions: DataFrame) -> DataFrame:
    """Count blocks and dwellings per postcode label and region, with the share of that postcode's dwellings.

    Each block is counted once, under the containing region that sorts first, or a null region if none matches.
    """
    counts = materialize(
        union_by_name(
            [blocks, join_points_to_shapes(blocks, regions, "network_region")]
        )
        .groupBy("block_id", "postcode", "dwellings")
        .agg(F.min("network_region").alias("network_region"))
        .groupBy("postcode", "network_region")
        .agg(F.count("*").alias("blocks"), F.sum("dwellings").alias("dwellings"))
    )
    # Window partitions stay small: a postcode has at most one row per region here.
    postcode_dwellings = F.sum("dwellings").over(Window.partitionBy("postcode"))
    return counts.withColumn(
        "dwelling_share", F.try_divide("dwellings", postcode_dwellings)
    )


def allocate_cells_to_regions(layer: DataFrame, regions: DataFrame) -> DataFrame:
    """Fully allocate each cell's `solar_kw` to its overlapping regions by area, or to a null region if none."""
    return allocate_to_regions_on_grid(
        layer, compute_covering_cells(regions, REGION_KEY), CELL_KEY
    )


def allocate_to_regions_on_grid(
    layer: DataFrame, region_overlaps: DataFrame, cell_key: Sequence[str]
) -> DataFrame:
    """Generalise `allocate_cells_to_regions` to any grid. `cell_key` lists the cell columns of both inputs."""
    share = F.col("overlap_km2") / F.sum("overlap_km2").over(
        Window.partitionBy(*cell_key)
    )
    shares = materialize(
        region_overlaps.select(*cell_key, "network_region", share.alias("share"))
    )
    return (
        sum_capacity_by_cell(layer, cell_key)
        .join(shares, list(cell_key), "left")
        .selectExpr(
            *cell_key, "network_region", "solar_kw * coalesce(share, 1D) AS solar_kw"
        )
    )


def find_lowest_demand_hours(hourly_demand: DataFrame) -> DataFrame:
    """Return each region's lowest-demand daytime hour with non-null suppression, as the struct `worst`."""
    return (
        with_suppression(hourly_demand.filter(in_hours("market_hour")))
        .filter("suppression_mw IS NOT NULL")
        .groupBy(*REGION_KEY)
        .agg(
            F.min(F.struct("demand_mw", "market_hour", "suppression_mw")).alias("worst")
        )
    )


def attribute_suppression(
    region_cells: DataFrame, hourly_demand: DataFrame
) -> DataFrame:
    """Attribute the suppression in each region's lowest-demand hour to its cells, weighted by `solar_kw`."""
    totals = region_cells.groupBy(*REGION_KEY).agg(
        F.sum("solar_kw").alias("region_solar_kw")
    )
    region_stats = totals.join(
        find_lowest_demand_hours(hourly_demand), REGION_KEY, "left"
    ).withColumnRenamed("network_region", "region")
    return region_cells.join(
        materialize(region_stats), F.expr("network_region <=> region")
    ).selectExpr(
        *region_cells.columns,
        "region_solar_kw",
        "worst.market_hour AS worst_hour",
        "worst.demand_mw AS region_demand_mw",
        "worst.suppression_mw * try_divide(solar_kw, region_solar_kw) AS attributed_mw",
    )


def compare_capacity_to_demand(
    layer: DataFrame, regions: DataFrame, hourly_demand: DataFrame
) -> DataFrame:
    """Return each region's capacity from the layer, with its daytime minimum demand and peak suppression.

    An extra row with a null region holds the capacity not allocated to any region.
    """
    null_region = regions.sparkSession.range(0, 1, 1, 1).selectExpr(
        "string(NULL) AS network_region"
    )
    region_capacity = (
        union_by_name(
            [
                allocate_cells_to_regions(layer, regions),
                regions.select(*REGION_KEY),
                null_region,
            ]
        )
        .groupBy(*REGION_KEY)
        .agg((or_zero(F.sum("solar_kw")) / 1000).alias("solar_mw"))
    )
    extremes = (
        with_suppression(hourly_demand.filter(in_hours("market_hour")))
        .groupBy(*REGION_KEY)
        .agg(
            F.min("demand_mw").alias("lowest_demand_mw"),
            F.max("suppression_mw").alias("peak_suppression_mw"),
        )
    )
    return region_capacity.join(extremes, REGION_KEY, "left").withColumn(
        "suppression_per_mw", F.try_divide("peak_suppression_mw", "solar_mw")
    )


def find_suppression_hotspots(
    shares: DataFrame, capacity: DataFrame, hourly_demand: DataFrame, k: int = 10
) -> DataFrame:
    """Return each region's top `k` postcodes by solar capacity, with their share of the suppression
    in the region's lowest-demand daytime hour. `shares` is the output of `dwelling_shares`.
    """
    postcode_capacity = (
        shares.filter("network_region IS NOT NULL")
        .join(capacity, "postcode")
        .select(
            *REGION_KEY,
            "postcode",
            rounded(F.expr("capacity_kw * dwelling_share")).alias("solar_kw"),
        )
        .filter("solar_kw > 0")
    )
    totals = postcode_capacity.groupBy(*REGION_KEY).agg(
        F.sum("solar_kw").alias("region_kw")
    )
    return (
        top_k(
            postcode_capacity,
            REGION_KEY,
            [F.desc("solar_kw"), "postcode"],
            k,
            "postcode_rank",
        )
        .join(totals, REGION_KEY)
        .join(find_lowest_demand_hours(hourly_demand), REGION_KEY)
        .selectExpr(
            "network_region",
            "postcode_rank",
            "postcode",
            "solar_kw",
            "solar_kw / region_kw AS capacity_share",
            "worst.market_hour AS worst_hour",
            "worst.demand_mw AS region_demand_mw",
            "worst.suppression_mw * solar_kw / region_kw AS attributed_mw",
        )
    )


def compute_rooftop_yield(
    hourly_power: DataFrame, current_installations: DataFrame, shares: DataFrame
) -> DataFrame:
    """Compute each region's monthly rooftop energy relative to its cumulative installed capacity."""
    region_month_key = [*REGION_KEY, "market_month"]
    rooftop_power = hourly_power.filter(F.col("fueltech") == ROOFTOP).select(
        *REGION_KEY, month_of("market_hour").alias("market_month"), "power_mw"
    )
    added_capacity = (
        current_installations.filter("technology = 'solar'")
        .join(shares.filter("network_region IS NOT NULL"), "postcode")
        .selectExpr(
            *REGION_KEY,
            "install_month AS market_month",
            "capacity_kw * dwelling_share AS added_kw",
        )
    )
    cumulative_window = Window.partitionBy(*REGION_KEY).orderBy("market_month")
    return (
        union_by_name([rooftop_power, added_capacity])
        .groupBy(*region_month_key)
        .agg(
            F.count("power_mw").alias("hours"),
            F.sum("power_mw").alias("rooftop_mwh"),
            F.sum("added_kw").alias("added_kw"),
        )
        .withColumn(
            "installed_mw", or_zero(F.sum("added_kw").over(cumulative_window)) / 1000
        )
        .filter("hours > 0")
        .withColumn(
            "yield_ratio", F.expr("try_divide(rooftop_mwh, hours * installed_mw)")
        )
        .drop("added_kw")
    )
