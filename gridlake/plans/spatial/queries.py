"""Queries on boundaries, the grid and the solar layer."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.cleaning import boundaries, installations
from gridlake.cleaning.census import CURRENT_EDITION, OLD_EDITION
from gridlake.plans.market import Market
from gridlake.spatial import cells, editions, regions, smoothing, solar_layer

_REGION_BOUNDARY_FILTER = f"layer = 'region' AND edition = {CURRENT_EDITION}"


def validate_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each input polygon as valid or with its first validation error."""
    return boundaries.validate_boundaries(
        Market(spark, data_dir).table("boundaries")
    ).drop("rings", "area_km2")


def polygons_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2 km cells that cover each postcode, with their exact overlap."""
    return cells.compute_covering_cells(Market(spark, data_dir).postcodes)


def compact_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each postcode's covering into mixed-resolution cells, so large postcodes need fewer cells."""
    return cells.compact(
        cells.compute_covering_cells(Market(spark, data_dir).postcodes)
    )


def cell_resolution_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cell counts and fit at cell sizes from 2 to 32 km, to help choose a grid resolution."""
    return cells.compare_resolutions(Market(spark, data_dir).postcodes)


def edition_overlay_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a postcode crosswalk between the two boundary editions from exact overlap areas."""
    shapes = Market(spark, data_dir, outlines="layer = 'postcode'").shapes
    return editions.build_overlay_crosswalk(
        boundaries.select_layer(shapes, "postcode", OLD_EDITION, "old_postcode"),
        boundaries.select_layer(shapes, "postcode", CURRENT_EDITION, "new_postcode"),
    )


def postcode_region_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect postcodes with market regions and allocate solar capacity by exact overlap area."""
    market = Market(spark, data_dir)
    return regions.allocate_by_area(
        market.postcodes, market.regions, market.solar_capacity
    )


def dwellings_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each postcode's census dwellings in each market region."""
    return Market(spark, data_dir, _REGION_BOUNDARY_FILTER).dwelling_shares


def postcode_suppression_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten postcodes that contribute most to suppression at each region's daytime minimum."""
    market = Market(spark, data_dir, _REGION_BOUNDARY_FILTER)
    return regions.find_suppression_hotspots(
        market.dwelling_shares, market.solar_capacity, market.hourly_demand
    )


def rooftop_yield_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's monthly rooftop energy with the cumulative capacity installed in its postcodes."""
    market = Market(spark, data_dir, _REGION_BOUNDARY_FILTER)
    monthly_yield = regions.compute_rooftop_yield(
        market.hourly_power, market.figures, market.dwelling_shares
    )
    return installations.with_age(
        monthly_yield, "market_month", market.table("installations")
    ).drop("age_months")


def areal_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare area-weighted and dwelling-weighted solar capacity per cell."""
    return solar_layer.compare_weightings(Market(spark, data_dir).solar_layer)


def rollup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up solar capacity and dwellings per cell at every resolution from 2 to 64 km."""
    return solar_layer.roll_up(Market(spark, data_dir).solar_layer)


def cells_to_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gridded postcode solar capacity by market region and compare it with daytime demand."""
    market = Market(spark, data_dir)
    return regions.compare_capacity_to_demand(
        market.solar_layer, market.regions, market.hourly_demand
    )


def spatial_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the solar layer's capacity conservation, containment and area coverage for each postcode."""
    market = Market(spark, data_dir)
    return solar_layer.check_invariants(
        market.solar_layer, market.postcodes, market.solar_capacity
    )


def solar_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of dense rooftop solar, regardless of postcode and region boundaries."""
    return solar_layer.find_hotspots(Market(spark, data_dir).solar_layer)


def mass_preserving_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the solar capacity surface while preserving each postcode's total."""
    market = Market(spark, data_dir)
    return smoothing.smooth(
        cells.compute_covering_cells(market.postcodes), market.solar_capacity
    )
