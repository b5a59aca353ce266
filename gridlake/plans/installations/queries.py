"""Queries on small-scale installations by postcode."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.metrics import capacity
from gridlake.plans.market import Market
from gridlake.spatial import editions


def postcode_capacity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, trailing-year and cumulative capacity per postcode and technology."""
    return capacity.compute_monthly_capacity(Market(spark, data_dir).figures)


def installation_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of a month's final capacity reported at lags of one to twelve months."""
    return capacity.compute_reporting_lag(
        Market(spark, data_dir).table("installations")
    )


def installation_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the trailing year's capacity for reporting lag, which would otherwise look like a decline."""
    return capacity.nowcast_capacity(Market(spark, data_dir).table("installations"))


def battery_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank postcodes by home battery capacity, including their rooftop solar for comparison."""
    return capacity.compute_battery_uptake(Market(spark, data_dir).figures)


def pv_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rooftop solar systems and capacity per dwelling in each postcode."""
    market = Market(spark, data_dir)
    return capacity.compute_solar_penetration(market.figures, market.blocks)


def postcode_edition_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate capacity from old postcodes to the current edition, preserving the total."""
    market = Market(spark, data_dir)
    return editions.align_to_current_edition(market.figures, market.links)


def postcode_change_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest groups of postcodes that are comparable across both boundary editions."""
    return editions.find_change_groups(Market(spark, data_dir).links)


def unmatched_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcodes whose capacity would be silently dropped by a join to boundaries, crosswalk or census."""
    market = Market(spark, data_dir, outlines="layer = 'postcode'")
    return editions.find_unmatched_postcodes(
        market.figures, market.shapes, market.links, market.blocks
    )
