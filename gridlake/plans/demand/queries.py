"""Queries on demand and minimum daytime demand."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.cleaning import readings
from gridlake.functions.market_time import DAYTIME, HourRange
from gridlake.metrics import coincidence, demand, minimum_demand
from gridlake.plans.market import Market
from gridlake.sources.datasets import DEMAND, REGION_DAY_KEY


def daily_minimum_demand(
    spark: SparkSession, data_dir: str, daytime: HourRange = DAYTIME
) -> DataFrame:
    """Return minimum daytime demand per region and day, with the rooftop solar suppression at that hour."""
    return minimum_demand.daily_minimums(
        Market(spark, data_dir).hourly_demand, daytime
    ).select(
        *REGION_DAY_KEY, "min_hour", *DEMAND.measures, "suppression_mw", "daytime_hours"
    )


def solar_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grid demand offset by rooftop solar, per region and hour."""
    return demand.with_suppression(Market(spark, data_dir).hourly_demand).drop(
        "market_day"
    )


def worst_minimum_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the lowest daytime demand in each region."""
    return minimum_demand.find_lowest_demand_days(Market(spark, data_dir).hourly_demand)


def minimum_demand_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a region's daytime demand set a record low."""
    return minimum_demand.find_record_lows(Market(spark, data_dir).daily_minimums)


def monthly_minimum_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily minimums by month, with month-over-month and year-over-year comparisons."""
    return minimum_demand.compute_monthly_trend(Market(spark, data_dir).daily_minimums)


def evening_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ramp from the daytime minimum to the evening peak that other generators must supply."""
    return minimum_demand.compute_evening_ramps(Market(spark, data_dir).hourly_demand)


def coincident_minimum_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's market-wide minimum daytime demand with the individual regional minimums."""
    return coincidence.find_coincident_minimums(
        coincidence.interpolate_daytime_demand(Market(spark, data_dir).hourly_demand)
    )


def coincident_minimum_demand_by_network(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare each network's daily coincident minimum daytime demand with its individual regional minimums."""
    market = Market(spark, data_dir)
    return coincidence.find_network_minimums(
        market.hourly_demand, market.table("network_regions")
    )


def rooftop_solar_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much rooftop solar could be added before demand reaches zero, per region and month."""
    return minimum_demand.compute_solar_headroom(Market(spark, data_dir).hourly_demand)


def minimum_demand_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily minimums restated by revisions after they first became publishable."""
    return minimum_demand.find_restatements(Market(spark, data_dir).raw(DEMAND))


def low_demand_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in the bottom 5% of each region's hourly demand."""
    return demand.find_low_demand_episodes(Market(spark, data_dir).hourly_demand)


def demand_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average hourly demand profiles for weekdays and weekends, per region and month."""
    return demand.compute_day_profile(Market(spark, data_dir).hourly_demand)


def demand_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each region's hourly demand, with and without rooftop solar."""
    return demand.compute_duration_curve(Market(spark, data_dir).hourly_demand)


def demand_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each demand reading with its validity period."""
    return readings.build_version_history(Market(spark, data_dir).raw(DEMAND), DEMAND)
