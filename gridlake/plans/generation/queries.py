"""Queries on generation by fuel."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.metrics import generation
from gridlake.plans.market import Market
from gridlake.sources.datasets import POWER


def resample_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to hourly and daily power and energy, regardless of the source grain."""
    return generation.resample(Market(spark, data_dir).power_values)


def trailing_market_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise energy and peak power per series over the seven days before the latest landing time."""
    return generation.summarise_recent_power(Market(spark, data_dir).raw(POWER))


def power_demand_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly demand to rooftop solar, utility solar and total generation."""
    market = Market(spark, data_dir)
    return generation.join_generation_to_demand(
        market.hourly_power, market.hourly_demand_by_day
    )


def fuel_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's share of regional generation over the trailing week, for each day."""
    return generation.compute_fuel_mix(Market(spark, data_dir).hourly_power)


def fueltech_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up energy by fuel, with fuel group and region subtotals and a market total."""
    market = Market(spark, data_dir)
    return generation.roll_up_by_fuel_group(
        market.hourly_power, market.table("fueltechs")
    )


def generation_mix_at_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fuel's output at minimum daytime demand with its typical output."""
    market = Market(spark, data_dir)
    return generation.compute_fuel_mix_at_minimum(
        market.hourly_power, market.daily_minimums
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper output quantiles of each fuel, per region and market-wide."""
    return generation.estimate_output_quantiles(Market(spark, data_dir).power_values)
