"""Queries that relate weather to demand or interpolate it over the grid."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.cleaning.weather import get_latest_station_positions
from gridlake.metrics import weather
from gridlake.plans.market import Market
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.datasets import DEMAND
from gridlake.spatial import cells, regions


def weather_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daytime demand and suppression with temperature, cloud cover and irradiance."""
    market = Market(spark, data_dir)
    return weather.compute_correlations(
        weather.join_daytime_weather(market.hourly_demand, market.region_weather)
    )


def suppression_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daytime demand and suppression by temperature and cloud cover band."""
    market = Market(spark, data_dir)
    return weather.summarise_by_weather_band(
        weather.join_daytime_weather(market.hourly_demand, market.region_weather)
    )


def low_demand_weather_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather on each region's bottom 10% of days by minimum demand with its other days."""
    market = Market(spark, data_dir)
    return weather.compare_low_day_weather(market.daily_minimums, market.region_weather)


def demand_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each demand reading to the latest observation in its region, up to three hours old."""
    market = Market(spark, data_dir)
    return weather.with_latest_observation(market.current(DEMAND), market.observations)
