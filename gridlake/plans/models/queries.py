"""Queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.metrics.weather import join_daytime_weather
from gridlake.models import day_shapes, forecast, low_days, sensitivity
from gridlake.plans.market import Market


def demand_forecast_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a day-ahead demand forecast on the last 20% of history against a previous-day baseline."""
    market = Market(spark, data_dir)
    return forecast.backtest_day_ahead(market.hourly_demand, market.region_weather)


def low_demand_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted risk of a low daytime minimum and the actual outcome for the last 20% of days."""
    market = Market(spark, data_dir)
    return low_days.backtest_low_days(market.hourly_demand, market.region_weather)


def suppression_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's daytime suppression per W/m^2 of irradiance and per degree of temperature."""
    market = Market(spark, data_dir)
    return sensitivity.fit_suppression(
        join_daytime_weather(market.hourly_demand, market.region_weather)
    )


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster every region's complete days into four typical demand profiles."""
    return day_shapes.cluster_days(Market(spark, data_dir).hourly_demand)
