"""Weather features for the demand models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Heating load starts below the lower bound and cooling load above the upper bound.
COMFORT_RANGE_C = (16, 22)

WEATHER_FEATURES = ("sunshine", "heating", "cooling")


def build_weather_features(region_weather: DataFrame) -> DataFrame:
    """Return irradiance, heating degrees and cooling degrees per region and hour."""
    heating_base, cooling_base = COMFORT_RANGE_C
    temp = F.col("temp_c")
    return region_weather.select(
        "network_region",
        "market_hour",
        F.col("irradiance_wm2").alias("sunshine"),
        F.when(temp >= heating_base, 0.0)
        .otherwise(heating_base - temp)
        .alias("heating"),
        F.when(temp <= cooling_base, 0.0)
        .otherwise(temp - cooling_base)
        .alias("cooling"),
    )
