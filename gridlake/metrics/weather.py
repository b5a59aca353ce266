"""Metrics relating weather conditions to minimum demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.cleaning.weather import VARIABLES
from gridlake.functions.market_time import (
    DAYTIME,
    HourRange,
    floor_hour,
    hours,
    in_hours,
    is_weekend,
)
from gridlake.functions.values import has_variation
from gridlake.metrics.demand import with_suppression
from gridlake.operators.joins import asof_join
from gridlake.sources.datasets import REGION_KEY, REGION_HOUR_KEY

WINDOW_HOURS = 6
WINDOW_SLIDE_HOURS = 3


def join_daytime_weather(
    hourly_demand: DataFrame, region_weather: DataFrame, daytime: HourRange = DAYTIME
) -> DataFrame:
    """Join regional weather to the daytime hours that have both demand and gross demand."""
    is_daytime = in_hours("market_hour", daytime)
    demand = with_suppression(hourly_demand.filter(is_daytime)).filter(
        "suppression_mw IS NOT NULL"
    )
    return demand.join(region_weather.filter(is_daytime), REGION_HOUR_KEY)


def compute_correlations(hours_with_weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each weather variable with demand and suppression, per region."""

    def correlation(measure: str) -> Column:
        # Spark's built-in `corr` raises on a constant column in ANSI mode.
        stddev_product = F.stddev_pop("value") * F.stddev_pop(measure)
        is_defined = has_variation("value") & has_variation(measure)
        return F.when(
            is_defined, F.try_divide(F.covar_pop("value", measure), stddev_product)
        )

    id_cols = ["network_region", "demand_mw", "suppression_mw"]
    return (
        hours_with_weather.unpivot(
            id_cols, list(VARIABLES), "weather_variable", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("network_region", "weather_variable")
        .agg(
            F.count("*").alias("hours"),
            F.avg("value").alias("mean_value"),
            correlation("demand_mw").alias("corr_demand"),
            correlation("suppression_mw").alias("corr_suppression"),
        )
    )


def summarise_by_weather_band(
    hours_with_weather: DataFrame, temp_step: int = 5, cloud_step: int = 25
) -> DataFrame:
    """Summarise demand and suppression by temperature and cloud band. 100% cloud falls in the top band."""

    def floor_to_band(value: Column, step: int) -> Column:
        return (F.floor(value / step) * step).cast("int")

    return (
        hours_with_weather.dropna(subset=["temp_c", "cloud_pct"])
        .groupBy(
            "network_region",
            floor_to_band(F.col("temp_c"), temp_step).alias("temp_band_c"),
            floor_to_band(F.least("cloud_pct", F.lit(99)), cloud_step).alias(
                "cloud_band_pct"
            ),
        )
        .agg(
            F.count("*").alias("hours"),
            F.avg("demand_mw").alias("mean_demand_mw"),
            F.min("demand_mw").alias("lowest_demand_mw"),
            F.avg("suppression_mw").alias("mean_suppression_mw"),
            F.try_divide(F.sum("suppression_mw"), F.sum("demand_gross_mw")).alias(
                "suppression_share"
            ),
        )
    )


def compare_low_day_weather(
    minimums: DataFrame, region_weather: DataFrame, num_quantiles: int = 10
) -> DataFrame:
    """Compare weather at minimum demand between each region's lowest `1 / num_quantiles` of days and the rest."""
    # One row per region and day, so window partition size is bounded by the date range.
    region_window = Window.partitionBy(*REGION_KEY)
    day_rank = F.row_number().over(region_window.orderBy("demand_mw", "market_day")) - 1
    day_class = F.when(
        day_rank * num_quantiles < F.count("*").over(region_window), "low"
    ).otherwise("other")
    return (
        minimums.withColumn("day_class", day_class)
        .join(region_weather, REGION_HOUR_KEY, "left")
        .groupBy("network_region", "day_class")
        .agg(
            F.count("*").alias("day_count"),
            F.avg(is_weekend("market_day").cast("int")).alias("weekend_share"),
            F.avg("demand_mw").alias("mean_minimum_mw"),
            *(F.avg(name).alias(f"mean_{name}") for name in VARIABLES),
        )
    )


def with_latest_observation(
    current_demand: DataFrame, observations: DataFrame, tolerance_hours: int = 3
) -> DataFrame:
    """As-of join each demand reading to its region's latest temperature observation within
    `tolerance_hours`. Ties on observation time are broken by the lowest station ID."""
    first_station = F.min(
        F.struct("station_id", "observed_utc", "temp_c", "irradiance_wm2")
    )
    region_observations = (
        observations.filter("temp_c IS NOT NULL AND network_region IS NOT NULL")
        .groupBy("market_time", "network_region")
        .agg(first_station.alias("first"))
        .select("network_region", "market_time", "first.*")
    )
    demand = current_demand.select("network_region", "market_time", "demand_mw")
    return asof_join(
        demand, region_observations, REGION_KEY, "market_time", tolerance_hours
    )


def assign_sliding_windows(observations: DataFrame) -> DataFrame:
    """Explode each observation into one row per sliding window containing it, identified by `window_start`."""
    latest_start = floor_hour("market_time", WINDOW_SLIDE_HOURS)
    window_starts = [
        latest_start - hours(offset)
        for offset in range(0, WINDOW_HOURS, WINDOW_SLIDE_HOURS)
    ]
    return observations.withColumn("window_start", F.explode(F.array(*window_starts)))


def summarise_windows(windowed: DataFrame) -> DataFrame:
    """Aggregate the observations from `assign_sliding_windows` by region and window."""
    region_observations = windowed.filter("network_region IS NOT NULL")
    return region_observations.groupBy("network_region", "window_start").agg(
        F.count("*").alias("observations"),
        F.count_distinct("station_id").alias("stations"),
        F.avg("temp_c").alias("mean_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("irradiance_wm2").alias("mean_irradiance_wm2"),
    )
