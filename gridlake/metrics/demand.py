"""Hourly demand profiles and the effect of rooftop solar on them.

`demand_mw` is drawn from the grid and `demand_gross_mw` also includes rooftop solar supply, so
their difference, the suppression, is the demand met behind the meter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.market_time import hours, is_weekend, month_of
from gridlake.operators.sequences import (
    lower_quantile,
    with_prefix_sum,
    rank_distinct_values,
)
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import DEMAND, REGION_KEY


def with_suppression(demand: DataFrame) -> DataFrame:
    """Add `suppression_mw` and its share of gross demand. Values are not clipped."""
    suppression = F.col("demand_gross_mw") - F.col("demand_mw")
    return demand.withColumns(
        {
            "suppression_mw": suppression,
            "suppression_share": F.try_divide(suppression, "demand_gross_mw"),
        }
    )


def compute_day_profile(hourly_demand: DataFrame) -> DataFrame:
    """Compute the average daily profile per region, month and day type, using hours with both demand measures."""
    return (
        with_suppression(hourly_demand)
        .filter("suppression_mw IS NOT NULL")
        .groupBy(
            "network_region",
            month_of("market_hour").alias("market_month"),
            F.when(is_weekend("market_hour"), "weekend")
            .otherwise("weekday")
            .alias("day_type"),
            F.hour("market_hour").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("hours"),
            F.avg("demand_mw").alias("mean_demand_mw"),
            F.avg("demand_gross_mw").alias("mean_gross_mw"),
            F.avg("suppression_mw").alias("mean_suppression_mw"),
            F.min("demand_mw").alias("lowest_demand_mw"),
        )
    )


def compute_duration_curve(hourly_demand: DataFrame) -> DataFrame:
    """Compute exact percentiles 0 to 100 of each region's grid and gross demand, ranking each measure independently.

    Percentile p of n hours is the value at ascending position max(1, ceil(p * n / 100)).
    """
    unpivoted_df = hourly_demand.dropna(subset=DEMAND.measures).unpivot(
        REGION_KEY, list(DEMAND.measures), "measure", "mw"
    )
    measure_aggs = [
        F.max(F.when(F.col("measure") == name, F.col("mw"))).alias(name)
        for name in DEMAND.measures
    ]
    return (
        rank_distinct_values(unpivoted_df, [*REGION_KEY, "measure"], "mw")
        .selectExpr(
            "*",
            "int(if(below = 0, 0, 100 * below div total + 1)) AS first_pct",
            "int(100 * (below + equal) div total) AS last_pct",
        )
        .selectExpr(
            "*",
            "explode(if(first_pct > last_pct, NULL, sequence(first_pct, last_pct))) AS pct",
        )
        .groupBy("network_region", "pct")
        .agg(F.max("total").alias("hours"), *measure_aggs)
    )


def find_low_demand_episodes(
    hourly_demand: DataFrame, n_quantiles: int = 20
) -> DataFrame:
    """Find runs of consecutive hours in the lowest `1 / n_quantiles` of each region's demand, with duration and depth."""
    observed_df = materialize(hourly_demand.filter("demand_mw IS NOT NULL"))
    thresholds = lower_quantile(
        observed_df, REGION_KEY, "demand_mw", n_quantiles
    ).selectExpr("network_region", "demand_mw AS threshold_mw")
    low_demand_df = materialize(
        observed_df.join(thresholds, REGION_KEY).filter("demand_mw <= threshold_mw")
    )
    # Gaps and islands: the hour minus the count of preceding low-demand hours is constant within a run.
    episode_key = F.col("market_hour") - hours(1) * F.col("sum_before")
    return (
        with_prefix_sum(
            with_suppression(low_demand_df),
            REGION_KEY,
            month_of("market_hour"),
            ["market_hour"],
            F.lit(1),
        )
        .groupBy("network_region", episode_key.alias("episode"))
        .agg(
            F.min("market_hour").alias("episode_start"),
            (F.max("market_hour") + hours(1)).alias("episode_end"),
            F.count("*").alias("hours"),
            F.max("threshold_mw").alias("threshold_mw"),
            F.min("demand_mw").alias("lowest_mw"),
            F.sum(F.col("threshold_mw") - F.col("demand_mw")).alias("shortfall_mwh"),
            F.sum("suppression_mw").alias("suppression_mwh"),
        )
        .drop("episode")
    )
