"""Coincident minimum demand across regions, compared with the sum of their individual minimums.

The difference, `diversity_mw`, is the relief that interconnectors can provide. A missing hour would
look like a drop in total demand, so it is interpolated and no region is ever excluded from that hour.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import DAYTIME, HourRange, hours, hours_between
from gridlake.functions.values import rounded
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import REGION_KEY

log = logging.getLogger(__name__)


def interpolate_daytime_demand(
    hourly_demand: DataFrame, daytime: HourRange = DAYTIME
) -> DataFrame:
    """Return demand for every daytime `hour` of each region, from its first observed day through its last.

    Hours that are not `known` are linearly interpolated between the nearest observations at any time of day,
    or take the nearest value at either end. Each region's window partition is bounded by the date range.
    """
    region_window = Window.partitionBy(*REGION_KEY).orderBy("market_hour")
    intervals = hourly_demand.filter("demand_mw IS NOT NULL").select(
        *REGION_KEY,
        F.col("market_hour").alias("start"),
        F.col("demand_mw").alias("start_mw"),
        F.lead("market_hour").over(region_window).alias("stop"),
        F.lead("demand_mw").over(region_window).alias("stop_mw"),
        F.lag("market_hour").over(region_window).isNull().alias("is_first"),
    )
    elapsed_hours = F.greatest(hours_between("start", "time"), F.lit(0))
    delta_mw = (
        (F.col("stop_mw") - F.col("start_mw"))
        * elapsed_hours
        / hours_between("start", "stop")
    )
    return (
        intervals.selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(date(stop), date(start)), 0))) AS days",
        )
        .selectExpr(
            "*",
            "date(start) + days AS market_day",
            f"explode(sequence({daytime[0]}, {daytime[1]})) AS hour",
        )
        .withColumn(
            "time", F.col("market_day").cast("timestamp_ntz") + hours(1) * F.col("hour")
        )
        .filter("(is_first OR start <= time) AND (stop IS NULL OR time < stop)")
        .select(
            *REGION_KEY,
            "market_day",
            "hour",
            (F.col("start_mw") + F.coalesce(delta_mw, F.lit(0))).alias("demand_mw"),
            (F.col("time") == F.col("start")).alias("known"),
        )
    )


def find_coincident_minimums(
    interpolated_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find the hour of lowest total demand per group and day in the output of `interpolate_daytime_demand`.

    Ties use the earliest hour. Total and regional minimums consider only hours observed in at least one region.
    """
    day_keys = [*group_cols, "market_day"]
    hourly_totals = (
        interpolated_df.groupBy(*day_keys, "hour")
        .agg(
            F.sum("demand_mw").alias("demand_mw"),
            F.count("*").alias("regions"),
            F.count_if(~F.col("known")).alias("filled_regions"),
        )
        .filter("filled_regions < regions")
    )
    sort_key = F.struct(
        rounded("demand_mw"), "hour", "demand_mw", "regions", "filled_regions"
    )
    daily_minimums = hourly_totals.groupBy(*day_keys).agg(
        F.min(sort_key).alias("lowest"), F.collect_list("hour").alias("candidates")
    )
    curves = interpolated_df.groupBy(*day_keys, *REGION_KEY).agg(
        F.collect_list(F.struct("hour", "demand_mw")).alias("curve")
    )
    region_min_sql = "array_min(filter(curve, point -> array_contains(candidates, point.hour)).demand_mw)"
    return (
        curves.join(daily_minimums, day_keys)
        .groupBy(*day_keys, "lowest")
        .agg(F.expr(f"sum({region_min_sql}) AS own_minimums_mw"))
        .selectExpr(
            *day_keys,
            "lowest.hour AS min_hour",
            "lowest.demand_mw",
            "lowest.regions",
            "lowest.filled_regions",
            "own_minimums_mw",
            "greatest(lowest.demand_mw - own_minimums_mw, 0) AS diversity_mw",
        )
    )


def find_network_minimums(
    hourly_demand: DataFrame, network_regions: DataFrame, daytime: HourRange = DAYTIME
) -> DataFrame:
    """Run `find_coincident_minimums` per network, logging a warning for each region with demand but no network."""
    observed_df = materialize(
        hourly_demand.filter("demand_mw IS NOT NULL").select(
            *REGION_KEY, "market_hour", "demand_mw"
        )
    )
    for region, n_hours in find_regions_without_network(
        observed_df, network_regions
    ).toLocalIterator():
        log.warning(
            "region %r has demand in %d hours but belongs to no network",
            region,
            n_hours,
        )
    return find_coincident_minimums(
        interpolate_daytime_demand(observed_df, daytime).join(
            network_regions, REGION_KEY
        ),
        ["network_code"],
    )


def find_regions_without_network(
    hourly_demand: DataFrame, network_regions: DataFrame
) -> DataFrame:
    """Return the regions missing from `network_regions`, with their number of `hours` of non-null demand."""
    hour_counts = (
        hourly_demand.groupBy(*REGION_KEY)
        .agg(F.count("demand_mw").alias("hours"))
        .filter("hours > 0")
    )
    return hour_counts.join(network_regions, REGION_KEY, "left_anti")
