"""Metrics for the level, timing and trend of minimum daytime demand.

The windows here run over one row per region and day or month, so partition size is bounded by the
date range regardless of how many readings a region has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.cleaning import readings
from gridlake.functions.market_time import (
    DAYTIME,
    EVENING,
    HourRange,
    day_of,
    floor_hour,
    hours,
    in_hours,
    month_number,
    month_of,
)
from gridlake.functions.values import is_true, rounded
from gridlake.metrics.demand import with_suppression
from gridlake.operators.selection import top_k
from gridlake.sources.datasets import (
    DEMAND,
    REGION_KEY,
    REGION_DAY_KEY,
    REGION_HOUR_KEY,
    ROOFTOP,
)


def daily_minimums(hourly_demand: DataFrame, daytime: HourRange = DAYTIME) -> DataFrame:
    """Return the lowest-demand daytime hour per region and `market_day`, taking the earliest on ties.

    The result includes that `market_hour`, its hour of day as `min_hour`, its demand, gross demand
    and suppression, and the number of `daytime_hours` with non-null demand.
    """
    candidates = hourly_demand.filter(in_hours("market_hour", daytime)).filter(
        "demand_mw IS NOT NULL"
    )
    return _find_daily_minimums(
        candidates, "market_hour", F.lit(True), F.count("*").alias("daytime_hours")
    )


def _find_daily_minimums(
    demand: DataFrame, time_col: str, is_eligible: Column, *aggregates: Column
) -> DataFrame:
    min_record = F.min(
        F.when(is_eligible, F.struct("demand_mw", time_col, "demand_gross_mw"))
    )
    daily = demand.groupBy(*REGION_DAY_KEY).agg(min_record.alias("lowest"), *aggregates)
    return with_suppression(daily.select("*", "lowest.*").drop("lowest")).withColumn(
        "min_hour", F.hour(time_col)
    )


def lowest_readings(
    current_demand: DataFrame, daytime: HourRange = DAYTIME
) -> DataFrame:
    """Return the lowest daytime reading per region and day at the source grain. `alert` is true
    if suppression exceeded half of gross demand at that time."""
    candidates = (
        current_demand.filter(in_hours("market_time", daytime))
        .filter("demand_mw IS NOT NULL")
        .withColumn("market_day", day_of("market_time"))
    )
    alert = is_true(F.expr("demand_gross_mw > 0 AND demand_mw < demand_gross_mw / 2"))
    minimums = _find_daily_minimums(
        candidates, "market_time", F.lit(True), F.count("*").alias("readings")
    )
    return minimums.select(
        *REGION_DAY_KEY,
        "readings",
        F.col("market_time").alias("min_time"),
        "demand_mw",
        "suppression_mw",
        alert.alias("alert"),
    )


def with_conditions(
    hourly_demand: DataFrame,
    hourly_power: DataFrame,
    region_weather: DataFrame,
    daytime: HourRange = DAYTIME,
) -> DataFrame:
    """Return daily minimums joined to that hour's rooftop power and weather, with nulls where missing."""
    # Apply the daytime filter to every join input so rows are dropped before the first shuffle.
    is_daytime = in_hours("market_hour", daytime)
    rooftop = hourly_power.filter(
        is_daytime & (F.col("fueltech") == ROOFTOP)
    ).selectExpr(*REGION_HOUR_KEY, "power_mw AS rooftop_mw")
    return (
        daily_minimums(hourly_demand, daytime)
        .join(rooftop, REGION_HOUR_KEY, "left")
        .join(region_weather.filter(is_daytime), REGION_HOUR_KEY, "left")
        .drop("market_hour", "daytime_hours")
    )


def find_lowest_demand_days(
    hourly_demand: DataFrame, k: int = 10, daytime: HourRange = DAYTIME
) -> DataFrame:
    """Return each region's `k` lowest daily minimums and their ratio to its mean demand over all hours."""
    daily = _find_daily_minimums(
        hourly_demand.filter("demand_mw IS NOT NULL"),
        "market_hour",
        in_hours("market_hour", daytime),
        F.sum("demand_mw").alias("day_mwh"),
        F.count("*").alias("day_hours"),
    )
    region_window = Window.partitionBy(*REGION_KEY)
    mean_mw = F.sum("day_mwh").over(region_window) / F.sum("day_hours").over(
        region_window
    )
    minimums = daily.withColumn(
        "share_of_mean", F.try_divide("demand_mw", mean_mw)
    ).filter("demand_mw IS NOT NULL")
    return top_k(
        minimums, REGION_KEY, ["demand_mw", "market_day"], k, "day_rank"
    ).select(
        "network_region",
        "day_rank",
        "market_day",
        "min_hour",
        "demand_mw",
        "suppression_mw",
        "share_of_mean",
    )


def find_record_lows(minimums: DataFrame) -> DataFrame:
    """Return the days whose minimum is strictly below all earlier minimums in the same region."""
    region_window = Window.partitionBy(*REGION_KEY).orderBy("market_day")
    previous_record = F.min("demand_mw").over(
        region_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        minimums.withColumn("previous_record_mw", previous_record)
        .filter("previous_record_mw IS NULL OR demand_mw < previous_record_mw")
        .select(
            *REGION_DAY_KEY,
            "min_hour",
            "demand_mw",
            "suppression_mw",
            "previous_record_mw",
            F.datediff("market_day", F.lag("market_day").over(region_window)).alias(
                "days_since_record"
            ),
        )
    )


def compute_monthly_trend(minimums: DataFrame) -> DataFrame:
    """Aggregate daily minimums by month, with month-over-month and year-over-year changes in the mean."""
    region_window = Window.partitionBy(*REGION_KEY).orderBy("month_no")

    def change_over(months: int) -> Column:
        previous_mean = F.max("mean_minimum_mw").over(
            region_window.rangeBetween(-months, -months)
        )
        return F.col("mean_minimum_mw") - previous_mean

    return (
        minimums.groupBy("network_region", month_of("market_day").alias("market_month"))
        .agg(
            F.count("*").alias("day_count"),
            F.min("demand_mw").alias("lowest_mw"),
            F.avg("demand_mw").alias("mean_minimum_mw"),
            F.avg("suppression_mw").alias("mean_suppression_mw"),
        )
        .withColumn("month_no", month_number("market_month"))
        .withColumns(
            {"month_change_mw": change_over(1), "year_change_mw": change_over(12)}
        )
        .drop("month_no")
    )


def compute_evening_ramps(
    hourly_demand: DataFrame, daytime: HourRange = DAYTIME, evening: HourRange = EVENING
) -> DataFrame:
    """Compute the ramp from each day's minimum to its evening peak, and the ramp's largest hourly rise."""
    day_window = Window.partitionBy(*REGION_DAY_KEY)
    previous = F.lag(F.struct("market_hour", "demand_mw")).over(
        day_window.orderBy("market_hour")
    )
    is_consecutive = F.col("previous.market_hour") + hours(1) == F.col("market_hour")
    in_ramp = F.expr("hour > low.hour AND hour <= peak.hour")

    def first_by(sort_key: Column, hour_range: HourRange) -> Column:
        candidate = F.struct(sort_key.alias("order"), "hour", "demand_mw")
        return F.min(F.when(in_hours("market_hour", hour_range), candidate)).over(
            day_window
        )

    return (
        hourly_demand.filter(in_hours("market_hour", (daytime[0], evening[1])))
        .filter("demand_mw IS NOT NULL")
        .withColumn("hour", F.hour("market_hour"))
        .withColumns(
            {
                "previous": previous,
                "low": first_by(F.col("demand_mw"), daytime),
                "peak": first_by(-F.col("demand_mw"), evening),
            }
        )
        .filter("low IS NOT NULL AND peak IS NOT NULL")
        .groupBy(*REGION_DAY_KEY, "low", "peak")
        .agg(
            F.max(
                F.when(
                    is_consecutive & in_ramp, F.expr("demand_mw - previous.demand_mw")
                )
            ).alias("rise")
        )
        .selectExpr(
            *REGION_DAY_KEY,
            "low.hour AS min_hour",
            "peak.hour AS peak_hour",
            "low.demand_mw AS minimum_mw",
            "peak.demand_mw AS peak_mw",
            "peak.demand_mw - low.demand_mw AS ramp_mw",
            "rise AS steepest_rise_mw",
        )
    )


def compute_solar_headroom(
    hourly_demand: DataFrame, floor_mw: float = 0.0, daytime: HourRange = DAYTIME
) -> DataFrame:
    """Compute the relative growth in suppression that would bring demand to `floor_mw`, per region and month.

    `tightest_hour` is the daytime hour that would reach the floor first, which is not necessarily the
    lowest-demand hour. A negative `growth_share` means demand is already below the floor.
    """
    headroom = F.struct(
        ((F.col("demand_mw") - floor_mw) / F.col("suppression_mw")).alias(
            "growth_share"
        ),
        F.col("market_hour").alias("tightest_hour"),
        "demand_mw",
        "suppression_mw",
    )
    return (
        with_suppression(hourly_demand.filter(in_hours("market_hour", daytime)))
        .filter("suppression_mw > 0")
        .groupBy("network_region", month_of("market_hour").alias("market_month"))
        .agg(
            F.min(headroom).alias("tightest"),
            F.count_if(F.col("demand_mw") < floor_mw).alias("hours_below_floor"),
        )
        .select("network_region", "market_month", "tightest.*", "hours_below_floor")
    )


def find_restatements(raw_demand: DataFrame) -> DataFrame:
    """Return the days whose minimum differs between the first and current versions of their readings.

    The columns for either version are null if it has no daytime demand.
    """
    history = readings.build_version_history(raw_demand, DEMAND).filter(
        in_hours("market_time")
    )

    def mean_demand_where(predicate: str) -> Column:
        return rounded(F.avg(F.when(F.expr(predicate), F.col("demand_mw"))))

    def min_with_hour(demand: str) -> Column:
        candidate = F.struct(
            F.col(demand).alias("mw"), F.hour("market_hour").alias("hour")
        )
        return F.min(F.when(F.col(demand).isNotNull(), candidate))

    return (
        history.groupBy(
            "network_region", floor_hour("market_time").alias("market_hour")
        )
        .agg(
            mean_demand_where("version_no = 1").alias("first_mw"),
            mean_demand_where("valid_to_utc IS NULL").alias("now_mw"),
        )
        .groupBy("network_region", day_of("market_hour").alias("market_day"))
        .agg(
            min_with_hour("first_mw").alias("at_first"),
            min_with_hour("now_mw").alias("by_now"),
        )
        .filter("NOT at_first <=> by_now")
        .selectExpr(
            *REGION_DAY_KEY,
            "at_first.hour AS first_min_hour",
            "by_now.hour AS min_hour",
            "at_first.mw AS first_demand_mw",
            "by_now.mw AS demand_mw",
            "by_now.mw - at_first.mw AS change_mw",
        )
    )
