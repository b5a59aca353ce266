"""Generation metrics by fuel type, alone and joined to demand. Solar fuel types are always kept separate."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.cleaning import readings
from gridlake.functions.market_time import (
    day_of,
    in_hours,
    may_be_within,
    trailing_window,
    utc_literal,
)
from gridlake.functions.values import or_zero
from gridlake.operators.selection import union_by_name
from gridlake.sources.datasets import (
    POWER,
    REGION_KEY,
    REGION_DAY_KEY,
    REGION_HOUR_KEY,
    ROOFTOP,
    UTILITY_SOLAR,
)


def _sum_fueltech_power(fueltech: str) -> Column:
    return F.sum(F.when(F.col("fueltech") == fueltech, F.col("power_mw")))


def resample(current_power: DataFrame) -> DataFrame:
    """Resample readings to hourly (`1h`) and daily (`1d`) grains. Daily means weight each hour equally."""
    hourly = readings.aggregate_hourly(
        current_power,
        POWER,
        F.count("power_mw").alias("readings"),
        F.max("power_mw").alias("peak_mw"),
    )
    hourly_rows = hourly.selectExpr(
        "'1h' AS grain",
        *POWER.series,
        "market_hour AS period_start",
        "power_mw",
        "power_mw AS energy_mwh",
        "readings",
        "peak_mw",
    )
    daily_rows = hourly.groupBy(*POWER.series, "market_day").agg(
        F.lit("1d").alias("grain"),
        F.col("market_day").cast("timestamp_ntz").alias("period_start"),
        F.avg("power_mw").alias("power_mw"),
        F.sum("power_mw").alias("energy_mwh"),
        F.sum("readings").alias("readings"),
        F.max("peak_mw").alias("peak_mw"),
    )
    return hourly_rows.unionByName(daily_rows.drop("market_day"))


def summarise_recent_power(
    raw_power: DataFrame, days: int = 7, now_utc: datetime | None = None
) -> DataFrame:
    """Summarise each series over the `days` days before `now_utc` (default: the latest `landed_utc`)."""
    if now_utc is None:
        max_landed_utc = raw_power.agg(F.max("landed_utc").cast("string")).first()[0]
        now_utc = (
            datetime.fromisoformat(max_landed_utc)
            if max_landed_utc
            else datetime.now(UTC)
        )
    start, end = trailing_window(utc_literal(now_utc), days)
    market_time = F.col("market_time")
    prefiltered = raw_power.filter(may_be_within("interval_text", start, end))
    in_window = readings.current(prefiltered, POWER).filter(
        (market_time >= start) & (market_time < end)
    )
    return (
        readings.aggregate_hourly(in_window, POWER)
        .groupBy(*POWER.series)
        .agg(
            F.count("power_mw").alias("hours"),
            F.sum("power_mw").alias("energy_mwh"),
            F.max("power_mw").alias("peak_mw"),
        )
        .select(
            *POWER.series,
            start.alias("window_start"),
            end.alias("window_end"),
            "hours",
            "energy_mwh",
            "peak_mw",
        )
    )


def summarise_daily_readings(current_power: DataFrame) -> DataFrame:
    """Return the reading counts, unweighted mean and latest reading per series and day."""
    return current_power.groupBy(
        *POWER.series, day_of("market_time").alias("market_day")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("power_mw").isNull()).alias("null_readings"),
        F.avg("power_mw").alias("mean_power_mw"),
        F.max("market_time").alias("last_time"),
        F.max_by("power_mw", "market_time").alias("last_power_mw"),
    )


def join_generation_to_demand(
    hourly_power: DataFrame, hourly_demand: DataFrame
) -> DataFrame:
    """Left join hourly demand to generation and compute the suppression not explained by rooftop
    solar. Gross demand also includes small unscheduled plants, so this residual is rarely zero.
    """
    generation = hourly_power.groupBy(*REGION_HOUR_KEY, "market_day").agg(
        _sum_fueltech_power(ROOFTOP).alias("rooftop_mw"),
        _sum_fueltech_power(UTILITY_SOLAR).alias("utility_solar_mw"),
        F.sum("power_mw").alias("generation_mw"),
        F.count("power_mw").alias("fuels"),
    )
    # Collect each day's hours (at most 24) into a map and join by day to avoid reshuffling generation.
    map_entry = F.struct(
        "market_hour",
        F.struct("rooftop_mw", "utility_solar_mw", "generation_mw", "fuels"),
    )
    by_day = generation.groupBy(*REGION_DAY_KEY).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("hours")
    )
    joined = hourly_demand.join(
        by_day.hint("merge"), REGION_DAY_KEY, "left"
    ).withColumn("at", F.expr("hours[market_hour]"))
    return (
        joined.select(*hourly_demand.columns, "at.*")
        .drop("market_day")
        .withColumns(
            {
                "fuels": or_zero("fuels"),
                "unexplained_mw": F.expr("demand_gross_mw - demand_mw - rooftop_mw"),
            }
        )
    )


def compute_daily_energy(
    hourly_power: DataFrame, hourly_demand: DataFrame
) -> DataFrame:
    """Compute demand and generation energy for each region and day present in either input."""
    daily_demand = hourly_demand.groupBy(*REGION_DAY_KEY).agg(
        F.count("demand_mw").alias("demand_hours"),
        F.sum("demand_mw").alias("demand_mwh"),
        F.sum("demand_gross_mw").alias("demand_gross_mwh"),
        F.min(F.when(in_hours("market_hour"), F.col("demand_mw"))).alias(
            "min_daytime_demand_mw"
        ),
    )
    daily_generation = hourly_power.groupBy(*REGION_DAY_KEY).agg(
        _sum_fueltech_power(ROOFTOP).alias("rooftop_mwh"),
        F.sum("power_mw").alias("generation_mwh"),
    )
    return daily_demand.join(daily_generation, REGION_DAY_KEY, "full").fillna(
        0, ["demand_hours"]
    )


def compute_fuel_mix(hourly_power: DataFrame, days: int = 7) -> DataFrame:
    """Compute each fuel's share of its region's generation over the trailing `days` calendar days.

    Only positive power counts as generation. The windows run over daily totals. Per-fuel totals are
    nested in each region-day row, so the readings are sorted only once.
    """

    def trailing_energy(partition_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(F.unix_date("market_day"))
        return F.sum("energy_mwh").over(window.rangeBetween(1 - days, 0))

    daily_fuel_energy = hourly_power.groupBy(*POWER.series, "market_day").agg(
        F.sum(F.greatest("power_mw", F.lit(0.0))).alias("energy_mwh")
    )
    return (
        daily_fuel_energy.groupBy(*REGION_DAY_KEY)
        .agg(
            F.collect_list(F.struct("fueltech", "energy_mwh")).alias("fuels"),
            F.sum("energy_mwh").alias("energy_mwh"),
        )
        .withColumn("region_trailing_mwh", trailing_energy(REGION_KEY))
        .select(*REGION_DAY_KEY, "region_trailing_mwh", F.inline("fuels"))
        .withColumn("trailing_mwh", trailing_energy(list(POWER.series)))
        .selectExpr(
            *daily_fuel_energy.columns,
            "trailing_mwh",
            "region_trailing_mwh",
            "try_divide(trailing_mwh, region_trailing_mwh) AS share",
        )
    )


def roll_up_by_fuel_group(hourly_power: DataFrame, fueltechs: DataFrame) -> DataFrame:
    """Roll up energy by fuel, fuel group, region and market. Unlisted fuels are grouped as `unmapped`."""
    fuel_totals = (
        hourly_power.filter("power_mw IS NOT NULL")
        .groupBy(*POWER.series)
        .agg(F.sum("power_mw").alias("energy_mwh"), F.count("*").alias("series_hours"))
    )
    aggregates = [
        F.sum("energy_mwh").alias("energy_mwh"),
        or_zero(F.sum("series_hours")).alias("series_hours"),
    ]
    levels = ["network_region", "fueltech_group", "fueltech"]
    level_name_sql = (
        "CASE grouping_id() WHEN 0 THEN 'fuel' WHEN 1 THEN 'group' ELSE 'region' END"
    )
    regional_rollup = (
        fuel_totals.join(fueltechs, "fueltech", "left")
        .fillna("unmapped", ["fueltech_group"])
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(F.expr(level_name_sql).alias("rollup_level"), *aggregates)
    )
    market_total = fuel_totals.agg(F.lit("market").alias("rollup_level"), *aggregates)
    return union_by_name([regional_rollup, market_total]).select(
        "rollup_level", *levels, "energy_mwh", "series_hours"
    )


def compute_fuel_mix_at_minimum(
    hourly_power: DataFrame, minimums: DataFrame
) -> DataFrame:
    """Compare each fuel's mean power at its region's daily demand minimums with its mean over all hours."""
    # There is one minimum per region and day, so join by day to avoid reshuffling the hourly rows.
    minimum_hours = minimums.selectExpr(*REGION_DAY_KEY, "market_hour AS minimum_hour")
    power_at_minimum = F.when(
        F.col("market_hour") == F.col("minimum_hour"), F.col("power_mw")
    )
    return (
        hourly_power.join(minimum_hours, REGION_DAY_KEY, "left")
        .groupBy(*POWER.series)
        .agg(
            F.count(power_at_minimum).alias("day_count"),
            F.avg(power_at_minimum).alias("mean_at_minimum_mw"),
            F.avg("power_mw").alias("mean_all_hours_mw"),
        )
        .filter("day_count > 0")
        .withColumn("shift_mw", F.expr("mean_at_minimum_mw - mean_all_hours_mw"))
    )


def estimate_output_quantiles(
    current_power: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Return the min, max and approximate 5th, 50th and 95th percentiles of each fuel's readings,
    per region and market-wide (null region). Only quantile sketches are shuffled, not the readings.
    """
    quantiles = F.percentile_approx(
        "power_mw", [0.05, 0.5, 0.95], round(1 / rank_error)
    )
    return (
        current_power.filter("power_mw IS NOT NULL")
        .groupingSets([POWER.series, ["fueltech"]], *POWER.series)
        .agg(
            F.count("*").alias("readings"),
            F.min("power_mw").alias("min_mw"),
            quantiles[0].alias("p05_mw"),
            quantiles[1].alias("p50_mw"),
            quantiles[2].alias("p95_mw"),
            F.max("power_mw").alias("max_mw"),
        )
    )
