"""Audits of raw readings: data quality rules, profiling, duplicates and gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.cleaning import readings
from gridlake.functions.market_time import (
    day_of,
    floor_hour,
    hours,
    hours_between,
    month_of,
)
from gridlake.functions.values import finite
from gridlake.ingest.chunks import MAX_CHUNK_DAYS
from gridlake.operators.expectations import Expectation, evaluate_expectations
from gridlake.operators.selection import union_by_name
from gridlake.operators.sequences import with_prefix_max
from gridlake.sources.datasets import POWER, Dataset

POWER_RULES = (
    Expectation("interval_readable", "readable"),
    Expectation("region_known", "region_listed"),
    Expectation("fueltech_known", "fueltech_listed"),
    Expectation("power_present", "power_sign IS NOT NULL"),
    Expectation("sign_plausible", "power_sign >= 0 OR fueltech = 'battery'"),
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def count_rule_violations(
    raw: DataFrame, fueltechs: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count the rows that violate each of `POWER_RULES`, per source file.

    Rows are pre-aggregated by the few attributes the rules check, so the region and fuel lookups
    are joined to a summary instead of the full table.
    """
    grouped_counts = (
        readings.cast_readings(raw, POWER)
        .groupBy(
            "source_file",
            *POWER.series,
            F.col("market_time").isNotNull().alias("readable"),
            F.signum("power_mw").alias("power_sign"),
        )
        .count()
    )
    known_regions = regions.selectExpr(
        "network_region", "true AS region_listed"
    ).distinct()
    known_fuels = fueltechs.selectExpr("fueltech", "true AS fueltech_listed").distinct()
    rule_inputs = grouped_counts.join(known_regions, "network_region", "left").join(
        known_fuels, "fueltech", "left"
    )
    return evaluate_expectations(
        rule_inputs, POWER_RULES, by=["source_file"], weight="count"
    ).selectExpr(
        "source_file",
        "expectation AS rule_name",
        "passed + failed AS checked",
        "failed AS violations",
        "met",
    )


def summarise_loaded_files(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the total and valid row counts and the sum of the first measure for each source file."""
    return (
        readings.cast_readings(raw, dataset)
        .groupBy("source_file")
        .agg(
            F.lit(dataset.name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.count_if(readings.is_valid_reading(dataset)).alias("usable_rows"),
            F.sum(dataset.measures[0]).alias("value_sum"),
        )
    )


def profile_regions(raw: DataFrame) -> DataFrame:
    """Profile volume, nulls, time range, duplicates and revisions per raw region, including null and empty ones."""
    per_file = raw.groupBy("network_region", "source_file").agg(
        F.count("*").alias("row_count"),
        F.lit(1).alias("files"),
        F.count_if(finite("power").isNull()).alias("null_power"),
    )
    per_fuel = (
        readings.by_region_day(readings.get_valid_rows(raw, POWER), raw.count())
        .groupBy(*POWER.key, "market_day")
        .agg(
            F.count("*").alias("copies"),
            (F.min("power_mw") < F.max("power_mw")).alias("revised"),
        )
        .groupBy(*POWER.series)
        .agg(
            F.sum("copies").alias("usable_rows"),
            F.lit(1).alias("fuels"),
            F.count("*").alias("reading_keys"),
            F.count_if(F.col("copies") > 1).alias("repeated_keys"),
            F.count_if("revised").alias("revised_keys"),
            F.min("market_time").alias("first_time"),
            F.max("market_time").alias("last_time"),
        )
    )
    count_columns = per_file.columns[2:] + per_fuel.columns[2:-2]
    return (
        union_by_name([per_file, per_fuel])
        .groupBy("network_region")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct readings and hours per region and month.

    Only fixed-size sketches are shuffled, so duplicates can be monitored without deduplicating.
    """

    def estimate_cardinality(value: Column) -> Column:
        sketch = F.hll_sketch_agg(value, _SKETCH_BITS)
        # A self-union removes the dependence on insertion order, so equal sets always get equal estimates.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        readings.get_valid_rows(raw, POWER)
        .groupBy("network_region", month_of("market_time").alias("market_month"))
        .agg(
            F.count("*").alias("usable_rows"),
            estimate_cardinality(F.xxhash64("fueltech", "market_time")).alias(
                "approx_readings"
            ),
            estimate_cardinality(F.xxhash64(floor_hour("market_time"))).alias(
                "approx_hours"
            ),
        )
    )


def series_gaps(current_power: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with no power value in each series, excluding leading and trailing runs.

    `null_hours` counts the hours in a gap that were delivered with only null values. Each day is first
    aggregated to hourly bitmasks, so the interior hours of runs with values don't need to be sorted.
    """
    hour_bit = "shiftleft(1, hour(market_time))"
    interior_mask = "(present & shiftleft(present, 1) & shiftright(present, 1))"
    boundary_and_null_hours = (
        current_power.groupBy(*POWER.series, readings.market_day(current_power))
        .agg(
            F.expr(f"bit_or({hour_bit}) AS delivered"),
            F.expr(f"bit_or(if(power_mw IS NULL, 0, {hour_bit})) AS present"),
        )
        # The daily rows are read twice below. Reusing this shuffle avoids sorting all the readings again.
        .repartition(*POWER.series, month_of("market_day"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .filter(f"getbit(delivered & ~{interior_mask}, hour) = 1")
        .selectExpr(
            *POWER.series,
            "CAST(market_day AS timestamp_ntz) + INTERVAL 1 HOUR * hour AS market_hour",
            "if(getbit(present, hour) = 1, market_hour, NULL) AS present_hour",
            "getbit(present & shiftleft(present, 1), hour) = 1 AS continues_run",
        )
    )
    return (
        with_prefix_max(
            boundary_and_null_hours,
            POWER.series,
            month_of("market_hour"),
            ["market_hour"],
            "present_hour",
        )
        .withColumn("gap_start", F.col("max_before") + hours(1))
        .filter(
            "NOT continues_run AND gap_start IS NOT NULL AND NOT gap_start <=> present_hour"
        )
        .groupBy(*POWER.series, "gap_start")
        .agg(
            F.max("present_hour").alias("gap_end"),
            hours_between("gap_start", F.max("present_hour")).alias("missing_hours"),
            F.count_if(F.col("present_hour").isNull()).alias("null_hours"),
        )
        .filter("gap_end IS NOT NULL")
    )


def split_gaps_by_day(gaps: DataFrame) -> DataFrame:
    """Split each gap from `series_gaps` into one row per `market_day`, with that day's `missing_hours`."""
    epoch_days = F.sequence(
        F.unix_date(day_of("gap_start")),
        F.unix_date(day_of(F.col("gap_end") - hours(1))),
    )
    day_start = F.col("market_day").cast("timestamp_ntz")
    overlap_hours = hours_between(
        F.greatest("gap_start", day_start), F.least("gap_end", day_start + hours(24))
    )
    daily_gaps = gaps.withColumn(
        "market_day", F.explode(F.transform(epoch_days, F.date_from_unix_date))
    )
    return daily_gaps.withColumn("missing_hours", overlap_hours)


def build_backfill_ranges(
    daily_gaps: DataFrame, group_col: str, max_days: int = MAX_CHUNK_DAYS
) -> DataFrame:
    """Merge `split_gaps_by_day` rows into the fewest ranges of up to `max_days` consecutive days per `group_col`.

    `range_start` and `range_end` are midnights in market time, as backfill requests expect.
    """
    day_start = F.date_from_unix_date("day").cast("timestamp_ntz")
    # With one row per group and day, each window partition is bounded by the number of days.
    day_window = Window.partitionBy(group_col).orderBy("day")
    is_run_start = ~F.lag("day").over(day_window).eqNullSafe(F.col("day") - 1)
    return (
        daily_gaps.groupBy(group_col, F.unix_date("market_day").alias("day"))
        .agg(F.sum("missing_hours").alias("missing_hours"))
        .withColumn("opening", F.when(is_run_start, F.col("day")))
        .withColumn("run", F.max("opening").over(day_window))
        .groupBy(group_col, "run", F.expr(f"(day - run) div {max_days:d} AS part"))
        .agg(
            F.min(day_start).alias("range_start"),
            (F.max(day_start) + hours(24)).alias("range_end"),
            F.count("*").alias("days"),
            F.sum("missing_hours").alias("missing_series_hours"),
        )
        .drop("run", "part")
    )
