"""Audit queries on landed files, raw tables and job run history."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.audit import files, readings, runs
from gridlake.plans.market import Market
from gridlake.sources.datasets import DATASETS, POWER


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file's header and values conform to the declared schema."""
    return files.detect_schema_drift(Market(spark, data_dir).table("landed_lines"))


def drifted_file_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from files with header drift, mapping columns by name to avoid misalignment."""
    return files.recover_drifted_rows(Market(spark, data_dir).table("landed_lines"))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's data line count with its row count in the raw table to detect data loss."""
    market = Market(spark, data_dir)
    raw_tables = {dataset: market.raw(dataset) for dataset in DATASETS}
    return files.reconcile_row_counts(market.table("landed_lines"), raw_tables)


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the raw power table, per source file and rule."""
    market = Market(spark, data_dir)
    regions = (
        market.table("boundaries")
        .filter("layer = 'region'")
        .selectExpr("area_code AS network_region")
    )
    return readings.count_rule_violations(
        market.raw(POWER), market.table("fueltechs"), regions
    )


def bronze_power_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw power table per region: size, nulls, time range, duplicates and revisions."""
    return readings.profile_regions(Market(spark, data_dir).raw(POWER))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reading and hour counts in the raw power table, per region and month."""
    return readings.estimate_distinct_counts(Market(spark, data_dir).raw(POWER))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing hours in each power series."""
    return readings.series_gaps(Market(spark, data_dir).power_values)


def gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the backfill date ranges needed to fill the gaps in each region's power series."""
    return readings.build_backfill_ranges(
        readings.split_gaps_by_day(series_gaps(spark, data_dir)), "network_region"
    )


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each job's failures, failure streaks, durations and successful runs with low output volume."""
    return runs.summarise_job_health(Market(spark, data_dir).table("run_log"))
