"""Queries that build a layer in a temporary lakehouse and read back the resulting table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlake.cleaning import readings
from gridlake.functions.values import finite
from gridlake.jobs import refresh, repair, silver, tables
from gridlake.operators.expectations import Expectation
from gridlake.plans.market import Market
from gridlake.runtime.storage import materialize, create_scratch_folder
from gridlake.runtime.tasks import run_concurrently
from gridlake.semantic import views
from gridlake.sources.datasets import DEMAND, POWER, Dataset
from gridlake.sources.lakehouse import Lakehouse, Table

CHECKED_DEMAND = Table(
    "bronze",
    "region_demand_checked",
    "Raw demand rows that name their region, with units in the column names.",
    """interval_text string, network_region string, demand_mw double, demand_gross_mw double,
    source_file string, landed_utc timestamp_ntz""",
)

DEMAND_EXPECTATIONS = (
    Expectation("source_known", "source_file IS NOT NULL", "fail"),
    Expectation("region_present", "network_region != ''", "drop"),
    Expectation("gross_covers_demand", "demand_gross_mw >= demand_mw", "warn"),
)


def silver_power_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver power table: typed, converted to market time and deduplicated."""
    return _build_cleaned_readings(Market(spark, data_dir), POWER)


def silver_demand_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver demand table: typed, converted to market time and deduplicated."""
    return _build_cleaned_readings(Market(spark, data_dir), DEMAND)


def _build_cleaned_readings(market: Market, dataset: Dataset) -> DataFrame:
    lake = Lakehouse.temporary(market.spark)
    silver.build_readings(lake, dataset, market.raw(dataset))
    return lake.read(tables.CLEANED[dataset]).drop("landed_utc")


def silver_weather_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver weather tables and join each observation to its station's canonical position."""
    lake = Lakehouse.temporary(spark)
    silver.build_weather(lake, Market(spark, data_dir).table("weather_obs"))
    observations = lake.read(tables.OBSERVATIONS).drop("lon", "lat")
    return observations.join(lake.read(tables.STATIONS), "station_id", "left")


def silver_installations_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver installations table: the latest record per postcode, technology and month."""
    lake = Lakehouse.temporary(spark)
    silver.build_installations(lake, Market(spark, data_dir).table("installations"))
    return lake.read(tables.INSTALLATIONS)


def silver_boundaries_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ring count, bounding box and size of each area's latest valid geometry."""
    lake = Lakehouse.temporary(spark)
    silver.build_boundaries(lake, Market(spark, data_dir).table("boundaries"))
    return lake.read(tables.BOUNDARIES).drop("rings")


def power_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver power gaps from saved API responses and report what is filled and still missing per gap."""
    market = Market(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    current_df = readings.current_by_day(market.raw(POWER), POWER, by_time=True)
    lake.overwrite(tables.CLEANED[POWER], current_df, by_time=True)
    return repair.repair_power_gaps(
        lake, market.table("api_responses"), market.table("network_regions")
    )


def rebuild_from_empty_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from saved API responses and return the gold daily energy table."""
    lake = Lakehouse.temporary(spark)
    refresh.rebuild(
        lake,
        Market(spark, data_dir).table("api_responses"),
        create_scratch_folder(spark, "landing"),
    )
    return lake.read(tables.DAILY_ENERGY)
