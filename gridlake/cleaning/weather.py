"""Cleaning weather station observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.geo import is_located
from gridlake.functions.market_time import day_of, floor_hour, utc_to_market
from gridlake.functions.values import finite, rounded
from gridlake.operators.selection import get_latest_records
from gridlake.runtime.tasks import configure_scan_partitions, estimate_partition_count

# The physically plausible minimum and maximum of each variable.
VALID_RANGES = {"temp_c": (-60, 60), "cloud_pct": (0, 100), "irradiance_wm2": (0, 1500)}
VARIABLES = tuple(VALID_RANGES)

KEY = ("observed_utc", "station_id")
PRECEDENCE = ("received_utc", *VARIABLES, "network_region", "lon", "lat")
_STATION_DAY = ("station_id", "_day")


def _repartition_by_station_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add `_day` and repartition by station and day for good compression, scaling partitions to the row count."""
    spark, row_count = df.sparkSession, df.count()
    configure_scan_partitions(spark, row_count)
    return df.withColumn("_day", day_of(time_col)).repartition(
        estimate_partition_count(spark, row_count), *_STATION_DAY
    )


def get_latest_observations(raw: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Return the latest version of each observation, before range checks, with a `versions` count."""
    finite_columns = {column: finite(column) for column in (*VARIABLES, "lon", "lat")}
    latest = get_latest_records(
        raw.withColumns(finite_columns), key, PRECEDENCE, F.count("*").alias("versions")
    )
    return latest.select(*KEY, *PRECEDENCE, "versions")


def with_market_time(observations: DataFrame) -> DataFrame:
    return observations.withColumn("market_time", utc_to_market("observed_utc"))


def nullify_out_of_range(observations: DataFrame) -> DataFrame:
    """Replace values outside `VALID_RANGES` with null."""
    values = {
        name: F.when(F.col(name).between(low, high), F.col(name))
        for name, (low, high) in VALID_RANGES.items()
    }
    return observations.withColumns(values)


def current(raw: DataFrame) -> DataFrame:
    """Return the latest row per station and time. A correction replaces the whole row, even with invalid values."""
    partitioned = _repartition_by_station_day(raw, "observed_utc")
    return with_market_time(
        nullify_out_of_range(
            get_latest_observations(partitioned, [*_STATION_DAY, "observed_utc"])
        )
    )


def get_latest_station_positions(observations: DataFrame) -> DataFrame:
    """Return each station's `lon` and `lat` from its latest current observation with valid coordinates."""
    return (
        observations.filter(is_located())
        .groupBy("station_id")
        .agg(*(F.max_by(axis, "observed_utc").alias(axis) for axis in ("lon", "lat")))
    )


def region_weather(observations: DataFrame) -> DataFrame:
    """Average each variable per region and `market_hour`."""
    return (
        observations.filter("network_region IS NOT NULL")
        .groupBy("network_region", floor_hour("market_time").alias("market_hour"))
        .agg(*(rounded(F.avg(name)).alias(name) for name in VARIABLES))
    )


def aggregate_station_hours(
    observations: DataFrame, variables: Sequence[str] = ("temp_c",)
) -> DataFrame:
    """Average each of the `variables` per station and `market_hour`, omitting hours where all are null."""
    values = observations.select(
        "station_id", floor_hour("market_time").alias("market_hour"), *variables
    )
    return (
        _repartition_by_station_day(values, "market_hour")
        .filter(F.coalesce(*variables).isNotNull())
        .groupBy(*_STATION_DAY, "market_hour")
        .agg(*(F.avg(variable).alias(variable) for variable in variables))
        .drop("_day")
    )
