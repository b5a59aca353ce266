"""Cleaning power and demand readings.

Raw tables keep every line ever landed. Overlapping extracts duplicate readings, later files revise
them, and the same instant may appear with different UTC offsets. A reading is keyed by its series
and instant, and the most recently landed version is current, even if its value is null.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import (
    day_of,
    floor_hour,
    market_to_utc,
    parse_interval,
    utc_literal,
)
from gridlake.functions.values import with_pushdown_barrier, finite, non_empty, rounded
from gridlake.operators.selection import get_latest_records, union_by_name
from gridlake.runtime.tasks import configure_scan_partitions, estimate_partition_count
from gridlake.sources.datasets import REGION_KEY, REGION_DAY_KEY, Dataset

# Maximum number of landing-time ties to inline in a query plan. Above this, file names are compared for all readings.
MOST_LISTED_TIES = 10_000


def cast_readings(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Add `market_time` (null if unparseable) and the measure columns (null if not finite) to raw rows."""
    market_time = with_pushdown_barrier(parse_interval("interval_text")).alias(
        "market_time"
    )
    measures = zip(dataset.values, dataset.measures, strict=True)
    return raw.select(
        "*", market_time, *(finite(value).alias(name) for value, name in measures)
    )


def is_valid_reading(dataset: Dataset) -> Column:
    """Return whether a `cast_readings` row has a valid timestamp and non-empty series keys. Never null."""
    key_checks = (
        f"{column} IS NOT NULL AND {column} != ''" for column in dataset.series
    )
    return F.expr(" AND ".join(["market_time IS NOT NULL", *key_checks]))


def get_valid_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast raw rows and return all versions of each valid reading."""
    versions = cast_readings(raw, dataset).filter(is_valid_reading(dataset))
    return versions.select(*dataset.key, *dataset.precedence)


def unusable(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the raw rows rejected by `get_valid_rows`, unchanged, each with the first `reason` that applies."""
    reasons = [F.when(F.col("market_time").isNull(), "unreadable_interval")]
    reasons += [
        F.when(non_empty(column).isNull(), f"no_{column}") for column in dataset.series
    ]
    rejected = cast_readings(raw, dataset).filter(~is_valid_reading(dataset))
    return rejected.select(*raw.columns, F.coalesce(*reasons).alias("reason"))


def current(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest version of each reading, with market and UTC timestamps and a `versions` count."""
    version_count = F.count("*").alias("versions")
    latest = get_latest_records(
        get_valid_rows(raw, dataset), dataset.key, dataset.precedence, version_count
    )
    return latest.withColumn("interval_utc", market_to_utc("market_time"))


def by_region_day(readings: DataFrame, rows: int, by_time: bool = False) -> DataFrame:
    """Add `market_day` and repartition by region and day, with enough partitions for the row count `rows`.

    A day's rows mostly arrive together and so compress well, and later aggregations within a region
    and day need no further shuffle. `by_time` range-partitions by day, which suits a table laid out
    by date but costs an extra scan.
    """
    configure_scan_partitions(readings.sparkSession, rows)
    with_day = readings.withColumn("market_day", day_of("market_time"))
    num_partitions = estimate_partition_count(readings.sparkSession, rows)
    if by_time:
        return with_day.repartitionByRange(
            num_partitions, "market_day", "network_region"
        )
    return with_day.repartition(num_partitions, *REGION_DAY_KEY)


def market_day(readings: DataFrame) -> Column:
    """Return the day to group by. Spark can reuse `by_region_day` partitioning only through the existing column."""
    return (
        F.col("market_day")
        if "market_day" in readings.columns
        else day_of("market_time").alias("market_day")
    )


def current_by_day(
    raw: DataFrame, dataset: Dataset, by_time: bool = False
) -> DataFrame:
    """Like `current`, but apply `by_region_day` first so that no task sorts all the rows of its input files."""
    # Columns that vary from row to row compress best when adjacent.
    versions = get_valid_rows(raw, dataset).select(*dataset.precedence, *dataset.key)
    partitioned = by_region_day(versions, raw.count(), by_time)
    latest = get_latest_records(
        partitioned,
        [*dataset.key, "market_day"],
        dataset.precedence,
        F.count("*").alias("versions"),
    )
    return latest.withColumn("interval_utc", market_to_utc("market_time"))


def source_file_tiebreaker(raw: DataFrame) -> Column:
    """Return `source_file` as a version tiebreaker where several files for a region landed at the same time.

    It is null elsewhere. Hash collisions are harmless: they only retain file names that aren't needed.
    """
    landing_hash = F.xxhash64("landed_utc", *REGION_KEY)
    files = raw.select(landing_hash.alias("landing"), "source_file").distinct()
    ties = (
        files.groupBy("landing").count().filter("count > 1").take(MOST_LISTED_TIES + 1)
    )
    if len(ties) > MOST_LISTED_TIES:
        return F.col("source_file")
    return F.when(
        landing_hash.isin([tie.landing for tie in ties]), F.col("source_file")
    )


def get_current_values_by_day(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the result of `current_by_day` without `source_file`.

    The file name is the widest column, and compresses in a shuffle only when a file's rows are contiguous.
    """
    return current_by_day(
        raw.withColumn("source_file", source_file_tiebreaker(raw)), dataset
    ).drop("source_file")


def build_upsert_rows(batch: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest version of each reading in a `get_valid_rows` batch, to upsert into the cleaned table.

    `versions` is null because a count would not be idempotent on replay. Rows are range-partitioned by
    time. Each series' rows for a day stay contiguous, which compresses well when overlapping loads are merged.
    """
    partitioned = by_region_day(batch, batch.count(), by_time=True)
    latest = get_latest_records(
        partitioned, [*dataset.series, "market_day", "market_time"], dataset.precedence
    ).drop("market_day")
    return latest.withColumns(
        {"interval_utc": market_to_utc("market_time"), "versions": F.lit(None)}
    )


def classify_merge_outcomes(
    existing: DataFrame, batch: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the keys a batch would upsert, with `outcome`: inserted, updated, or confirmed if values are unchanged."""
    version = F.struct(*dataset.precedence)
    merge_inputs = [
        existing.select(*dataset.key, version.alias("old")),
        batch.select(*dataset.key, version.alias("new")),
    ]
    same_values = " AND ".join(
        f"old.{name} <=> new.{name}" for name in dataset.measures
    )
    return (
        union_by_name(merge_inputs)
        .groupBy(*dataset.key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("old IS NULL OR new > old")
        .selectExpr(
            *dataset.key,
            f"""CASE WHEN old IS NULL THEN 'inserted' WHEN {same_values} THEN 'confirmed'
                ELSE 'updated' END AS outcome""",
        )
    )


def aggregate_hourly(
    readings: DataFrame, dataset: Dataset, *extra_aggs: Column
) -> DataFrame:
    """Aggregate current readings of any grain to one row per series and `market_hour`, with its `market_day`.

    Each measure is averaged over its own non-null readings, so an hourly MW value also equals MWh.
    """
    means = [rounded(F.avg(name)).alias(name) for name in dataset.measures]
    hour = floor_hour("market_time").alias("market_hour")
    return readings.groupBy(*dataset.series, market_day(readings), hour).agg(
        *means, *extra_aggs
    )


def build_version_history(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Build an SCD Type 2 history of each reading's values, with half-open UTC validity intervals.

    Rows are deduplicated first, so a window partition holds only one row per landing time.
    """
    deduplicated = get_latest_records(
        get_valid_rows(raw, dataset),
        [*dataset.key, "landed_utc"],
        dataset.precedence[1:],
    )
    version_window = Window.partitionBy(*dataset.key).orderBy("landed_utc")
    values = F.struct(*dataset.measures)
    return (
        deduplicated.withColumn(
            "unchanged", values.eqNullSafe(F.lag(values).over(version_window))
        )
        .filter("NOT unchanged")
        .select(
            *dataset.series,
            "market_time",
            F.row_number().over(version_window).alias("version_no"),
            *dataset.measures,
            F.col("landed_utc").alias("valid_from_utc"),
            F.lead("landed_utc").over(version_window).alias("valid_to_utc"),
        )
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the `build_version_history` rows that were valid at `timestamp`, which is UTC by default."""
    as_of_utc = utc_literal(timestamp)
    valid_to = F.col("valid_to_utc")
    return history.filter(
        (F.col("valid_from_utc") <= as_of_utc)
        & (valid_to.isNull() | (as_of_utc < valid_to))
    )
