"""Cleaning small-scale installation records by postcode, technology and month.

Installations are counted only once approved, which can take a year. Each release therefore restates
recent months, and the latest months are still undercounted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.market_time import month_number, month_of
from gridlake.functions.values import finite, rounded
from gridlake.operators.selection import get_latest_records
from gridlake.runtime.tasks import (
    ROWS_PER_TASK,
    configure_scan_partitions,
    estimate_partition_count,
)

PROVISIONAL_MONTHS = 12

KEY = ("postcode", "technology", "install_month")
PRECEDENCE = ("release_date", "capacity_kw", "installs", "edition", "source_file")

_HAS_REQUIRED_KEYS = "postcode IS NOT NULL AND install_month IS NOT NULL"


def figures(raw: DataFrame) -> DataFrame:
    """Return valid records from all releases, with `install_month` truncated to the first of the month."""
    return raw.filter(_HAS_REQUIRED_KEYS).withColumns(
        {
            "install_month": month_of("install_month"),
            "capacity_kw": finite("capacity_kw"),
        }
    )


def unusable(raw: DataFrame) -> DataFrame:
    """Return rows missing a postcode or install month, each with a rejection `reason`."""
    reason = "if(postcode IS NULL, 'no_postcode', 'no_install_month') AS reason"
    return raw.filter(f"NOT ({_HAS_REQUIRED_KEYS})").selectExpr("*", reason)


def with_age(df: DataFrame, month_col: str, raw: DataFrame) -> DataFrame:
    """Add `age_months`, the age of `month_col` at the latest release in `raw`, and a `provisional` flag."""
    latest_release_month = raw.agg(month_number(F.max("release_date"))).scalar()
    return df.withColumn(
        "age_months", latest_release_month - month_number(month_col)
    ).withColumn("provisional", F.col("age_months") <= PROVISIONAL_MONTHS)


def current(raw: DataFrame) -> DataFrame:
    """Return the latest record per key, with its age and the number of `releases` that reported it.

    Rows are first repartitioned by postcode and technology, so sums across months need no further
    shuffle. The partition count is left to Spark only when all rows would fit in a single task.
    """
    spark, row_count = raw.sparkSession, raw.count()
    configure_scan_partitions(spark, row_count)
    partition_args = (
        [estimate_partition_count(spark, row_count)]
        if row_count > ROWS_PER_TASK
        else []
    )
    partitioned = figures(raw).repartition(*partition_args, "postcode", "technology")
    # There are only a few releases a year, so the set stays small.
    release_count = F.size(F.collect_set("release_date")).cast("long").alias("releases")
    return with_age(
        get_latest_records(partitioned, KEY, PRECEDENCE, release_count),
        "install_month",
        raw,
    )


def solar_capacity(current_installations: DataFrame) -> DataFrame:
    """Return the total rooftop solar `capacity_kw` for each postcode with a reported capacity."""
    return (
        current_installations.filter("technology = 'solar' AND capacity_kw IS NOT NULL")
        .groupBy("postcode")
        .agg(rounded(F.sum("capacity_kw")).alias("capacity_kw"))
    )
