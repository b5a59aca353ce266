"""Fill gaps in the cleaned power table from saved API responses. Values are never imputed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.audit.readings import (
    build_backfill_ranges,
    split_gaps_by_day,
    series_gaps,
)
from gridlake.cleaning import readings
from gridlake.functions.market_time import day_of, floor_hour, market_to_utc
from gridlake.functions.values import or_zero, rounded
from gridlake.ingest import responses
from gridlake.ingest.chunks import MAX_CHUNK_DAYS
from gridlake.jobs import tables
from gridlake.jobs.run_log import logged_run
from gridlake.operators.selection import days_in, get_latest_records
from gridlake.runtime.storage import materialize
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.datasets import POWER
from gridlake.sources.lakehouse import Lakehouse

# The `source_file` of a recovered reading is this prefix followed by its response ID.
REPLY_SOURCE_PREFIX = "response:"

_GAP_KEY = [*POWER.series, "gap_start"]


def repair_power_gaps(
    lake: Lakehouse, api_responses: DataFrame, network_regions: DataFrame
) -> DataFrame:
    """Fill gaps with readings from the responses for each region's network, and return a summary per gap.

    Overwrites the backfill requests table with the days that still have missing hours. Gap detection
    ignores readings from earlier repairs, so rerunning produces the same summary and tables.
    """
    cleaned_table = tables.CLEANED[POWER]
    with logged_run(lake, "repair_power_gaps") as run:
        is_from_file = ~F.col("source_file").startswith(REPLY_SOURCE_PREFIX)
        read_file_readings = partial(
            lake.read, cleaned_table, narrow=lambda df: df.filter(is_from_file)
        )
        daily_gaps = materialize(
            split_gaps_by_day(
                series_gaps(read_file_readings()).join(
                    network_regions, "network_region", "left"
                )
            )
        )
        recovered_df = materialize(_recover_readings(daily_gaps, api_responses))
        daily_summary = materialize(_summarise_repairs_by_day(daily_gaps, recovered_df))
        upsert_df = _to_cleaned_rows(
            recovered_df, read_file_readings(days_in(recovered_df, "market_time"))
        )
        run.rows_out, _, run.rows_in = run_concurrently(
            lake.spark,
            [
                partial(lake.write_load, cleaned_table, upsert_df, "gap_repair"),
                partial(
                    lake.overwrite,
                    tables.BACKFILL_REQUESTS,
                    _build_backfill_requests(daily_summary),
                ),
                recovered_df.count,
            ],
        )
    sum_columns = (
        "recovered_readings",
        "repaired_hours",
        "open_hours",
        "recovered_mwh",
    )
    return daily_summary.groupBy(*_GAP_KEY, "gap_end", "network_code").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def _recover_readings(daily_gaps: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Return the latest non-null reading for each timestamp in a gap. A series has at most 12 gaps per day."""
    records = responses.power_records(
        api_responses, by=["response_id", "network_code", "fetched_utc"]
    )
    candidates = readings.cast_readings(records, POWER).filter(
        "power_mw IS NOT NULL AND market_time IS NOT NULL"
    )
    return (
        get_latest_records(
            candidates,
            [*POWER.key, "network_code"],
            ["fetched_utc", "response_id", "power_mw"],
        )
        .withColumn("market_day", day_of("market_time"))
        .join(daily_gaps, [*POWER.series, "network_code", "market_day"])
        .filter("gap_start <= market_time AND market_time < gap_end")
    )


def _summarise_repairs_by_day(
    daily_gaps: DataFrame, recovered_df: DataFrame
) -> DataFrame:
    repair_stats = (
        recovered_df.groupBy(*_GAP_KEY, "market_day", floor_hour("market_time"))
        .agg(
            F.count("*").alias("readings"), rounded(F.avg("power_mw")).alias("power_mw")
        )
        .groupBy(*_GAP_KEY, "market_day")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("hours"),
            F.sum("power_mw").alias("recovered_mwh"),
        )
    )
    return daily_gaps.join(repair_stats, [*_GAP_KEY, "market_day"], "left").withColumns(
        {
            "recovered_readings": or_zero("readings"),
            "repaired_hours": or_zero("hours"),
            "open_hours": F.col("missing_hours") - or_zero("hours"),
        }
    )


def _to_cleaned_rows(recovered_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add the cleaned table's columns. `landed_utc` is the fetch time, advanced if needed to supersede a null reading."""
    null_readings = existing_df.filter("power_mw IS NULL").selectExpr(
        *POWER.key, "landed_utc AS null_landed_utc"
    )
    return recovered_df.join(null_readings, list(POWER.key), "left").withColumns(
        {
            "interval_utc": market_to_utc("market_time"),
            "source_file": F.concat(
                F.lit(REPLY_SOURCE_PREFIX), F.col("response_id").cast("string")
            ),
            "versions": F.lit(None),
            "landed_utc": F.expr(
                "greatest(fetched_utc, null_landed_utc + INTERVAL 1 MICROSECOND)"
            ),
        }
    )


def _build_backfill_requests(daily_summary: DataFrame) -> DataFrame:
    ranges = build_backfill_ranges(
        daily_summary.filter("open_hours > 0 AND network_code IS NOT NULL"),
        "network_code",
    )
    return ranges.withColumns(
        {
            "request_id": F.xxhash64("network_code", "range_start", "range_end"),
            "run_kind": F.lit("backfill"),
            "max_days": F.lit(MAX_CHUNK_DAYS),
        }
    )
