"""Plan pulls: the date ranges to request and the output paths for their responses.

A plan has one row per range, with `date_start`, `date_end` and one `<dataset>_path` per dataset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import (
    date_stamp,
    run_stamp,
    trailing_window,
    utc_to_market,
)
from gridlake.functions.values import with_pushdown_barrier
from gridlake.operators.sequences import merge_spans
from gridlake.sources.datasets import DATASETS, dataset_of

# The maximum range, in days, that the service returns per call at hourly grain.
MAX_CHUNK_DAYS = 32
RECENT_DAYS = 7

PATH_COLUMNS = [f"{dataset.name}_path" for dataset in DATASETS]


def plan_recent_windows(requests: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Plan the trailing window for each `recent` request. File names include the run timestamp,
    so runs never overwrite each other."""
    start, end = trailing_window("requested_utc", days)
    return requests.filter("run_kind = 'recent'").select(
        "request_id",
        "network_code",
        start.alias("date_start"),
        end.alias("date_end"),
        *_build_path_columns("recent", run_stamp(utc_to_market("requested_utc"))),
    )


def plan_backfill_chunks(requests: DataFrame) -> DataFrame:
    """Split each `backfill` request's range into contiguous half-open chunks of up to `max_days`.

    File names use only the chunk's dates, so a rerun can detect existing files. An unbounded,
    empty or reversed range, or a chunk length below one day, produces no chunks.
    """
    return (
        requests.filter("run_kind = 'backfill' AND range_start < range_end")
        .withColumn("days", F.coalesce("max_days", F.lit(MAX_CHUNK_DAYS)))
        .filter("days >= 1")
        # Cap the step at the range length to avoid timestamp overflow; the chunks are unchanged.
        .selectExpr(
            "*",
            "least(days, (range_end - range_start) div INTERVAL 1 DAY + 1) AS step_days",
        )
        .selectExpr("*", "INTERVAL 1 DAY * step_days AS step")
        .selectExpr(
            "*",
            "explode(sequence(0, int((range_end - range_start - INTERVAL 1 MICROSECOND) div step)))"
            " AS steps",
        )
        .selectExpr(
            "request_id",
            "network_code",
            "steps + 1 AS chunk_no",
            "range_start + step * steps AS date_start",
            "least(range_start + step * (steps + 1), range_end) AS date_end",
        )
        .select(
            "*",
            *_build_path_columns(
                "backfill",
                F.concat_ws("_", date_stamp("date_start"), date_stamp("date_end")),
            ),
        )
    )


def _build_path_columns(folder: str, suffix: Column) -> list[Column]:
    return [
        F.concat(
            "network_code", F.lit(f"/{folder}/{d.file_prefix}_"), suffix, F.lit(".csv")
        ).alias(path_col)
        for d, path_col in zip(DATASETS, PATH_COLUMNS, strict=True)
    ]


def get_planned_paths(plan: DataFrame) -> DataFrame:
    """Return the distinct paths in a plan as `file_path`."""
    return plan.select(F.explode(F.array(*PATH_COLUMNS)).alias("file_path")).distinct()


def with_landing_state(plan: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Add a `state` column indicating whether all (`done`), some (`half`) or none (`missing`) of a
    range's files appear in the `file_path` column of `landed_files`."""
    landed_paths = landed_files.select("file_path").distinct()
    joined = plan
    for path_col in PATH_COLUMNS:
        joined = joined.join(
            landed_paths.selectExpr(f"file_path AS {path_col}", f"1 AS has_{path_col}"),
            path_col,
            "left",
        )
    count_sql = " + ".join(f"coalesce(has_{path_col}, 0)" for path_col in PATH_COLUMNS)
    state_sql = f"CASE {count_sql} WHEN {len(PATH_COLUMNS)} THEN 'done' WHEN 0 THEN 'missing' ELSE 'half' END"
    return joined.selectExpr(*plan.columns, f"{state_sql} AS state")


def compute_backfill_coverage(files: DataFrame) -> DataFrame:
    """Compute contiguous date spans per network and dataset from backfill file names, with the
    number of overlapping days and the gap in days to the next span."""
    prefixes = "|".join(dataset.file_prefix for dataset in DATASETS)
    path_pattern = (
        rf"\A([^/]+)/backfill/(?:{prefixes})_((?!0000)\d{{8}})_(\d{{8}})\.csv\z"
    )

    def extract_date(group: int) -> Column:
        digits = F.regexp_extract("file_path", path_pattern, group)
        return F.regexp_replace(digits, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")

    parsed_path = F.struct(
        F.regexp_extract("file_path", path_pattern, 1).alias("network_code"),
        dataset_of("file_path").alias("dataset"),
        extract_date(2).alias("span_start"),
        extract_date(3).alias("span_end"),
    )
    series_key = ["network_code", "dataset"]
    span_days = F.datediff("span_end", "span_start")
    # Pre-aggregate to one row per start date to bound the size of the window partitions sorted below.
    spans_by_start = (
        files.select("file_path")
        .distinct()
        .select(with_pushdown_barrier(parsed_path).alias("name"))
        .select("name.*")
        .filter("span_start < span_end")
        .groupBy(*series_key, "span_start")
        .agg(
            F.max("span_end").alias("span_end"),
            F.count("*").alias("files"),
            F.sum(span_days).alias("days"),
        )
    )
    totals = [F.sum("files").alias("files"), F.sum("days").alias("days")]
    next_start = F.lead("span_start").over(
        Window.partitionBy(*series_key).orderBy("span_start")
    )
    return merge_spans(
        spans_by_start, series_key, "span_start", "span_end", *totals
    ).select(
        *series_key,
        "span_start",
        "span_end",
        "files",
        (F.col("days") - span_days).alias("overlap_days"),
        F.datediff(next_start, "span_end").alias("gap_days"),
    )
