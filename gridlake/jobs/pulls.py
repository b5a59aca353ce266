"""Ingest power and demand data from the market API into the landing folder.

Requests and chunks are DataFrame rows, so a single run handles any number of networks and date
ranges. A range is written only if the API calls for both datasets succeed, keeping them in sync.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.market_time import MARKET_ZONE, time_literal, utc_literal
from gridlake.functions.values import or_zero
from gridlake.ingest import chunks, responses
from gridlake.operators.selection import get_latest_records, union_by_name
from gridlake.runtime.storage import materialize
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.datasets import DATASETS
from gridlake.sources.landing import LandingFolder
from gridlake.sources.service import MarketService

log = logging.getLogger(__name__)

_HAS_RESPONSE = f"{DATASETS[0].name}_response IS NOT NULL"


def build_recent_requests(
    spark: SparkSession, networks: Sequence[str], run_time: datetime | None = None
) -> DataFrame:
    """Build one `recent` request per network. `run_time` defaults to now; naive values are market time."""
    run_time = run_time or datetime.now(UTC)
    aware_run_time = (
        run_time if run_time.tzinfo else run_time.replace(tzinfo=MARKET_ZONE)
    )
    return _build_requests(spark, networks, "recent").withColumn(
        "requested_utc", utc_literal(aware_run_time)
    )


def build_backfill_requests(
    spark: SparkSession,
    networks: Sequence[str],
    start: datetime,
    end: datetime,
    max_days: int = chunks.MAX_CHUNK_DAYS,
) -> DataFrame:
    """Build one `backfill` request per network from `start` up to `end`, in market time."""
    if max_days < 1:
        raise ValueError(f"a chunk must be at least one day long, got {max_days}")
    return _build_requests(spark, networks, "backfill").withColumns(
        {
            "range_start": time_literal(start),
            "range_end": time_literal(end),
            "max_days": F.lit(max_days),
        }
    )


def _build_requests(
    spark: SparkSession, networks: Sequence[str], run_kind: str
) -> DataFrame:
    rows = [
        (request_id, network, run_kind)
        for request_id, network in enumerate(networks, 1)
    ]
    return spark.createDataFrame(
        rows, "request_id bigint, network_code string, run_kind string"
    )


def pull_recent(
    requests: DataFrame,
    service: MarketService,
    landing: LandingFolder,
    days: int = chunks.RECENT_DAYS,
) -> DataFrame:
    """Fetch the last `days` days for each `recent` request into files stamped with its run time.

    Returns one row per request and dataset, with statistics read back from the written file.
    """
    windows = chunks.plan_recent_windows(requests, days)
    api_responses = service.replies(_build_api_calls(windows))
    plan = materialize(
        windows.join(
            responses.get_complete_ranges(api_responses), responses.RANGE_KEY, "left"
        )
    )
    land_replies(_deduplicate_file_paths(plan), api_responses, landing)
    return (
        _explode_plan_files(plan)
        .withColumn("file_path", F.when(F.expr(_HAS_RESPONSE), F.col("file_path")))
        .join(
            summarise_landed_files(landing, _deduplicate_file_paths(plan)),
            ["file_path", "dataset"],
            "left",
        )
        .selectExpr(
            "request_id",
            "dataset",
            "date_start",
            "date_end",
            f"if({_HAS_RESPONSE}, 'landed', 'failed') AS status",
            "file_path",
            "coalesce(row_count, 0) AS row_count",
            "value_sum",
        )
    )


def backfill(
    requests: DataFrame,
    service: MarketService,
    landing: LandingFolder,
    landed_elsewhere: DataFrame | None = None,
    chunks_per_wave: int | None = None,
) -> DataFrame:
    """Fetch and write all incomplete chunks of the `backfill` requests, and return a summary per request.

    Progress is tracked only by the landing folder, so rerunning resumes an interrupted run. Chunks
    with both files are skipped without an API call, and partially written chunks are refetched in
    full. Any `file_path` in `landed_elsewhere`, such as an archive listing, also counts as existing.

    If `chunks_per_wave` is set, chunks are fetched and written in sequential batches of roughly
    that size, which limits the API calls wasted by an interruption.
    """
    plan = chunks.plan_backfill_chunks(requests)
    existing_files = landing.existing(chunks.get_planned_paths(plan))
    if landed_elsewhere is not None:
        existing_files = existing_files.union(landed_elsewhere.select("file_path"))
    plan = materialize(chunks.with_landing_state(plan, existing_files))
    pending_chunks = plan.filter("state != 'done'")
    fetch_results = [
        _fetch_and_land(batch, service, landing)
        for batch in _batch_chunks(pending_chunks, chunks_per_wave)
    ]
    return (
        union_by_name(
            [
                requests.filter("run_kind = 'backfill'").select("request_id"),
                plan,
                *fetch_results,
            ]
        )
        .groupBy("request_id")
        .agg(
            F.count("state").alias("total_chunks"),
            F.count_if(F.col("state") == "done").alias("skipped"),
            F.count("records").alias("fetched"),
            (F.count_if(F.col("state") != "done") - F.count("records")).alias(
                "unanswered"
            ),
            or_zero(F.sum("records")).alias("total_rows"),
        )
    )


def _batch_chunks(
    pending_chunks: DataFrame, chunks_per_wave: int | None
) -> list[DataFrame]:
    """Split pending chunks into batches by path hash, so chunks with the same file paths stay together."""
    num_batches = (
        ceil(pending_chunks.count() / chunks_per_wave) if chunks_per_wave else 1
    )
    if num_batches <= 1:
        return [pending_chunks]
    batch_id = F.pmod(F.hash(*chunks.PATH_COLUMNS), F.lit(num_batches))
    return [pending_chunks.filter(batch_id == i) for i in range(num_batches)]


def _fetch_and_land(
    pending_chunks: DataFrame, service: MarketService, landing: LandingFolder
) -> DataFrame:
    """Fetch chunks, write the successful ones, and return the `request_id` and `records` count of each."""
    api_responses = service.replies(_build_api_calls(pending_chunks))
    fetched_chunks = materialize(
        pending_chunks.join(
            responses.get_complete_ranges(api_responses), responses.RANGE_KEY
        )
    )
    deduplicated_files = _deduplicate_file_paths(fetched_chunks)
    written_files = land_replies(deduplicated_files, api_responses, landing).join(
        deduplicated_files, "file_path"
    )
    row_counts = written_files.select("response_id", "row_count").distinct()
    files = _explode_plan_files(fetched_chunks)
    # The write already counted every response except those dropped by file path deduplication.
    unwritten_files = files.join(deduplicated_files, "response_id", "left_anti")
    if not unwritten_files.isEmpty():
        superseded_responses = api_responses.join(
            unwritten_files, "response_id", "left_semi"
        )
        row_counts = row_counts.union(
            responses.extract_records(superseded_responses)
            .groupBy("response_id")
            .count()
        )
    return (
        files.join(row_counts, "response_id", "left")
        .groupBy("request_id", "chunk_no")
        .agg(or_zero(F.sum("row_count")).alias("records"))
    )


def _build_api_calls(plan: DataFrame) -> DataFrame:
    dataset_col = F.explode(F.lit([dataset.name for dataset in DATASETS]))
    return (
        plan.select(*responses.RANGE_KEY).distinct().withColumn("dataset", dataset_col)
    )


def _explode_plan_files(plan: DataFrame) -> DataFrame:
    """Unpivot the plan to one row per range and dataset, with its `file_path` and `response_id`."""
    stack_args = ", ".join(
        f"'{d.name}', {d.name}_path, {d.name}_response" for d in DATASETS
    )
    return plan.selectExpr(
        "*",
        f"stack({len(DATASETS)}, {stack_args}) AS (dataset, file_path, response_id)",
    )


def _deduplicate_file_paths(plan: DataFrame) -> DataFrame:
    """Keep the latest range's response for each file path. File names omit the time, so ranges can collide."""
    files = _explode_plan_files(plan.filter(_HAS_RESPONSE))
    return get_latest_records(
        files, ["file_path", "dataset"], ["date_start", "date_end", "response_id"]
    )


def land_replies(
    files: DataFrame, api_responses: DataFrame, landing: LandingFolder
) -> DataFrame:
    """For each row of `files`, write the records of response `response_id` to `file_path`.

    Results with malformed names are skipped with a warning. Returns each file's `row_count`.
    """
    selected_responses = api_responses.join(
        files.select("response_id", "file_path"), "response_id"
    )
    written_files, _ = run_concurrently(
        landing.spark,
        [
            lambda: landing.write(
                files, responses.extract_records(selected_responses, by=["file_path"])
            ),
            lambda: _log_malformed_results(
                api_responses.join(files, "response_id", "left_semi")
            ),
        ],
    )
    return written_files


def _log_malformed_results(api_responses: DataFrame) -> None:
    by_reason = responses.find_malformed_results(api_responses).groupBy("reason")
    for reason, count, example in by_reason.agg(
        F.count("*"), F.max("result_name")
    ).collect():
        log.warning(
            "skipped %d series with a malformed name (%s), such as %r",
            count,
            reason,
            example,
        )


def summarise_landed_files(landing: LandingFolder, files: DataFrame) -> DataFrame:
    """Read `files` (`file_path`, `dataset`) and return each one's row count, region count and first value column sum."""
    requested_files = files.select("file_path", "dataset")
    validated_files = landing.files(landing.listing_of(requested_files))
    records = union_by_name(
        landing.rows(dataset, validated_files).selectExpr(
            "source_file AS file_path",
            "network_region",
            f"{dataset.values[0]} AS value",
        )
        for dataset in DATASETS
    )
    file_stats = records.groupBy("file_path").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("network_region").alias("region_count"),
        F.sum("value").alias("value_sum"),
    )
    return requested_files.join(file_stats, "file_path", "left").fillna(
        0, ["row_count", "region_count"]
    )
