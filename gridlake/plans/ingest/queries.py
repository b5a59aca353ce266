"""Queries that plan ingestion, flatten API responses and write them to the landing folder.

Recorded responses replace live API calls, and files are written to a new folder on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from gridlake.ingest import chunks, responses
from gridlake.jobs import pulls
from gridlake.operators.selection import union_by_name
from gridlake.plans.market import Market
from gridlake.runtime.storage import create_scratch_folder
from gridlake.sources.datasets import DATASETS
from gridlake.sources.landing import LandingFolder
from gridlake.sources.service import SavedReplies


def recent_window_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the last seven days for each recent-window request, and summarise each landed file."""
    market = Market(spark, data_dir)
    landing = LandingFolder(spark, create_scratch_folder(spark, "landing"))
    return pulls.pull_recent(
        market.table("ingest_requests"),
        SavedReplies(market.table("api_responses")),
        landing,
    )


def historical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the missing chunks of every backfill request, and summarise each request."""
    market = Market(spark, data_dir)
    return pulls.backfill(
        market.table("ingest_requests"),
        SavedReplies(market.table("api_responses")),
        LandingFolder(spark, create_scratch_folder(spark, "landing")),
        landed_elsewhere=market.table("landed_lines"),
    )


def backfill_chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks of each backfill request with their file names and landing state."""
    market = Market(spark, data_dir)
    plan = chunks.plan_backfill_chunks(market.table("ingest_requests"))
    return chunks.with_landing_state(plan, market.table("landed_lines")).selectExpr(
        "request_id",
        "chunk_no",
        "date_start AS chunk_start",
        "date_end AS chunk_end",
        *chunks.PATH_COLUMNS,
        "state",
    )


def landed_chunk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges covered by landed or loaded backfill files, including overlaps and gaps."""
    market = Market(spark, data_dir)
    loaded_files = [
        market.raw(dataset).selectExpr("source_file AS file_path")
        for dataset in DATASETS
    ]
    return chunks.compute_backfill_coverage(
        union_by_name([market.table("landed_lines"), *loaded_files])
    )


def flatten_power_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten power responses to one row per data point, parsing region and fuel from the series name."""
    return responses.power_records(Market(spark, data_dir).table("api_responses"))


def pivot_demand_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each response's two demand series to one row per interval and region."""
    return responses.demand_records(Market(spark, data_dir).table("api_responses"))


def malformed_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the series skipped because of malformed names, with their data point counts."""
    return responses.find_malformed_results(
        Market(spark, data_dir).table("api_responses")
    )
