"""Incrementally update the cleaned readings and daily minimum demand from raw feeds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridlake.cleaning import readings
from gridlake.jobs import silver, tables
from gridlake.jobs.revision import IncrementalUpdate
from gridlake.metrics.minimum_demand import lowest_readings
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.datasets import DEMAND, Dataset
from gridlake.sources.lakehouse import Lakehouse, Table
from gridlake.streaming import batches

LOWEST_READINGS = Table(
    "gold",
    "region_day_lowest_reading",
    "Each region's lowest daytime demand reading per day, kept up to date from the demand feed.",
    """network_region string COMMENT 'Market region',
    market_day date COMMENT 'Day in market time, UTC+10',
    readings bigint COMMENT 'Daytime readings with a demand so far',
    min_time timestamp_ntz COMMENT 'Market time of the lowest of them; the earliest on ties',
    demand_mw double COMMENT 'Demand drawn from the grid at that time',
    suppression_mw double COMMENT 'Gross demand less grid demand at that time',
    alert boolean COMMENT 'Grid demand was below half of gross demand at that time'""",
    dated_by="market_day",
    key=("market_day", "network_region"),
)


def start_cleaning(
    lake: Lakehouse, dataset: Dataset, raw_feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a feed of raw rows into the dataset's cleaned table. Rows may arrive out of order."""
    process_batch = partial(clean_batch, lake, dataset)
    return batches.start(raw_feed, lake, f"{dataset.name}_feed", process_batch, every)


def clean_batch(
    lake: Lakehouse, dataset: Dataset, raw: DataFrame, load_id: str
) -> None:
    """Merge valid rows into the cleaned table and quarantine invalid rows."""
    merge = partial(
        silver.merge_readings,
        lake,
        dataset,
        readings.get_valid_rows(raw, dataset),
        load_id,
    )
    quarantine = partial(
        lake.write_load,
        tables.QUARANTINE[dataset],
        readings.unusable(raw, dataset),
        load_id,
    )
    run_concurrently(lake.spark, [merge, quarantine])


def start_lowest_readings(
    lake: Lakehouse, demand_feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep `LOWEST_READINGS` up to date, with or without `start_cleaning` on the same feed.

    Both queries merge idempotently into the cleaned table. Only `start_cleaning` quarantines invalid rows.
    """
    return batches.start(
        demand_feed,
        lake,
        "lowest_readings",
        partial(update_lowest_readings, lake),
        every,
    )


def update_lowest_readings(lake: Lakehouse, raw: DataFrame, load_id: str) -> None:
    """Recompute the days affected by a batch, since a revision can also raise or remove a minimum."""
    valid_rows = readings.get_valid_rows(raw, DEMAND)
    merge = partial(silver.merge_readings, lake, DEMAND, valid_rows, load_id)
    update, _ = run_concurrently(
        lake.spark, [partial(IncrementalUpdate, lake, valid_rows), merge]
    )
    update.replace(
        LOWEST_READINGS, lowest_readings(update.stored(tables.CLEANED[DEMAND]))
    )
