"""Orchestrate the bronze, silver and gold layers as a full rebuild or an incremental refresh."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.cleaning import readings, weather
from gridlake.functions.values import or_zero
from gridlake.ingest import responses
from gridlake.jobs import bronze, gold, manifest, pulls, silver, tables
from gridlake.jobs.revision import IncrementalUpdate
from gridlake.jobs.run_log import logged_run
from gridlake.metrics import generation, minimum_demand
from gridlake.operators.selection import union_by_name
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.datasets import DATASETS, DEMAND, POWER, Dataset, per_dataset
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.landing import LandingFolder


def rebuild(lake: Lakehouse, api_responses: DataFrame, landing_root: str) -> None:
    """Rebuild every layer from saved API responses: land, load, clean and publish daily energy.

    `landing_root` must be dedicated to this job, because every file in it is loaded.
    """
    bronze.load_full(lake, _land_successful_replies(lake, api_responses, landing_root))
    clean_raw_tables(lake)
    gold.publish_daily_energy(
        lake, read_hourly_readings(lake, POWER), read_hourly_readings(lake, DEMAND)
    )


def _land_successful_replies(
    lake: Lakehouse, api_responses: DataFrame, landing_root: str
) -> LandingFolder:
    """Write each successful response to its own file, using its fetch time as the landing time."""
    prefix = per_dataset(lambda dataset: dataset.file_prefix)
    # File names break ties between fetches, so they must sort in the same order as the signed IDs.
    sortable_id = F.expr("lpad(hex(response_id ^ shiftleft(1L, 63)), 16, '0')")
    files = responses.filter_successful(api_responses).select(
        "response_id",
        F.concat(prefix, F.lit("_"), sortable_id, F.lit(".csv")).alias("file_path"),
        F.col("fetched_utc").alias("landed_utc"),
    )
    landing = LandingFolder(lake.spark, landing_root, arrivals=files, multiline=True)
    with logged_run(lake, "land_replies") as run:
        written_files = pulls.land_replies(files, api_responses, landing)
        run.rows_in = run.rows_out = written_files.agg(
            or_zero(F.sum("row_count"))
        ).first()[0]
    return landing


def clean_raw_tables(lake: Lakehouse) -> None:
    """Fully rebuild both cleaned tables from the raw tables."""
    run_concurrently(
        lake.spark,
        [
            partial(silver.build_readings, lake, d, lake.read(tables.RAW[d]))
            for d in DATASETS
        ],
    )


def publish_daily_tables(lake: Lakehouse) -> None:
    """Fully rebuild the curated daily tables from the cleaned tables."""
    power = read_hourly_readings(lake, POWER)
    demand = read_hourly_readings(lake, DEMAND)
    region_weather = weather.region_weather(lake.read(tables.OBSERVATIONS))
    run_concurrently(
        lake.spark,
        [
            partial(gold.publish_minimum_demand, lake, demand, power, region_weather),
            partial(gold.publish_daily_energy, lake, power, demand),
        ],
    )


def read_hourly_readings(lake: Lakehouse, dataset: Dataset) -> DataFrame:
    table = tables.CLEANED[dataset]
    return readings.aggregate_hourly(
        readings.by_region_day(lake.read(table), lake.history(table).count()), dataset
    )


def refresh(lake: Lakehouse, landing: LandingFolder) -> DataFrame:
    """Run the scheduled incremental load of new landing files into the raw, cleaned and curated tables.

    Updates only the regions and days affected by the files, and returns them. Every step is
    idempotent, and each layer derives its changes from the files rather than from the previous
    layer's delta. Files are recorded in the manifest last, so rerunning after a failure at any
    point produces the same tables.
    """
    with logged_run(lake, "daily_refresh") as run:
        pending_files = manifest.get_pending_files(lake, landing, "curated")
        raw_batches = bronze.parse_landed_files(lake, landing, pending_files)
        run.rows_in = sum(df.count() for df in raw_batches.values())
        valid_batches = {
            dataset: readings.get_valid_rows(df, dataset)
            for dataset, df in raw_batches.items()
        }

        append_tasks = [
            partial(bronze.append_new, lake, dataset, df)
            for dataset, df in raw_batches.items()
        ]
        update, *appended_counts = run_concurrently(
            lake.spark,
            [
                partial(IncrementalUpdate, lake, union_by_name(valid_batches.values())),
                *append_tasks,
            ],
        )
        run.rows_out = sum(appended_counts)

        merge_tasks = [
            partial(silver.merge_readings, lake, dataset, df)
            for dataset, df in valid_batches.items()
        ]
        quarantine_tasks = [
            partial(silver.quarantine_new, lake, dataset, df)
            for dataset, df in raw_batches.items()
        ]
        run_concurrently(lake.spark, merge_tasks + quarantine_tasks)

        _update_daily_tables(update)
        manifest.record_processed_files(lake, pending_files, "curated")
    return update.region_days


def _update_daily_tables(update: IncrementalUpdate) -> None:
    power = readings.aggregate_hourly(update.stored(tables.CLEANED[POWER]), POWER)
    demand = readings.aggregate_hourly(update.stored(tables.CLEANED[DEMAND]), DEMAND)
    region_weather = weather.region_weather(update.stored(tables.OBSERVATIONS))
    replacements = {
        tables.MINIMUM_DEMAND: minimum_demand.with_conditions(
            demand, power, region_weather
        ),
        tables.DAILY_ENERGY: generation.compute_daily_energy(power, demand),
    }
    run_concurrently(
        update.lake.spark,
        [partial(update.replace, table, df) for table, df in replacements.items()],
    )
