"""Build and update the cleaned (silver) tables. Invalid rows are quarantined with a rejection reason."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridlake.cleaning import boundaries, installations, readings, weather
from gridlake.jobs import manifest, tables
from gridlake.jobs.revision import IncrementalUpdate
from gridlake.jobs.run_log import Run, logged_run
from gridlake.runtime.storage import materialize
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.datasets import Dataset
from gridlake.sources.lakehouse import Lakehouse, Table


def build_readings(lake: Lakehouse, dataset: Dataset, raw: DataFrame) -> None:
    """Rebuild a dataset's cleaned and quarantine tables from all its raw rows."""
    with logged_run(lake, f"clean_{dataset.name}") as run:
        valid_row_metrics = Observation()
        latest_df = readings.current_by_day(raw, dataset, by_time=True)

        def observe_version_count(df: DataFrame) -> DataFrame:
            return df.observe(valid_row_metrics, F.sum("versions").alias("rows"))

        write_tasks = [
            partial(
                lake.overwrite,
                tables.CLEANED[dataset],
                latest_df,
                watch=observe_version_count,
                by_time=True,
            ),
            partial(
                lake.overwrite,
                tables.QUARANTINE[dataset],
                readings.unusable(raw, dataset),
            ),
        ]
        run.rows_out, rejected_count = run_concurrently(lake.spark, write_tasks)
        run.rows_in = (valid_row_metrics.get["rows"] or 0) + rejected_count


def build_installations(lake: Lakehouse, raw: DataFrame) -> None:
    """Rebuild the installations table with the latest figures across all files and releases."""
    with logged_run(lake, "clean_installations") as run:
        cleaned_output = (tables.INSTALLATIONS, installations.current(raw))
        _write_cleaned_and_rejected(
            lake,
            run,
            raw,
            cleaned_output,
            (tables.INSTALLATION_QUARANTINE, installations.unusable(raw)),
        )


def build_boundaries(lake: Lakehouse, raw: DataFrame) -> None:
    """Validate every geometry and overwrite the boundaries table."""
    with logged_run(lake, "clean_boundaries") as run:
        validated_df = materialize(boundaries.validate_boundaries(raw))
        cleaned_output = (
            tables.BOUNDARIES,
            boundaries.add_shape_stats(boundaries.shapes(validated_df)),
        )
        rejected_df = boundaries.get_rejected_rows(validated_df).join(
            raw.select("boundary_id", "wkt"), "boundary_id"
        )
        _write_cleaned_and_rejected(
            lake, run, raw, cleaned_output, (tables.BOUNDARY_QUARANTINE, rejected_df)
        )


def _write_cleaned_and_rejected(
    lake: Lakehouse,
    run: Run,
    raw: DataFrame,
    cleaned_output: tuple[Table, DataFrame],
    rejected_output: tuple[Table, DataFrame],
) -> None:
    run.rows_in = raw.count()
    write_tasks = [
        partial(lake.overwrite, *cleaned_output),
        partial(lake.overwrite, *rejected_output),
    ]
    run.rows_out, _ = run_concurrently(lake.spark, write_tasks)


def build_weather(lake: Lakehouse, raw: DataFrame) -> None:
    """Rebuild the current observations and station positions tables."""
    with logged_run(lake, "clean_weather") as run:
        run.rows_in = raw.count()
        run.rows_out = lake.overwrite(tables.OBSERVATIONS, weather.current(raw))
        positions = weather.get_latest_station_positions(lake.read(tables.OBSERVATIONS))
        lake.overwrite(
            tables.STATIONS, positions.toDF("station_id", "station_lon", "station_lat")
        )


def upsert_readings(
    lake: Lakehouse, dataset: Dataset, raw_batch: DataFrame
) -> DataFrame:
    """Upsert a batch of raw rows into the cleaned table, and return the `outcome` of each upserted key.

    The latest landing time takes precedence regardless of source, so stale or replayed batches are no-ops.
    """
    with logged_run(lake, f"upsert_{dataset.name}") as run:
        raw_batch = materialize(raw_batch)
        run.rows_in = raw_batch.count()
        batch = readings.get_valid_rows(raw_batch, dataset)
        update = IncrementalUpdate(lake, batch)
        lazy_outcomes = readings.classify_merge_outcomes(
            update.stored(tables.CLEANED[dataset]), batch, dataset
        )
        outcomes, _ = run_concurrently(
            lake.spark,
            [
                partial(materialize, lazy_outcomes),
                partial(quarantine_new, lake, dataset, raw_batch),
            ],
        )
        merge_readings(
            lake,
            dataset,
            materialize(batch.join(outcomes, list(dataset.key), "left_semi")),
        )
        run.rows_out = outcomes.count()
    return outcomes


def merge_readings(
    lake: Lakehouse, dataset: Dataset, batch: DataFrame, load_id: str | None = None
) -> None:
    """Append rows from `get_valid_rows` to be merged on read. Existing rows are not read or rewritten."""
    lake.write_load(
        tables.CLEANED[dataset],
        readings.build_upsert_rows(batch, dataset),
        load_id,
        by_time=True,
    )


def quarantine_new(lake: Lakehouse, dataset: Dataset, raw_batch: DataFrame) -> None:
    """Quarantine the invalid rows in a batch of complete files, excluding rows already quarantined."""
    table = tables.QUARANTINE[dataset]
    rejected_df = readings.unusable(raw_batch, dataset)
    existing_df = manifest.read_rows_by_source_file(lake, table, raw_batch)
    lake.write_load(
        table,
        (
            rejected_df
            if existing_df is None
            else rejected_df.select(*existing_df.columns).exceptAll(existing_df)
        ),
    )
