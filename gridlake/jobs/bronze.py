"""Load landed files into the raw tables, which preserve every line as delivered."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from gridlake.functions.values import finite, non_empty
from gridlake.jobs import manifest
from gridlake.jobs.run_log import logged_run
from gridlake.jobs.tables import FILE_MANIFEST, RAW, REFUSED_FILES
from gridlake.operators.expectations import ExpectationFailed
from gridlake.operators.selection import null_safe_anti_join
from gridlake.runtime.storage import materialize
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.datasets import DATASETS, Dataset
from gridlake.sources.lakehouse import Lakehouse, new_load_id
from gridlake.sources.landing import LandingFolder

log = logging.getLogger(__name__)

_MAX_FILES_LOGGED = 100


def load_full(lake: Lakehouse, landing: LandingFolder, strict: bool = False) -> None:
    """Overwrite the raw tables, power and then demand, with all data in the landing folder.

    Rows from files no longer in the folder are lost, so use `load_new` for scheduled runs. The run
    fails at the first empty dataset and leaves that table unchanged. If `strict`, it also fails
    before loading anything when a file is rejected for an invalid header.
    """
    with logged_run(lake, "load_raw_full") as run:
        files = landing.files()
        if report_refused(lake, files) and strict:
            raise ExpectationFailed(f"some files in {landing.root} have a wrong header")
        lake.overwrite(FILE_MANIFEST, None)
        for dataset in DATASETS:
            read_count = lake.overwrite(
                RAW[dataset], landing.rows(dataset, files), keep_if_empty=True
            )
            if not read_count:
                raise ExpectationFailed(
                    f"no {dataset.name} rows have landed in {landing.root}"
                )
            run.rows_in += read_count
            stored_count = lake.read(RAW[dataset]).count()
            run.rows_out += stored_count
            if stored_count != read_count:
                raise ExpectationFailed(
                    f"{lake.name(RAW[dataset])} holds {stored_count} of {read_count} rows"
                )
        manifest.record_processed_files(lake, files, "raw")


def load_new(lake: Lakehouse, landing: LandingFolder) -> str:
    """Append landed rows that are not yet in the raw tables, and return their `load_id`.

    Unchanged files already recorded in the manifest are skipped.
    """
    load_id = new_load_id()
    with logged_run(lake, "load_raw_new") as run:
        files = manifest.get_pending_files(lake, landing, "raw")
        landed = parse_landed_files(lake, landing, files)
        run.rows_in = sum(df.count() for df in landed.values())
        append_tasks = [
            partial(append_new, lake, d, df, load_id) for d, df in landed.items()
        ]
        run.rows_out = sum(run_concurrently(lake.spark, append_tasks))
        manifest.record_processed_files(lake, files, "raw")
    return load_id


def parse_landed_files(
    lake: Lakehouse, landing: LandingFolder, files: DataFrame
) -> dict[Dataset, DataFrame]:
    """Parse `files`, materialize each dataset's rows for downstream reuse, and report rejected files."""
    parse_tasks = [
        lambda dataset=dataset: materialize(landing.rows(dataset, files))
        for dataset in DATASETS
    ]
    *parsed_dfs, _ = run_concurrently(
        lake.spark, [*parse_tasks, partial(report_refused, lake, files)]
    )
    return dict(zip(DATASETS, parsed_dfs, strict=True))


def append_new(
    lake: Lakehouse, dataset: Dataset, landed: DataFrame, load_id: str | None = None
) -> int:
    """Append distinct landed rows that are missing from the raw table, regardless of landing time.

    The source file is part of the deduplication key: the same reading from another file is a new
    version, a fully loaded file adds nothing, and a partially loaded file adds its missing rows.
    """
    deduped = landed.distinct()
    existing = _get_existing_row_keys(lake, dataset, landed)
    return lake.write_load(
        RAW[dataset],
        (
            deduped
            if existing is None
            else null_safe_anti_join(deduped, existing, existing.columns)
        ),
        load_id,
    )


def append_missing(
    lake: Lakehouse, dataset: Dataset, landing: LandingFolder, files: DataFrame
) -> int:
    """Append missing rows like `append_new`, but preserve duplicates within a source file."""
    landing_times = files.selectExpr("file_path AS source_file", "landed_utc")
    missing = landing.rows(dataset, files)
    existing = _get_existing_row_keys(lake, dataset, landing_times)
    if existing is not None:
        missing = (
            missing.select(*existing.columns)
            .exceptAll(existing)
            .join(landing_times, "source_file")
        )
    return lake.write_load(RAW[dataset], missing)


def _get_existing_row_keys(
    lake: Lakehouse, dataset: Dataset, landed: DataFrame
) -> DataFrame | None:
    """Return the keys of raw rows from the same source files as `landed`, normalized to match new rows."""
    existing = manifest.read_rows_by_source_file(lake, RAW[dataset], landed)
    normalized_cols = [
        (finite if column in dataset.values else non_empty)(column).alias(column)
        for column in dataset.columns
    ]
    return (
        None if existing is None else existing.select(*normalized_cols, "source_file")
    )


def report_refused(lake: Lakehouse, files: DataFrame) -> int:
    """Log files rejected for an invalid header and return their count. Each file delivery is recorded once."""
    rejected = files.filter("NOT accepted")
    count = rejected.count()
    if count:
        lake.write_load(
            REFUSED_FILES,
            null_safe_anti_join(
                rejected, lake.read(REFUSED_FILES), ["file_path", "landed_utc"]
            ),
        )
        paths = ", ".join(
            sorted(row.file_path for row in rejected.take(_MAX_FILES_LOGGED))
        )
        log.warning(
            "refused %d files for their header (all in %s): %s",
            count,
            lake.name(REFUSED_FILES),
            paths,
        )
    return count
