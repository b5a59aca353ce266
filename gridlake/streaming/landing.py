"""Ingest files into their raw tables as they arrive in the landing folder."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridlake.jobs import bronze, manifest
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.arrivals import read_arrivals
from gridlake.sources.datasets import DATASETS
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.landing import LandingFolder
from gridlake.streaming import batches


def start_loading(
    lake: Lakehouse, landing: LandingFolder, every: str | None = None
) -> StreamingQuery:
    """Append every power and demand file to its raw table exactly once, across restarts and other loaders."""
    arrivals = read_arrivals(lake.spark, landing.root)
    return batches.start(
        arrivals,
        lake,
        "arrivals",
        lambda listing, _: load_batch(lake, landing, listing),
        every,
    )


def load_batch(lake: Lakehouse, landing: LandingFolder, listing: DataFrame) -> None:
    """Load the listed files not yet in the manifest, rejecting any that don't start with the expected header."""
    pending_files = manifest.get_pending_files(lake, landing, "raw", listing)
    load_tasks = [
        partial(bronze.append_missing, lake, dataset, landing, pending_files)
        for dataset in DATASETS
    ]
    run_concurrently(
        lake.spark, [*load_tasks, partial(bronze.report_refused, lake, pending_files)]
    )
    manifest.record_processed_files(lake, pending_files, "raw")
