"""Job run logging. Every job that writes tables appends exactly one row to the run log per run."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import functions as F

from gridlake.functions.market_time import utc_literal
from gridlake.jobs.tables import RUN_LOG
from gridlake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

STATUSES = ("success", "failed")


@dataclass
class Run:
    """Input and output row counts for a job run, updated by the job as it progresses."""

    job: str
    started: datetime
    rows_in: int = 0
    rows_out: int = 0


def append_run(lake: Lakehouse, run: Run, end_time: datetime, status: str) -> None:
    """Append one row to the run log. Naive datetimes are treated as UTC."""
    if status not in STATUSES:
        raise ValueError(f"a run's status is one of {STATUSES}, not {status!r}")
    log_entry = lake.spark.range(0, 1, 1, 1).select(
        F.lit(run.job).alias("notebook_name"),
        utc_literal(run.started).alias("start_time"),
        utc_literal(end_time).alias("end_time"),
        F.lit(run.rows_in).alias("rows_in"),
        F.lit(run.rows_out).alias("rows_out"),
        F.lit(status).alias("status"),
    )
    lake.write_load(RUN_LOG, log_entry)


@contextmanager
def logged_run(lake: Lakehouse, job: str) -> Iterator[Run]:
    """Log the enclosed block as one run. On failure, log the row counts so far and re-raise."""
    run = Run(job, datetime.now(UTC))
    try:
        yield run
    except BaseException as error:
        log.error("%s failed after reading %d rows: %s", job, run.rows_in, error)
        append_run(lake, run, datetime.now(UTC), "failed")
        raise
    append_run(lake, run, datetime.now(UTC), "success")
