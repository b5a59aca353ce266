"""Run the jobs and named queries of gridlake. Times without a zone are market time, UTC+10."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from gridlake.audit import files
from gridlake.ingest.chunks import MAX_CHUNK_DAYS, RECENT_DAYS
from gridlake.jobs import bronze, places, pulls, refresh, repair, tables
from gridlake.plans.catalogue import QUERIES
from gridlake.runtime.session import build_session
from gridlake.runtime.storage import materialize_all
from gridlake.semantic import views
from gridlake.sources.inputs import read_table
from gridlake.sources.lakehouse import PERIODS, Lakehouse
from gridlake.sources.landing import LandingFolder
from gridlake.sources.service import LiveService, MarketService, SavedReplies
from gridlake.streaming import readings, weather
from gridlake.streaming.landing import start_loading

_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--out": {
        "help": "new folder to write the result to as Parquet; by default it is printed"
    },
    "--lake": {"required": True, "help": "folder of the lakehouse"},
    "--prefix": {"default": "", "help": "text in front of the three schema names"},
    "--period": {
        "choices": list(PERIODS),
        "help": "time per partition of a new lakehouse",
    },
    "--landing": {"required": True, "help": "landing folder"},
    "--networks": {"required": True, "nargs": "+", "help": "network codes"},
    "--run-time": {"type": datetime.fromisoformat, "help": "default: now"},
    "--days": {"type": int, "default": RECENT_DAYS},
    "--start": {"type": datetime.fromisoformat, "required": True},
    "--end": {"type": datetime.fromisoformat, "required": True, "help": "not included"},
    "--max-days": {"type": int, "default": MAX_CHUNK_DAYS, "help": "length of a chunk"},
    "--chunks-per-wave": {
        "type": int,
        "default": 100,
        "help": "chunks to land before asking for more",
    },
    "--replies": {"help": "saved service replies"},
    "--replies-format": {"default": "parquet", "choices": ["parquet", "json", "orc"]},
    "--fetch": {
        "type": resolve_name,
        "help": "module:function that calls the live service",
    },
    "--interval": {"default": "1h", "help": "grain to ask the live service for"},
    "--connections": {
        "type": int,
        "default": 4,
        "help": "most calls to the live service at a time",
    },
    "--strict": {"action": "store_true", "help": "fail if any file has a wrong header"},
    "--every": {
        "help": "keep looking at this interval, such as '1 minute'; default: catch up"
    },
}
_LAKE_OPTIONS = ("--lake", "--prefix", "--period")
_REPLY_OPTIONS = ("--replies", "--replies-format")
_PULL_OPTIONS = (
    "--networks",
    "--landing",
    "--fetch",
    "--interval",
    "--connections",
    *_REPLY_OPTIONS,
)

_INCREMENTAL_TABLES = (
    *tables.CLEANED.values(),
    tables.MINIMUM_DEMAND,
    tables.DAILY_ENERGY,
    readings.LOWEST_READINGS,
    weather.ON_TIME_ROWS,
    weather.WINDOWS,
    weather.DAILY_SESSIONS,
)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _output_result(QUERIES[args.name](spark, args.data), args.out)


def _output_result(df: DataFrame, output_dir: str | None) -> None:
    """Write the result to `output_dir` as Parquet if given, otherwise print every row as JSON lines."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        for (line,) in df.selectExpr("to_json(struct(*))").toLocalIterator():
            print(line)


def _pull_recent(spark: SparkSession, args: Namespace) -> None:
    """Fetch recent power and demand data into landing files named with the run timestamp."""
    requests = pulls.build_recent_requests(spark, args.networks, args.run_time)
    landing = LandingFolder(spark, args.landing)
    report = pulls.pull_recent(
        requests, _create_service(spark, args), landing, args.days
    )
    report.show(2 * len(args.networks), truncate=False)
    if not report.filter("status = 'failed'").isEmpty():
        raise SystemExit("the service did not answer for every network")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range into the landing folder in chunks. Rerun to resume."""
    requests = pulls.build_backfill_requests(
        spark, args.networks, args.start, args.end, args.max_days
    )
    landing = LandingFolder(spark, args.landing)
    summary = pulls.backfill(
        requests,
        _create_service(spark, args),
        landing,
        chunks_per_wave=args.chunks_per_wave,
    )
    summary.show(len(args.networks))
    if not summary.filter("unanswered > 0").isEmpty():
        raise SystemExit(
            "the service did not answer for every chunk; run again to retry those"
        )


def _load_full(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the raw tables with the contents of all landed files."""
    bronze.load_full(
        _lake(spark, args), LandingFolder(spark, args.landing), args.strict
    )


def _load_new(spark: SparkSession, args: Namespace) -> None:
    """Append newly landed rows to the raw tables."""
    bronze.load_new(_lake(spark, args), LandingFolder(spark, args.landing))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stream files into the raw tables as they land."""
    landing = LandingFolder(spark, args.landing)
    start_loading(_lake(spark, args), landing, args.every).awaitTermination()


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Report landed files with schema drift or with rows missing from the raw tables."""
    lake = _lake(spark, args)
    lines = LandingFolder(spark, args.landing).numbered_lines()
    raw_tables = {dataset: lake.read(table) for dataset, table in tables.RAW.items()}
    reports = {
        "schema_drift": files.detect_schema_drift(lines).filter("NOT fits"),
        "lost_rows": files.reconcile_row_counts(lines, raw_tables).filter(
            "lost_rows != 0"
        ),
    }
    for name, report in zip(reports, materialize_all(*reports.values()), strict=True):
        print(f"{name}: {report.count()} files")
        _output_result(report, args.out and f"{args.out}/{name}")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the loads appended by refreshes and streams to keep reads fast."""
    lake = _lake(spark, args)
    for table in _INCREMENTAL_TABLES:
        lake.compact(table)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of superseded builds and compacted loads, which are no longer read and can be archived."""
    lake = _lake(spark, args)
    for table in dict.fromkeys([*tables.ALL, *_INCREMENTAL_TABLES]):
        for folder in lake.superseded(table):
            print(folder)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh all layers from landed files, updating only the affected days."""
    refresh.refresh(_lake(spark, args), LandingFolder(spark, args.landing))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Fill gaps in the cleaned power table from saved responses, and list the days still to fetch."""
    networks = read_table(spark, args.data, "network_regions")
    repair.repair_power_gaps(
        _lake(spark, args), _read_saved_replies(spark, args).responses, networks
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the readings tables in all layers from saved service responses."""
    refresh.rebuild(
        _lake(spark, args), _read_saved_replies(spark, args).responses, args.landing
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild every cleaned and curated table, and the semantic layer, from raw and input tables."""
    lake = _lake(spark, args)
    input_tables = ("weather_obs", "installations", "boundaries", "dwelling_blocks")
    places.build_places(
        lake, *(read_table(spark, args.data, name) for name in input_tables)
    )
    refresh.clean_raw_tables(lake)
    refresh.publish_daily_tables(lake)
    views.publish_views(lake)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "query": (_run_query, ["name", "--data", "--out"]),
    "pull-recent": (_pull_recent, [*_PULL_OPTIONS, "--run-time", "--days"]),
    "backfill": (
        _backfill,
        [*_PULL_OPTIONS, "--start", "--end", "--max-days", "--chunks-per-wave"],
    ),
    "load-full": (_load_full, [*_LAKE_OPTIONS, "--landing", "--strict"]),
    "load-new": (_load_new, [*_LAKE_OPTIONS, "--landing"]),
    "watch": (_watch, [*_LAKE_OPTIONS, "--landing", "--every"]),
    "audit": (_audit, [*_LAKE_OPTIONS, "--landing", "--out"]),
    "repair": (_repair, [*_LAKE_OPTIONS, "--data", *_REPLY_OPTIONS]),
    "compact": (_compact, _LAKE_OPTIONS),
    "superseded": (_list_superseded, _LAKE_OPTIONS),
    "refresh": (_refresh, [*_LAKE_OPTIONS, "--landing"]),
    "rebuild": (_rebuild, [*_LAKE_OPTIONS, "--landing", *_REPLY_OPTIONS]),
    "publish": (_publish, [*_LAKE_OPTIONS, "--data"]),
}


def _lake(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.lake, args.prefix, args.period)


def _create_service(spark: SparkSession, args: Namespace) -> MarketService:
    if args.fetch:
        return LiveService(args.fetch, args.interval, args.connections)
    return _read_saved_replies(spark, args)


def _read_saved_replies(spark: SparkSession, args: Namespace) -> SavedReplies:
    if not args.replies:
        raise SystemExit("say where the replies come from; see --help")
    return SavedReplies.read(spark, args.replies, args.replies_format)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="gridlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridlake").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
