"""Catalog tables in three layers: bronze (raw), silver (cleaned) and gold (curated).

Writes never modify the only copy of a row. An update appends a load, and an overwrite writes a new
build alongside the current one, so a job can fail at any point without data loss. Replaced and
compacted data stays on storage; `Lakehouse.superseded` lists it for retention cleanup.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from threading import RLock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlake.functions.market_time import day_of
from gridlake.operators.selection import null_safe_anti_join, union_by_name, top_k
from gridlake.runtime import storage
from gridlake.runtime.tasks import configure_scan_partitions, estimate_partition_count

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

LAYERS = ("bronze", "silver", "gold")

LOAD_ID_COLUMN = "load_id"
_PERIOD_COLUMN = "period_start"
_PARTITION_TYPES = {
    _PERIOD_COLUMN: "date COMMENT 'First day of the partition'",
    LOAD_ID_COLUMN: "string COMMENT 'The load that wrote the row'",
}
_INITIAL_BUILD_ID = "000000"
# Marks a partition as compacted into a later load. Stored inside the partition, so a rewrite clears it.
_MERGED = "_merged"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Supported partition granularities, each mapping a date to the first day of its period.
PERIODS: dict[str, Callable[[date], date]] = {
    "month": lambda day: day.replace(day=1),
    "week": lambda day: day - timedelta(days=day.weekday()),
    "day": lambda day: day,
}


@dataclass(frozen=True)
class Table:
    """A table definition. `columns` is DDL and may include column comments.

    A table is partitioned by the period of its `dated_by` column, if any, and then by load.
    A dated table with a `key` supports upserts. Each load then has one row per key, and the current
    version of a key is the row with the highest `precedence`, with ties broken by highest load ID.
    """

    layer: str
    name: str
    comment: str
    columns: str
    dated_by: str | None = None
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def current_sql(self, source: str) -> str:
        """Return SQL for the current version of each key in `source`, including `removed` tombstones."""
        value_columns = [
            name for name in self.schema.names if name not in self.key + self.precedence
        ]
        key_sql = ", ".join(self.key)
        order_sql = ", ".join(
            [*self.precedence, LOAD_ID_COLUMN, *value_columns, "removed"]
        )
        return f"SELECT {key_sql}, winner.* FROM (SELECT {key_sql}, max(struct({order_sql})) AS winner FROM {source} GROUP BY ALL)"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def new_load_id() -> str:
    """Generate a unique load ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid4().hex[:8]}"


class Lakehouse:
    """Manages the schemas `<prefix>bronze`, `<prefix>silver` and `<prefix>gold` under one root folder.

    `period` is the partition granularity of dated tables, and therefore the minimum an upsert reads:
    a month by default, or a week or day for a large market. It is fixed when the folder is first used.

    Each table is exposed in the catalog as a view of the current rows of its latest complete build.
    Both are registered lazily, so a session without a persistent catalog can read earlier sessions'
    data. Concurrent appends are safe, but only one job at a time may overwrite or upsert into a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        period: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = storage.make_folder(spark, str(root))
        self.prefix = prefix
        self.period = self._settle_period(period)
        self.file_format = file_format
        self._registered: set[str] = set()
        self._viewed: dict[Table, str] = {}
        self._registering = RLock()
        self._create_layers()
        # By default, a task sorts its rows by partition before writing, even if they are all in one partition.
        if spark.conf.get(_MAX_FILE_WRITERS_CONF, None) is None:
            spark.conf.set(_MAX_FILE_WRITERS_CONF, "4")

    @classmethod
    def temporary(cls, spark: SparkSession, period: str | None = None) -> "Lakehouse":
        """Create an empty lakehouse on shared storage whose files last until the application ends."""
        return cls(
            spark,
            storage.create_scratch_folder(spark, "lake"),
            f"lake_{uuid4().hex[:12]}_",
            period,
        )

    def _settle_period(self, requested_period: str | None) -> str:
        markers = {
            period: f"{self.root}/_partitioned_by_{period}" for period in PERIODS
        }
        allowed = [
            period for period in PERIODS if storage.exists(self.spark, markers[period])
        ] or [*PERIODS]
        period = requested_period or allowed[0]
        if period not in allowed:
            raise ValueError(
                f"{self.root} can be partitioned by {' or '.join(allowed)}, not by {period}"
            )
        storage.make_folder(self.spark, markers[period])
        return period

    def _create_layers(self) -> None:
        for layer in LAYERS:
            schema = self.prefix + layer
            location = quote_sql_string(f"{self.root}/{layer}")
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
            if not self.spark.catalog.databaseExists(schema):
                raise RuntimeError(f"schema {schema} was not created")

    def name(self, table: Table) -> str:
        """Return the table's qualified view name, creating or updating the view and its comments as needed."""
        view_name = f"{self.prefix}{table.layer}.{table.name}"
        with self._registering:
            backing_table = self._stored(table)
            if self._viewed.get(table) != backing_table:
                self._create_view(table, view_name, backing_table)
                self._viewed[table] = backing_table
        return view_name

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is stored alongside its target tables."""
        return f"{self.root}/progress/{stream_name}"

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        narrow: Transform = _identity,
    ) -> DataFrame:
        """Read the table's current rows, optionally pruned to the full periods containing `days`.

        `narrow` filters rows before deduplication by key. Only periods with multiple loads are deduplicated.
        """
        df = self.history(table, days)
        if not table.key:
            return narrow(df).select(*table.schema.names)
        partitions = self._partitions(table)
        df = df.filter(
            F.col(LOAD_ID_COLUMN).isin({load_id for _, load_id in partitions})
        )
        if revised_periods := _find_revised_periods(partitions):
            is_revised = F.col(_PERIOD_COLUMN).isin(revised_periods)
            deduplicated_df = self._winners(table, df.filter(is_revised), narrow)
            return (
                union_by_name([narrow(df.filter(~is_revised)), deduplicated_df])
                .filter("NOT removed")
                .select(*table.schema.names)
            )
        return narrow(df).filter("NOT removed").select(*table.schema.names)

    def _winners(
        self, table: Table, versions_df: DataFrame, narrow: Transform = _identity
    ) -> DataFrame:
        """Deduplicate to the current version of each key.

        Time series are repartitioned by day and series first, so no task has to sort all of its input files.
        They are ranked rather than aggregated, so columns the caller doesn't select are never shuffled.
        """
        if table.dated_by not in table.key:
            return self.spark.sql(table.current_sql("{rows}"), rows=narrow(versions_df))
        series_keys = [name for name in table.key if name != table.dated_by]
        dated_df = narrow(versions_df).withColumn("_day", day_of(table.dated_by))
        row_count = versions_df.count()
        configure_scan_partitions(self.spark, row_count)
        repartitioned_df = dated_df.repartition(
            estimate_partition_count(self.spark, row_count), "_day", *series_keys
        )
        newest_first = [F.desc(name) for name in (*table.precedence, LOAD_ID_COLUMN)]
        return top_k(
            repartitioned_df, [*table.key, "_day"], newest_first, 1, "_rank"
        ).drop("_day", "_rank")

    def history(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows of all loads with their `load_id`, including superseded versions."""
        backing_table = self._stored(table)
        self.spark.catalog.refreshTable(backing_table)
        df = self.spark.table(backing_table)
        return (
            df
            if days is None
            else df.filter(
                F.col(_PERIOD_COLUMN).isin({str(PERIODS[self.period](d)) for d in days})
            )
        )

    def loads(self, table: Table) -> set[str]:
        return {partition[-1] for partition in self._partitions(table)}

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        return (
            self.history(table)
            .filter(F.col(LOAD_ID_COLUMN) == load_id)
            .select(*table.schema.names)
        )

    def write_load(
        self,
        table: Table,
        rows: DataFrame,
        load_id: str | None = None,
        by_time: bool = False,
    ) -> int:
        """Append `rows` as a single load and return the row count. Other loads are unaffected.

        Idempotent for the same rows and `load_id`. See `overwrite` for `by_time`.
        """
        row_count = self._insert(
            table, self._stored(table), rows, load_id, by_time=by_time
        )
        self.name(table)
        return row_count

    def replace_rows(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the current rows `old_df` with `new_df` in a table with a key and no precedence.

        Appends a single load containing the new rows and a tombstone for each old key missing from them.
        """
        new_df = storage.materialize(new_df)
        tombstones_df = null_safe_anti_join(
            old_df.select(*table.key), new_df, table.key
        ).withColumn("removed", F.lit(True))
        self.write_load(
            table,
            union_by_name([new_df.withColumn("removed", F.lit(False)), tombstones_df]),
        )

    def overwrite(
        self,
        table: Table,
        rows: DataFrame | None,
        keep_if_empty: bool = False,
        watch: Transform = _identity,
        by_time: bool = False,
    ) -> int:
        """Overwrite the table with `rows`, or truncate it if None, and return the number of rows written.

        Readers see the old rows until the write completes. With `keep_if_empty`, empty input leaves
        the table unchanged. `watch` can observe the rows as they are written.
        Set `by_time` to skip a shuffle when the rows are already range-partitioned by time.
        """
        old_build = self._build(table)
        new_build = (
            f"{int(old_build[: len(_INITIAL_BUILD_ID)]) + 1:06d}_{uuid4().hex[:8]}"
        )
        row_count = (
            0
            if rows is None
            else self._insert(
                table,
                self._stored(table, new_build),
                rows,
                watch=watch,
                by_time=by_time,
            )
        )
        if row_count or not keep_if_empty:
            storage.make_folder(
                self.spark, self._location(table, f"_complete/{new_build}")
            )
            self.name(table)
            self._retire(table, old_build)
        else:
            self._retire(table, new_build)
        return row_count

    def compact(self, table: Table) -> None:
        """Merge the loads in each revised period of a keyed table without changing its current rows.

        The compacted load is written before the originals are unregistered, so interruption is always safe.
        """
        build = self._build(table)
        partitions = self._partitions(table)
        if not (revised_periods := _find_revised_periods(partitions)):
            return
        versions_df = self.history(table).filter(
            F.col(_PERIOD_COLUMN).isin(revised_periods)
        )
        self.write_load(table, self._winners(table, versions_df))
        merged_partitions = [
            f"{_PERIOD_COLUMN}={period}/{LOAD_ID_COLUMN}={load_id}"
            for period, load_id in partitions
            if period in revised_periods
        ]
        for partition in merged_partitions:
            storage.make_folder(
                self.spark, self._location(table, f"{build}/{partition}/{_MERGED}")
            )
        self._unregister(self._stored(table, build), merged_partitions)

    def superseded(self, table: Table) -> list[str]:
        """List the table's folders that new reads no longer use: earlier builds and merged loads."""
        build = self._build(table)
        builds = (
            name
            for name in storage.list_folder(self.spark, self._location(table, ""))
            if name[0].isdigit()
        )
        unused_paths = [
            *(name for name in builds if name < build),
            *(f"{build}/{p}" for p in self._merged(table, build)),
        ]
        return sorted(self._location(table, subpath) for subpath in unused_paths)

    def _merged(self, table: Table, build: str) -> list[str]:
        """List the partitions that `compact` marked as merged, as paths relative to the build."""
        return (
            storage.find_folders_containing(
                self.spark, self._location(table, build), _MERGED, depth=2
            )
            if table.key
            else []
        )

    def _unregister(self, backing_table: str, partition_paths: list[str]) -> None:
        """Drop partitions from the catalog by path. The table is external, so their files are retained."""

        def to_partition_spec(path: str) -> str:
            segments = (segment.partition("=") for segment in path.split("/"))
            return f"PARTITION ({', '.join(f'{column} = {quote_sql_string(unquote(value))}' for column, _, value in segments)})"

        if partition_paths:
            self.spark.sql(
                f"ALTER TABLE {backing_table} DROP IF EXISTS {', '.join(map(to_partition_spec, partition_paths))}"
            )

    def _location(self, table: Table, subpath: str) -> str:
        return f"{self.root}/{table.layer}/{table.name}/{subpath}"

    def _build(self, table: Table) -> str:
        return max(
            storage.list_folder(self.spark, self._location(table, "_complete")),
            default=_INITIAL_BUILD_ID,
        )

    def _build_name(self, table: Table, build: str) -> str:
        return f"{self.prefix}{table.layer}.{table.name}_{build}"

    def _stored(self, table: Table, build: str | None = None) -> str:
        """Return a build's backing table name, registering it if needed. Defaults to the latest complete build."""
        build = build or self._build(table)
        name = self._build_name(table, build)
        with self._registering:
            if name not in self._registered and not self.spark.catalog.tableExists(
                name
            ):
                self._create(table, name, build)
            self._registered.add(name)
        return name

    def _create(self, table: Table, name: str, build: str) -> None:
        location = self._location(table, build)
        location_existed = storage.exists(self.spark, location)
        storage.make_folder(self.spark, location)
        partition_columns = (
            f"{column} {_PARTITION_TYPES[column]}"
            for column in [_PERIOD_COLUMN] * bool(table.dated_by) + [LOAD_ID_COLUMN]
        )
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {name} ({table.columns}{", removed boolean" if table.key else ""})
            USING {self.file_format} OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({", ".join(partition_columns)})
            LOCATION {quote_sql_string(location)} COMMENT {quote_sql_string(table.comment)}"""
        )
        if location_existed:
            self.spark.catalog.recoverPartitions(name)
            self._unregister(name, self._merged(table, build))

    def _create_view(self, table: Table, view_name: str, backing_table: str) -> None:
        schema = table.schema
        columns = (
            f"{field.name} COMMENT {quote_sql_string(field.metadata.get('comment', ''))}"
            for field in schema
        )
        source = (
            f"({table.current_sql(backing_table)}) WHERE NOT removed"
            if table.key
            else backing_table
        )
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view_name} ({", ".join(columns)}) COMMENT {quote_sql_string(table.comment)}
            AS SELECT {", ".join(schema.names)} FROM {source}""")

    def _partitions(self, table: Table) -> list[list[str]]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._stored(table)}"
        ).collect()
        return [
            [segment.partition("=")[2] for segment in row[0].split("/")]
            for row in partition_rows
        ]

    def _insert(
        self,
        table: Table,
        backing_table: str,
        rows: DataFrame,
        load_id: str | None = None,
        watch: Transform = _identity,
        by_time: bool = False,
    ) -> int:
        """Write one load, overwriting any earlier attempt, and return the row count observed during the write."""
        metadata_columns = {LOAD_ID_COLUMN: F.lit(load_id or new_load_id())}
        if table.key and "removed" not in rows.columns:
            metadata_columns["removed"] = F.lit(False)
        if table.dated_by:
            day = day_of(table.dated_by)
            rows = rows.withColumn(
                _PERIOD_COLUMN,
                day if self.period == "day" else F.trunc(day, self.period),
            )
            # Rebalance to avoid small files and to split large partitions across tasks.
            rows = rows if by_time else rows.hint("rebalance", _PERIOD_COLUMN)
        observation = Observation()
        rows = rows.withColumns(metadata_columns).select(
            *self.spark.table(backing_table).columns
        )
        watch(rows).observe(observation, F.count("*").alias("rows")).write.insertInto(
            backing_table, overwrite=True
        )
        self.spark.catalog.refreshTable(backing_table)
        row_count = observation.get["rows"]
        log.info("wrote %d rows to %s", row_count, backing_table)
        return row_count

    def _retire(self, table: Table, build: str) -> None:
        """Drop an inactive build from the catalog. The table is external, so its files are retained."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._build_name(table, build)}")


def _find_revised_periods(partitions: list[list[str]]) -> set[str]:
    """Return the periods that contain more than one load."""
    return {
        period
        for period, load_count in Counter(period for period, _ in partitions).items()
        if load_count > 1
    }


def quote_sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal, for DDL clauses that don't support parameters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
