"""Shared storage for intermediate results.

Everything is written under the folder configured in `spark.checkpoint.dir`, so results
survive executor loss.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridlake.runtime.tasks import run_concurrently

_scoped_scratch_folders: ContextVar[list[tuple] | None] = ContextVar(
    "scratch folders", default=None
)

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = RLock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, deleted when the enclosing scope or application exits."""
    filesystem, path = _resolve_path(
        spark, f"{get_checkpoint_folder(spark)}/gridlake-{purpose}-{uuid4().hex}"
    )
    filesystem.mkdirs(path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        filesystem.deleteOnExit(path)
    else:
        scoped_folders.append((filesystem, path))
    return path.toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this scope on exit, so streaming jobs don't accumulate them."""
    scoped_folders: list[tuple] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for filesystem, path in scoped_folders:
            filesystem.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet and return a DataFrame that reads them back.

    This truncates the lineage and gives the planner an actual size instead of an estimate, so it
    broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_all(*results: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        results[0].sparkSession, [partial(materialize, df) for df in results]
    )


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate scratch data."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "result")
        with scratch_scope():
            result = operator(rows, *args, **kwargs)
            result.write.mode("append").parquet(folder)
        return rows.sparkSession.read.schema(result.schema).parquet(folder)

    return wrapper


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each query instead of waiting for garbage collection.

    A job with many materialized steps then only needs enough disk space for its largest step.
    """
    with _shuffle_cleanup_lock:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.exists(path):
        filesystem.mkdirs(path)
    return path.toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """List the direct children of a small folder, or return an empty list if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def find_folders_containing(
    spark: SparkSession, location: str, name: str, depth: int
) -> list[str]:
    """Return the relative paths of folders `depth` levels below `location` that contain `name`."""
    filesystem, pattern = _resolve_path(
        spark, f"{escape_glob(location)}{'/*' * depth}/{escape_glob(name)}"
    )
    matches = (
        entry.getPath().toString().split("/")
        for entry in filesystem.globStatus(pattern) or ()
    )
    return ["/".join(parts[-depth - 1 : -1]) for parts in matches]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)
