"""Helpers for building small tables and comparing results."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlake.plans import statements
from gridlake.sources.inputs import SCHEMAS

NAN = float("nan")
INFINITY = float("inf")


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl_or_table: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, taking its schema from a DDL string or a named input table."""
    schema = StructType.fromDDL(SCHEMAS.get(ddl_or_table, ddl_or_table))
    return spark.createDataFrame(
        make_arrow_table(to_arrow_schema(schema), rows), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final plan, omitting reused exchanges so each shuffle appears once."""
    df.collect()
    return re.sub(
        "ReusedExchange.*", "", get_plan_text(df).partition("== Initial Plan ==")[0]
    )


def get_shuffle_types(plan: DataFrame | str) -> list[str]:
    """Return the partitioning type of each hash or range shuffle in a plan, last shuffle first."""
    return re.findall(
        r"Exchange (hash|range)partitioning",
        plan if isinstance(plan, str) else get_plan_text(plan),
    )


def write_file(
    directory: Path, name: str, *lines: str, landed: str | None = None
) -> Path:
    """Write lines to a file, optionally setting its access and modification times to `landed` (UTC)."""
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    if landed:
        os.utime(path, (parse_datetime(f"{landed}Z").timestamp(),) * 2)
    return path


@contextmanager
def started(
    request: pytest.FixtureRequest, run: Callable[[str], pa.Table]
) -> Iterator[dict[str, Future]]:
    """Submit `run(name)` to a thread pool for each `name` parameter in the requesting module's selected tests.

    Query planning dominates the runtime on small tables, so running queries concurrently saves time.
    """
    callspecs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )
    names = dict.fromkeys(
        callspec.params["name"]
        for callspec in callspecs
        if callspec and "name" in callspec.params
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query_sql_term(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Return all rows from one of the library's named CTEs."""
    return connect_duckdb(data_dir).sql(
        statements.prepend_ctes(f"SELECT * FROM {name}")
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[tuple],
    within: float = 1e-6,
) -> None:
    """Assert that columns and rows match in any row order. `within` is the absolute tolerance for floats."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    if not isinstance(expected, pa.Table):
        expected = make_arrow_table(actual.schema, expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        mismatches = np.flatnonzero(
            ~_equality_mask(actual[name], expected[name], within)
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows: got {actual.take(mismatches[:2]).to_pylist()}, "
            f"expected {expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _equality_mask(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, within: float
) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return (
            both_null
            | np.isclose(
                actual.to_numpy(), expected.to_numpy(), 1e-9, within, equal_nan=True
            )
            & nulls_match
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
