"""Row selection: deduplication by key, top-k per group and anti-joins."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import day_of
from gridlake.functions.values import ColumnOrName


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key (nulls lowest), plus any `agg_exprs`.

    Uses an aggregation rather than a window, so duplicates are reduced map-side before the shuffle
    and heavily duplicated keys do not cause skew.
    """
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_winner"), *agg_exprs
    )
    return latest.select(*keys, "_winner.*", *latest.columns[len(keys) + 1 :])


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the window group limit in each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in `existing` on `join_keys`, using null-safe equality."""
    join_condition = " AND ".join(
        f"offered.{column} <=> known.{column}" for column in join_keys
    )
    return rows.alias("offered").join(
        existing.alias("known"), F.expr(join_condition), "left_anti"
    )


def days_in(rows: DataFrame, time: str) -> list[date]:
    """Return the sorted distinct days of a time column. Safe to collect, as there is one row per day."""
    return sorted(row[0] for row in rows.select(day_of(time)).distinct().collect())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
