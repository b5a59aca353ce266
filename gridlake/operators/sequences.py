"""Running aggregates, ranks and span merging over ordered rows.

A window partitioned by key sorts all of that key's rows in one task. The running aggregates here
split the sort order into blocks instead: each block is aggregated independently, and only one row
per block enters the per-key window. Keys and blocks must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName, or_zero

# Ranking uses log-scale blocks, this many per factor of e, so each spans about 0.4% of its values' magnitude.
_BLOCKS_PER_LOG_UNIT = 256


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[ColumnOrName],
    value_col: ColumnOrName,
) -> DataFrame:
    """Add the sum of `value_col` over each key's preceding rows (`sum_before`) and all its rows (`sum_overall`).

    `block` must be non-decreasing when rows are sorted by `order_by`.
    """
    partial_aggs = _with_prefix_aggregate(df, keys, block, order_by, F.sum, value_col)
    prefix_sum = or_zero("_earlier_blocks") + or_zero("_earlier_rows")
    return partial_aggs.select(
        *df.columns,
        prefix_sum.alias("sum_before"),
        F.col("_overall").alias("sum_overall"),
    )


def with_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[ColumnOrName],
    value_col: ColumnOrName,
) -> DataFrame:
    """Add `max_before`: the maximum of `value_col` over each key's preceding rows, or null if there is none."""
    partial_aggs = _with_prefix_aggregate(df, keys, block, order_by, F.max, value_col)
    prefix_max = F.greatest("_earlier_blocks", "_earlier_rows")
    return partial_aggs.select(*df.columns, prefix_max.alias("max_before"))


def _with_prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[ColumnOrName], Column],
    value_col: ColumnOrName,
) -> DataFrame:
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", block)
    block_aggs = (
        df.groupBy(*block_keys)
        .agg(agg_func(value_col).alias("_own"))
        .select(
            *block_keys,
            agg_func("_own")
            .over(_preceding_rows_window(keys, ["_block"]))
            .alias("_earlier_blocks"),
            agg_func("_own").over(Window.partitionBy(*keys)).alias("_overall"),
        )
    )
    within_block_aggs = df.withColumn(
        "_earlier_rows",
        agg_func(value_col).over(_preceding_rows_window(block_keys, order_by)),
    )
    return within_block_aggs.join(block_aggs, block_keys, "left")


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ascending rank of each distinct non-null numeric value within its group.

    Returns the keys, the value, the number of rows `below` it and `equal` to it, and the group's
    non-null count (`total`). Equal values are pre-aggregated, so ties do not cause skew.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("equal"))
    )
    block = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BLOCKS_PER_LOG_UNIT
    )
    return with_prefix_sum(
        value_counts, keys, block, [value_col], "equal"
    ).withColumnsRenamed({"sum_before": "below", "sum_overall": "total"})


def lower_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, denominator: int
) -> DataFrame:
    """Return each group's non-null count n (`total`) and its value at ascending rank ceil(n / denominator)."""
    target_rank = f"(total + {denominator - 1}) div {denominator}"
    ranks = rank_distinct_values(df, keys, value_col)
    return ranks.filter(f"{target_rank} BETWEEN below + 1 AND below + equal").select(
        *keys, value_col, "total"
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *agg_exprs: Column,
    slack: Column | None = None,
) -> DataFrame:
    """Merge each key's spans that overlap, are adjacent or are at most `slack` apart.

    Each key's spans are sorted in one task, so merge within days first if a key can have very many.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merges_with_previous = F.col(start_col) <= (
        previous_max_end if slack is None else previous_max_end + slack
    )
    new_span_start = F.when(merges_with_previous, None).otherwise(F.col(start_col))
    return (
        spans.withColumn("_opening", new_span_start)
        .withColumn("_span", F.max("_opening").over(window))
        .groupBy(*keys, "_span")
        .agg(F.max(end_col).alias(end_col), *agg_exprs)
        .withColumnRenamed("_span", start_col)
    )
