"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `content` for each key.

    The keys are checked for duplicates first, so content is never shuffled if they are already unique.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    keyed_df = rows.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(F.col("row")[content], F.to_json("row")))
    return keyed_df.groupBy("id").agg(max_row.alias("row")).select("row.*")


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a `lookup_df` with few rows per key, salting on `salt_by` to spread skewed keys across tasks.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    Both sides grow with the corpus, so neither is broadcast, however small its compressed files are.
    """
    salt_col = unique_column_name("salt", rows, lookup_df)
    salted_df = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows)))
    )
    replicated_df = (
        salted_df.select(*on, salt_col)
        .distinct()
        .join(lookup_df.hint("merge"), list(on))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, salt_col], how).drop(
        salt_col
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    lookup_bytes: int,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast `lookup_df` to avoid shuffling `rows`, or use a salted join if its measured size is too large."""
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return join_salted(rows, lookup_df, on, salt_by, how)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(prefix: str, *dfs: DataFrame) -> str:
    """Return a column name that is not used in any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(size: Column) -> Column:
    """Return the array 0, 1, ..., size - 1, or an empty array if `size` is not positive."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array())
