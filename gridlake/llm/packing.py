"""Sequence packing with optimal length buckets.

Sequences are padded to the upper boundary of their bucket. Dynamic programming over the exact length
histogram selects the boundaries that minimise padding. The histogram has at most `max_length` rows
regardless of corpus size, and is the only data collected to the driver.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.relational import (
    index_range,
    deduplicate_by_key,
    get_shuffle_partitions,
)
from gridlake.llm.tokens import Tokenizer
from gridlake.runtime.storage import materialize

_SHARD_ROWS = 2**20


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 4096,
    token_budget: int = 65536,
    n_buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Assign all document tokens to batches of at most `token_budget` tokens, including padding.

    Documents longer than `max_length` are split into chunks. Returns one row per chunk: `doc_id`,
    `piece` (the chunk index), `token_start`, `n_tokens`, `bucket`, `padded_length`, `batch_id` and
    `slot`. Batch ids are contiguous from 0, and only the last batch of a bucket can be partial. `seed`
    shuffles the chunks within a bucket; the result is independent of the input partitioning.

    Each document ends with an end-of-text token, so a null or empty text produces a one-token chunk.
    Other columns are ignored. Null and duplicate ids are handled by `deduplicate_by_key`.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    lengths = materialize(
        docs.select("doc_id", tokenizer.count("text").alias("n_tokens"))
    )
    return plan_batches(lengths, max_length, token_budget, n_buckets, seed)


def plan_batches(
    lengths: DataFrame,
    max_length: int,
    token_budget: int,
    n_buckets: int,
    seed: int = 0,
) -> DataFrame:
    """Plan batches as in `pack` from known lengths (doc_id, n_tokens). Documents without tokens produce no chunks."""
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "max_length must be from 1 to token_budget, and n_buckets positive"
        )
    chunks = lengths.select(
        "doc_id",
        "n_tokens",
        F.explode(index_range(F.ceil(F.col("n_tokens") / max_length))).alias("piece"),
    ).selectExpr(
        "doc_id",
        "int(piece) AS piece",
        f"piece * {max_length} AS token_start",
        f"int(least(n_tokens - piece * {max_length}, {max_length})) AS n_tokens",
    )
    sizes, counts = np.array(
        sorted(chunks.groupBy("n_tokens").count().collect()) or [(max_length, 0)]
    ).T
    boundaries = find_optimal_boundaries(sizes, counts, n_buckets)
    bucket_counts = (
        np.bincount(np.searchsorted(boundaries, sizes), counts)
        .astype(np.int64)
        .tolist()
    )
    capacities = [token_budget // boundary for boundary in boundaries]
    batch_offsets = list(
        accumulate(
            (-(-n // capacity) for n, capacity in zip(bucket_counts, capacities)),
            initial=0,
        )
    )

    bucket = F.col("bucket")
    bucketed = chunks.withColumn(
        "bucket",
        F.size(
            F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
        ),
    )
    return (
        _add_bucket_row_number(bucketed, max(bucket_counts), seed)
        .withColumn("capacity", F.lit(capacities)[bucket])
        .select(
            *bucketed.columns,
            F.lit(boundaries)[bucket].alias("padded_length"),
            (F.lit(batch_offsets)[bucket] + F.expr("number DIV capacity")).alias(
                "batch_id"
            ),
            F.expr("int(number % capacity)").alias("slot"),
        )
    )


def find_optimal_boundaries(
    sizes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return at most `n_buckets` upper boundaries that minimise padding for a histogram of ascending `sizes`."""
    n_buckets = min(n_buckets, len(sizes))
    prefix_counts = np.r_[0, np.cumsum(counts)]
    # min_tokens[b, n]: the minimum token count, including padding, for the n shortest sizes in b buckets.
    min_tokens = np.full((n_buckets + 1, len(sizes) + 1), np.iinfo(np.int64).max // 2)
    min_tokens[0, 0] = 0
    best_split = np.zeros_like(min_tokens)
    for end, size in enumerate(sizes, 1):
        costs = min_tokens[:-1, :end] + size * (
            prefix_counts[end] - prefix_counts[:end]
        )
        min_tokens[1:, end], best_split[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    ends = [len(sizes)]
    for n_remaining in range(n_buckets, 1, -1):
        ends.append(best_split[n_remaining, ends[-1]])
    return [int(sizes[end - 1]) for end in reversed(ends)]


def _add_bucket_row_number(
    chunks: DataFrame, max_bucket_rows: int, seed: int
) -> DataFrame:
    """Add `number`, each chunk's zero-based index in its bucket in hash order. The sort is sharded by hash range."""
    shard_bits = max(
        get_shuffle_partitions(chunks), max_bucket_rows // _SHARD_ROWS
    ).bit_length()
    sharded = chunks.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "piece"))
    sharded = sharded.withColumn("shard", F.shiftright("order", 64 - shard_bits))
    shard_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("shard")
    ) - F.col("count")
    offsets = (
        sharded.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", shard_offset.alias("earlier"))
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy("bucket", "shard").orderBy("order", "doc_id", "piece")
    )
    return sharded.join(offsets, ["bucket", "shard"]).withColumn(
        "number", F.col("earlier") + shard_row_number - 1
    )


def fill_batches(plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per planned batch: `batch_id`, with `doc_ids`, `lengths` and padded `input_ids` in slot order."""
    chunk_list = F.collect_list(
        F.struct("batch_id", "slot", "token_start", "n_tokens", "padded_length")
    )
    chunks_by_doc = plan.groupBy("doc_id").agg(chunk_list.alias("pieces"))

    def add_padded_ids(chunk):
        tokens = F.slice("ids", chunk["token_start"].cast("int") + 1, chunk["n_tokens"])
        padding = F.array_repeat(
            F.lit(tokenizer.end_of_text), chunk["padded_length"] - chunk["n_tokens"]
        )
        return chunk.withField("ids", F.concat(tokens, padding))

    return (
        deduplicate_by_key(docs.select("doc_id", "text"))
        .join(chunks_by_doc, "doc_id")
        .withColumn("ids", tokenizer.ids("text"))
        .select("doc_id", "pieces", F.explode(F.array("ids")).alias("ids"))
        .select("doc_id", F.inline(F.transform("pieces", add_padded_ids)))
        .groupBy("batch_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slot", "doc_id", "n_tokens", "ids"))
            ).alias("slots")
        )
        .selectExpr(
            "batch_id",
            "slots.doc_id AS doc_ids",
            "slots.n_tokens AS lengths",
            "slots.ids AS input_ids",
        )
    )
