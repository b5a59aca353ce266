"""SimHash near-duplicate detection with deletion-variant signatures.

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k has a segment
that differs in at most one bit. Two segment values differ in one bit if and only if they share a
variant with that bit masked as a wildcard, which an equi-join finds. Fingerprints with such a pair of
values, or with the same value, form a candidate bucket and are verified on all 64 bits.

Fingerprints are deduplicated first and variants are generated from distinct values, so no variant
has more than two rows. Oversized buckets are split further without losing any matching pair.
"""

from collections.abc import Iterator
from itertools import islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridlake.functions.values import ColumnOrName
from gridlake.llm.batches import iter_values, to_utf8_bytes, iter_words
from gridlake.llm.relational import join_salted, deduplicate_by_key
from gridlake.operators.components import with_components
from gridlake.operators.selection import union_by_name
from gridlake.runtime.storage import materialize, stored_result
from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


@stored_result
def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint` and `component_id` (the lowest id in the group) for each document.
    Null and blank texts have fingerprint 0 and are linked like any other. Other columns are ignored, and
    null and duplicate ids are handled by `deduplicate_by_key`.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    groups = with_components(
        distinct_df, "doc_id", find_near_duplicate_pairs(distinct_df, max_distance)
    )
    groups = groups.select("fingerprint", F.col("component").alias("component_id"))
    return join_salted(fingerprints, groups, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprint(text: ColumnOrName, shingle: int = 3) -> Column:
    """Compute a text's SimHash as a signed bigint: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Fewer than `shingle` words form a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(_iter_shingles(text.lower(), shingle))
                for text in iter_values(texts)
            ],
            pa.int64(),
        )

    return simhash(to_utf8_bytes(text))


def _iter_shingles(text: bytes, size: int) -> Iterator[bytes]:
    lookahead, *streams = tee(iter_words(text), size + 1)
    if 0 < len(first_words := list(islice(lookahead, size))) < size:
        return iter([b" ".join(first_words)])
    return map(
        b" ".join,
        zip(*(islice(stream, offset, None) for offset, stream in enumerate(streams))),
    )


def _compute_simhash(shingles: Iterator[bytes]) -> int:
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 512
) -> DataFrame:
    """Find all (doc_id, near_id) pairs whose distinct fingerprints differ in at most `max_distance` bits.

    Buckets larger than `max_bucket_size` are split before verification. This does not affect the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    # A bucket above this size has more than `max_distance` free bits, so every split makes progress.
    max_bucket_size = max(max_bucket_size, 2 ** (max_distance + 1))
    bucketed_df = materialize(_assign_buckets(fingerprints, max_distance // 2 + 1))
    pair_dfs = []
    while True:
        pair_dfs.append(
            _verify_candidate_pairs(
                bucketed_df.filter(F.col("size") <= max_bucket_size), max_distance
            )
        )
        oversized_df = bucketed_df.filter(F.col("size") > max_bucket_size)
        if oversized_df.isEmpty():
            return materialize(union_by_name(pair_dfs).distinct())
        bucketed_df = materialize(_split_buckets(oversized_df, max_distance))


def _assign_buckets(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Assign fingerprints to buckets of two or more, with each bucket's `size`, `wildcard` and unconstrained `free` bits."""
    segments = [
        [int(np.int64(1) << bit) for bit in bits]
        for bits in np.array_split(np.arange(64), n_segments)
    ]
    segmented_df = fingerprints.select(
        "*",
        F.posexplode(F.lit([sum(bits) for bits in segments])).alias("segment", "mask"),
    )
    segmented_df = segmented_df.selectExpr(
        "doc_id",
        "fingerprint",
        "segment",
        "fingerprint & mask AS value",
        "~bigint(mask) AS free",
    )
    value_counts = materialize(segmented_df.groupBy("segment", "value").count())

    wildcard = F.explode(F.lit(segments)[F.col("segment")]).alias("wildcard")
    variants = value_counts.select("*", wildcard).withColumn(
        "variant", F.expr("value & ~wildcard")
    )
    signature_cols = ["variant", "wildcard", "segment"]
    bit_unset_df = variants.filter("value = variant").select(*signature_cols, "count")
    bit_set_df = variants.filter("value != variant").select(
        *signature_cols, F.col("count").alias("others")
    )
    # The hint prevents a broadcast based on the size of the values before they are exploded into variants.
    one_bit_matches = bit_unset_df.join(
        bit_set_df.hint("merge"), signature_cols
    ).selectExpr(
        *signature_cols,
        "count + others AS size",
        "explode(array(variant, variant | wildcard)) AS value",
    )
    exact_matches = value_counts.filter("count > 1").selectExpr(
        "value AS variant", "0L AS wildcard", "segment", "count", "value"
    )
    buckets = one_bit_matches.union(exact_matches).withColumn(
        "bucket", F.xxhash64(*signature_cols)
    )
    bucketed_df = join_salted(
        segmented_df, buckets, ["segment", "value"], "fingerprint"
    )
    return bucketed_df.select(
        "bucket", "size", "wildcard", "free", "doc_id", "fingerprint"
    )


def _split_buckets(bucketed_df: DataFrame, max_distance: int) -> DataFrame:
    """Split buckets on their free bits, using one more band than the bits that may differ so near duplicates share a band."""
    bands_df = bucketed_df.selectExpr(
        "*",
        "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> free & bit != 0) AS bits",
        f"greatest({max_distance} + int(wildcard = 0), 1) AS n_parts",
    ).selectExpr(
        "*",
        """explode(transform(sequence(0, n_parts - 1), part ->
            aggregate(filter(bits, (bit, place) -> place % n_parts = part), 0L, (mask, bit) -> mask | bit))) AS part""",
    )
    rebucketed_df = bands_df.selectExpr(
        "xxhash64(bucket, part, fingerprint & part) AS bucket",
        "wildcard",
        "free & ~part AS free",
        "doc_id",
        "fingerprint",
    )
    rebucketed_df = materialize(rebucketed_df)
    bucket_sizes = (
        rebucketed_df.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    return join_salted(rebucketed_df, bucket_sizes, ["bucket"], "fingerprint")


def _verify_candidate_pairs(bucketed_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each bucket's near-duplicate pairs. Pairs that agree on its wildcard bit are left to their exact-match bucket."""
    right_df = bucketed_df.selectExpr(
        "bucket", "doc_id AS near_id", "fingerprint AS other"
    )
    return (
        bucketed_df.join(right_df.hint("merge"), "bucket")
        .filter("doc_id < near_id AND (fingerprint ^ other) & wildcard = wildcard")
        .filter(F.expr("bit_count(fingerprint ^ other)") <= max_distance)
        .select("doc_id", "near_id")
    )
