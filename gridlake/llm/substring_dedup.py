"""Substring deduplication by level-wise doubling.

A window can repeat only if all shorter windows inside it do. The first level compares every short
window in the corpus. Each later level doubles the length and searches only the repeated spans from
the previous level, so the candidate set shrinks until it is empty.

Each level takes two shuffles: windows are grouped by hash, then the duplicates are grouped by
document. One Spark row per word would be ten times the size of the text, so windows are shuffled as
packed binary records. The number of groups scales with the input, which bounds task memory. Each input
slice is deduplicated before the shuffle by hash, so frequent phrases do not become hot keys.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import or_zero
from gridlake.llm import relational
from gridlake.llm.batches import iter_values, slice_batches, to_utf8_bytes
from gridlake.llm.word_windows import (
    mix_hashes,
    window_hashes,
    find_word_bounds,
    hash_words,
)
from gridlake.operators.selection import union_by_name
from gridlake.runtime.storage import materialize, shuffles_released
from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Windows much shorter than this repeat by chance and would prune few candidates.
_FIRST_LEVEL_WORDS = 12
_BYTES_PER_BATCH = 6 * 2**20
_BYTES_PER_WORD = 6
_BYTES_PER_ID = 64

# Windows match if they share a group and an independent hash key. In a group of a million, a 32-bit key
# passes one false positive in 4,000 to the next level; a 64-bit key has one false positive in 10^13.
_SCREENING_DTYPE = np.dtype(
    [("key", np.uint32), ("doc_id", np.int64), ("start", np.int32)]
)
_VERIFICATION_DTYPE = np.dtype(
    [("key", np.uint64), ("doc_id", np.int64), ("start", np.int32)]
)
_POSITION_DTYPE = np.dtype([("doc_id", np.int64), ("start", np.int32)])

_PACK_SCHEMA = "group bigint, repeated boolean, pack binary"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def remove_repeated_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including those
    within one document, and matching uses the original input. Doubling stops at `window`, because
    longer repeats cover no additional words, or as soon as no candidates remain.

    Returns for each document `doc_id`, the remaining `text` with its original whitespace, `n_words`,
    `n_removed`, and `removed`: the merged spans as zero-based word offsets with `stop` exclusive. Null text is
    treated as empty. Other columns are ignored, and null and duplicate ids are handled by `deduplicate_by_key`.
    """
    texts = _prepare_texts(docs)
    for length, spans_df in iter_repeat_levels(texts, window):
        if length == window:
            break
    deduped_df = _join_spans(texts, spans_df, "left").mapInArrow(
        _remove_spans_from_batches,
        f"doc_id bigint, text binary, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}",
    )
    return deduped_df.withColumn("text", F.col("text").cast("string"))


def find_longest_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return the `longest` repeat length for each `doc_id` among window, 2 * window, 4 * window, ... words, or 0.

    Doubling continues until no candidates remain, which distinguishes shared boilerplate from copied chapters.
    """
    texts = _prepare_texts(docs)
    levels = [
        spans_df.select("doc_id", F.lit(length).alias("length"))
        for length, spans_df in iter_repeat_levels(texts, window)
    ]
    max_length = F.max(F.when(F.col("length") >= window, F.col("length")))
    return (
        union_by_name([texts.select("doc_id"), *levels])
        .groupBy("doc_id")
        .agg(or_zero(max_length).alias("longest"))
    )


def iter_repeat_levels(
    texts: DataFrame, window: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and repeated spans (doc_id, spans), up to and including the first empty level.

    A span is a maximal run of at least `window` words in which every window of that length repeats.
    """
    candidates = texts.withColumn("spans", F.lit(None).cast(_SPANS_TYPE))
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    for level, length in enumerate(_iter_window_lengths(window)):
        n_groups = max(
            relational.get_shuffle_partitions(texts), n_bytes // _BYTES_PER_BATCH + 1
        )
        dtype = _SCREENING_DTYPE if length < window else _VERIFICATION_DTYPE
        with shuffles_released(texts.sparkSession):
            spans_df = materialize(
                _find_repeated_spans(candidates, length, window, dtype, n_groups)
            )
        yield length, spans_df
        n_words = (
            spans_df.select(F.inline("spans"))
            .agg(F.sum(F.col("stop") - F.col("start")))
            .first()[0]
        )
        if not n_words:
            return
        candidates = _join_spans(texts, spans_df, "inner")
        n_bytes = n_words * _BYTES_PER_WORD
        if level == 0:
            # The first level prunes most documents. Materialize the rest so later levels read only those.
            with shuffles_released(texts.sparkSession):
                candidates = materialize(candidates)
            texts = candidates.drop("spans")


def _join_spans(texts: DataFrame, spans_df: DataFrame, how: str) -> DataFrame:
    """Inner or left join texts to their spans. If the matching ids can be broadcast, unmatched texts are not shuffled."""
    spans = spans_df.hint("merge")
    if spans_df.count() * _BYTES_PER_ID > relational.BROADCAST_BYTES:
        return texts.join(spans, "doc_id", how)
    ids_df = F.broadcast(spans_df.select("doc_id"))
    matched_df = texts.join(ids_df, "doc_id", "left_semi").join(spans, "doc_id")
    return (
        matched_df
        if how == "inner"
        else union_by_name([matched_df, texts.join(ids_df, "doc_id", "left_anti")])
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return relational.deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text"))
    )


def _iter_window_lengths(window: int) -> Iterator[int]:
    """Return doubling lengths that include `window`, such as 9, 18, 35, 70. Halves of an odd length overlap by one word."""
    if window < 1:
        raise ValueError("window must be at least one word")
    lengths = [window]
    while lengths[0] > _FIRST_LEVEL_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return chain(lengths, (window << doublings for doublings in count(1)))


def _find_repeated_spans(
    candidates: DataFrame,
    length: int,
    min_span_length: int,
    dtype: np.dtype,
    n_groups: int,
) -> DataFrame:
    def emit_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BYTES_PER_BATCH):
            group_hashes, keys, doc_ids, starts = _hash_windows(batch, length)
            duplicate_mask, distinct_mask = _compute_duplicate_masks(keys)
            yield _pack_positions(
                doc_ids[duplicate_mask], starts[duplicate_mask], n_groups
            )
            yield _pack_records(
                group_hashes[distinct_mask] % n_groups,
                dtype,
                keys[distinct_mask],
                doc_ids[distinct_mask],
                starts[distinct_mask],
            )

    def find_duplicate_positions(packs: pa.Table) -> pa.Table:
        is_known_duplicate = packs["repeated"].to_numpy()
        keys, doc_ids, starts = _unpack_records(
            packs.filter(~is_known_duplicate), dtype
        )
        duplicate_mask, _ = _compute_duplicate_masks(keys)
        duplicates = pa.table(
            _pack_positions(doc_ids[duplicate_mask], starts[duplicate_mask], n_groups)
        )
        return pa.concat_tables(
            [duplicates, packs.filter(is_known_duplicate).cast(duplicates.schema)]
        )

    # Sorting makes slicing deterministic, so a retried task emits the same output as the failed attempt.
    return (
        candidates.sortWithinPartitions("doc_id")
        .mapInArrow(emit_windows, _PACK_SCHEMA)
        .groupBy("group")
        .applyInArrow(find_duplicate_positions, _PACK_SCHEMA)
        .groupBy("group")
        .applyInArrow(
            lambda packs: _merge_duplicate_windows(packs, length, min_span_length),
            f"doc_id bigint, spans {_SPANS_TYPE}",
        )
    )


def _compute_duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and one occurrence of each distinct key."""
    order = np.argsort(keys)
    adjacent_matches = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_mask = np.zeros(len(keys), bool)
    distinct_mask = np.ones(len(keys), bool)
    duplicate_mask[order[adjacent_matches]] = duplicate_mask[
        order[adjacent_matches + 1]
    ] = True
    distinct_mask[order[adjacent_matches]] = False
    return duplicate_mask, distinct_mask


def _hash_windows(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return two hashes, the document id and the start of each window inside the spans. Null spans cover the whole text."""
    texts = batch["text"].to_pylist()
    joined_text = b" ".join(texts)
    word_starts, word_stops = find_word_bounds(joined_text)
    doc_word_offsets = np.searchsorted(
        word_starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    span_rows, span_starts, span_stops = np.array(
        [
            (row, span["start"], span["stop"])
            for row, (spans, n_words) in enumerate(
                zip(batch["spans"].to_pylist(), np.diff(doc_word_offsets))
            )
            for span in spans or [{"start": 0, "stop": n_words}]
        ]
    ).T
    n_windows = np.maximum(span_stops - span_starts - length + 1, 0)
    starts = np.arange(n_windows.sum()) + np.repeat(
        span_starts + n_windows - np.cumsum(n_windows), n_windows
    )
    positions = starts + np.repeat(doc_word_offsets[span_rows], n_windows)
    hash_fn = partial(
        window_hashes, hash_words(joined_text, word_starts, word_stops), length
    )
    return (
        hash_fn(0)[positions],
        hash_fn(1)[positions],
        np.repeat(batch["doc_id"].to_numpy()[span_rows], n_windows),
        starts,
    )


def _merge_duplicate_windows(
    packs: pa.Table, length: int, min_span_length: int
) -> pa.Table:
    """Merge consecutive duplicate windows and return each document's spans of at least `min_span_length` words."""
    doc_ids, window_starts = _unpack_records(packs, _POSITION_DTYPE)
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    positions = np.sort(doc_indices.astype(np.int64) << 32 | window_starts)
    gaps = np.flatnonzero(np.diff(positions) > 1)
    starts = positions[np.r_[0, gaps + 1]]
    stops = positions[np.r_[gaps, -1]] + length
    starts, stops = (
        starts[stops - starts >= min_span_length],
        stops[stops - starts >= min_span_length],
    )
    span_doc_indices, offsets = np.unique(starts >> 32, return_index=True)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return pa.table(
        {
            "doc_id": unique_ids[span_doc_indices],
            "spans": pa.ListArray.from_arrays(np.r_[offsets, len(starts)], spans),
        }
    )


def _pack_positions(
    doc_ids: np.ndarray, starts: np.ndarray, n_groups: int
) -> pa.RecordBatch:
    return _pack_records(
        mix_hashes(doc_ids.view(np.uint64)) % n_groups, _POSITION_DTYPE, doc_ids, starts
    )


def _pack_records(
    group_ids: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one binary row per group, transposed into byte planes for better compression."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    columns = [
        values.astype(dtype[name])[order] for name, values in zip(dtype.names, fields)
    ]
    planes = np.concatenate(
        [column.view(np.uint8).reshape(-1, column.itemsize).T for column in columns]
    )
    groups, sizes = np.unique(group_ids, return_counts=True)
    packs = [
        planes[:, stop - size : stop].tobytes()
        for size, stop in zip(sizes, np.cumsum(sizes))
    ]
    return pa.record_batch(
        [
            groups.astype(np.int64),
            np.full(len(groups), dtype == _POSITION_DTYPE),
            pa.array(packs, pa.binary()),
        ],
        ["group", "repeated", "pack"],
    )


def _unpack_records(packs: pa.Table, dtype: np.dtype) -> list[np.ndarray]:
    planes = (
        np.frombuffer(pack, np.uint8).reshape(dtype.itemsize, -1)
        for pack in iter_values(packs["pack"])
    )
    records = np.frombuffer(b"".join(plane.T.tobytes() for plane in planes), dtype)
    return [records[name].copy() for name in dtype.names]


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BYTES_PER_BATCH):
        columns = zip(
            *map(_remove_spans, iter_values(batch["text"]), iter_values(batch["spans"]))
        )
        arrays = map(
            pa.array, columns, (pa.binary(), pa.int64(), pa.int64(), _ARROW_SPANS_TYPE)
        )
        yield pa.record_batch(
            [batch["doc_id"], *arrays],
            ["doc_id", "text", "n_words", "n_removed", "removed"],
        )


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[bytes, int, int, list[dict]]:
    """Remove each span and its trailing whitespace from the text. Spans must be in ascending order."""
    merged: list[dict] = []
    for span in spans or []:
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = span["stop"]
        else:
            merged.append(span)
    offsets = np.append(find_word_bounds(text)[0], len(text))
    boundaries = [
        0,
        *(offsets[span[field]] for span in merged for field in ("start", "stop")),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        len(offsets) - 1,
        sum(span["stop"] - span["start"] for span in merged),
        merged,
    )
