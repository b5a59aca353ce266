"""Line deduplication with sliding windows: keep only the first occurrence of a sequence of lines.

A single aggregation finds the first occurrence of every window. Tasks aggregate map-side before the
shuffle, and the window hash is never a join key, so even a window found in a third of the corpus
causes no skew. Every other window in a document is then a duplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import with_pushdown_barrier
from gridlake.llm.relational import (
    index_range,
    let,
    deduplicate_by_key,
    unique_column_name,
)

_TRIM_CHARS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, report: str = "lines"
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive lines that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by position in the document. Lines are trimmed before
    comparison. Blank lines are excluded from windows and dropped only inside a removed range. Nulls
    and texts with fewer than `window` lines are unchanged.

    Returns every document with its other columns unchanged, plus a struct in the column named by
    `report`, which replaces any column of that name. Its fields are `n_lines`, `n_removed` and
    `removed`, the merged line ranges (zero-based, `stop` exclusive). Null and duplicate ids are
    handled by `deduplicate_by_key`.
    """
    if window < 1:
        raise ValueError("window must be at least one line")
    docs = deduplicate_by_key(docs)
    first_starts_col = unique_column_name("firsts", docs)
    result_col = unique_column_name("cut", docs)
    joined = docs.join(
        _find_first_occurrences(docs, window).toDF("doc_id", first_starts_col),
        "doc_id",
        "left",
    )
    result = let(
        _split_lines(),
        lambda lines: _drop_duplicate_windows(
            lines, F.coalesce(first_starts_col, F.array()), window
        ),
    )
    return (
        joined.withColumn(result_col, with_pushdown_barrier(result))
        .withColumn(
            "text", F.when(F.col("text").isNotNull(), F.col(result_col)["text"])
        )
        .withColumn(report, F.col(result_col).dropFields("text"))
        .drop(first_starts_col, result_col)
    )


def _split_lines() -> Column:
    return F.coalesce(F.split("text", "\n"), F.array())


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _find_first_occurrences(docs: DataFrame, window: int) -> DataFrame:
    """Return each document's first-occurrence windows, as start indices into its non-blank lines."""

    def hash_windows(non_blank_lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            lines = [non_blank_lines[start + offset] for offset in range(window)]
            return F.struct(
                F.xxhash64(F.lit(0), *lines).alias("high"),
                F.xxhash64(F.lit(1), *lines).alias("low"),
            )

        return F.transform(
            index_range(F.size(non_blank_lines) - window + 1), hash_window
        )

    non_blank_lines = F.filter(
        F.transform(_split_lines(), _trim_line), lambda line: line != ""
    )
    return (
        docs.select(
            "doc_id",
            F.posexplode(let(non_blank_lines, hash_windows)).alias("start", "digest"),
        )
        .groupBy("digest.high", "digest.low")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .groupBy("first.doc_id")
        .agg(F.collect_list("first.start"))
    )


def _drop_duplicate_windows(lines: Column, first_starts: Column, window: int) -> Column:
    def remove_ranges(ranges: Column) -> Column:
        starts = F.array_prepend(ranges["stop"], 0)
        stops = F.array_append(ranges["start"], F.size(lines))
        retained_lines = F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            F.size(lines).alias("n_lines"),
            F.aggregate(
                ranges, F.lit(0), lambda acc, x: acc + x["stop"] - x["start"]
            ).alias("n_removed"),
            ranges.alias("removed"),
        )

    def find_duplicate_ranges(line_numbers: Column) -> Column:
        duplicate_starts = F.array_except(
            index_range(F.size(line_numbers) - window + 1), first_starts
        )
        return let(
            duplicate_starts,
            lambda starts: _merge_windows(starts, line_numbers, window),
        )

    non_blank_line_numbers = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_trim_line(line) != "", i))
    )
    return let(let(non_blank_line_numbers, find_duplicate_ranges), remove_ranges)


def _merge_windows(starts: Column, line_numbers: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into line ranges. `starts` must be in ascending order."""

    def has_gap(start: Column, neighbour_index: Column) -> Column:
        return F.coalesce(
            F.abs(start - F.get(starts, neighbour_index)) > window, F.lit(True)
        )

    return F.zip_with(
        F.filter(starts, lambda start, i: has_gap(start, i - 1)),
        F.filter(starts, lambda start, i: has_gap(start, i + 1)),
        lambda first, last: F.struct(
            line_numbers[first].alias("start"),
            (line_numbers[last + window - 1] + 1).alias("stop"),
        ),
    )
