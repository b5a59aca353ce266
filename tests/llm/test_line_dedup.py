from random import Random

import pytest

from gridlake.llm.line_dedup import remove_repeated_lines
from tests.llm import plain
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_dirty_documents,
)
from tests.support import collect_sorted_rows


def test_removes_later_duplicate_windows_and_merges_overlapping_spans(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\na\n\n b\nc\nd\n\ny\na\nb\nc", 3: "a\nb"}
    cleaned_df = remove_repeated_lines(make_documents(spark, texts))
    assert collect_sorted_rows(
        cleaned_df,
        "doc_id",
        "text",
        "lines.n_lines",
        "lines.n_removed",
        "lines.removed",
    ) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\n\ny", 11, 8, [(1, 6), (8, 11)]),
        (3, "a\nb", 2, 0, []),
    ]


def test_edge_cases_match_brute_force_and_preserve_extra_columns(spark):
    cleaned_rows = remove_repeated_lines(
        make_dirty_documents(spark, EDGE_CASE_TEXTS)
    ).collect()
    assert sorted((row.doc_id, row.text) for row in cleaned_rows) == list(
        plain.remove_duplicate_lines(EDGE_CASE_TEXTS).items()
    )
    assert {row[name] for row in cleaned_rows for name in CLASHING_COLUMNS} == {"mine"}


@pytest.mark.parametrize("window", [1, 3, 4])
def test_texts_with_few_distinct_lines_match_brute_force(spark, window):
    rng = Random(window)
    texts = {
        n: "\n".join(rng.choices(["a", "b", "c ", "c", "d", "e", ""], k=n % 25))
        for n in range(80)
    }
    cleaned_df = remove_repeated_lines(make_documents(spark, texts), window)
    assert dict(
        collect_sorted_rows(cleaned_df, "doc_id", "text")
    ) == plain.remove_duplicate_lines(texts, window)
