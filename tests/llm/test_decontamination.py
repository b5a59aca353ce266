import pytest

from gridlake.llm import relational
from gridlake.llm.decontamination import PositionalIndex, contamination, extract_phrases
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PASSAGE,
    make_documents,
    make_dirty_documents,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic benchmark items covering long, short and empty texts, duplicates and a null ID.
BENCHMARK_ITEMS = [
    (10, PASSAGE[:150]),
    (10, PASSAGE[:150]),
    (9, PASSAGE[60:220]),
    (3, "two, words!"),
    (4, "again " * 12),
    (5, "?!"),
    (6, None),
    (7, "éé"),
    (8, "NUL byte"),
    (None, "one"),
]


def make_benchmark(spark, items):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", items))


@pytest.mark.parametrize("broadcast_bytes", [relational.BROADCAST_BYTES, 0])
def test_edge_cases_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    report_df = contamination(
        make_dirty_documents(spark, EDGE_CASE_TEXTS),
        make_benchmark(spark, BENCHMARK_ITEMS),
    )
    expected = [
        (doc_id, *row, row[1] > 0)
        for doc_id, row in plain.compute_contamination(
            EDGE_CASE_TEXTS, BENCHMARK_ITEMS
        ).items()
    ]
    assert collect_sorted_rows(report_df.drop("n_near")) == expected


def test_proximity_search_allows_word_offsets_within_slop(spark):
    texts = {
        1: "so rare words of the test",
        2: "rare words not of the test",
        3: "rare of words the test",
        4: "rare words far too many between of the test",
        5: "words of the test " * 9,
    }
    phrases = extract_phrases(
        make_benchmark(spark, [(1, "rare words of the test")]), window=10
    )
    matches_df = PositionalIndex.build(make_documents(spark, texts)).search(
        phrases, slop=1
    )
    assert collect_sorted_rows(matches_df, "doc_id", "start", "exact") == [
        (1, 1, True),
        (2, 0, False),
        (3, 0, False),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    assert collect_sorted_rows(
        contamination(make_documents(spark, {1: "a b"}), make_benchmark(spark, []))
    ) == [(1, 2, 0, [], False, 0)]
