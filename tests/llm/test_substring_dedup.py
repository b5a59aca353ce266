from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm import relational
from gridlake.llm.substring_dedup import (
    find_longest_repeats,
    remove_repeated_substrings,
)
from gridlake.llm.word_windows import window_hashes, find_word_bounds, hash_words
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import get_plan_text, collect_sorted_rows


def assert_matches_brute_force(docs_df, texts, window):
    actual = collect_sorted_rows(
        remove_repeated_substrings(docs_df, window),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    expected_words = plain.deduplicate_substrings(texts, window)
    assert [(doc_id, text.encode().split()) for doc_id, text, *_ in actual] == sorted(
        expected_words.items()
    )
    assert all(
        n_words - n_removed == len(expected_words[doc_id])
        for doc_id, _, n_words, n_removed in actual
    )


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(
        make_dirty_documents(spark, EDGE_CASE_TEXTS), EDGE_CASE_TEXTS, 35
    )


@pytest.mark.parametrize("window", [1, 13])
def test_overlapping_repeats_from_two_word_vocabulary_match_brute_force(spark, window):
    rng = Random(window)
    texts = {n: " ".join([*rng.choices("ab", k=2 * n), f"own{n}"]) for n in range(40)}
    assert_matches_brute_force(make_documents(spark, texts), texts, window)


def test_preserves_whitespace_and_repeats_shorter_than_window(spark):
    long_repeat = generate_text(1, 35)
    short_repeat = generate_text(2, 34)
    texts = {
        1: f"a\n\nb {long_repeat} c\td {short_repeat}",
        2: f"{short_repeat} e {long_repeat}",
    }
    assert collect_sorted_rows(
        remove_repeated_substrings(make_documents(spark, texts)),
        "doc_id",
        "text",
        "removed",
    ) == [
        (1, f"a\n\nb c\td {short_repeat}", [(2, 37)]),
        (2, f"{short_repeat} e ", [(35, 70)]),
    ]


def test_window_doubles_until_no_candidates_remain(spark):
    shared = generate_text(1, 45).split()
    texts = {
        1: " ".join(shared),
        2: " ".join(shared),
        3: " ".join(shared[:39]),
        4: " ".join(shared[:9]),
        5: None,
    }
    assert collect_sorted_rows(
        find_longest_repeats(make_documents(spark, texts), window=10)
    ) == [(1, 40), (2, 40), (3, 20), (4, 0), (5, 0)]


def test_texts_without_repeats_skip_shuffle_when_affected_ids_fit_broadcast_limit(
    spark, monkeypatch
):
    texts = {1: generate_text(1, 20), 2: generate_text(1, 20), 3: generate_text(3, 20)}
    assert "LeftAnti, BuildRight" in get_plan_text(
        remove_repeated_substrings(make_documents(spark, texts), 13)
    )
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    assert_matches_brute_force(make_documents(spark, texts), texts, 13)


TEXT_FRAGMENTS = st.sampled_from([b"a", b"\x00", b"\xff", b"abcdefgh" * 2, b" ", b"\n"])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_FRAGMENTS, max_size=60), st.integers(1, 5))
def test_window_hashes_are_equal_iff_words_are_equal(fragments, window_size):
    text = b"".join(fragments)
    words = text.split()
    windows = [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]
    hashes = window_hashes(hash_words(text, *find_word_bounds(text)), window_size, 1)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(np.unique(hashes))
    )
