import re
from random import Random

import pytest

from gridlake.llm.simhash import near_duplicate_groups, find_near_duplicate_pairs
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_dirty_documents
from tests.support import make_df, collect_sorted_rows


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    texts = EDGE_CASE_TEXTS | {
        100 + n: f"{generate_text(9, 600)} {generate_text(n, n // 4)}"
        for n in range(60)
    }
    fingerprints = {
        doc_id: plain.compute_simhash(text) for doc_id, text in texts.items()
    }
    groups = plain.find_connected_components(fingerprints)
    actual = collect_sorted_rows(
        near_duplicate_groups(make_dirty_documents(spark, texts))
    )
    expected = [(n, fingerprints[n], groups[n]) for n in sorted(texts)]
    assert [(n, value % 2**64, group) for n, value, group in actual] == expected
    assert any(
        (fingerprints[doc_id] ^ fingerprints[group]).bit_count() > 2
        for doc_id, group in groups.items()
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd"),
    [(0, 512), (1, 512), (2, 512), (2, 40), (3, 100), (4, 512)],
)
def test_finds_all_pairs_in_dense_cluster_even_when_buckets_are_split(
    spark, max_distance, crowd
):
    rng = Random(max_distance)
    bit_flips = [
        rng.sample(range(*bits), rng.randint(0, 3))
        for bits in [(0, 64), (0, 32), (50, 64)] * 200
    ]
    values = {
        0x5A5A_1234_C3C3_F00F ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    fingerprints = {
        doc_id: value - (value >> 63 << 64)
        for doc_id, value in enumerate(sorted(values))
    }
    pairs_df = find_near_duplicate_pairs(
        make_df(spark, "doc_id bigint, fingerprint bigint", fingerprints.items()),
        max_distance,
        crowd,
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        plain.near_pairs(fingerprints, max_distance)
    )


def test_fingerprint_and_bucket_tables_are_not_broadcast(spark, written_plans):
    near_duplicate_groups(make_dirty_documents(spark, EDGE_CASE_TEXTS))
    join_strategies = re.findall(
        r"(\w+)Join \[(?:variant|segment|bucket|fingerprint)", "".join(written_plans)
    )
    assert set(join_strategies) == {"SortMerge"}
