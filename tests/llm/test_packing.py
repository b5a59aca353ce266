from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm.packing import (
    fill_batches,
    find_optimal_boundaries,
    pack,
    plan_batches,
)
from gridlake.llm.tokens import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dirty_documents
from tests.plain_spatial import group_by_key
from tests.support import collect_sorted_rows


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimise_padding(histogram, n_buckets):
    def compute_padding(boundaries) -> int:
        return sum(
            count * (min(bound for bound in boundaries if bound >= size) - size)
            for size, count in histogram.items()
        )

    sizes, counts = np.array(sorted(histogram.items())).T
    optimal_boundaries = find_optimal_boundaries(sizes, counts, n_buckets)
    candidates = combinations(sizes[:-1], min(n_buckets, len(sizes)) - 1)
    assert len(optimal_boundaries) <= n_buckets
    assert compute_padding(optimal_boundaries) == min(
        compute_padding([*boundaries, sizes[-1]]) for boundaries in candidates
    )


def test_texts_round_trip_through_filled_batches(spark):
    tokenizer = Tokenizer.load()
    docs_df = make_dirty_documents(spark, EDGE_CASE_TEXTS)
    plan_df = pack(docs_df, tokenizer, max_length=256, token_budget=2000, n_buckets=4)
    batches = {
        row.batch_id: row for row in fill_batches(plan_df, docs_df, tokenizer).collect()
    }
    assert sorted(batches) == list(range(len(batches)))
    assert all(np.array(batch.input_ids).size <= 2000 for batch in batches.values())

    assignments = collect_sorted_rows(
        plan_df, "doc_id", "piece", "batch_id", "slot", "n_tokens"
    )
    tokens_by_doc = group_by_key(
        (n, token)
        for n, _, batch, slot, size in assignments
        for token in batches[batch].input_ids[slot][:size]
    )
    decode = tokenizer.encoding().decode
    assert {n: decode(tokens[:-1]) for n, tokens in tokens_by_doc.items()} == {
        n: text or "" for n, text in EDGE_CASE_TEXTS.items()
    }
    assert {tokens[-1] for tokens in tokens_by_doc.values()} == {tokenizer.end_of_text}


def test_only_last_batch_per_bucket_is_partial_regardless_of_partitioning(spark):
    lengths_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 7, 1 + id % 150) AS n_tokens"
    )
    plan_df = plan_batches(lengths_df, max_length=100, token_budget=500, n_buckets=5)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_batches(lengths_df.repartition(3), 100, 500, 5)
    )
    batch_sizes = collect_sorted_rows(
        plan_df.groupBy("padded_length", "batch_id").count()
    )
    for padded_length, counts in group_by_key(
        (length, count) for length, _, count in batch_sizes
    ).items():
        assert set(counts[:-1]) == {500 // padded_length}


def test_tokenizes_very_long_whitespace_run():
    encoding = Tokenizer.load().encoding()
    text = " " * 1_100_000 + "end"
    assert encoding.decode(encoding.encode_ordinary(text)) == text


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(spark.range(1), max_length=10, token_budget=9, n_buckets=1)
