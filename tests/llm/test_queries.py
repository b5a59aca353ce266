"""Tests for the named corpus queries on sample tables (against brute force or held-out labels) and empty tables."""

import inspect
from hashlib import sha256
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from gridlake.llm import queries
from gridlake.llm.tokens import Tokenizer
from gridlake.plans import statements
from gridlake.runtime.tasks import run_concurrently
from tests.llm import plain
from tests.llm.corpus import sample
from tests.plain_spatial import summed
from tests.support import connect_duckdb

STATEMENTS = statements.load([queries.SQL_FOLDER])
QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]


def run_all_queries(spark, data_dir: str) -> dict[str, list]:
    results = run_concurrently(
        spark,
        [lambda query=query: query(spark, data_dir).collect() for query in QUERIES],
    )
    return {query.__name__: sorted(rows) for query, rows in zip(QUERIES, results)}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(sorted(sample(sample_dir, "documents", "doc_id", "text").items()))


def test_queries_return_no_rows_for_empty_tables(spark, sample_dir, tmp_path):
    for table in (
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert not any(run_all_queries(spark, str(tmp_path)).values())


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_reference_sql(name, results, sample_dir):
    expected = connect_duckdb(sample_dir).sql(STATEMENTS[name])
    assert [
        tuple(row[column] for column in expected.columns) for row in results[name]
    ] == sorted(expected.fetchall())


def test_batches_contain_all_tokens_with_low_padding_overhead(results, texts):
    plan = results["length_bucket_batches"]
    encode = Tokenizer.load().encoding().encode_ordinary
    assert summed((row.doc_id, row.n_tokens) for row in plan) == {
        n: len(encode(text)) + 1 for n, text in texts.items()
    }
    assert sum(row.padded_length for row in plan) < 1.1 * sum(
        row.n_tokens for row in plan
    )


def test_nearest_neighbours_meet_recall_target(results, sample_dir):
    vectors = sample(sample_dir, "embeddings", "vec_id", "embedding")
    ground_truth = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for _, vec_id in plain.nearest(vectors, query_id)
    }
    assert len(results["nearest_embeddings"]) == len(ground_truth)
    assert (
        fmean(
            (row.query_id, row.vec_id) in ground_truth
            for row in results["nearest_embeddings"]
        )
        >= 0.9
    )


def test_line_deduplication_matches_brute_force(results, texts):
    assert {
        row.doc_id: row.text for row in results["line_deduplication"]
    } == plain.remove_duplicate_lines(texts)


def test_contamination_matches_brute_force(results, texts, sample_dir):
    report = plain.compute_contamination(
        texts, sample(sample_dir, "benchmark", "item_id", "text").items()
    )
    assert [row[:6] for row in results["benchmark_contamination"]] == [
        (
            n,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_matched > 0,
        )
        for n, (n_words, n_matched, item_ids) in report.items()
    ]


def test_substring_deduplication_matches_brute_force(results, texts):
    assert [row[:4] for row in results["substring_deduplication"]] == [
        (
            n,
            n_words := len(texts[n].encode().split()),
            n_words - len(retained_words),
            sha256(b" ".join(retained_words)).hexdigest(),
        )
        for n, retained_words in plain.deduplicate_substrings(texts).items()
    ]


def test_quality_predictions_are_accurate_on_held_out_labels(results, sample_dir):
    labels = sample(sample_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        rows = [
            row
            for row in results["quality_scores"]
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert fmean(row.predicted == label for row in rows) >= 0.9


def test_simhash_groups_match_brute_force(results, texts):
    fingerprints = {n: plain.compute_simhash(text) for n, text in texts.items()}
    component_ids = plain.find_connected_components(fingerprints)
    assert results["simhash_groups"] == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in texts
    ]


def test_extracted_main_text_matches_article_text(results, sample_dir):
    articles = {
        n: plain.extract_article_text(html)
        for n, html in sample(sample_dir, "pages", "page_id", "html").items()
    }
    actual = {
        row.page_id: (row.text, row.n_chars) for row in results["page_main_texts"]
    }
    assert actual == {n: (text, len(text)) for n, text in articles.items()}


def test_language_predictions_are_accurate_on_held_out_documents(results, sample_dir):
    languages = sample(sample_dir, "documents", "doc_id", "lang")
    held_out = [row for row in results["language_predictions"] if row.held_out]
    assert fmean(row.lang_pred == languages[row.doc_id] for row in held_out) >= 0.98
