"""Tests for the pipeline, using a synthetic corpus seeded with one test case per stage."""

import pytest

import corpus_pipeline
from gridlake.runtime.tasks import run_concurrently
from tests.llm.corpus import CLASHING_COLUMNS, generate_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
OTHER_LANGUAGE_SYLLABLES = "zuf wex yip qob"
BENCHMARK_TEXT = generate_text(99, 12, per_line=99)

CLEAN_DOCUMENTS = {
    n: (
        (generate_text(n, 120), "aa")
        if n % 2
        else (generate_text(n, 120, OTHER_LANGUAGE_SYLLABLES), "bb")
    )
    for n in range(20)
}
CLEAN_DOCUMENTS[20] = generate_text(20, 3000, per_line=3000), "aa"
DIRTY_DOCUMENTS = {
    30: (None, "aa"),
    31: ("12 34 !!", None),
    32: CLEAN_DOCUMENTS[1],
    33: (f"{generate_text(33, 50)}\n{CLEAN_DOCUMENTS[3][0]}", "aa"),
    34: (f"{CLEAN_DOCUMENTS[20][0].upper()} ka", "aa"),
    35: (f"{generate_text(35, 50)} {BENCHMARK_TEXT}", "aa"),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, text, lang, None, len(text or ""))
        for n, (text, lang) in (CLEAN_DOCUMENTS | DIRTY_DOCUMENTS).items()
    ]
    return with_clashing_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, rows[0], (None, generate_text(50, 40), "aa", "web", None)],
        )
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def collect_stage_outputs(spark, docs, corpus_dir) -> dict[str, list]:
    tasks = [
        lambda stage=stage: stage(spark, docs, corpus_dir).collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    return dict(zip(dict(corpus_pipeline.STAGES), run_concurrently(spark, tasks)))


def test_each_stage_drops_expected_documents_and_preserves_columns(
    spark, docs, corpus_dir
):
    results = collect_stage_outputs(spark, docs, corpus_dir)
    dropped_ids = {
        name: sorted(
            {*CLEAN_DOCUMENTS, *DIRTY_DOCUMENTS} - {row.doc_id for row in rows}
        )
        for name, rows in results.items()
    }
    assert list(dropped_ids.values()) == [[30, 31], [32], [32, 34], [35], []]
    for rows in list(results.values())[:-1]:
        assert list(rows[0].asDict()) == docs.columns
        assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"mine"}
    deduplicated_doc = next(row for row in results["line_dedup"] if row.doc_id == 33)
    assert (deduplicated_doc.text, deduplicated_doc.n_chars) == (
        generate_text(33, 50),
        len(generate_text(33, 50)),
    )


def test_each_stage_returns_no_rows_for_empty_input(spark, docs, corpus_dir):
    assert not any(collect_stage_outputs(spark, docs.limit(0), corpus_dir).values())


def test_full_pipeline_packs_only_clean_documents(spark, corpus_dir):
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id").distinct()
    ) == [(n,) for n in [*CLEAN_DOCUMENTS, 33]]


def test_fingerprint_variants_are_never_broadcast(
    spark, docs, corpus_dir, written_plans
):
    corpus_pipeline.keep_one_of_near_duplicates(spark, docs, corpus_dir)
    assert any("SortMergeJoin [variant" in plan for plan in written_plans)
    assert not any("BroadcastHashJoin [variant" in plan for plan in written_plans)
