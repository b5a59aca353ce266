"""Tests that models produce the same results after saving and loading. All texts are synthetic."""

import numpy as np
import pytest

from gridlake.llm import language, model_files, quality
from gridlake.llm.multi_index import MultiIndex
from tests.llm.corpus import generate_text
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, quality int"
ROWS = [
    (
        (n, generate_text(n, 80), "aa", 1)
        if n % 2
        else (n, generate_text(n, 20, "zuf# we7 $$"), "bb", 0)
    )
    for n in range(40)
]


def predict_language_and_quality(docs_df, language_model, quality_model):
    lang_pred = language_model.identify("text")["lang_pred"]
    return docs_df.select(
        "doc_id",
        lang_pred.alias("lang"),
        quality_model.score(quality.text_statistics_column("text")).alias("score"),
    )


def test_loaded_classifiers_reproduce_batch_predictions_on_stream(spark, tmp_path):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, ROWS)
    language_model = language.fit(docs_df)
    quality_model = quality.fit(docs_df, docs_df, n_features=64)
    expected = collect_sorted_rows(
        predict_language_and_quality(docs_df, language_model, quality_model)
    )
    assert [(lang, round(score)) for _, lang, score in expected] == [
        row[2:] for row in ROWS
    ]

    model_files.save_language_model(spark, language_model, f"{tmp_path}/language")
    model_files.save_quality_model(spark, quality_model, f"{tmp_path}/quality")
    docs_df.write.parquet(f"{tmp_path}/feed")
    stream_df = predict_language_and_quality(
        spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(f"{tmp_path}/feed"),
        model_files.load_language_model(spark, f"{tmp_path}/language"),
        model_files.load_quality_model(spark, f"{tmp_path}/quality"),
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/judged").awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/judged")) == [
        pytest.approx(row) for row in expected
    ]


def test_loaded_index_returns_same_neighbours(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(200, 8)).tolist()
    vectors_df = make_df(
        spark, "vec_id bigint, embedding array<double>", enumerate(points)
    )
    index = MultiIndex.build(vectors_df)
    model_files.save_index(spark, index, f"{tmp_path}/index")
    loaded_index = model_files.load_index(spark, f"{tmp_path}/index")
    assert collect_sorted_rows(loaded_index.search(vectors_df)) == collect_sorted_rows(
        index.search(vectors_df)
    )
