"""Tests for language identification. Each synthetic language is generated from its own set of syllables."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from gridlake.llm import language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_dirty_documents,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

SYLLABLES = {
    "aa": "ba da ga ab",
    "ee": "ke pe te ek",
    "ii": "fi si zi is",
    "oo": "mo no lo om",
    "uu": "ru wu hu ur",
    "el": "κα λο μη σε",
    "ru": "да ну ло жи",
    "zh": "天 地 人 水",
}


def make_labelled_documents(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, lang string, text string", rows)
    )


def predict_languages(model, docs_df):
    return collect_sorted_rows(
        docs_df.select("doc_id", model.identify("text").alias("verdict")),
        "doc_id",
        "verdict.*",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, lang, generate_text(n, 80, syllables))
        for n in range(60)
        for lang, syllables in SYLLABLES.items()
    ]
    dirty_rows = [(None, "aa", "ba"), (1, None, "ke"), (2, "ee", None), rows[0]]
    return language.fit(
        make_labelled_documents(spark, rows + dirty_rows), sample_per_language=30
    )


def test_classifies_unseen_texts_and_flags_mixed_languages(spark, model):
    texts = {
        n: generate_text(1000 + n, 6, syllables)
        for n, syllables in enumerate(SYLLABLES.values())
    }
    texts[99] = (
        f"{generate_text(1, 200, SYLLABLES['aa'])} {generate_text(1, 200, SYLLABLES['ee'])}"
    )
    *monolingual, mixed = predict_languages(model, make_documents(spark, texts))
    assert [
        lang for _, lang, score, _, accepted in monolingual if score > 0.9 and accepted
    ] == list(SYLLABLES)
    assert mixed[1] in ("aa", "ee") and mixed[3:] == (True, False)


def test_every_row_is_classified_and_only_texts_without_letters_are_undetermined(
    spark, model
):
    docs_df = make_dirty_documents(spark, EDGE_CASE_TEXTS | {20: "12 ?! 🙂"})
    predictions = docs_df.select("text", model.identify("text")).collect()
    assert len(predictions) == docs_df.count()
    for text, prediction in predictions:
        assert (prediction.lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= prediction.score <= 1


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits(model):
    margins = 3.0 * model.codewords
    margins[:, :5] *= -1
    assert model.losses(margins).argmin(axis=1).tolist() == list(range(8))
    margins[:, :5] *= 50
    masked_model = replace(
        model, bit_weights=model.bit_weights * (np.arange(margins.shape[1]) >= 5)
    )
    assert masked_model.losses(margins).argmin(axis=1).tolist() == list(range(8))
    assert model.losses(margins).argmin(axis=1).tolist() != list(range(8))


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 15)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(
    n_languages, distance
):
    code_matrix = language.codewords(n_languages)
    assert (
        min(np.count_nonzero(a != b) for a, b in combinations(code_matrix, 2))
        >= distance
    )
    assert (np.ptp(code_matrix, axis=0) == 2).all()


@pytest.mark.parametrize(
    ("known", "expected"), [(None, ("und", 0.0)), ("aa", ("aa", 1.0))]
)
def test_model_predicts_when_fitted_on_zero_or_one_language(spark, known, expected):
    model = language.fit(make_labelled_documents(spark, [(1, known, "ba")]))
    predictions = predict_languages(model, make_documents(spark, {1: "ke", 2: None}))
    assert predictions == [(1, *expected, False, True), (2, "und", 0.0, False, False)]
