import numpy as np
import pytest

from gridlake.llm.batches import to_lists
from gridlake.llm.quality import (
    FourierFeatures,
    QualityModel,
    fit_isotonic,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_dirty_documents
from tests.support import make_df, collect_sorted_rows


def make_labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000)(to_lists(points))[
        :, :-1
    ]
    assert features @ features.T == pytest.approx(
        np.exp(-np.square(points[:, None] - points).mean(axis=2) / 2), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = fit_isotonic(
        [(0.0, 2, 0), (0.1, 1, 1), (0.2, 3, 0), (0.9, 4, 4)]
    )
    assert np.interp([-5, 0.1, 0.2, 0.55, 5], scores, probabilities) == pytest.approx(
        [0, 0.25, 0.25, 0.625, 1]
    )


def test_distributed_fit_matches_local_solve_and_is_calibrated_on_noisy_labels(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(8000, 2))
    true_probabilities = np.where(np.linalg.norm(points, axis=1) < 1.2, 0.8, 0.1)
    labels = (rng.random(8000) < true_probabilities).astype(float)
    labelled_df = make_df(
        spark,
        "id int, statistics array<double>, label double",
        zip(range(8000), points.tolist(), labels),
    )
    model = QualityModel.fit(
        labelled_df.filter("id < 6000").repartition(5), n_features=100
    )

    features = model.features(to_lists(points[:6000]))
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(101), features.T @ labels[:6000]
    )
    assert model.weights == pytest.approx(expected_weights)
    held_out_scores = [
        score
        for _, score in collect_sorted_rows(
            labelled_df.filter("id >= 6000").select("id", model.score("statistics"))
        )
    ]
    assert np.abs(held_out_scores - true_probabilities[6000:]).mean() < 0.05


def test_scores_every_edge_case_row_from_text_only(spark):
    docs_df = make_dirty_documents(spark, EDGE_CASE_TEXTS)
    labels_df = make_labels(
        spark,
        [
            (5, 1),
            (5, 1),
            (12, 1),
            (9, 0),
            (10, 0),
            (None, 1),
            (7, None),
            (8, 7),
            (404, 0),
        ],
    )
    scores = collect_sorted_rows(score_quality(docs_df, labels_df))
    assert len(scores) == docs_df.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert (5, dict(scores)[6]) in scores and dict(scores)[-1] == dict(scores)[0]


@pytest.mark.parametrize(("taught", "score"), [([], 0.5), ([(1, 1)], 1.0)])
def test_score_is_constant_with_zero_or_one_label(spark, taught, score):
    scored_df = score_quality(
        make_documents(spark, {1: "a", 2: None}), make_labels(spark, taught)
    )
    assert collect_sorted_rows(scored_df) == [(1, score), (2, score)]
