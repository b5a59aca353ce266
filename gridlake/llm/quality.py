"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model of
fixed dimension. Each task computes partial sums of the normal equations, so training uses all
labelled rows while the system to solve stays the same size. Calibration uses each row's leave-one-out
score, which has a closed form for ridge regression, so no holdout set is needed.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName
from gridlake.llm.batches import (
    classify_code_points,
    to_code_points,
    iter_values,
    to_lists,
    to_matrix,
    to_utf8_bytes,
    iter_words,
)
from gridlake.runtime.storage import materialize, scratch_scope
from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 4096
_CALIBRATION_DECIMALS = 3
_SENTENCE_ENDS = tuple(".!?\"'”。")


def compute_text_statistics(raw: bytes) -> dict[str, float]:
    """Compute length, character class and repetition statistics. All values are finite for any text."""
    text = raw.decode(errors="replace")
    n_lower, n_upper, n_digits, n_spaces, n_punctuation, n_symbols = np.bincount(
        classify_code_points(to_code_points(text)), minlength=6
    ).tolist()
    vocabulary = Counter(iter_words(raw))
    word_counts = np.fromiter(vocabulary.values(), np.int64, len(vocabulary))
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    n_words = max(int(word_counts.sum()), 1)
    n_lines = max(len(lines), 1)
    n_visible = max(len(text) - n_spaces, 1)
    return {
        "log_words": log1p(n_words),
        "log_word_length": log1p((n_lower + n_upper + n_digits) / n_words),
        "log_line_words": log1p(n_words / n_lines),
        "letter_share": (n_lower + n_upper) / n_visible,
        "capital_share": n_upper / max(n_lower + n_upper, 1),
        "digit_share": n_digits / n_visible,
        "symbol_share": n_symbols / n_visible,
        "log_symbols_per_word": log1p(n_symbols / n_words),
        "log_punctuation_per_word": log1p(n_punctuation / n_words),
        "vocabulary_growth": log1p(len(word_counts)) / log1p(n_words),
        "top_word_share": (int(word_counts.max(initial=1)) - 1) / n_words,
        "single_use_share": np.count_nonzero(word_counts == 1) / n_words,
        "repeated_line_share": (len(lines) - len(set(lines))) / n_lines,
        "sentence_line_share": sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / n_lines,
    }


STATISTIC_NAMES = tuple(compute_text_statistics(b""))


def text_statistics_column(text: ColumnOrName) -> Column:
    """Return the statistics of the full text as an array in `STATISTIC_NAMES` order. Null is treated as empty."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(compute_text_statistics(text).values())
                for text in iter_values(texts)
            ],
            pa.list_(pa.float64()),
        )

    return compute_statistics(to_utf8_bytes(text))


def score_quality(
    docs: DataFrame, labels: DataFrame, n_features: int = 512, reg_param: float = 0.1
) -> DataFrame:
    """Train on `labels` (doc_id, quality 0 or 1) and return `doc_id` and `score` for every row of `docs`.

    The score estimates the probability of label 1 from the text alone; null text is treated as empty.
    Every row is scored, including duplicates and rows with a null id. Labels other than 0 or 1 are
    ignored, and multiple labels for a document are averaged. Without labels every score is 0.5. Other
    columns are ignored.
    """
    doc_stats = materialize(
        docs.select("doc_id", text_statistics_column("text").alias("statistics"))
    )
    model = _fit_from_statistics(doc_stats, labels, n_features, reg_param)
    return doc_stats.select(
        "doc_id", (model.score("statistics") if model else F.lit(0.5)).alias("score")
    )


def fit(
    docs: DataFrame, labels: DataFrame, n_features: int = 512, reg_param: float = 0.1
) -> "QualityModel | None":
    """Fit the model used by `score_quality`, or return None if there are no labels.

    Apply it to other corpora with `model.score(text_statistics_column("text"))`.
    """
    return _fit_from_statistics(
        docs.select("doc_id", text_statistics_column("text").alias("statistics")),
        labels,
        n_features,
        reg_param,
    )


def _fit_from_statistics(
    doc_stats: DataFrame, labels: DataFrame, n_features: int, reg_param: float
) -> "QualityModel | None":
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    with scratch_scope():
        return QualityModel.fit(
            materialize(doc_stats.join(targets, "doc_id")), n_features, reg_param
        )


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel on standardised inputs, plus a bias term."""

    mean: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, scale: np.ndarray, n_features: int, seed: int = 0
    ) -> "FourierFeatures":
        """Sample features for the kernel exp(-d² / 2), where d is the RMS difference in units of `scale`."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(mean), n_features)) / (
            scale[:, None] * np.sqrt(len(mean))
        )
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, inputs: pa.Array) -> np.ndarray:
        cosines = np.cos(
            (to_matrix(inputs, len(self.mean)) - self.mean) @ self.frequencies
            + self.phases
        )
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, n_features: int = 512, reg_param: float = 0.1
    ) -> "QualityModel | None":
        """Fit on all rows of `statistics` and `label` in three passes. Returns None for empty input."""
        if examples.isEmpty():
            return None
        summary = Summarizer.metrics("mean", "std").summary(
            array_to_vector(F.col("statistics"))
        )
        mean, std = (vector.toArray() for vector in examples.select(summary).first()[0])
        # Clamp the standard deviation so a statistic that is nearly constant in training can't dominate at inference.
        features = FourierFeatures.draw(mean, np.maximum(std, 0.05), n_features)
        equations = _compute_normal_equations(examples, features)
        # Avoid `inv`: OpenBLAS can deadlock in its LU routine after the process forks, which starting Spark does.
        inverse = np.linalg.pinv(
            equations[:, :-1] + reg_param * np.eye(len(equations)), hermitian=True
        )
        weights = inverse @ equations[:, -1]
        return cls(
            features,
            weights,
            *fit_isotonic(
                _compute_leave_one_out_histogram(examples, features, weights, inverse)
            )
        )

    def score(self, inputs: ColumnOrName) -> Column:
        @F.arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            batch_scores = [
                self.features(values[start:][:_ROWS_PER_BATCH]) @ self.weights
                for start in _batch_offsets(len(values))
            ]
            return pa.array(
                np.interp(np.concatenate(batch_scores), self.raw_scores, self.chances)
            )

        return predict_probability(inputs)


def fit_isotonic(
    histogram: Iterable[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return isotonic regression knots by pooling adjacent violators over ascending (score, row count, label sum)."""
    pools: list[tuple[float, float, int, float]] = []
    for score, n_rows, positives in histogram:
        min_score = score
        while pools and pools[-1][3] * n_rows >= positives * pools[-1][2]:
            min_score, _, prev_rows, prev_positives = pools.pop()
            n_rows = n_rows + prev_rows
            positives = positives + prev_positives
        pools.append((min_score, score, n_rows, positives))
    table = np.array(pools)
    return table[:, :2].ravel(), np.repeat(table[:, 3] / table[:, 2], 2)


def _batch_offsets(n_rows: int) -> range:
    return range(0, max(n_rows, 1), _ROWS_PER_BATCH)


def _blocks(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in _batch_offsets(len(batch)):
            block = batch.slice(start, _ROWS_PER_BATCH)
            yield features(block["statistics"]), block["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute Z'Z with Z'y as the last column. Partial sums are aggregated by matrix row on the executors."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            feature_matrix.T @ np.column_stack([feature_matrix, labels])
            for feature_matrix, labels in _blocks(batches, features)
        )
        if np.ndim(total):
            yield pa.record_batch(
                [np.arange(len(total)), to_lists(total)], ["row", "sums"]
            )

    partial_sums = examples.select("statistics", "label").mapInArrow(
        compute_partial_sums, "row bigint, sums array<double>"
    )
    rows = dict(
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
        .collect()
    )
    return np.array([rows[row].toArray() for row in range(len(rows))])


def _compute_leave_one_out_histogram(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, float]]:
    """Return the row count and label sum for each leave-one-out score, clipped to [-1, 2] and rounded."""

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_matrix, labels in _blocks(batches, features):
            leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
            scores = np.clip(
                (feature_matrix @ weights - leverage * labels) / (1 - leverage), -1, 2
            )
            yield pa.record_batch(
                [scores.round(_CALIBRATION_DECIMALS), labels], ["score", "label"]
            )

    scored = examples.select("statistics", "label").mapInArrow(
        score_leave_one_out, "score double, label double"
    )
    return sorted(scored.groupBy("score").agg(F.count("*"), F.sum("label")).collect())
