"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits. One binary naive Bayes classifier per bit, trained on
hashed character n-grams, separates the +1 languages from the -1 languages. The Hamming distance
between codewords is large, so some classifier errors are tolerated. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): each bit is weighted by its classifier's per-language accuracy.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName
from gridlake.llm.batches import (
    CAPITAL,
    classify_code_points,
    to_code_points,
    iter_values,
    slice_batches,
    to_lists,
    to_utf8_bytes,
    iter_words,
)
from gridlake.runtime.storage import materialize, scratch_scope
from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Overlapping n-grams are highly correlated, so cap a text's effective n-gram count at this value.
_EVIDENCE_SCALE = 20
_BATCH_SIZE = 2**16
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, ambiguous boolean, accepted boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC model. Arrays have one column per bit and one row per language (per n-gram hash in `log_odds`)."""

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    log_odds: np.ndarray

    def identify(self, text: ColumnOrName, min_gap: float = 0.5) -> Column:
        """Return a struct of `lang_pred`, `score`, `ambiguous` and `accepted`, based only on the full text.

        `score` is the softmax probability of the nearest codeword, computed over all losses. Ties
        are broken by language name. A text is ambiguous if its two lowest losses differ by less than
        `min_gap`, and accepted if it contains a letter and is not ambiguous. Nulls and texts without
        letters get `und` with score 0, as does every text if the model has no languages.
        """

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            has_letters = np.array(
                [
                    any(map(str.isalpha, text.decode(errors="replace")))
                    for text in iter_values(texts)
                ],
                bool,
            )
            predictions, scores, gaps = self._decode(self.margins(texts))
            is_ambiguous = has_letters & (gaps < min_gap)
            return pa.StructArray.from_arrays(
                [
                    np.where(has_letters, predictions, UNDETERMINED),
                    scores * has_letters,
                    is_ambiguous,
                    has_letters & ~is_ambiguous,
                ],
                ["lang_pred", "score", "ambiguous", "accepted"],
            )

        return identify_language(to_utf8_bytes(text))

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each row of classifier outputs against each codeword."""
        return sum(
            np.logaddexp(0, -bit * margins)
            @ (self.bit_weights * (self.codewords == bit)).T
            for bit in (1, -1)
        )

    def _decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's predicted language, its score and the loss gap to the second-best language."""
        if len(self.languages) < 2:
            language, score = (
                (self.languages[0], 1.0) if self.languages else (UNDETERMINED, 0.0)
            )
            return (
                np.full(len(margins), language),
                np.full(len(margins), score),
                np.full(len(margins), np.inf),
            )
        losses = self.losses(margins)
        loss_gaps = np.sort(losses - losses.min(axis=1, keepdims=True), axis=1)
        return (
            np.array(self.languages)[losses.argmin(axis=1)],
            1 / np.exp(-loss_gaps).sum(axis=1),
            loss_gaps[:, 1],
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Compute each classifier's log odds for each text."""
        margins = np.zeros((len(texts), self.codewords.shape[1]))
        for margin, text in zip(margins, iter_values(texts)):
            ngrams = _hash_ngrams(text)
            for start in range(0, len(ngrams), _BATCH_SIZE):
                log_odds = self.log_odds.take(
                    ngrams[start : start + _BATCH_SIZE], axis=0
                )
                margin += np.ones(len(log_odds), np.float32) @ log_odds
            margin *= _EVIDENCE_SCALE / (len(ngrams) + _EVIDENCE_SCALE)
        return margins


def fit(docs: DataFrame, sample_per_language: int = 10_000) -> LanguageModel:
    """Fit a model on the `text` of documents with a non-null `lang`.

    Languages with more than `sample_per_language` documents are downsampled to about that size by
    hashing `doc_id`. The sample stays distributed; only aggregated counts are collected to the driver.
    """
    labelled = docs.select(
        "doc_id", "lang", to_utf8_bytes("text").alias("text")
    ).filter("lang IS NOT NULL")
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    code_matrix = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code_matrix,
            code_matrix,
            np.zeros((2**_HASH_BITS, 0), np.float32),
        )
    indexed = labelled.withColumn(
        "language", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    )
    doc_count = F.lit([doc_counts[language] for language in languages])[
        F.col("language")
    ]
    sampled = indexed.filter(
        F.pmod(F.xxhash64("doc_id"), doc_count) < sample_per_language
    )
    with scratch_scope():
        sample = materialize(sampled.select("language", "text"))
        log_odds = _compute_log_odds(_count_ngrams(sample, len(languages)), code_matrix)
        model = LanguageModel(
            languages, code_matrix, np.ones(code_matrix.shape), log_odds
        )
        return replace(model, bit_weights=_compute_classifier_weights(model, sample))


def codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix: exhaustive for up to six languages, else the best separated of 200 random dense codes."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = int(np.ceil(10 * np.log2(n_languages)))
    balanced = np.tile(2 * (np.arange(n_languages) % 2)[:, None] - 1, n_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda matrix: (matrix @ matrix.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Hash a text's letter n-grams. Words are deduplicated first so that a repeated word can't dominate."""
    code_points = to_code_points(
        b" ".join([b"", *dict.fromkeys(iter_words(text)), b""])
        .decode(errors="replace")
        .lower()
    )
    keep_mask = classify_code_points(code_points) <= CAPITAL
    normalised = np.where(keep_mask, code_points, np.uint32(32))
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    normalised = normalised[keep_mask]
    ngrams = [normalised * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] ^ normalised[length:]) * _HASH_MULTIPLIER)
    return np.concatenate(ngrams) >> (32 - _HASH_BITS)


def _count_ngrams(sample: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**_HASH_BITS, np.int64))
        for batch in slice_batches(batches, "text", 2**20):
            ngrams_by_language = defaultdict(list)
            for language, text in zip(
                iter_values(batch["language"]), iter_values(batch["text"])
            ):
                ngrams_by_language[language].append(_hash_ngrams(text))
            for language, ngrams in ngrams_by_language.items():
                totals[language] += np.bincount(
                    np.concatenate(ngrams), minlength=2**_HASH_BITS
                )
        for language, total in totals.items():
            seen_hashes = np.flatnonzero(total)
            yield pa.record_batch(
                [seen_hashes + (language << _HASH_BITS), total[seen_hashes]],
                ["cell", "count"],
            )

    aggregated = (
        sample.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((n_languages, 2**_HASH_BITS), np.float32)
    counts.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return counts


def _compute_log_odds(counts: np.ndarray, code_matrix: np.ndarray) -> np.ndarray:
    """Compute the log odds of the +1 class per n-gram and bit, weighting languages equally regardless of size."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothing = 0.01 * frequencies.mean(axis=0)[:, None] + 1e-7
    positive, negative = (
        frequencies.T @ (mask / mask.sum(axis=0)).astype(np.float32)
        for mask in (code_matrix > 0, code_matrix < 0)
    )
    return np.ascontiguousarray(np.log((positive + smoothing) / (negative + smoothing)))


def _compute_classifier_weights(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Compute each classifier's accuracy on each language, normalised to sum to 1 per language."""

    @F.arrow_udf("array<boolean>")
    def check_predicted_bits(languages: pa.Array, texts: pa.Array) -> pa.Array:
        return to_lists(
            model.margins(texts) * model.codewords[languages.to_numpy()] > 0
        )

    bit_results = sample.select(
        "language",
        F.posexplode(check_predicted_bits("language", "text")).alias("bit", "correct"),
    )
    correct_counts = np.ones(model.codewords.shape)
    for language, bit, count in (
        bit_results.groupBy("language", "bit").agg(F.count_if("correct")).collect()
    ):
        correct_counts[language, bit] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
