"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams and classified with a linear
softmax layer. N-grams are hashed into buckets, so a misspelling not seen in training shares most of its
embeddings with the correctly spelled word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import Texts, random_odd_uint64, sum_runs
from tallyhouse.llm.learning import Adam, sample_labelled_texts, sigmoid, softmax
from tallyhouse.llm.tasks import cast_id, map_texts, text_of

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
TABLE_BITS = 20
TEXTS_PER_STEP = 32
# Smoothing pseudocount added to every n-gram in both classes, so that rare n-grams do not appear predictive.
PRIOR_COUNT = 50
# One n-gram is about 1/1000 of a text, so its embedding must be scaled up accordingly to affect the mean.
MAX_UPDATE_SCALE = 1000
_SPACE = ord(" ")
# Non-alphanumeric ASCII characters are word separators.
_BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Subword classifier where `embeddings[i]` is the vector for hash bucket `rows[i]`. All other buckets are zero."""

    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 4000,
        sample_bytes: int = 12 << 20,
        dimensions: int = 8,
        steps: int = 150,
        seed: int = 0,
    ) -> "ToxicityClassifier":
        """Jointly train the embeddings and softmax layer on a sample drawn by `sample_labelled_texts`.

        `sample_rows` and `sample_bytes` limit the sample size. `labels` has `doc_id` and `label` (1 for toxic).
        Classes are weighted equally. If either class is missing, the model predicts the smoothed toxic class
        prior for every text.
        """
        sample = sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
        rng = np.random.default_rng(seed)
        targets = sample["label"].to_numpy()
        bags = [_bag_of_ngrams(text) for text in sample["text"]]
        class_counts = np.bincount(targets, minlength=2)
        scales = _compute_update_scales(bags, targets)
        buckets = np.flatnonzero(scales)
        embeddings = rng.normal(0, 0.01, (len(buckets), dimensions)).astype(np.float32)
        weights = rng.normal(0, 0.3, (dimensions, 2)).astype(np.float32)
        bias = np.zeros(2)
        if not class_counts.all():
            return cls(buckets, embeddings, weights, np.log(class_counts + [2, 1]))

        bucket_to_index = np.cumsum(scales > 0, dtype=np.int32) - 1
        for i, (ngrams, freqs) in enumerate(bags):
            bags[i] = (
                bucket_to_index[ngrams][scales[ngrams] > 0],
                (freqs * scales[ngrams])[scales[ngrams] > 0],
            )
        optimiser = Adam([embeddings, weights, bias], rate=0.1, steps=steps)
        for _ in range(steps):
            batch = rng.choice(len(bags), TEXTS_PER_STEP, p=0.5 / class_counts[targets])
            optimiser.step(
                _compute_gradients(
                    [bags[i] for i in batch], targets[batch], embeddings, weights, bias
                )
            )
        return cls(buckets, embeddings * scales[buckets, None], weights, bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the full text is toxic, for each input row.

        Null text is treated as empty, and texts without n-grams are scored by the bias alone. Scores depend only on
        the text, so duplicate rows get the same score and other columns cannot cause name collisions. Empty input
        returns no rows.
        """
        # The output layer is linear, so each embedding's contribution to the toxic logit can be precomputed.
        logits = np.zeros(1 << TABLE_BITS, np.float32)
        logits[self.rows] = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        broadcast_logits = docs.sparkSession.sparkContext.broadcast(logits)
        bias = self.bias[1] - self.bias[0]

        def predict_proba(texts: pa.Array) -> pa.Array:
            logit_sums, counts = np.zeros((2, len(texts)))
            for ngrams, offsets in extract_subwords(texts):
                logit_sums += sum_runs(broadcast_logits.value.take(ngrams), offsets)
                counts += np.diff(offsets)
            return pa.array(sigmoid(logit_sums / np.maximum(counts, 1) + bias))

        return docs.select(
            cast_id(), map_texts(predict_proba, "double", text_of()).alias("score")
        )


def extract_subwords(array: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash buckets and per-text offsets for each n-gram length.

    Words are lower-cased and padded with a space on each side so that n-grams capture word boundaries.
    """
    texts = Texts.of(pc.utf8_lower(array))
    delimited_text = (
        np.insert(_BYTE_NORMALISATION_TABLE[texts.data], texts.offsets, 0)
        .tobytes()
        .decode()
    )
    code_points = np.frombuffer(delimited_text.encode("utf-32-le"), "<u4")
    text_starts = np.flatnonzero(code_points == 0)
    code_points = np.maximum(code_points, _SPACE)
    hashes = code_points
    is_within_word = np.ones(len(code_points), bool)
    is_word_char = code_points != _SPACE
    for length, multiplier in enumerate(
        random_odd_uint64(LONGEST_NGRAM, stream=3).astype(np.uint32), 1
    ):
        hashes = (
            hashes[:-1] + code_points[length - 1 :] if length > 1 else hashes
        ) * multiplier
        if length > 2:
            is_within_word = (
                is_within_word[: len(hashes)] & is_word_char[length - 2 : -1]
            )
        if length >= SHORTEST_NGRAM:
            starts = np.flatnonzero(is_within_word)
            yield hashes[starts] >> (32 - TABLE_BITS), np.searchsorted(
                starts, text_starts
            )


def _bag_of_ngrams(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hashed n-grams and their relative frequencies."""
    ngrams, counts = np.unique(
        np.concatenate([buckets for buckets, _ in extract_subwords(pa.array([text]))]),
        return_counts=True,
    )
    return ngrams, (counts / counts.sum()).astype(np.float32)


def _compute_update_scales(
    bags: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> np.ndarray:
    """Compute each n-gram's update scale, which increases with its toxic-to-clean log-count ratio.

    Toxic content is often just a few words in a long text. Without this scaling, which follows Wang and
    Manning (2012), the model can overfit to rare benign words in a small sample.
    """
    doc_freqs = np.zeros((2, 1 << TABLE_BITS), np.float32)
    for (ngrams, _), label in zip(bags, targets):
        doc_freqs[label, ngrams] += 1
    if not doc_freqs.any(axis=1).all():
        return np.zeros(1 << TABLE_BITS, np.float32)
    clean_counts, toxic_counts = (
        doc_freqs * (doc_freqs.sum() / doc_freqs.sum(axis=1, keepdims=True))
        + PRIOR_COUNT
    )
    log_ratios = np.log(toxic_counts / clean_counts).clip(min=0)
    return MAX_UPDATE_SCALE * (log_ratios / (log_ratios.max() or 1)) ** 3


def _compute_gradients(
    bags: list,
    targets: np.ndarray,
    embeddings: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
) -> list:
    """Return the gradients of the mean cross-entropy with respect to the embeddings, softmax weights and bias."""
    means = np.array([freqs @ embeddings[indices] for indices, freqs in bags])
    grad_logits = (softmax(means @ weights + bias) - np.eye(2)[targets]) / len(bags)
    grad_embeddings = np.zeros_like(embeddings)
    for (indices, freqs), grad_mean in zip(bags, grad_logits @ weights.T):
        grad_embeddings[indices] += np.outer(freqs, grad_mean)
    return [grad_embeddings, means.T @ grad_logits, grad_logits.sum(axis=0)]
