"""Quality scores: pooled random-indexing vectors, a two-layer network, and temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.learning import Adam, sample_labelled_texts, sigmoid
from tallyhouse.llm.random_indexing import MAX_CONTEXT_WORDS, SLICE_BYTES, WordVectors
from tallyhouse.llm.tasks import cast_id, map_texts, iter_slices, text_of

CALIBRATION_FOLDS = 4
TEXTS_PER_STEP = 128
TEMPERATURES = np.geomspace(0.1, 100, 300)


class Network(NamedTuple):
    """A multilayer perceptron with one ReLU hidden layer and a linear layer that outputs the logit."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        units: int,
        steps: int,
        seed: int,
    ) -> "Network":
        """Minimise weighted cross-entropy on standardised inputs, then fold the scaling into the hidden layer."""
        rng = np.random.default_rng(seed)
        num_features = inputs.shape[1]
        network = cls(
            rng.normal(0, 0.5 / num_features**0.5, (num_features, units)),
            np.zeros(units),
            np.zeros(units),
            np.zeros(1),
        )
        if not len(labels):
            return network
        mean = inputs.mean(axis=0)
        std = inputs.std(axis=0) + 1e-2
        optimiser = Adam(network, rate=0.02, steps=steps, decay=0.1)
        for batch in rng.choice(
            len(labels), (steps, TEXTS_PER_STEP), p=weights / weights.sum()
        ):
            optimiser.step(
                network.gradients((inputs[batch] - mean) / std, labels[batch])
            )
        hidden = network.hidden / std[:, None]
        return network._replace(
            hidden=hidden, hidden_bias=network.hidden_bias - mean @ hidden
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._activations(inputs) @ self.output + self.output_bias

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        activations = self._activations(inputs)
        logit_grad = (
            sigmoid(activations @ self.output + self.output_bias) - labels
        ) / len(labels)
        hidden_grad = np.outer(logit_grad, self.output) * (activations > 0)
        return Network(
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ activations,
            logit_grad.sum(keepdims=True),
        )

    def _activations(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden + self.hidden_bias, 0)


@dataclass(frozen=True)
class QualityClassifier:
    words: WordVectors
    network: Network
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 6000,
        sample_bytes: int = 24 << 20,
        max_context_words: int = MAX_CONTEXT_WORDS,
        units: int = 32,
        steps: int = 400,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit word vectors on all texts, and the network on a sample capped by `sample_rows` and `sample_bytes`.

        `labels` must have `doc_id` and `label` (1 for good quality). The temperature is fitted on out-of-fold logits,
        with classes weighted by their frequency in `labels`. If there are no labels, every text scores 0.5.
        """
        word_vectors = WordVectors.learn(docs, max_context_words)
        sample = sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
        texts = sample["text"].combine_chunks()
        targets = sample["label"].to_numpy()
        weights = sample["weight"].to_numpy()
        inputs = np.concatenate(
            [word_vectors.pool(texts[rows]) for rows in (slice(0), *iter_slices(texts))]
        )

        def train(rows: np.ndarray | slice) -> Network:
            return Network.train(
                inputs[rows], targets[rows], weights[rows], units, steps, seed
            )

        folds = np.arange(len(targets)) % CALIBRATION_FOLDS
        oof_logits = np.zeros(len(targets))
        for fold in range(CALIBRATION_FOLDS):
            oof_logits[folds == fold] = train(folds != fold).logits(
                inputs[folds == fold]
            )
        return cls(
            word_vectors,
            train(slice(None)),
            fit_temperature(oof_logits, targets, weights),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row's `doc_id` and `score`, the probability that its full text is of good quality.

        Null texts and texts without words get the score of the zero vector. Scores depend only on the text, so
        duplicate rows score the same and other columns cannot cause name conflicts. Empty input returns no rows.
        """
        score = map_texts(self._probabilities, "double", text_of(), limit=SLICE_BYTES)
        return docs.select(cast_id(), score.alias("score"))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.network.logits(self.words.pool(texts)) / self.temperature)
        )


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Find the temperature that minimises cross-entropy. Platt's soft targets keep it stable on separable data."""
    smoothing = 1 / (np.bincount(labels, minlength=2)[labels] + 2)
    scaled_logits = logits / TEMPERATURES[:, None]
    losses = (
        np.logaddexp(0, scaled_logits)
        - np.where(labels, 1 - smoothing, smoothing) * scaled_logits
    ) @ weights
    return float(TEMPERATURES[losses.argmin()])
