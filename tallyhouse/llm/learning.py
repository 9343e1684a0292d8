"""Shared classifier utilities: bounded sampling of labelled texts, activation functions and an optimiser."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from tallyhouse.llm.tasks import cast_id, text_of
from tallyhouse.sources.scratch import Scratch


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample full texts labelled 0 or 1, limiting each class to half of `max_rows` and half of `max_bytes`.

    `labels` has `doc_id` and `label`. The result has `text`, `label` and `weight`, the number of labelled
    documents the row represents. Null or invalid labels and ids with conflicting labels are ignored, and an id with
    several texts contributes one. Selection and ordering use a hash of the id, so they are independent of partitioning.
    If the sample exceeds the byte limit, the longest texts are dropped so that one large text cannot displace the rest.
    """
    mean_labels_df = (
        labels.where(col("label").isin(0, 1))
        .groupBy(cast_id())
        .agg(avg("label").alias("label"))
    )
    valid_df = mean_labels_df.where(col("label").isin(0, 1)).join(
        docs.select(cast_id()).distinct(), "doc_id", "left_semi"
    )
    sample_key = xxhash64("doc_id").alias("draw")
    with Scratch(docs.sparkSession) as scratch:
        valid_df = scratch.materialize(
            valid_df.select("doc_id", sample_key, col("label").cast("int"))
        )
        class_sizes = dict(valid_df.groupBy("label").count().collect())
        class_samples = [
            valid_df.where(col("label") == label).orderBy("draw").limit(max_rows // 2)
            for label in (0, 1)
        ]
        texts_df = docs.select(cast_id(), text_of().alias("text")).where(
            octet_length("text") <= max_bytes // 2
        )
        sampled_df = texts_df.join(
            broadcast(reduce(DataFrame.union, class_samples)), "doc_id"
        )
        text_bytes = octet_length("text")
        cumulative_bytes = F.sum(text_bytes).over(
            Window.partitionBy("label").orderBy(text_bytes, "draw")
        )
        deduped_df = (
            sampled_df.groupBy("label", "draw")
            .agg(F.min("text").alias("text"))
            .withColumn("so_far", cumulative_bytes)
        )
        sample = (
            deduped_df.where(col("so_far") <= max_bytes // 2)
            .toArrow()
            .sort_by("draw")
            .combine_chunks()
        )
    classes = sample["label"].to_numpy()
    weights = (
        np.array([class_sizes.get(label, 0) for label in (0, 1)])[classes]
        / np.bincount(classes)[classes]
    )
    return sample.select(["text", "label"]).append_column("weight", pa.array(weights))


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam with decoupled weight decay and linear learning rate decay to zero over `steps`. Updates in place."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        rate: float,
        steps: int,
        decay: float = 0.0,
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(self._state, gradients):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            direction = (
                exp_avg
                / (1 - 0.9**self._taken)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._taken)) + 1e-8)
            )
            param -= rate * (direction + self._decay * param)
