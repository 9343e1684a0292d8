"""Language identification by mean-pooling a recurrent network's per-byte probabilities over each document.

The network reads each full text in both directions. Texts of similar length are batched together.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_position,
    ceil,
    col,
    create_map,
    get,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import Texts, to_list_array, concat_ranges, sum_runs
from tallyhouse.llm.gru import PADDING, BiGru
from tallyhouse.llm.learning import Adam
from tallyhouse.llm.tasks import cast_id, map_texts, iter_slices, text_of

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_STEP = 48
# Each task sorts this many bytes of text by length, then forms batches capped by text count and probability count.
SORTED_BYTES = 1 << 26
TEXTS_PER_RUN = 512
PROBABILITIES_PER_RUN = 1 << 25
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: BiGru

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_rows: int = 8000,
        hidden: int = 16,
        steps: int = 200,
        seed: int = 0,
        max_languages: int = 1000,
    ) -> "LanguageIdentifier":
        """Train on the `text` and `lang` columns of at most `sample_rows` rows, stratified by language.

        Training windows are sampled from any position in a text. Rows with no language or no letters are skipped; if none
        remain, every prediction is undetermined. Raises if `lang` has more than `max_languages` distinct values, which
        suggests the wrong column was supplied.
        """
        sample = _sample_windows(
            docs, sample_rows, steps * WINDOWS_PER_STEP, max_languages
        )
        rng = np.random.default_rng(seed)
        if not len(sample):
            return cls((UNDETERMINED,), BiGru.random(hidden, 1, rng))
        languages, starts, counts = np.unique(
            sample["lang"].to_numpy(), return_index=True, return_counts=True
        )
        texts = Texts.of(sample["text"].combine_chunks())
        network = BiGru.random(hidden, len(languages), rng)
        optimiser = Adam(network, rate=0.05, steps=steps)
        byte_offsets = np.arange(WINDOW_BYTES)[:, None]
        for _ in range(steps):
            labels = rng.integers(len(languages), size=WINDOWS_PER_STEP)
            rows = starts[labels] + rng.integers(counts[labels])
            positions = texts.offsets[rows] + byte_offsets
            windows = np.where(
                positions < texts.offsets[rows + 1],
                texts.data.take(positions, mode="clip"),
                PADDING,
            )
            optimiser.step(
                network.gradients(windows, np.broadcast_to(labels, windows.shape))[1]
            )
        return cls(tuple(languages), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the predicted language `lang_pred` and its mean probability `score` for each input row.

        Null texts and texts with no letters get `und` with score 0. Ties are broken by language name. Predictions
        depend only on the text, so other column names cannot conflict. Empty input returns no rows.
        """
        pooled_col = map_texts(
            self._pooled, "array<double>", text_of(), limit=SORTED_BYTES
        ).alias("pooled")
        scored_df = docs.select(
            cast_id(), text_of().rlike(_LETTER_PATTERN).alias("has_letter"), pooled_col
        )
        prediction = get(
            lit(list(self.languages)),
            array_position("pooled", array_max("pooled")).cast("int") - 1,
        )
        return scored_df.select(
            "doc_id",
            when(col("has_letter"), prediction)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(col("has_letter"), array_max("pooled")).otherwise(0.0).alias("score"),
        )

    def label_bytes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `labels` for each input row, with one index into `languages` per byte of text."""
        labels = map_texts(
            self._labels, "array<smallint>", text_of(), limit=SORTED_BYTES
        )
        return docs.select(cast_id(), labels.alias("labels"))

    def _pooled(self, array: pa.Array) -> pa.ListArray:
        means = np.zeros((len(array), len(self.languages)))
        for rows, texts in self._runs(array):
            sums = [
                sum_runs(byte_probs, texts.offsets)
                for byte_probs in self.network.probabilities(texts)
            ]
            means[rows] = np.transpose(sums) / np.maximum(texts.lengths, 1)[:, None]
        return to_list_array(
            np.arange(len(array) + 1) * len(self.languages), means.ravel().clip(0, 1)
        )

    def _labels(self, array: pa.Array) -> pa.ListArray:
        offsets = Texts.of(array).offsets
        labels = np.zeros(offsets[-1], np.int16)
        for rows, texts in self._runs(array):
            labels[concat_ranges(offsets[rows], texts.lengths)] = (
                self.network.probabilities(texts).argmax(axis=0)
            )
        return to_list_array(offsets, labels)

    def _runs(self, array: pa.Array) -> Iterator[tuple[np.ndarray, Texts]]:
        """Yield batches of similar-length texts, with their row indices in `array`."""
        order = np.argsort(-Texts.of(array).lengths)
        for rows in np.split(order, range(TEXTS_PER_RUN, len(order), TEXTS_PER_RUN)):
            texts = array.take(rows)
            for batch_slice in iter_slices(
                texts, PROBABILITIES_PER_RUN // len(self.languages)
            ):
                yield rows[batch_slice], Texts.of(texts[batch_slice])


def _sample_windows(
    docs: DataFrame, sample_rows: int, n_windows: int, max_languages: int
) -> pa.Table:
    """Sample roughly `n_windows` or more windows, sorted by language. Rows and offsets are selected by hash."""
    valid_df = docs.select(col("lang").cast("string"), text_of().alias("text"))
    valid_df = valid_df.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not lang_counts:
        return pa.table({})
    # Approximate each text's rank within its language, so that taking the lowest ranks gives a balanced sample.
    n_texts = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    rank = (pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53) * n_texts).alias("rank")
    count = ceil(
        n_windows
        / len(lang_counts)
        / least(n_texts, lit(math.ceil(sample_rows / len(lang_counts))))
    ).alias("count")
    candidates_df = valid_df.where(rank < sample_rows).select(
        "lang", rank, count, col("text").cast("binary")
    )
    # Windows may extend past either end of a text, so that its first and last bytes are sampled as often as the rest.
    end_expr = f"pmod(hash(rank, n), length(text) + {WINDOW_BYTES - 1}) + 1"
    window_expr = f"substring(text, greatest({end_expr} - {WINDOW_BYTES - 1}, 1), least({end_expr}, {WINDOW_BYTES}))"
    windows_df = candidates_df.selectExpr(
        "lang", "rank", f"transform(sequence(1, count), n -> {window_expr}) AS windows"
    ).distinct()
    sample_df = (
        windows_df.orderBy("rank", "lang")
        .limit(sample_rows)
        .selectExpr("lang", "rank", "explode(windows) AS text")
    )
    return sample_df.toArrow().sort_by(
        [(name, "ascending") for name in sample_df.columns]
    )
