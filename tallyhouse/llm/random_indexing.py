"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a sparse random index vector, and its context vector is the sum of its neighbours' index vectors
over the corpus. Each task computes partial sums, so training needs only one pass and a small shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tallyhouse.llm.arrays import (
    Texts,
    to_list_array,
    mix,
    offsets_to_run_ids,
    random_odd_uint64,
)
from tallyhouse.llm.tasks import map_batches, iter_slices, text_of
from tallyhouse.llm.unit_counts import Units, count_units

# The index vectors of the previous and next word are rotated in opposite directions to encode word order.
CONTEXT_OFFSETS = (-1, 1)
ENTRIES_PER_HALF = 2
SLICE_BYTES = 1 << 20
MAX_CONTEXT_WORDS = 20_000

# A word's shape combines the classes of its first and last bytes: lowercase, uppercase, digit/period/comma or symbol.
NUM_WORD_SHAPES = 16
_BYTE_CLASSES = np.array(
    [
        (
            0
            if byte > 0x7F or chr(byte).islower()
            else 1 if chr(byte).isupper() else 2 if chr(byte) in "0123456789.," else 3
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class WordVectors:
    """Unit-length word embeddings that average each word's hash-derived index vector and its context vector.

    `contexts` has a unit vector for each key in `words`. The first `NUM_WORD_SHAPES` rows are fallbacks shared by
    out-of-vocabulary words of the same shape, so even an unseen word gets its own embedding.
    """

    words: np.ndarray
    contexts: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        own_contexts: int = MAX_CONTEXT_WORDS,
        dimensions: int = 64,
    ) -> "WordVectors":
        """Learn vectors from the full corpus. The `own_contexts` most frequent words get dedicated context vectors."""
        texts = docs.select(text_of().alias("text"), lit(True).alias("training"))
        counts = count_units(texts, Units("words", word_keys, "long")).where("uses > 1")
        frequent_keys = (
            counts.orderBy(desc("uses"), "key")
            .limit(own_contexts)
            .toArrow()["key"]
            .to_numpy()
        )
        vocab = np.append(np.arange(NUM_WORD_SHAPES), frequent_keys)

        def sum_contexts(batches):
            sums = np.zeros(len(vocab) * dimensions, np.int64)
            for batch in batches:
                for text_slice in iter_slices(batch["text"], SLICE_BYTES):
                    keys, codes, offsets = _encode_words(batch["text"][text_slice])
                    rows, (positions, signs) = _lookup_context_rows(
                        keys, vocab
                    ), _build_index_vectors(keys, dimensions)
                    bigram_starts = np.flatnonzero(
                        np.diff(offsets_to_run_ids(offsets)) == 0
                    )
                    for shift, centres in zip(
                        CONTEXT_OFFSETS, (bigram_starts + 1, bigram_starts)
                    ):
                        row_starts = rows[codes[centres]] * dimensions
                        neighbours = codes[centres + shift]
                        for position, sign in zip(
                            (positions + shift) % dimensions, signs
                        ):
                            np.add.at(
                                sums,
                                row_starts + position[neighbours],
                                sign[neighbours],
                            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "sum": sums[sums != 0]}
            )

        partial_sums = map_batches(texts, sum_contexts, "cell long, sum long")
        totals = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
        contexts = np.zeros((len(vocab), dimensions), np.float32)
        contexts.flat[totals["cell"].to_numpy()] = totals["sum"].to_numpy()
        return cls(vocab, _l2_normalise(contexts))

    def vectors(self, keys: np.ndarray) -> np.ndarray:
        """Return one embedding row per key, where `keys` come from `word_keys`."""
        index_vectors, (positions, signs) = np.zeros(
            (len(keys), self.dimensions), np.float32
        ), _build_index_vectors(keys, self.dimensions)
        for position, sign in zip(positions, signs):
            index_vectors[np.arange(len(keys)), position] += sign
        return _l2_normalise(
            self.contexts[_lookup_context_rows(keys, self.words)]
            + _l2_normalise(index_vectors)
        )

    @property
    def dimensions(self) -> int:
        return self.contexts.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return the concatenated mean and standard deviation of each text's word vectors, or zeros if it has none."""
        keys, codes, offsets = _encode_words(texts)
        embeddings = self.vectors(keys)
        pooled = np.zeros((len(texts), 2, self.dimensions), np.float32)
        for row in np.flatnonzero(np.diff(offsets)):
            unique_codes, counts = np.unique(
                codes[offsets[row] : offsets[row + 1]], return_counts=True
            )
            # Sum in key order so that floating-point rounding does not depend on the other texts in the batch.
            order = np.argsort(keys[unique_codes])
            vectors = embeddings[unique_codes[order]]
            weights = (counts[order] / counts.sum()).astype(np.float32)
            mean = weights @ vectors
            pooled[row] = mean, np.sqrt(weights @ (vectors - mean) ** 2)
        return pooled.reshape(len(texts), 2 * self.dimensions)


def word_keys(array: pa.Array) -> pa.ListArray:
    """Hash each space-separated word, preserving case and punctuation, and store its shape in the low bits."""
    texts = Texts.of(array)
    words = texts.words()
    hashes = texts.cut(words.starts, words.lengths).hashes().view(np.int64)
    shapes = (
        _BYTE_CLASSES[texts.data[words.starts]] * 4
        + _BYTE_CLASSES[texts.data[words.ends - 1]]
    )
    return to_list_array(words.offsets, hashes & -NUM_WORD_SHAPES | shapes)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning the distinct keys, each word's index into them, and per-text offsets."""
    keys = word_keys(texts)
    encoded = keys.values.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        keys.offsets.to_numpy(),
    )


def _lookup_context_rows(keys: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    return pc.coalesce(
        pc.index_in(keys, pa.array(vocab)), keys & (NUM_WORD_SHAPES - 1)
    ).to_numpy()


def _build_index_vectors(
    keys: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the sparse entries, as (entry, word) arrays. Half depend only on word shape."""
    seeds = np.repeat(
        [keys, keys & (NUM_WORD_SHAPES - 1)], ENTRIES_PER_HALF, axis=0
    ).view(np.uint64)
    random_bits = (
        mix(seeds + random_odd_uint64(len(seeds), stream=4)[:, None]) >> 1
    ).view(np.int64)
    return (random_bits >> 1) % dimensions, (random_bits & 1) * 2 - 1


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None], 1e-9
    )
