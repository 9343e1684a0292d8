"""Bidirectional FM-index over word ids (Lam et al., 2009) that extends all n-grams of a given length in one batch."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    stable_argsort,
)

# Separator id between text segments. It never appears in an n-gram.
BOUNDARY = 0


class Ngrams(NamedTuple):
    """Distinct n-grams of equal length, one per row of `words`.

    Each n-gram has a suffix array interval of `counts` rows, beginning at `starts` in the forward index
    and at `mirror_starts` in the reverse index.
    """

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    mirror_starts: np.ndarray

    def mirrored(self) -> "Ngrams":
        return Ngrams(self.words[:, ::-1], self.counts, self.mirror_starts, self.starts)


class BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a circular text.

    Rotations are sorted by their first `depth` words only, which is enough to determine the intervals of n-grams
    up to that length. Long repeats therefore add no overhead.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rotations = np.arange(len(text))
        for offset in reversed(range(depth)):
            rotations = rotations[stable_argsort(np.roll(text, -offset)[rotations])]
        last_column = text[rotations - 1]
        self._first_to_last = stable_argsort(last_column)
        self._first_column = last_column[self._first_to_last]

    def prepend(self, ngrams: Ngrams) -> Ngrams:
        """Run one backward search step, extending each n-gram with every word that precedes it.

        Rows of an interval that end in the same word map to consecutive rows of the first column, which form the
        extended n-gram's interval. In the reverse index, the extensions partition their parent's interval in word order.
        """
        offsets = lengths_to_offsets(ngrams.counts)
        ngram_ids = np.full(len(self._first_column), -1, np.int32)
        ngram_ids[concat_ranges(ngrams.starts, ngrams.counts)] = offsets_to_run_ids(
            offsets
        )
        ngram_ids = ngram_ids[self._first_to_last]
        bounds = run_offsets(
            run_start_mask(ngram_ids) | run_start_mask(self._first_column)
        )
        runs = np.flatnonzero(ngram_ids[bounds[:-1]] >= 0)
        runs = runs[stable_argsort(ngram_ids[bounds[runs]])]
        starts = bounds[runs]
        counts = bounds[runs + 1] - starts
        parents = ngram_ids[starts]
        prefix_words = self._first_column[starts]
        mirror_starts = (ngrams.mirror_starts - offsets[:-1])[
            parents
        ] + lengths_to_offsets(counts)[:-1]
        valid_rows = np.flatnonzero(prefix_words != BOUNDARY)
        words = np.column_stack(
            [prefix_words[valid_rows], ngrams.words[parents[valid_rows]]]
        )
        return Ngrams(
            words, counts[valid_rows], starts[valid_rows], mirror_starts[valid_rows]
        )


class BidirectionalIndex:
    """Forward and reverse Burrows-Wheeler transforms of a text, for n-grams of up to `depth` words.

    The text must start or end with a `BOUNDARY`.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._forward = BurrowsWheelerTransform(text, depth)
        self._reverse = BurrowsWheelerTransform(text[::-1], depth)
        self._depth = depth
        self.empty_ngram = Ngrams(
            np.zeros((1, 0), text.dtype),
            np.array([len(text)]),
            np.array([0]),
            np.array([0]),
        )

    def left_extensions(self, ngrams: Ngrams) -> Ngrams:
        return self._forward.prepend(ngrams)

    def right_extensions(self, ngrams: Ngrams) -> Ngrams:
        return self._reverse.prepend(ngrams.mirrored()).mirrored()

    def ngrams(self) -> Iterator[Ngrams]:
        """Yield all n-grams of each length from 1 to `depth`, alternating left and right extensions."""
        ngrams = self.empty_ngram
        for length in range(self._depth):
            ngrams = (
                self.right_extensions(ngrams)
                if length % 2
                else self.left_extensions(ngrams)
            )
            yield ngrams
