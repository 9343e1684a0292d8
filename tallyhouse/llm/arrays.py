"""Vectorized helpers for tokenizing and hashing batches of texts stored in a single byte buffer."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

IS_NON_SPACE_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Texts(NamedTuple):
    """A batch of texts in a contiguous buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a batch from an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Extract the given byte ranges into a new batch, one text per range."""
        return Texts(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def words(self, is_word_byte: np.ndarray = IS_NON_SPACE_BYTE) -> "Words":
        """Tokenize each text into maximal runs of bytes flagged in the `is_word_byte` lookup table."""
        word_mask = is_word_byte[self.data]
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        return Words(
            starts,
            np.flatnonzero(word_mask & ~is_continuation[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def coded_words(
        self, is_word_byte: np.ndarray
    ) -> tuple["Words", np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their spans, their ids and the vocabulary."""
        words = self.words(is_word_byte)
        encoded = (
            Texts(self.data[is_word_byte[self.data]], lengths_to_offsets(words.lengths))
            .to_arrow()
            .dictionary_encode()
        )
        return words, encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each text from the sum of its bytes, with a pseudorandom weight per position."""
        lengths = self.lengths
        weights = random_odd_uint64(lengths.max(initial=0))[
            concat_ranges(np.zeros_like(lengths), lengths)
        ]
        return mix(
            sum_runs(weights * self.data, self.offsets) + lengths.astype(np.uint64)
        )


class Words(NamedTuple):
    """Word spans in a byte buffer. The words of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts


class KeyIndex:
    """Reusable hash index of unique numeric or binary keys. Arrow's `index_in` rebuilds its hash table on every call."""

    def __init__(self, keys: pa.Array):
        self._index = pd.Index(keys.to_numpy(zero_copy_only=False))

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the position of each key in the index, or -1 if not found."""
        if pa.types.is_integer(keys.type):
            return self._index.get_indexer(keys.to_numpy())
        encoded = keys.dictionary_encode()
        return self._index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )[encoded.indices.to_numpy()]


def hash_words(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each whitespace-delimited word, and the word offsets of each text."""
    texts = Texts.of(array)
    words = texts.words()
    return texts.cut(words.starts, words.lengths).hashes(), words.offsets


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of keys in [0, 2**31). Sorts packed (key, index) pairs, which is several times faster."""
    packed = keys.astype(np.int64) << 32
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 0xFFFFFFFF
    return packed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_runs = np.flatnonzero(np.diff(offsets))
    sums[nonempty_runs] = np.add.reduceat(values, offsets[nonempty_runs])
    return sums


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, touching: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open spans. Adjacent spans are also merged if `touching` is true."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= max_ends[:-1] + touching
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_runs(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each run of rows into a binary value of int32s to avoid per-element serialization in Spark."""
    values = np.ascontiguousarray(values, "<i4")
    return Texts(
        values.reshape(-1).view(np.uint8), offsets * values[:1].nbytes
    ).to_arrow()


def unpack_runs(runs: pa.Array) -> np.ndarray:
    """Unpack the output of `pack_runs` into a flat int32 array."""
    return Texts.of(runs).data.view("<i4")


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    return values ^ (values >> 31)


def random_odd_uint64(count: int, stream: int = 0) -> np.ndarray:
    """Generate pseudorandom odd uint64 values that are deterministic across processes."""
    return (
        mix(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(stream << 40))
            * _GOLDEN
        )
        | 1
    )


def doubling_steps(window_size: int) -> list[int]:
    """Return the shifts that grow a window from 1 to `window_size` by combining it with a shifted copy of itself."""
    return [
        min(1 << power, window_size - (1 << power))
        for power in range((window_size - 1).bit_length())
    ]


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive values."""
    hashes = values.astype(np.uint64)
    shifts = doubling_steps(window_size)
    for shift, multiplier in zip(shifts, random_odd_uint64(len(shifts), stream=1)):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return mix(hashes)
