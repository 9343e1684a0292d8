"""Burrows-Wheeler transforms (BWT) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan (Bioinformatics, 2014). As Egidi and Manzini showed (SPIRE 2017),
the pass in which two adjacent rows diverge gives the length of their longest common prefix (LCP), and rows
that have reached their final position can be skipped in later passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import Texts, run_start_mask, lengths_to_offsets

END_SYMBOL = 0
MAX_SHARD_SYMBOLS = (1 << 21) - 1


class MergedTransform(NamedTuple):
    """A merged BWT, whose row `i` is row `interleave[i]` of the concatenated shard transforms.

    `common[i]` is the LCP length of the suffixes in rows `i - 1` and `i`. An LCP never includes `END_SYMBOL`.
    """

    interleave: np.ndarray
    common: np.ndarray


def add_terminators(texts: Texts) -> Texts:
    """Append `END_SYMBOL` to each text, incrementing the UTF-8 bytes by one to reserve the lowest symbol for it."""
    return Texts(
        np.insert(texts.data + 1, texts.offsets[1:], END_SYMBOL),
        texts.offsets + np.arange(len(texts.offsets)),
    )


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard of terminated, non-empty texts."""
    suffix_array = _build_suffix_array(symbols)
    return symbols[suffix_array - 1], suffix_array


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedTransform:
    """Interleave transforms by the first `depth` symbols of their suffixes, without reading the original texts.

    Before pass `h`, rows are grouped into blocks that share `h` leading symbols. A stable sort of those rows
    by BWT symbol orders the suffixes that start one position earlier by their first `h + 1` symbols.
    Adjacent rows that came from different blocks diverge at that point. LCP lengths are capped at `depth`.
    """
    last_column = np.concatenate(transforms)
    shard_starts = lengths_to_offsets([len(shard) for shard in transforms])
    fl_mapping = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(transforms, shard_starts)
        ]
    )
    lf_mapping = np.empty_like(fl_mapping)
    lf_mapping[fl_mapping] = np.arange(len(last_column))
    first_column = last_column[fl_mapping]

    interleave = np.argsort(first_column, kind="stable")
    sorted_symbols = first_column[interleave]
    is_block_start = run_start_mask(sorted_symbols) | (sorted_symbols == END_SYMBOL)
    lcp = np.where(is_block_start, 0, depth).astype(np.int32)
    positions = np.arange(len(last_column))
    rows = interleave
    for prefix_len in range(1, depth):
        is_singleton = is_block_start & np.append(is_block_start[1:], True)
        tied = np.flatnonzero(~is_singleton)
        if not len(tied):
            break
        # A row in a singleton block is in its final position. Move it to the `END_SYMBOL` bucket, which is skipped.
        first_column[rows.compress(is_singleton)] = END_SYMBOL
        lf_rows = lf_mapping.take(rows)
        order = np.argsort(first_column.take(lf_rows), kind="stable")[-len(tied) :]
        is_split = run_start_mask(np.cumsum(is_block_start, dtype=np.int32).take(order))
        positions = positions.take(tied)
        rows = lf_rows.take(order)
        is_block_start = is_block_start.take(tied)
        interleave[positions] = rows
        lcp[positions.compress(is_split > is_block_start)] = prefix_len
        is_block_start |= is_split
    return MergedTransform(interleave, lcp)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes, packing two ranks and a position in a 63-bit key."""
    size = len(symbols)
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    bits = size.bit_length()
    prefix_len = (63 - bits) // 8
    padded = np.append(symbols, np.zeros(prefix_len, np.uint8))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << 8 | padded[offset : offset + size]
    positions = np.arange(size)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    keys = keys << bits | positions
    while len(positions):
        keys.sort()
        starts = keys & ((1 << bits) - 1)
        is_block_start = run_start_mask(keys >> bits)
        suffix_array[positions] = starts
        rank[starts] = np.maximum.accumulate(positions * is_block_start) + 1
        tied = np.flatnonzero(~(is_block_start & np.append(is_block_start[1:], True)))
        positions, starts = positions[tied], starts[tied]
        keys = (
            rank[starts] << bits | rank[np.minimum(starts + prefix_len, size)]
        ) << bits | starts
        prefix_len *= 2
    return suffix_array
