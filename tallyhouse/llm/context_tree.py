"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, computed from n-gram counts.

A byte is decomposed into eight binary decisions, and each of the 255 possible decisions has a tree over the
preceding bytes. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT) probability and the product
of its children's weighted probabilities. This depends only on counts, so no sequential pass over the text is needed.
The next bit is predicted by mixing each node's estimate, weighted by its share of that mean, with its child's.

Subtrees below two bytes of context are weighted in parallel. Only the levels above them, at most 65,535 nodes,
are combined centrally.

An n-gram is encoded as its context bytes followed by the next byte, read as a little-endian integer. A node's key
is its decision followed by its context, so dropping the lowest byte gives its parent's key.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from tallyhouse.llm.arrays import Texts, run_start_mask, to_list_array
from tallyhouse.llm.tasks import map_groups

# This byte never occurs in UTF-8. It pads the context before a text and serves as the end-of-text symbol.
BOUNDARY = 0xFF
SUBTREE_DEPTH, MAX_DEPTH = 2, 6
GRAMS_PER_CALL = 50_000

_STIRLING_THRESHOLD = 32
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 2 * _STIRLING_THRESHOLD + 1))]
)


class Level(NamedTuple):
    """The nodes at one depth, in ascending key order. `own_share` is the posterior weight of stopping at a node."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def weigh(
        cls,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> "Level":
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(keys, zeros, ones, log_kt, np.ones(len(keys)))
        own_share = np.exp(-np.logaddexp(0, log_children - log_kt))
        return cls(
            keys,
            zeros,
            ones,
            np.logaddexp(log_kt, log_children) - math.log(2),
            own_share,
        )

    def sums_by_parent(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each node's parent index and the `weigh` arguments for the parent level."""
        is_first_child = run_start_mask(self.keys >> 8)
        parents = np.cumsum(is_first_child) - 1
        sums = [
            np.bincount(parents, values)
            for values in (self.zeros, self.ones, self.log_weighted)
        ]
        return parents, [self.keys[is_first_child] >> 8, *sums]

    def mix(self, nodes: np.ndarray, child_prob: np.ndarray | float) -> np.ndarray:
        """Return the probability of a 1 bit at `nodes`, given the predictions of their children on the context path."""
        kt_estimate = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        return (self.own_share * kt_estimate)[nodes] + (1 - self.own_share)[
            nodes
        ] * child_prob


def extract_ngrams(texts: Texts, depth: int) -> pa.ListArray:
    """Return each text's n-grams: one per byte, plus one for the end-of-text symbol."""
    n_texts = len(texts.lengths)
    padded = np.append(
        np.insert(texts.data, np.repeat(texts.offsets, depth), BOUNDARY),
        np.zeros(8, np.uint8),
    )
    ngrams = np.ndarray(
        len(texts.data) + n_texts * depth, "<i8", padded, strides=(1,)
    ) & ((1 << 8 * (depth + 1)) - 1)
    ends = texts.offsets[1:] + np.arange(n_texts) * depth
    return to_list_array(
        texts.offsets + np.arange(n_texts + 1),
        np.delete(ngrams, (ends[:, None] + np.arange(1, depth)).ravel()),
    )


def compute_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add the code length in bits as `value`, given distinct n-grams `key` and training counts `uses` (may be 0)."""
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between {SUBTREE_DEPTH} and {MAX_DEPTH}")
    ngrams = ngrams.withColumn(
        "subtree", shiftright("key", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(0xFFFF)
    )
    map_subtrees = partial(map_groups, ngrams, "subtree", rows=GRAMS_PER_CALL)
    partial_sums = map_subtrees(
        partial(_compute_subtree_sums, depth=depth),
        "key long, zeros double, ones double, children double",
    )
    totals = (
        partial_sums.groupBy("key")
        .sum("zeros", "ones", "children")
        .toArrow()
        .sort_by("key")
    )
    level = ngrams.sparkSession.sparkContext.broadcast(
        Level.weigh(*(column.to_numpy() for column in totals.columns))
    )
    return map_subtrees(
        partial(_batch_code_lengths, depth=depth, depth_one=level),
        "key long, uses long, value double",
    )


def _traverse_subtrees(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[Level, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit position, yield the subtree roots and each n-gram's root index, bit and probability of a 1."""
    ngrams = batch["key"].to_numpy()
    counts = batch["uses"].to_numpy()
    symbols = ngrams >> 8 * depth
    contexts = ngrams & ((1 << 8 * depth) - 1)
    for bit_index in range(8):
        decisions = (symbols | 256) >> (8 - bit_index)
        bits = symbols >> (7 - bit_index) & 1
        keys, nodes = np.unique(decisions << 8 * depth | contexts, return_inverse=True)
        level = Level.weigh(
            keys,
            np.bincount(nodes, counts * (1 - bits)),
            np.bincount(nodes, counts * bits),
            None,
        )
        prob_one = level.mix(nodes, 0.0)
        for _ in range(depth - SUBTREE_DEPTH):
            level, nodes, prob_one = _mix_parent_level(level, nodes, prob_one)
        yield level, nodes, bits, prob_one


def _mix_parent_level(
    level: Level, nodes: np.ndarray, prob_one: np.ndarray
) -> tuple[Level, np.ndarray, np.ndarray]:
    parents, sums = level.sums_by_parent()
    parent_level = Level.weigh(*sums)
    nodes = parents[nodes]
    return parent_level, nodes, parent_level.mix(nodes, prob_one)


def _compute_subtree_sums(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    sums = [
        roots.sums_by_parent()[1] for roots, _, _, _ in _traverse_subtrees(batch, depth)
    ]
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*sums)],
        ["key", "zeros", "ones", "children"],
    )


def _batch_code_lengths(
    batch: pa.RecordBatch, depth: int, depth_one: Broadcast
) -> pa.RecordBatch:
    level = depth_one.value
    code_lengths = np.zeros(len(batch))
    for roots, nodes, bits, prob_one in _traverse_subtrees(batch, depth):
        nodes = np.searchsorted(level.keys, roots.keys >> 8)[nodes]
        _, _, prob_one = _mix_parent_level(level, nodes, level.mix(nodes, prob_one))
        code_lengths -= np.log2(np.where(bits, prob_one, 1 - prob_one))
    return pa.record_batch(
        {"key": batch["key"], "uses": batch["uses"], "value": code_lengths}
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, by table lookup if small and Stirling's series otherwise."""
    inverse = 1 / values
    series = inverse * (1 / 12 - inverse**2 * (1 / 360 - inverse**2 / 1260))
    stirling = (
        (values - 0.5) * np.log(values) - values + 0.5 * math.log(2 * math.pi) + series
    )
    return np.where(
        values > _STIRLING_THRESHOLD,
        stirling,
        _LOG_GAMMA_OF_HALVES.take((2 * values).astype(int), mode="clip"),
    )
