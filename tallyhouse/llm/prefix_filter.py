"""Exact length and prefix filtering to find the blocks that may contain a match for a set (Xiao et al., 2008).

The n-grams of all sets are sorted in one global order, rarest first. The overlap of two sets cannot exceed the number
of n-grams either has from their first common n-gram onwards. Each position therefore has a `reach`: the maximum size
of a set that could still meet the threshold if that were their first common n-gram. Beyond a short prefix, no set can.
Distinctive n-grams sort first and boilerplate last, so texts that share only boilerplate never become candidates.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct

from tallyhouse.llm.arrays import Texts, to_list_array, offsets_to_run_ids
from tallyhouse.llm.tasks import map_batches, iter_slices
from tallyhouse.llm.unit_counts import (
    SLICE_BYTES,
    Units,
    broadcast_frequent,
    count_units,
    indexed,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch

# Number of n-gram counts to broadcast. All other n-grams rank as rarest; the filter is exact under any ordering.
RANKED_NGRAMS = 1 << 19
# Prevents floating-point rounding from excluding a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1 + 1e-9


def ngram_lists(packed: pa.Array) -> pa.ListArray:
    """Unpack binary-encoded sets of 64-bit hashes into lists of integers."""
    sets = Texts.of(packed)
    return to_list_array(sets.offsets // 8, sets.data.view(np.int64))


def find_candidate_blocks(
    sets: DataFrame, threshold: float, scratch: Scratch, both_ways: bool = False
) -> DataFrame:
    """Return each set's `key` and `size` with every other `block` that may contain a match from another class.

    `sets` must have `key`, `size`, `ngrams`, `block`, `class` and `class_size`. Unless `both_ways` is set, the largest
    class containing an n-gram does not probe on it, since those pairs are found from the other side.
    """
    counts = count_units(
        sets.selectExpr("ngrams AS text", "true AS training"),
        Units("ngrams", ngram_lists, "long"),
    )
    counts = scratch.materialize(
        counts.where("uses > 1").withColumn("value", col("uses"))
    )
    extract_prefixes = partial(
        _extract_prefixes,
        counts=broadcast_frequent(counts, RANKED_NGRAMS),
        threshold=threshold,
    )
    projected = sets.select("key", "size", "block", "class", "class_size", "ngrams")
    schema = (
        projected.drop("ngrams")
        .schema.toNullable()
        .add("ngram", "long")
        .add("reach", "long")
    )
    postings = scratch.materialize(
        map_batches(projected, extract_prefixes, schema), replacing=counts
    )

    size_bounds = F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    class_bounds = F.min("class").alias("first_class"), F.max("class").alias(
        "last_class"
    )
    is_candidate = "reach >= smallest AND size <= farthest AND (class != first_class OR class != last_class)"
    ngram_stats = postings.groupBy("ngram").agg(
        *size_bounds,
        *class_bounds,
        F.max(struct("class_size", "class")).alias("largest"),
    )
    probes = lookup_join(
        postings, ngram_stats.where("first_class < last_class"), "ngram"
    ).where(is_candidate)
    probes = probes.where(lit(both_ways) | expr("class != largest.class")).select(
        postings.columns
    )
    block_index = postings.groupBy("ngram", col("block").alias("host")).agg(
        *size_bounds, *class_bounds
    )
    joined = (
        _join_by_block_set(probes, block_index)
        if both_ways
        else lookup_join(probes, block_index, "ngram")
    )
    candidates = joined.where(f"{is_candidate} AND host != block")
    return scratch.materialize(
        candidates.selectExpr("key", "size", "host AS block").distinct(),
        replacing=postings,
    )


def _join_by_block_set(probes: DataFrame, block_index: DataFrame) -> DataFrame:
    """Join probes to the blocks containing their n-grams, grouping n-grams that occur in the same set of blocks.

    Near-duplicates share most of their prefixes and would otherwise join to each block once per n-gram. Each group
    takes the widest bounds of its n-grams, so no candidate is lost.
    """
    block_sets = block_index.groupBy("ngram").agg(
        bit_xor("host").alias("spread"), count("*").alias("n_blocks")
    )
    signatures = block_sets.where("n_blocks > 1").drop("n_blocks")
    probe_groups = lookup_join(probes, signatures, "ngram").groupBy(
        "spread", "key", "size", "block", "class"
    )
    block_groups = lookup_join(block_index, signatures, "ngram").groupBy(
        "spread", "host"
    )
    min_aggs = (F.min(name).alias(name) for name in ("smallest", "first_class"))
    max_aggs = (F.max(name).alias(name) for name in ("farthest", "last_class"))
    return lookup_join(
        probe_groups.agg(F.max("reach").alias("reach")),
        block_groups.agg(*min_aggs, *max_aggs),
        "spread",
    )


def _extract_prefixes(
    batches: Iterable[pa.RecordBatch], counts: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    index, frequencies = indexed(counts)
    for batch in batches:
        for rows in iter_slices(batch["ngrams"], SLICE_BYTES):
            sets = ngram_lists(batch["ngrams"][rows])
            offsets = sets.offsets.to_numpy()
            ngrams = sets.values.to_numpy()
            row_ids = offsets_to_run_ids(offsets)
            # Each set is already sorted by hash, so a stable sort breaks frequency ties by hash.
            ngrams = ngrams[np.lexsort((frequencies[index.find(sets.values)], row_ids))]
            sizes = np.diff(offsets)[row_ids]
            max_overlaps = (
                offsets[1:][row_ids] - np.arange(len(row_ids))
            ) * _TOLERANCE_FACTOR
            prefix_idx = np.flatnonzero(max_overlaps >= threshold * sizes)
            max_match_sizes = (
                max_overlaps[prefix_idx] * (1 + 1 / threshold) - sizes[prefix_idx]
            ).astype(np.int64)
            metadata = batch[rows].drop_columns("ngrams").take(row_ids[prefix_idx])
            yield metadata.append_column(
                "ngram", pa.array(ngrams[prefix_idx])
            ).append_column("reach", pa.array(max_match_sizes))
