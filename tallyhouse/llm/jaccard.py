"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding (Broder, 1997).

1. Compute one hash per band for each text. Deduplicate texts with identical n-gram sets, keeping a count.
2. Shuffle on the band hashes to find buckets with more than one text.
3. Partition those texts into size-bounded blocks by shared bucket, with each text in at most two blocks. Within a
   block, verify pairs that share a band against their full n-gram sets. Each connected component becomes a cluster.
4. A bucket is unresolved if it spans multiple blocks and still contains multiple clusters. Its texts outside the largest
   cluster probe the blocks in which an exact prefix filter finds a candidate match (`prefix_filter`).

Work is therefore linear for large groups of near-duplicates, or of texts that only share boilerplate. A comparison is
skipped only if it cannot match or cannot change a cluster. A task emits at most one edge per text, so the full set of
pairs is never materialized. With `count_links`, step 4 treats each text as its own cluster, so only comparisons that
cannot match are skipped.
"""

import hashlib
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.prefix_filter import find_candidate_blocks, ngram_lists
from tallyhouse.llm.tasks import (
    cast_id,
    map_groups,
    map_texts,
    to_struct_array,
    text_of,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import select_best_match, lookup_join
from tallyhouse.sources.scratch import Scratch, materialize

# Each text counts as at least this many n-grams, which bounds the number of texts per block.
MIN_TEXT_WEIGHT = 256
MATRIX_COLUMNS = 4096
# Texts in buckets above this size are assigned a second block, which connects the blocks of the first assignment.
LARGE_BUCKET_THRESHOLD = 16

# One id may have several texts. `key`, a hash of the id and text, distinguishes them in the similarity graph.
_NODE_EXPR = "struct(doc_id, key) AS node"
_NODE_TYPE = "struct<doc_id: long, key: long>"
_ELIGIBLE_FILTER = "doc_id IS NOT NULL AND size > 0"
_COMPARISON_COLUMNS = ("doc_id", "key", "copies", "size", "bands", "ngrams")


class Banding(NamedTuple):
    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 128
    ) -> "Banding":
        """Return the most selective banding that finds a pair at `threshold` with probability at least `recall`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def cluster_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_ngrams: int = 1 << 17,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id`, `representative_id` and `linked_ids` per input row.

    Two rows match if their sets of `n`-word shingles, with A-Z lower-cased, have Jaccard similarity of at least
    `threshold`. A pair exactly at the threshold is found with probability `recall`, which rises with similarity.
    `class_id` is the lowest id in the row's cluster, and `representative_id` is the lowest id with an identical set.
    A representative's `linked_ids` are verified matches; together these pairs span every cluster. With `count_links`,
    `n_links` counts all of a row's matches, which takes time quadratic in the size of a near-duplicate group.

    A text with fewer than `n` words is a single n-gram, and long texts are not truncated. Null texts and texts without
    words have no matches. Repeated rows count as duplicates, and different texts sharing an id are evaluated separately.
    Rows with a null id are not compared and have no cluster. Empty input returns no rows, and other columns are not read.
    `block_ngrams` limits how much a task compares at once; it affects which pairs are listed, but not clusters or counts.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _SimilarityJoin(
            docs, n, threshold, recall, block_ngrams, count_links, scratch
        )
        linked_ids = sort_array(collect_set("partner")).alias("partners")
        matches_df = join.links.groupBy(col("a").alias("node")).agg(
            linked_ids, F.sum("links").alias("links")
        )
        sets_df = join.sets.selectExpr("set_id", "copies", _NODE_EXPR)
        sets_df = sets_df.join(matches_df, "node", "left").join(
            join.roots, "node", "left"
        )
        clustered_df = lookup_join(
            join.rows.where(_ELIGIBLE_FILTER), sets_df, "set_id"
        ).selectExpr(
            "doc_id",
            "coalesce(root, node).doc_id AS class_id",
            "node.doc_id AS representative_id",
            "coalesce(if(key = node.key, partners, NULL), array()) AS linked_ids",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        result_df = clustered_df.union(
            join.rows.where(~expr(_ELIGIBLE_FILTER)).selectExpr(
                *["doc_id"] * 3, "array()", "0L"
            )
        )
        return materialize(result_df if count_links else result_df.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_ngrams: int = 1 << 17,
) -> DataFrame:
    """Deduplicate `docs`, keeping the lowest-id row of each `cluster_near_duplicates` cluster unchanged.

    Ties on id are broken by a hash of the row's values. All rows with a null id are kept.
    Extra columns are preserved and may have any name.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, n, threshold, recall, block_ngrams, False, scratch)
        roots_df = join.sets.selectExpr(_NODE_EXPR).join(
            join.roots, "node", "left_anti"
        )
        retained_df = materialize(
            roots_df.union(
                join.rows.where("size = 0").selectExpr(_NODE_EXPR).distinct()
            )
        )
    keyed_df = docs.select(cast_id(), _key(), struct("*").alias("row")).where(
        "doc_id IS NOT NULL"
    )
    tie_breaker = xxhash64(col("row").dropFields("text").cast("string"))
    # Duplicate rows are dropped before the shuffle, so the join that reuses it has no hot keys.
    deduped_df = select_best_match(
        keyed_df.selectExpr(_NODE_EXPR, "row"),
        "node",
        [isnull("row.text"), tie_breaker],
    )
    return (
        deduped_df.join(retained_df, "node", "left_semi")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


class _SimilarityJoin:
    """Similarity self-join holding sketched `rows`, distinct n-gram `sets`, verified `links` and component `roots`."""

    def __init__(
        self,
        docs: DataFrame,
        n: int,
        threshold: float,
        recall: float,
        block_ngrams: int,
        count_links: bool,
        scratch: Scratch,
    ):
        self._threshold = threshold
        self._block_ngrams = block_ngrams
        self._every_link = count_links
        self._scratch = scratch
        texts = docs.select(cast_id(), _key(), text_of().alias("text"))
        sketch_fn = partial(
            _compute_sketches, n=n, banding=Banding.for_recall(threshold, recall)
        )
        sketch_col = map_texts(
            sketch_fn, "set_id binary, size long, bands array<long>", col("text")
        )
        self.rows = scratch.materialize(
            texts.withColumn("sketch", sketch_col).select("doc_id", "key", "sketch.*")
        )
        self.sets = scratch.materialize(
            _deduplicate_sets(self.rows.where(_ELIGIBLE_FILTER))
        )

        members_df = self._members(texts, n)
        block_id = (
            col("block")
            if count_links
            else explode(array_compact(array("block", "second_block")))
        )
        self.links = self._verified(
            members_df.select(
                *_COMPARISON_COLUMNS, block_id.alias("tile"), lit(False).alias("visits")
            )
        )
        self.roots = connected_components(self.links, scratch)
        unresolved_df = scratch.materialize(
            self._in_open_buckets(members_df), replacing=members_df
        )
        if not unresolved_df.isEmpty():
            candidates_df = find_candidate_blocks(
                unresolved_df, threshold, scratch, both_ways=count_links
            )
            self._add(self._verified(self._tiles(unresolved_df, candidates_df)))
        scratch.release(unresolved_df)

    def _members(self, texts: DataFrame, n: int) -> DataFrame:
        """Return the sets that share a bucket, with `ngrams`, `block` (by `leader`) and `second_block` (by `crowd`)."""
        candidates_df = self._scratch.materialize(_find_candidate_sets(self.sets))
        blocked_df = self._dealt(
            self._dealt(candidates_df, "leader", "block"), "crowd", "second_block"
        )
        ngrams = map_texts(partial(_pack_ngram_sets, n=n), "binary", col("text"))
        with_texts_df = blocked_df.join(texts, ["doc_id", "key"]).dropDuplicates(
            ["set_id"]
        )
        return self._scratch.materialize(
            with_texts_df.withColumn("ngrams", ngrams).drop("text"),
            replacing=candidates_df,
        )

    def _dealt(self, sets_df: DataFrame, group_col: str, output_col: str) -> DataFrame:
        """Hash each `group_col` group into roughly block-sized partitions, adding the partition id as `output_col`."""
        n_partitions = ceil(
            F.sum(greatest("size", lit(MIN_TEXT_WEIGHT))) / self._block_ngrams
        ).alias("parts")
        partition_id = xxhash64(
            lit(output_col), group_col, pmod(xxhash64(group_col, "key"), "parts")
        )
        with_counts_df = lookup_join(
            sets_df, sets_df.groupBy(group_col).agg(n_partitions), group_col, "left"
        )
        return with_counts_df.withColumn(
            output_col, when(isnotnull(group_col), partition_id)
        ).drop("parts")

    def _verified(self, tiles_df: DataFrame) -> DataFrame:
        schema = f"a {_NODE_TYPE}, b {_NODE_TYPE}, partner long, links long"
        return self._scratch.materialize(
            map_groups(
                tiles_df,
                "tile",
                partial(_verify_candidates, threshold=self._threshold),
                schema,
            )
        )

    def _in_open_buckets(self, members_df: DataFrame) -> DataFrame:
        """Return the members of unresolved buckets, with their cluster's `class` and `class_size`."""
        roots_df = self.roots.limit(0) if self._every_link else self.roots
        clusters_df = roots_df.selectExpr("node.key", "root.key AS class")
        sizes_df = clusters_df.groupBy("class").agg(count("*").alias("class_size"))
        clustered_df = members_df.join(clusters_df, "key", "left").withColumn(
            "class", coalesce("class", "key")
        )
        entries_df = clustered_df.select(
            "key", "class", "block", explode("buckets").alias("bucket")
        )
        buckets_df = entries_df.groupBy("bucket").agg(
            expr("min(class) < max(class) AND min(block) < max(block) AS open")
        )
        keys_df = (
            lookup_join(entries_df, buckets_df.where("open"), "bucket", "left_semi")
            .select("key", "class")
            .distinct()
        )
        return members_df.join(
            lookup_join(keys_df, sizes_df, "class", "left").fillna(0), "key"
        )

    def _tiles(self, sets_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Build comparison tiles, each with one block's sets and about as many sets that probe that block."""
        probe_df = self._dealt(candidates_df, "block", "tile")
        build_df = lookup_join(
            sets_df.select("key", "block"),
            probe_df.select("block", "tile").distinct(),
            "block",
        )
        assignments_df = probe_df.selectExpr("key", "tile", "true AS visits").union(
            build_df.selectExpr("key", "tile", "false")
        )
        return sets_df.select(*_COMPARISON_COLUMNS).join(assignments_df, "key")

    def _add(self, edges_df: DataFrame) -> None:
        self.links = self.links.union(edges_df)
        if not edges_df.isEmpty():
            self.roots = connected_components(
                edges_df.select("a", "b").union(self.roots), self._scratch
            )


def _key() -> Column:
    return xxhash64(cast_id(), text_of()).alias("key")


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    representative = F.min(struct("doc_id", "key", "size", "bands")).alias("first")
    return (
        rows.groupBy("set_id")
        .agg(representative, count("*").alias("copies"))
        .select("set_id", "copies", "first.*")
    )


def _find_candidate_sets(sets_df: DataFrame) -> DataFrame:
    """Return the sets that share LSH `buckets` with other sets.

    `leader` is the lowest id in those buckets. `crowd` is the largest bucket, if it exceeds `LARGE_BUCKET_THRESHOLD`.
    """
    entries_df = sets_df.select("doc_id", "key", explode("bands").alias("bucket"))
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("texts")
    )
    largest_bucket = F.max(
        when(col("texts") > LARGE_BUCKET_THRESHOLD, struct("texts", "bucket"))
    )["bucket"].alias("crowd")
    collisions = lookup_join(
        entries_df, buckets_df.where("texts > 1"), "bucket"
    ).groupBy("key")
    summary_df = collisions.agg(
        collect_list("bucket").alias("buckets"),
        F.min("lowest").alias("leader"),
        largest_bucket,
    )
    return sets_df.join(summary_df, "key")


def _build_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's n-grams."""
    word_hashes, offsets = arrays.hash_words(pc.ascii_lower(texts))
    counts = np.diff(offsets)
    ngrams = arrays.rolling_hashes(
        np.insert(word_hashes, np.repeat(offsets[1:], n - 1), 0), n
    )
    starts = offsets[:-1] + np.arange(len(counts)) * (n - 1)
    sizes = np.maximum(counts - n + 1, counts > 0)
    sorted_hashes = (
        np.sort(ngrams[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [hashes[arrays.run_start_mask(hashes)] for hashes in sorted_hashes]


def _compute_sketches(texts: pa.Array, n: int, banding: Banding) -> pa.StructArray:
    sets = _build_ngram_sets(texts, n)
    sizes = np.array([len(hashes) for hashes in sets])
    nonempty_rows = np.flatnonzero(sizes)
    values = np.concatenate(sets).astype(np.uint32)
    starts = arrays.lengths_to_offsets(sizes)[nonempty_rows]
    seeds = arrays.random_odd_uint64(banding.bands * banding.rows, stream=2)
    signatures = np.zeros((len(sets), len(seeds)), np.uint64)
    for column, (factor, shift) in enumerate(
        seeds.astype("<u8").view("<u4").reshape(-1, 2)
    ):
        signatures[nonempty_rows, column] = np.minimum.reduceat(
            values * factor + shift, starts
        )
    band_hashes = arrays.mix(signatures + seeds).reshape(-1, banding.rows).sum(axis=1)
    return to_struct_array(
        set_id=pa.array(
            [hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets],
            pa.binary(),
        ),
        size=sizes,
        bands=arrays.to_list_array(
            np.arange(len(sets) + 1) * banding.bands, band_hashes.view(np.int64)
        ),
    )


def _pack_ngram_sets(texts: pa.Array, n: int) -> pa.Array:
    return pa.array(
        [hashes.tobytes() for hashes in _build_ngram_sets(texts, n)], pa.binary()
    )


def _verify_candidates(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Verify a tile's candidate pairs using exact Jaccard similarity.

    Probe rows are compared with the remaining rows; a tile without probe rows is self-joined. For each matched node `a`,
    return the lowest node `b` in its component within the tile, the next hop towards it (`partner`), and the number
    of rows matched by its own comparisons (`links`).
    """
    tile = tile.sort_by([("doc_id", "ascending"), ("key", "ascending")])
    is_probe = tile["visits"].to_numpy(zero_copy_only=False)
    sizes = tile["size"].to_numpy()
    left = np.flatnonzero(is_probe == is_probe.any())
    right = np.flatnonzero(~is_probe)
    candidates = np.zeros((len(left), len(right)), bool)
    for band in tile["bands"].flatten().to_numpy().reshape(len(tile), -1).T:
        candidates |= band[left, None] == band[right]
    candidates &= left[:, None] != right

    overlap = _count_intersections(ngram_lists(tile["ngrams"]), left, right)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = candidates & (
        overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    )
    match_counts = adjacency @ tile["copies"].to_numpy()
    adjacency |= adjacency.T
    roots, parents = _build_spanning_forest(adjacency)
    nodes = to_struct_array(doc_id=tile["doc_id"], key=tile["key"])
    parent_rows = pa.array(parents, mask=parents < 0)
    edges = {
        "a": nodes,
        "b": nodes.take(roots),
        "partner": tile["doc_id"].take(parent_rows),
        "links": match_counts,
    }
    return pa.record_batch(edges).filter(adjacency.any(axis=1))


def _build_spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's root (the lowest index in its component) and its BFS parent, which is -1 for roots."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    parents = np.full(len(adjacency), -1)
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = new_roots[new_roots]
    unvisited = roots != np.arange(len(adjacency))
    frontier = np.flatnonzero(~unvisited)
    while unvisited.any():
        next_frontier = np.flatnonzero(unvisited & adjacency[frontier].any(axis=0))
        parents[next_frontier] = frontier[
            adjacency[np.ix_(next_frontier, frontier)].argmax(axis=1)
        ]
        unvisited[next_frontier], frontier = False, next_frontier
    return roots, parents


def _count_intersections(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of left and right sets by multiplying incidence matrices."""
    rows = arrays.offsets_to_run_ids(sets.offsets.to_numpy())
    ngrams = sets.values.to_numpy()
    order = np.argsort(ngrams)
    is_run_start = arrays.run_start_mask(ngrams[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows, (chunk_ids, columns) = rows[order[is_shared]], np.divmod(
        np.cumsum(is_run_start[is_shared]) - 1, MATRIX_COLUMNS
    )
    overlap = np.zeros((len(left), len(right)))
    bounds = arrays.run_offsets(arrays.run_start_mask(chunk_ids))
    for start, end in zip(bounds, bounds[1:]):
        incidence = np.zeros((len(sets), columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap
