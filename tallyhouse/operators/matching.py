"""Exact and fuzzy duplicate detection without all-pairs comparison."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    expr,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join, filter_by_batch_keys
from tallyhouse.operators.transforms import spread, union_all
from tallyhouse.sources.scratch import Scratch, materialize

# Matches zero or one character. Input strings must not contain it, which XML guarantees.
_WILDCARD = "\0"


def find_duplicates_with_min_id(
    df: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Return rows with duplicate `keys`, adding each group's minimum id (`first_id`) and size (`n_copies`)."""
    groups = df.groupBy(*keys).agg(
        F.min(id_column).alias("first_id"), count("*").alias("n_copies")
    )
    return lookup_join(df, groups.where("n_copies > 1"), keys)


def link_by_key(df: DataFrame, id_column: str, keys: Sequence[str]) -> DataFrame:
    """Return edges (`a`, `b`) from each id to the minimum id with the same keys, so n ids need n - 1 edges."""
    return (
        find_duplicates_with_min_id(df, id_column, keys)
        .selectExpr(f"`{id_column}` AS a", "first_id AS b")
        .where("a != b")
    )


def link_by_edit_distance(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    text_column: str,
    max_edits: int,
    max_candidates: int = 200,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all ids with equal keys and strings within `max_edits` edits.

    If a string is split into `max_edits` + 1 segments, at least one is unchanged by the edits (Li et al., VLDB 2011).
    Strings that share a segment are therefore candidates, which are then verified by edit distance. A segment shared
    by more than `max_candidates` strings would produce too many pairs, so those fall back to wildcard patterns.
    """
    variants = df.groupBy(*keys, text_column).agg(F.min(id_column).alias("a"))
    with Scratch(df.sparkSession) as scratch:
        candidates = find_duplicates_with_min_id(variants, "a", keys).selectExpr(
            "a", "first_id AS block", f"`{text_column}` AS text"
        )
        segments = _extract_segments(scratch.materialize(candidates), max_edits)
        segment_stats = segments.groupBy("segment").agg(
            count("*").alias("n"), bool_or("own").alias("owned")
        )
        shared_segments = scratch.materialize(
            lookup_join(segments, segment_stats.where("n > 1 AND owned"), "segment")
        )
        rare_segments = shared_segments.where(col("n") <= max_candidates)
        segment_index = rare_segments.where("own").selectExpr(
            "segment", "block", "a AS b", "text AS other"
        )
        pairs = lookup_join(rare_segments, segment_index, ["segment", "block"]).where(
            levenshtein("text", "other", max_edits) >= 0
        )
        skewed_texts = (
            shared_segments.where(col("n") > max_candidates)
            .select("a", "block", "text")
            .distinct()
        )
        edges = (
            pairs.select("a", "b")
            .union(_link_by_patterns(skewed_texts, max_edits))
            .where("a != b")
            .distinct()
        )
        return materialize(edges).union(
            link_by_key(df, id_column, [*keys, text_column])
        )


def _extract_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each string's `own` segments and the substrings that could match a segment of a string no longer than it.

    At least one unchanged segment has no more edits than segments on either side of it, which bounds its shift.
    """
    num_segments = max_edits + 1
    shifts = range(-max_edits, max_edits + 1)
    positions_sql = ", ".join(
        f"named_struct('shorter', {length_diff}, 'part', {part}, 'shift', {shift})"
        for length_diff, part, shift in product(
            range(num_segments), range(num_segments), shifts
        )
        if abs(shift) <= part and abs(length_diff - shift) <= max_edits - part
    )
    start, end = (
        f"int(size * {part} DIV {num_segments})" for part in ("part", "(part + 1)")
    )
    return (
        texts.selectExpr("*", f"inline(array({positions_sql}))")
        .withColumn("size", expr("length(text) - shorter"))
        .where(f"size >= 0 AND {start} + shift >= 0 AND {end} + shift <= length(text)")
        .selectExpr(
            *texts.columns,
            f"xxhash64(block, size, part, substr(text, {start} + shift + 1, {end} - {start})) AS segment",
            "shorter = 0 AND shift = 0 AS own",
        )
    )


def _link_by_patterns(texts: DataFrame, max_edits: int) -> DataFrame:
    """Link each string to the minimum id matching each of its wildcard patterns.

    Two strings are within `max_edits` edits if and only if both match a pattern with that many wildcards. Each string
    has hundreds of patterns, but the cost is linear in the number of strings, however similar they are.
    """
    patterns = spread(texts, "a").selectExpr("a", "block", "text AS pattern", "0 AS at")
    for _ in range(max_edits):
        patterns = _add_wildcard(patterns)
    # Window partition size is bounded by the number of possible substitutions for a pattern's wildcards.
    return patterns.select(
        "a", F.min("a").over(Window.partitionBy("pattern", "block")).alias("b")
    )


def _add_wildcard(patterns: DataFrame) -> DataFrame:
    """Expand each pattern by inserting or substituting a wildcard at every position after its last wildcard."""
    expanded = (
        patterns.withColumn("at", expr("explode(sequence(at, length(pattern)))"))
        .withColumn("replaced", expr("explode(array(0, 1))"))
        .where("at + replaced <= length(pattern)")
    )
    pattern = concat(
        expr("left(pattern, at)"),
        lit(_WILDCARD),
        expr("substr(pattern, at + replaced + 1)"),
    )
    return expanded.select("a", "block", pattern.alias("pattern"), expr("at + 1 AS at"))


def find_identical_groups(
    rows: DataFrame,
    id_column: str,
    columns: Sequence[str],
    row_hash: Callable[..., Column] = xxhash64,
) -> DataFrame:
    """Find ids that have the same multiset of rows as another id, comparing only `columns`.

    Returns each id, its `n_rows`, and the `first_id` and `n_copies` of its duplicate group. An id's rows
    are never collected. Candidates are selected by the sum of their row hashes, which allows partial
    aggregation. Each is then compared row by row with the minimum id that has the same sum. Mismatches
    caused by hash collisions are compared with each other in another pass.
    """
    checksums = rows.groupBy(id_column).agg(
        count("*").alias("n_rows"),
        F.sum(row_hash(*columns).cast("decimal(20,0)")).alias("hash_sum"),
    )
    with Scratch(rows.sparkSession) as scratch:
        candidates = scratch.materialize(
            find_duplicates_with_min_id(checksums, id_column, ["n_rows", "hash_sum"])
        )
        row_counts = (
            filter_by_batch_keys(rows, candidates, id_column)
            .groupBy(id_column, *columns)
            .count()
        )
        row_counts = scratch.materialize(
            row_counts.select(id_column, struct(*columns, "count").alias("content"))
        )

        confirmed = []
        while True:
            candidate_rows = lookup_join(
                row_counts, candidates.select(id_column, "first_id"), id_column
            )
            reference_rows = row_counts.toDF("first_id", "content")
            unmatched = lookup_join(
                candidate_rows, reference_rows, reference_rows.columns, "left_anti"
            )
            mismatched_ids = scratch.materialize(unmatched.select(id_column).distinct())
            confirmed.append(candidates.join(mismatched_ids, id_column, "left_anti"))
            if mismatched_ids.isEmpty():
                break
            remaining = candidates.join(mismatched_ids, id_column).drop(
                "first_id", "n_copies"
            )
            candidates = scratch.materialize(
                find_duplicates_with_min_id(
                    remaining, id_column, ["n_rows", "hash_sum"]
                )
            )
        members = materialize(
            union_all(confirmed).select(
                id_column, "n_rows", col("first_id").alias("set_id")
            )
        )
    return find_duplicates_with_min_id(members, id_column, ["set_id"]).drop("set_id")
