"""Frequent itemset mining with exact support counts, over a table of distinct (`basket`, `item`) rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    sort_array,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.operators.transforms import spread, union_all
from tallyhouse.sources.scratch import Scratch, materialize

# Maximum branches expanded from one row, so that a very large basket is split across tasks.
BRANCHES_PER_ROW = 64


def find_frequent_items(items: DataFrame, min_count: int) -> DataFrame:
    """Return the items that occur in at least `min_count` baskets, with their support count `n_baskets`.

    Only these items can appear in a frequent itemset (the Apriori property).
    """
    return (
        items.groupBy("item")
        .agg(count("*").alias("n_baskets"))
        .where(col("n_baskets") >= min_count)
    )


def find_frequent_pairs(
    items: DataFrame, min_count: int, chunk_size: int = 512
) -> DataFrame:
    """Return the pairs `a` < `b` in at least `min_count` baskets, with `n_baskets`. No basket is truncated.

    A basket with more than `chunk_size` items is never collected or exploded as a whole. Each item defers its
    `min_count` - 1 largest such baskets. A frequent pair must also occur in some other basket, so deferred
    baskets are only probed for candidate pairs found elsewhere, and an outlier basket generates no candidates
    itself. The remaining items of large baskets are split into chunks that are processed in parallel.
    """
    items = lookup_join(
        items, find_frequent_items(items, min_count), "item", "left_semi"
    )
    large_baskets = (
        items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > chunk_size)
    )
    large_basket_items = materialize(lookup_join(items, large_baskets, "basket"))
    if large_basket_items.isEmpty():
        return _count_pairs(_pairs_within_chunks(_chunk_baskets(items, "1"))).where(
            col("n_baskets") >= min_count
        )

    deferred = top_n_per_group(
        large_basket_items, "place", min_count - 1, [desc("size"), "basket"], ["item"]
    )
    large_basket_chunks = _chunk_baskets(
        large_basket_items.join(deferred, ["basket", "item"], "left_anti"),
        f"ceil(size / {chunk_size})",
    )
    small_baskets = _chunk_baskets(
        lookup_join(
            items, large_basket_items.select("basket").distinct(), "basket", "left_anti"
        ),
        "1",
    )
    partial_counts = _count_pairs(
        _pairs_within_chunks(small_baskets.union(large_basket_chunks)).union(
            _pairs_across_chunks(large_basket_chunks)
        )
    )
    return _add_deferred_counts(partial_counts, deferred, large_basket_items, min_count)


def _chunk_baskets(items: DataFrame, n_chunks_sql: str) -> DataFrame:
    """Hash-partition each basket into sorted item arrays, with the chunk count given by `n_chunks_sql`."""
    chunked = spread(
        items.withColumn("chunk", expr(f"pmod(hash(item), {n_chunks_sql})")),
        "basket",
        "chunk",
    )
    return chunked.groupBy("basket", "chunk").agg(
        _collect_sorted_items().alias("items")
    )


def _collect_sorted_items() -> Column:
    return sort_array(collect_list("item"))


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    exploded = chunks.selectExpr("items", "posexplode(items) AS (index, a)")
    return exploded.selectExpr(
        "a", "explode(slice(items, index + 2, size(items))) AS b"
    )


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    other_chunks = chunks.selectExpr(
        "basket", "chunk AS other_chunk", "items AS other_items"
    )
    chunk_pairs = spread(
        chunks.join(other_chunks, "basket").where("chunk < other_chunk"),
        "basket",
        "chunk",
        "other_chunk",
    )
    pairs = chunk_pairs.selectExpr("explode(items) AS one", "other_items").selectExpr(
        "one", "explode(other_items) AS other"
    )
    return pairs.selectExpr("least(one, other) AS a", "greatest(one, other) AS b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("n_baskets"))


def _add_deferred_counts(
    partial_counts: DataFrame,
    deferred: DataFrame,
    large_basket_items: DataFrame,
    min_count: int,
) -> DataFrame:
    """Complete each pair's count by checking whether baskets deferred by one item also contain the other."""
    baskets_by_item = deferred.groupBy("item").agg(collect_list("basket"))
    pairs = lookup_join(
        lookup_join(partial_counts, baskets_by_item.toDF("a", "of_a"), "a", "left"),
        baskets_by_item.toDF("b", "of_b"),
        "b",
        "left",
    )
    probes_sql = """concat(transform(of_a, basket -> named_struct('basket', basket, 'item', b)),
                       transform(array_except(of_b, of_a), basket -> named_struct('basket', basket, 'item', a)))"""
    probes = (
        pairs.withColumn("probes", expr(probes_sql))
        .where(f"n_baskets + coalesce(array_size(probes), 0) >= {min_count}")
        .selectExpr("a", "b", "n_baskets", "inline_outer(probes)")
    )
    return (
        lookup_join(probes, large_basket_items, ["basket", "item"], "left")
        .groupBy("a", "b")
        .agg(expr("max(n_baskets) + count(size) AS n_baskets"))
        .where(col("n_baskets") >= min_count)
    )


def find_frequent_itemsets(items: DataFrame, min_count: int) -> DataFrame:
    """Return every `itemset` (a sorted array) that occurs in at least `min_count` baskets, with `n_baskets`.

    Itemsets grow by one item per iteration. Each row represents the baskets that contain a frequent `prefix`
    and share the same `rest`: the later items that extend the prefix to another frequent itemset. Identical
    rows are merged, like paths in an FP-tree, but remain in a DataFrame that is shuffled and can spill to disk.
    Array length is bounded by the number of frequent items.
    """
    frequent_items = materialize(find_frequent_items(items, min_count))
    baskets = (
        lookup_join(items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(_collect_sorted_items().alias("rest"))
    )
    projected_baskets = baskets.selectExpr(
        "slice(rest, 1, 0) AS prefix", "rest", "1 AS n_baskets"
    )
    itemset_dfs = [frequent_items.selectExpr("array(item) AS itemset", "n_baskets")]
    n_baskets = F.sum("n_baskets").alias("n_baskets")
    scratch = Scratch(items.sparkSession)
    checkpoint = None
    while True:
        merged = (
            projected_baskets.where("size(rest) > 1")
            .groupBy("prefix", "rest")
            .agg(n_baskets)
        )
        checkpoint = scratch.materialize(merged, replacing=checkpoint)
        if checkpoint.isEmpty():
            return union_all(itemset_dfs)
        chunks = checkpoint.withColumn(
            "skip", expr(f"explode(sequence(0, size(rest) - 1, {BRANCHES_PER_ROW}))")
        )
        branches = (
            spread(chunks, "prefix", "rest", "skip")
            .selectExpr(
                "*",
                f"posexplode(slice(rest, skip + 1, {BRANCHES_PER_ROW})) AS (index, item)",
            )
            .withColumn("prefix", expr("array_append(prefix, item)"))
            .withColumn("rest", expr("slice(rest, skip + index + 2, size(rest))"))
        )
        counts = (
            branches.withColumn("item", explode("rest"))
            .groupBy("prefix", "item")
            .agg(n_baskets)
        )
        frequent_itemsets = materialize(counts.where(col("n_baskets") >= min_count))
        itemset_dfs.append(
            frequent_itemsets.selectExpr(
                "array_append(prefix, item) AS itemset", "n_baskets"
            )
        )
        extensions = frequent_itemsets.groupBy("prefix").agg(
            collect_list("item").alias("extensions")
        )
        projected_baskets = lookup_join(
            branches.where("size(rest) > 1"), extensions, "prefix"
        ).selectExpr(
            "prefix",
            "sort_array(array_intersect(extensions, rest)) AS rest",
            "n_baskets",
        )
