"""Market basket analysis. A basket is the set of products sold under one invoice id, excluding returns."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, size

from tallyhouse.functions.text import format_id_list
from tallyhouse.operators.itemsets import (
    find_frequent_itemsets,
    find_frequent_pairs,
    find_frequent_items,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.books import open_report_tables
from tallyhouse.plans.settlement.pricing import filter_complete_lines
from tallyhouse.sources.scratch import materialize


def basket_items(lines: DataFrame) -> DataFrame:
    purchases = filter_complete_lines(lines).where("quantity > 0")
    return materialize(
        purchases.selectExpr("invoice_id AS basket", "product_id AS item").distinct()
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets. `lift` is observed over expected co-occurrence."""
    items = basket_items(open_report_tables(spark, data_dir).lines_with_copies())
    item_counts = find_frequent_items(items, min_baskets)
    pairs = lookup_join(
        find_frequent_pairs(items, min_baskets), item_counts.toDF("a", "n_a"), "a"
    )
    return (
        lookup_join(pairs, item_counts.toDF("b", "n_b"), "b")
        .withColumn(
            "lift",
            expr("n_baskets / n_a / n_b")
            * items.select(count_distinct("basket")).scalar(),
        )
        .withColumnsRenamed({"a": "product_a", "b": "product_b"})
    )


def frequent_baskets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 10,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return frequent itemsets of any size found in at least `min_baskets` baskets and `min_share` of all baskets."""
    items = basket_items(open_report_tables(spark, data_dir).lines_with_copies())
    min_count = max(
        min_baskets, math.ceil(items.select("basket").distinct().count() * min_share)
    )
    return find_frequent_itemsets(items, min_count).select(
        format_id_list(col("itemset")).alias("products"),
        size("itemset").alias("n_products"),
        "n_baskets",
    )
