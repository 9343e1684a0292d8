"""Approximate aggregations using bounded-size sketches, and audit sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    year,
)

from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.plans.books import open_report_tables
from tallyhouse.plans.settlement.pricing import sold_lines
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Commit, TableStore

BUYER_SKETCHES = "buyer_sketch"
# 2 ** 14 registers give a standard error of 0.8%. Low-cardinality sketches use only a few bytes per buyer.
SKETCH_BITS = 14
# The quantile rank error is at most 1 / 2000 of a group's row count.
QUANTILE_ACCURACY = 2000
# Tracking this many products bounds the count error at 0.03% of all rows, regardless of row order.
ITEMS_TRACKED = 10_000
SKETCHES_PER_MERGE = 1000


def add_buyer_sketches(commit: Commit, invoices: DataFrame, lines: DataFrame) -> None:
    """Append a HyperLogLog sketch of the buyers per product and year. Duplicate lines do not inflate the counts."""
    purchases = sold_lines(lines, invoices.where("client_id IS NOT NULL"), "client_id")
    sketches = purchases.groupBy("product_id", year("invoice_date").alias("year")).agg(
        hll_sketch_agg("client_id", SKETCH_BITS).alias("buyers")
    )
    commit.append(BUYER_SKETCHES, sketches)


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate each product's distinct buyers per year and overall (period `all`)."""
    return (
        sketches.withColumn("period", expr("explode(array(string(year), 'all'))"))
        .groupBy("product_id", "period")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_clients"))
    )


def approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers of each product, per year and overall."""
    tables = open_report_tables(spark, data_dir)
    store = TableStore.temporary(spark)
    with store.commit() as commit:
        add_buyer_sketches(commit, tables.sales().invoices, tables.lines_with_copies())
    return estimate_buyers(store.read(BUYER_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of settled totals per branch and year."""
    quantiles = percentile_approx(
        col("total_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        open_report_tables(spark, data_dir)
        .settled("invoice_date", "branch_id")
        .groupBy("branch_id", year("invoice_date").alias("year"))
        .agg(count("*").alias("n_invoices"), quantiles.alias("q"))
        .selectExpr(
            "branch_id",
            "year",
            "n_invoices",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Estimate row counts for products on at least `min_share` of the raw invoice lines, including duplicates.

    Shuffles frequent-item sketches, merged in two stages, instead of a count for every product.
    """
    return (
        Inputs(spark, data_dir)
        .read("invoice_lines")
        .where("product_id IS NOT NULL")
        .withColumn("tasks", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("tasks")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {ITEMS_TRACKED}) AS sketch"),
            expr("count(*) AS n_rows"),
        )
        # Group by a constant so that empty input yields no rows; a global aggregate would yield an empty sketch.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {ITEMS_TRACKED}) AS sketch"),
            expr("sum(n_rows) AS n_rows"),
        )
        .selectExpr(
            "n_rows",
            f"inline(approx_top_k_estimate(sketch, {ITEMS_TRACKED})) AS (product_id, approx_rows)",
        )
        .where(col("approx_rows") >= col("n_rows") * min_share)
        .drop("n_rows")
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Randomly sample one in 50 settled invoices, stratified by branch and year. Deterministic for a given seed."""
    settled = open_report_tables(spark, data_dir).settled()
    invoices = settled.selectExpr(
        "invoice_id", "branch_id", "year(invoice_date) AS year", "total_amount"
    )
    return stratified_sample(
        invoices, "invoice_id", ["branch_id", "year"], one_in=50, seed=seed
    )
