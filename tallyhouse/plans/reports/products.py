"""Gross sales by product. Each line is counted once, at the sum of its same-day prices, and returns are negative."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, quarter, struct, year

from tallyhouse.functions.money import GROSS_SUM_TYPE, gross_sum, safe_divide
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import top_n_per_group, with_running_totals
from tallyhouse.plans.books import open_report_tables
from tallyhouse.plans.reports.revenue import UNKNOWN
from tallyhouse.plans.settlement.pricing import billed_lines
from tallyhouse.sources.scratch import materialize


def litres_by_drink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and litres per drink and quarter across package sizes. `unsized_units` counts units of unknown size."""
    tables = open_report_tables(spark, data_dir)
    quarterly_sales = (
        billed_lines(tables.sales())
        .groupBy(
            "product_id",
            year("invoice_date").alias("year"),
            quarter("invoice_date").alias("quarter"),
        )
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("gross_amount").alias("gross_amount"),
        )
    )
    return (
        lookup_join(quarterly_sales, tables.table("product"), "product_id", "left")
        .fillna(UNKNOWN, "product_name")
        .groupBy("product_name", "year", "quarter")
        .agg(
            expr("sum(units) AS units"),
            expr("cast(sum(units * litres) AS decimal(38,6)) AS litres"),
            expr("sum(if(litres IS NULL, units, 0)) AS unsized_units"),
            gross_sum("gross_amount").alias("gross_amount"),
        )
    )


def top_products_by_region(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by gross sales per region and year, breaking ties by lowest product id."""
    tables = open_report_tables(spark, data_dir)
    sales = tables.sales()
    invoices = lookup_join(
        sales.invoices, tables.located_clients(), "client_id", "left"
    ).fillna(UNKNOWN, "region")
    totals = (
        billed_lines(sales._replace(invoices=invoices), "region")
        .groupBy("region", year("invoice_date").alias("year"), "product_id")
        .agg(
            gross_sum("gross_amount").alias("gross_amount"),
            expr("count(DISTINCT invoice_id) AS n_invoices"),
        )
    )
    ranked = top_n_per_group(
        totals,
        "position",
        count,
        [desc("gross_amount"), "product_id"],
        ["region", "year"],
    )
    return ranked.select(
        "region", "year", "position", "product_id", "gross_amount", "n_invoices"
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive sales into ABC classes: A is the top 80% of sales, B the next 15%, C the rest."""
    product_sales = materialize(
        billed_lines(open_report_tables(spark, data_dir).sales())
        .groupBy("product_id")
        .agg(gross_sum("gross_amount").alias("gross_amount"))
        .where("gross_amount > 0")
    )
    running_total_cols = {"position": lit(1), "cumulative_amount": col("gross_amount")}
    return (
        with_running_totals(
            product_sales, running_total_cols, [desc("gross_amount"), "product_id"]
        )
        .withColumn("total", product_sales.select(F.sum("gross_amount")).scalar())
        .selectExpr(
            "product_id",
            "gross_amount",
            "position",
            f"cast(cumulative_amount AS {GROSS_SUM_TYPE}) AS cumulative_amount",
            """CASE WHEN (cumulative_amount - gross_amount) * 100 < total * 80 THEN 'A'
                    WHEN (cumulative_amount - gross_amount) * 100 < total * 95 THEN 'B'
                    ELSE 'C' END AS abc_class""",
        )
    )


def price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year gross sales growth into multiplicative volume and mean price factors."""
    yearly_sales = (
        billed_lines(open_report_tables(spark, data_dir).sales())
        .groupBy("product_id", year("invoice_date").alias("year"))
        .agg(
            F.sum("quantity").alias("units"),
            gross_sum("gross_amount").alias("gross_amount"),
        )
        .where("units > 0 AND gross_amount > 0")
    )
    prior = lag(struct("year", "units", "gross_amount")).over(
        Window.partitionBy("product_id").orderBy("year")
    )
    return (
        yearly_sales.withColumn("prior", prior)
        .where("prior.year = year - 1")
        .withColumn("volume_factor", safe_divide(col("units"), col("prior.units")))
        .withColumn(
            "price_factor",
            safe_divide(col("gross_amount"), col("prior.gross_amount"))
            / col("volume_factor"),
        )
        .drop("prior")
    )
