"""Stock reports that join stock records to prices and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, trunc

from tallyhouse.functions.money import GROSS_SUM_TYPE
from tallyhouse.operators.joins import asof_join
from tallyhouse.plans.books import ReportTables, open_report_tables
from tallyhouse.plans.settlement.pricing import (
    all_sold_lines,
    join_billed_prices,
    billed_prices,
)

# When a product has several records with the same timestamp, the highest quantity breaks the tie.
_LATEST_RECORD = "max(struct(stock_time, quantity))"


def _timestamped_stock(tables: ReportTables) -> DataFrame:
    return tables.table("stock").where("stock_time IS NOT NULL")


def _sold_lines(tables: ReportTables) -> DataFrame:
    sales = tables.sales()
    return all_sold_lines(sales)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the value of stock records per product and month, using the prices effective on each record's date."""
    tables = open_report_tables(spark, data_dir)
    records = _timestamped_stock(tables).withColumn(
        "day", col("stock_time").cast("date")
    )
    return (
        join_billed_prices(
            records, billed_prices(tables.table("price")), at="day", how="left"
        )
        .groupBy("product_id", trunc("day", "month").alias("month"))
        .agg(
            expr("count(*) AS n_records"),
            expr("sum(quantity) AS quantity"),
            expr("count_if(billed_price IS NULL) AS n_unpriced"),
            expr(
                f"cast(sum(quantity * billed_price) AS {GROSS_SUM_TYPE}) AS stock_value"
            ),
        )
    )


def stock_against_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded stock with units sold per product and month, including months with only stock or only sales."""
    tables = open_report_tables(spark, data_dir)
    monthly_stock = (
        _timestamped_stock(tables)
        .groupBy(
            "product_id", expr("trunc(cast(stock_time AS date), 'month') AS month")
        )
        .agg(
            expr("count(*) AS n_records"),
            expr("sum(quantity) AS stock_quantity"),
            expr(f"{_LATEST_RECORD}.quantity AS last_quantity"),
        )
    )
    monthly_sales = (
        _sold_lines(tables)
        .groupBy("product_id", trunc("invoice_date", "month").alias("month"))
        .agg(F.sum("quantity").alias("units_sold"))
    )
    return monthly_stock.join(monthly_sales, ["product_id", "month"], "full").fillna(
        0, ["n_records", "stock_quantity", "units_sold"]
    )


def stock_before_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sold line to its product's latest stock record as of the sale date, and add the record's age."""
    tables = open_report_tables(spark, data_dir)
    closing_stock = (
        _timestamped_stock(tables)
        .groupBy("product_id", expr("cast(stock_time AS date) AS stock_date"))
        .agg(expr(f"{_LATEST_RECORD} AS record"))
        .selectExpr(
            "product_id",
            "stock_date",
            "record.stock_time",
            "record.quantity AS stock_quantity",
        )
    )
    lines = _sold_lines(tables)
    joined = asof_join(
        lines,
        closing_stock,
        ["product_id"],
        "invoice_date",
        "stock_date",
        "left",
        one_per_date=True,
    )
    age_days = datediff("invoice_date", "stock_date").alias("age_days")
    return joined.select(
        "line_id",
        "product_id",
        "invoice_date",
        "stock_time",
        "stock_quantity",
        age_days,
    )
