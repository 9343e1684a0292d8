"""Price invoice lines as of their invoice date.

A price is valid from its effective date until the product's next effective date. If a product has several prices
on one date, they all apply: a line is billed once per price.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tallyhouse.functions.money import GROSS_TYPE
from tallyhouse.model import Sales
from tallyhouse.operators.joins import asof_join, lookup_join
from tallyhouse.plans.stored import bucketed_snapshot, lines_with_headers
from tallyhouse.sources.inputs import Inputs


def filter_complete_prices(prices: DataFrame) -> DataFrame:
    return prices.where(
        "product_id IS NOT NULL AND effective_date IS NOT NULL AND unit_price IS NOT NULL"
    )


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    return lines.where(
        "invoice_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL"
    )


def with_header(lines: DataFrame, invoices: DataFrame, *columns: str) -> DataFrame:
    """Inner join lines to dated invoices, adding `invoice_date` and the requested header columns."""
    headers = invoices.where("invoice_date IS NOT NULL").select(
        "invoice_id", "invoice_date", *columns
    )
    return lookup_join(lines, headers, "invoice_id")


def sold_lines(
    lines: DataFrame, invoices: DataFrame, *header_columns: str
) -> DataFrame:
    """Return the lines that have all required fields and match a dated invoice, with its header columns."""
    return with_header(filter_complete_lines(lines), invoices, *header_columns)


def all_sold_lines(sales: Sales, *header_columns: str) -> DataFrame:
    """Return `sold_lines` for the full tables, using a bucketed join for a settled warehouse."""
    if snapshot := bucketed_snapshot(sales):
        joined = lines_with_headers(snapshot, "invoice_date", *header_columns)
        return filter_complete_lines(joined).where("invoice_date IS NOT NULL")
    return sold_lines(sales.lines, sales.invoices, *header_columns)


def billed_prices(prices: DataFrame, *aggregates: Column) -> DataFrame:
    """Count (`n_prices`) and sum (`billed_price`, the charge per unit) prices by product and effective date."""
    return (
        filter_complete_prices(prices)
        .groupBy("product_id", "effective_date")
        .agg(
            expr("count(*) AS n_prices"),
            expr(f"cast(sum(unit_price) AS {GROSS_TYPE}) AS billed_price"),
            *aggregates,
        )
    )


def latest_price() -> Column:
    """Return an aggregate that selects the list price: latest effective date, then most recently recorded."""
    return expr("max(struct(effective_date, recorded_at, price_id, unit_price))")


def join_billed_prices(
    rows: DataFrame, prices: DataFrame, at: str = "invoice_date", how: str = "inner"
) -> DataFrame:
    """Join each row to its product's billed price as of the date column `at`, and compute `gross_amount`."""
    priced = asof_join(
        rows, prices, ["product_id"], at, "effective_date", how, one_per_date=True
    )
    return priced.withColumn(
        "gross_amount", expr(f"cast(quantity * billed_price AS {GROSS_TYPE})")
    )


def billed_lines(sales: Sales, *header_columns: str) -> DataFrame:
    """Return one row per priced line, with `gross_amount` summed over all same-day prices."""
    return join_billed_prices(
        all_sold_lines(sales, *header_columns), billed_prices(sales.prices)
    )


def sum_by_invoice(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoice_id").agg(
        expr(f"cast(sum(gross_amount) AS {GROSS_TYPE}) AS amount")
    )


def gross_amounts(sales: Sales) -> DataFrame:
    """Return `invoice_id` and `amount` for every invoice with a priced line. Unpriced lines are ignored."""
    return sum_by_invoice(billed_lines(sales))


def invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's gross amount using the prices effective on its date."""
    return gross_amounts(Inputs(spark, data_dir).sales())


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line and applicable price. Prices that share an effective date each produce a row."""
    sales = Inputs(spark, data_dir).sales()
    prices = filter_complete_prices(sales.prices).drop("recorded_at")
    lines = sold_lines(sales.lines, sales.invoices)
    priced = asof_join(lines, prices, ["product_id"], "invoice_date", "effective_date")
    return priced.selectExpr(
        "line_id",
        "price_id",
        "invoice_id",
        "product_id",
        "invoice_date",
        "effective_date",
        "quantity",
        "unit_price",
        f"cast(quantity * unit_price AS {GROSS_TYPE}) AS line_amount",
    )


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective price date, its age and the next price date for each product and sale date.

    Sale dates and price dates are merged into one timeline per product, with at most one row per day.
    """
    sales = Inputs(spark, data_dir).sales()
    sale_dates = sold_lines(sales.lines, sales.invoices).selectExpr(
        "product_id", "invoice_date AS day", "1 AS n_lines"
    )
    price_dates = filter_complete_prices(sales.prices).selectExpr(
        "product_id", "effective_date AS day", "effective_date"
    )
    timeline = (
        sale_dates.unionByName(price_dates, allowMissingColumns=True)
        .groupBy("product_id", "day")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.max("effective_date").alias("price_date"),
        )
    )
    product_window = Window.partitionBy("product_id")
    lookback_window = product_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    lookahead_window = product_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        timeline.withColumn("effective_date", F.max("price_date").over(lookback_window))
        .withColumn("next_date", F.min("price_date").over(lookahead_window))
        .where("n_lines IS NOT NULL")
        .selectExpr(
            "product_id",
            "day AS invoice_date",
            "n_lines",
            "effective_date",
            "datediff(day, effective_date) AS age_days",
            "next_date",
        )
    )
