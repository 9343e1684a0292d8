"""Settlement audits for unbilled amounts, carried-over values, double billing and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, struct, trunc

from tallyhouse.functions.money import GROSS_TYPE, GROSS_SUM_TYPE
from tallyhouse.functions.text import format_id_list
from tallyhouse.operators.matching import find_identical_groups
from tallyhouse.plans.settlement.discounts import apply_best_discount
from tallyhouse.plans.settlement.pricing import (
    join_billed_prices,
    billed_prices,
    gross_amounts,
    sold_lines,
    with_header,
)
from tallyhouse.plans.settlement.settle import (
    SETTLED_COLUMNS,
    apply_gross_amounts,
    purge_outcomes,
    clear_settled_values,
)
from tallyhouse.sources.inputs import Inputs, deduplicate_invoices


def purge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and purged invoices and lines by year and outcome. Undated invoices have year 0."""
    sales = Inputs(spark, data_dir).sales()
    return (
        purge_outcomes(sales.invoices, sales.lines, sales.prices)
        .groupBy(expr("coalesce(year(invoice_date), 0) AS year"), "outcome")
        .agg(count("*").alias("n_invoices"), F.sum("n_lines").alias("n_lines"))
    )


def carried_values_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose settlement depends on prefilled values by settling with and without those values."""
    inputs = Inputs(spark, data_dir)
    prefilled = deduplicate_invoices(
        inputs.read("invoices").dropna(how="all", subset=SETTLED_COLUMNS)
    )
    sales = inputs.sales_of(prefilled)
    amounts = gross_amounts(sales)

    def settle_as_struct(alias: str, invoices: DataFrame) -> DataFrame:
        settled = apply_best_discount(
            apply_gross_amounts(invoices, amounts), sales.discounts
        )
        return settled.select("invoice_id", struct(*SETTLED_COLUMNS).alias(alias))

    return (
        settle_as_struct("carried", prefilled)
        .join(
            settle_as_struct("clean", clear_settled_values(prefilled)),
            "invoice_id",
            "left",
        )
        .where("NOT carried <=> clean")
        .selectExpr(
            "invoice_id",
            """CASE WHEN clean IS NULL THEN 'escaped_purge'
                    WHEN NOT carried.discount_id <=> clean.discount_id THEN 'stale_discount'
                    ELSE 'stale_discounted_amount' END AS finding""",
            "carried.discount_id AS carried_discount_id",
            "carried.total_amount AS carried_total",
            "clean.total_amount AS clean_total",
        )
    )


def partly_priced_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that settlement retains even though some of their lines are unpriced."""
    sales = Inputs(spark, data_dir).sales()
    lines = join_billed_prices(
        with_header(sales.lines, sales.invoices),
        billed_prices(sales.prices),
        how="left",
    )
    return (
        lines.groupBy("invoice_id")
        .agg(
            expr("count(gross_amount) AS n_priced"),
            expr("count_if(gross_amount IS NULL) AS n_unpriced"),
            expr(
                "coalesce(sum(quantity) FILTER (WHERE gross_amount IS NULL), 0) AS unpriced_units"
            ),
            format_id_list(
                expr("collect_set(product_id) FILTER (WHERE gross_amount IS NULL)")
            ).alias("unpriced_products"),
            expr(f"cast(sum(gross_amount) AS {GROSS_TYPE}) AS amount"),
        )
        .where("n_priced > 0 AND n_unpriced > 0")
    )


def same_day_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess billed over the last recorded price for each product and date with multiple prices."""
    sales = Inputs(spark, data_dir).sales()
    prices = billed_prices(
        sales.prices,
        expr("max_by(unit_price, struct(recorded_at, price_id)) AS last_price"),
    )
    sales_totals = (
        join_billed_prices(sold_lines(sales.lines, sales.invoices), prices)
        .where("n_prices > 1")
        .groupBy("product_id", "effective_date")
        .agg(count("*").alias("n_lines"), F.sum("quantity").alias("units"))
    )
    return (
        prices.where("n_prices > 1")
        .join(sales_totals, ["product_id", "effective_date"], "left")
        .fillna(0, ["n_lines", "units"])
        .selectExpr(
            "product_id",
            "effective_date",
            "n_prices",
            "n_lines",
            "units",
            f"cast(units * billed_price AS {GROSS_SUM_TYPE}) AS billed_amount",
            f"cast(units * (billed_price - last_price) AS {GROSS_SUM_TYPE}) AS excess_amount",
        )
    )


def double_billed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoices: different ids but the same client, date, products and quantities."""
    inputs = Inputs(spark, data_dir)
    lines = sold_lines(
        inputs.lines(), inputs.invoices().where("client_id IS NOT NULL"), "client_id"
    )
    duplicates = find_identical_groups(
        lines, "invoice_id", ["client_id", "invoice_date", "product_id", "quantity"]
    )
    return duplicates.selectExpr(
        "invoice_id", "first_id AS first_invoice_id", "n_copies", "n_rows AS n_lines"
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per month, the delay in days from invoice date to the last recorded header or line.

    The percentile is exact. It is computed from a histogram of delays to avoid sorting each month's invoices.
    """
    inputs = Inputs(spark, data_dir)
    headers = inputs.read("invoices").select(
        "invoice_id", "invoice_date", "recorded_at"
    )
    lines = inputs.read("invoice_lines").select("invoice_id", "recorded_at")
    histogram = (
        headers.unionByName(lines, allowMissingColumns=True)
        .groupBy("invoice_id")
        .agg(
            expr("max(invoice_date) AS invoice_date"),
            expr("cast(max(recorded_at) AS date) AS completed_on"),
        )
        .where("invoice_date IS NOT NULL")
        .withColumn("delay", datediff("completed_on", "invoice_date"))
        .groupBy(trunc("invoice_date", "month").alias("month"), "delay")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(completed_on > last_day(invoice_date)) AS n_after_month"),
        )
    )
    month_window = Window.partitionBy("month")
    return (
        histogram.withColumn(
            "covers_99",
            F.sum("n").over(month_window.orderBy("delay")) * 100
            >= F.sum("n").over(month_window) * 99,
        )
        .groupBy("month")
        .agg(
            expr("sum(n) AS n_invoices"),
            expr("sum(if(delay > 0, n, 0)) AS n_late"),
            expr("sum(n_after_month) AS n_after_month"),
            expr("min(delay) FILTER (WHERE covers_99) AS p99_days"),
            expr("max(delay) AS max_days"),
        )
    )
