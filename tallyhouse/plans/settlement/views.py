"""Settlement stages exposed as named SQL views and as standalone tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count

from tallyhouse.functions.money import percent_of
from tallyhouse.model import Sales
from tallyhouse.plans.settlement.discounts import (
    amounts_after_discount,
    best_rules,
    join_eligible_rules,
    with_total,
)
from tallyhouse.plans.settlement.pricing import gross_amounts
from tallyhouse.plans.settlement.settle import priced_invoices, settle
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import Scratch, materialize

_VIEW_COMPARISON_SQL = """
    WITH best AS (SELECT invoice_id, count(*) AS n_rules FROM best_discounts GROUP BY invoice_id)
    SELECT invoice_id,
           gross.amount AS line_amount,
           coalesce(best.n_rules, 0) AS n_best_rules,
           discounted.discounted_amount,
           totals.total_amount
    FROM invoice_totals AS totals
    LEFT JOIN invoice_amounts AS gross USING (invoice_id)
    LEFT JOIN best USING (invoice_id)
    LEFT JOIN discounted_amounts AS discounted USING (invoice_id)
"""


def register_views(sales: Sales) -> None:
    """Register the four settlement views as temporary views. They are not materialized and are computed when queried."""
    views = {
        "invoice_amounts": gross_amounts(sales),
        "best_discounts": best_rules(sales.invoices, sales.discounts),
        "discounted_amounts": amounts_after_discount(sales.invoices, sales.discounts),
        "invoice_totals": with_total(sales.invoices).select(
            "invoice_id", "total_amount"
        ),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four views in SQL and return their values for every settled invoice."""
    sales = Inputs(spark, data_dir).sales(Scratch(spark))
    register_views(sales._replace(invoices=materialize(settle(sales))))
    return spark.sql(_VIEW_COMPARISON_SQL)


def eligible_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule each invoice qualifies for by date and gross amount, with the resulting saving."""
    sales = Inputs(spark, data_dir).sales()
    saving = percent_of(col("amount"), col("pct")).alias("saving")
    eligible = join_eligible_rules(priced_invoices(sales), sales.discounts)
    return eligible.select(
        "invoice_id", col("rule_id").alias("discount_id"), "amount", "pct", saving
    )


def best_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's eligible rules with the highest percentage, and the number of tied rules."""
    sales = Inputs(spark, data_dir).sales()
    top_rules = best_rules(priced_invoices(sales), sales.discounts)
    return top_rules.withColumn(
        "n_tied", count("*").over(Window.partitionBy("invoice_id"))
    )


def discounted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discounted amount of every settled invoice that references an existing discount rule."""
    sales = Inputs(spark, data_dir).sales()
    return amounts_after_discount(settle(sales), sales.discounts)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settled invoice's total: its discounted amount, falling back to its gross amount."""
    return settle(Inputs(spark, data_dir).sales()).select("invoice_id", "total_amount")
