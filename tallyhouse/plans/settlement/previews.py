"""Dry runs that preview settlement's deletions and intermediate invoice states. Nothing is written."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import INVOICE, Sales
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.settlement.settle import purged_invoices
from tallyhouse.plans.settlement.steps import STEPS
from tallyhouse.sources.inputs import Inputs


def preview_steps(sales: Sales, count: int) -> Sales:
    """Return the tables after applying the first `count` of the six settlement steps."""
    for step in STEPS[:count]:
        field = "invoices" if step.table == INVOICE.name else "lines"
        sales = sales._replace(
            **{field: step.apply(sales).select(getattr(sales, field).columns)}
        )
    return sales


def invoices_to_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices that would be purged for having no amount, with the reason and line count."""
    sales = Inputs(spark, data_dir).sales()
    purged = purged_invoices(sales.invoices, sales.lines, sales.prices)
    return purged.select(
        "invoice_id", "client_id", "invoice_date", "outcome", "n_lines"
    )


def lines_to_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that would be deleted along with their invoices."""
    inputs = Inputs(spark, data_dir)
    raw_lines = inputs.read("invoice_lines").drop("recorded_at")
    purged = purged_invoices(inputs.invoices(), raw_lines, inputs.read("prices"))
    return lookup_join(raw_lines, purged, "invoice_id", "left_semi").distinct()


def invoices_after_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoices, with the gross amount set on those that have a priced line."""
    return preview_steps(Inputs(spark, data_dir).sales(), 1).invoices


def invoices_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices that have an amount, before discount selection."""
    return preview_steps(Inputs(spark, data_dir).sales(), 3).invoices


def invoices_after_discount_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained invoices with their best rule's id, before the discount is applied."""
    return preview_steps(Inputs(spark, data_dir).sales(), 4).invoices


def invoices_after_discounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained invoices with their discounted amount, before the total is set."""
    return preview_steps(Inputs(spark, data_dir).sales(), 5).invoices
