"""Single-pass settlement: price invoices, purge those without an amount, apply discounts and compute totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnull, lit

from tallyhouse.model import INVOICE, INVOICE_LINE, Sales
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.mutations import delete_matching, delete_where, update_from
from tallyhouse.plans.settlement.discounts import apply_best_discount
from tallyhouse.plans.settlement.pricing import filter_complete_prices, gross_amounts
from tallyhouse.plans.stored import (
    is_warehouse,
    read_stored_sales,
    update_bucketed_invoices,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Commit, TableStore

SETTLED_COLUMNS = ("amount", "discount_id", "discounted_amount", "total_amount")
# Each rule is replicated across up to 256 time slots, so this caps the broadcast at about half a million rows.
MAX_BROADCAST_RULES = 2000


def settle(sales: Sales) -> DataFrame:
    """Return the settled invoice table. Settlement is idempotent.

    An invoice's amount is the sum of its priced lines, falling back to its incoming amount if no line is priced.
    Invoices whose amount is still null are purged; the rest get their best discount and a total.
    """
    return apply_best_discount(priced_invoices(sales), sales.discounts)


def priced_invoices(sales: Sales) -> DataFrame:
    """Run the pricing and purge stages of `settle`, returning the remaining invoices with their gross amounts."""
    return apply_gross_amounts(sales.invoices, gross_amounts(sales))


def apply_gross_amounts(invoices: DataFrame, amounts: DataFrame) -> DataFrame:
    """Update invoice amounts from precomputed line sums and drop invoices whose amount is still null."""
    return delete_where(
        update_from(invoices, amounts, "invoice_id", ["amount"]), isnull("amount")
    )


def clear_settled_values(invoices: DataFrame) -> DataFrame:
    """Set the settlement columns to null, discarding values from the source or from a previous run."""
    return invoices.withColumns(
        {
            name: lit(None).cast(invoices.schema[name].dataType)
            for name in SETTLED_COLUMNS
        }
    )


def purge_outcomes(
    invoices: DataFrame, lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add `n_lines` and an `outcome` column stating whether settlement keeps or purges each invoice, and why.

    Prices never expire, so a line has a price if and only if its product's first price is effective on or before
    the invoice date. This avoids both an as-of join and joining the invoice date onto every line.
    """
    first_prices = (
        filter_complete_prices(prices)
        .groupBy("product_id")
        .agg(F.min("effective_date").alias("priced_from"))
    )
    line_summaries = (
        lookup_join(
            lines.where("invoice_id IS NOT NULL"), first_prices, "product_id", "left"
        )
        .groupBy("invoice_id")
        .agg(
            expr("count(*) AS n_lines"),
            expr("min(if(quantity IS NULL, NULL, priced_from)) AS priced_from"),
        )
    )
    outcome_expr = """
        CASE WHEN priced_from <= invoice_date THEN 'kept'
             WHEN amount IS NOT NULL THEN 'kept_incoming_amount'
             WHEN n_lines IS NULL THEN 'purged_no_lines'
             ELSE 'purged_no_price' END AS outcome"""
    joined = invoices.join(line_summaries, "invoice_id", "left")
    return joined.selectExpr(
        *invoices.columns, outcome_expr, "coalesce(n_lines, 0) AS n_lines"
    )


def purged_invoices(
    invoices: DataFrame, lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the `purge_outcomes` rows for the invoices that settlement deletes."""
    return purge_outcomes(invoices.where("amount IS NULL"), lines, prices).where(
        "outcome != 'kept'"
    )


def settle_stored(commit: Commit) -> None:
    """Settle the stored sales tables, leaving invoices and lines range-partitioned for batches and bucketed for joins.

    Both tables are updated in one atomic commit, so readers never see a line whose invoice has been purged.
    """
    commit.bucket_together([INVOICE_LINE.name, INVOICE.name], INVOICE.key)
    sales = read_stored_sales(commit)
    if sales.discounts.count() <= MAX_BROADCAST_RULES:
        rules = broadcast(sales.discounts)
        amounts = commit.scratch.materialize(
            gross_amounts(sales).sortWithinPartitions(INVOICE.key)
        )
        updated = update_bucketed_invoices(
            commit,
            amounts,
            lambda invoices, updates: apply_best_discount(
                apply_gross_amounts(invoices, updates), rules
            ),
        )
        settled = commit.replace_buckets(INVOICE.name, updated)
    else:
        settled = commit.replace(INVOICE.name, settle(sales), INVOICE.key)
    purged_keys = KeySet.only_in(
        sales.invoices.where("amount IS NULL"), settled, INVOICE.key, commit.scratch
    )
    commit.rewrite(
        INVOICE_LINE.name,
        commit.touched_by(purged_keys.keep(sales.lines), INVOICE.key),
        purged_keys.drop,
    )


def store_remaining_lines(commit: Commit, inputs: Inputs) -> DataFrame:
    """Overwrite `invoice_line` with the extract's lines, excluding those of purged invoices."""
    # Duplicate lines do not affect whether an invoice is purged, so this check can skip deduplication.
    purged = purged_invoices(
        inputs.invoices(), inputs.read("invoice_lines"), inputs.read("prices")
    )
    return commit.replace(
        INVOICE_LINE.name, delete_matching(inputs.lines(), purged, INVOICE.key)
    )


def run_settlement(inputs: Inputs, store: TableStore) -> DataFrame:
    """Settle `invoice` and `invoice_line` in place in a warehouse; in any other store, build them from the extracts."""
    with store.commit() as commit:
        if is_warehouse(commit):
            settle_stored(commit)
        else:
            # Price the lines that were just written to avoid deduplicating them twice.
            commit.replace(
                INVOICE.name,
                settle(
                    inputs.sales()._replace(lines=store_remaining_lines(commit, inputs))
                ),
            )
    return store.read(INVOICE.name)


def settle_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run settlement and return the stored invoices with their gross amounts, discounts and totals."""
    return run_settlement(Inputs(spark, data_dir), TableStore.temporary(spark))


def purge_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines remaining after settlement, including orphan lines and unpriced lines of retained invoices."""
    with TableStore.temporary(spark).commit() as commit:
        return store_remaining_lines(commit, Inputs(spark, data_dir))
