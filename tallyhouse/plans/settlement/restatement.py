"""Close the books and restate closed amounts when backdated prices arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from tallyhouse.functions.money import GROSS_TYPE
from tallyhouse.model import Sales
from tallyhouse.operators.joins import build_key_range_filter, filter_by_batch_keys
from tallyhouse.operators.mutations import update_from
from tallyhouse.plans.settlement.pricing import (
    join_billed_prices,
    billed_prices,
    gross_amounts,
    sold_lines,
)
from tallyhouse.sources.inputs import Inputs, recorded_before, deduplicate_invoices
from tallyhouse.sources.tables import TableStore

CLOSED_AMOUNTS = "closed_amount"
RESTATEMENTS = "restatement"
_CLOSE_DATE_KEY = "books_closed_on"


def close_books(inputs: Inputs, store: TableStore, close_date: str) -> None:
    """Store the gross amount of every invoice dated before `close_date`, using prices recorded before that date."""
    invoices = deduplicate_invoices(
        inputs.read("invoices").where(_is_before("invoice_date", close_date))
    )
    known_prices = inputs.read("prices").where(recorded_before(close_date))
    amounts = _compute_invoice_amounts(
        inputs.sales()._replace(invoices=invoices, prices=known_prices)
    )
    with store.commit() as commit:
        commit.replace(CLOSED_AMOUNTS, amounts, "invoice_id")
        commit.notes[_CLOSE_DATE_KEY] = close_date


def run_restatement(inputs: Inputs, store: TableStore) -> DataFrame:
    """Restate the closed amounts affected by prices recorded since the close, then log and return the changes."""
    with store.commit() as commit:
        affected = _affected_invoices(
            inputs, commit.read(CLOSED_AMOUNTS), commit.notes[_CLOSE_DATE_KEY]
        )
        affected = commit.scratch.materialize(affected)
        partitions = commit.touched_by(affected, "invoice_id")
        closed_amounts = commit.read_partitions(CLOSED_AMOUNTS, partitions)
        pruned_inputs = inputs.where(
            build_key_range_filter(affected, "invoice_id"), "invoice_lines"
        )
        restated = _compute_invoice_amounts(
            pruned_inputs.sales_of(affected)
        ).selectExpr("invoice_id", "amount AS new_amount")
        changed = closed_amounts.join(restated, "invoice_id").where(
            "NOT amount <=> new_amount"
        )
        change_log = changed.selectExpr(
            "invoice_id",
            "invoice_date",
            "amount AS old_amount",
            "new_amount",
            f"cast(coalesce(new_amount, 0) - coalesce(amount, 0) AS {GROSS_TYPE}) AS difference",
        )
        changes = commit.append(RESTATEMENTS, change_log)
        new_amounts = changes.selectExpr("invoice_id", "new_amount AS amount")
        updated = update_from(closed_amounts, new_amounts, "invoice_id", ["amount"])
        commit.replace_partitions(CLOSED_AMOUNTS, updated, partitions)
    return changes


def reprice_backdated(
    spark: SparkSession, data_dir: str, close_date: str = "2024-07-01"
) -> DataFrame:
    """Return the invoices whose closed amount is changed by backdated prices recorded since the close."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.temporary(spark)
    close_books(inputs, store, close_date)
    return run_restatement(inputs, store)


def _affected_invoices(
    inputs: Inputs, closed_amounts: DataFrame, close_date: str
) -> DataFrame:
    """Find invoices with a line whose effective price date has a late-arriving price. Only these can have changed."""
    prices = inputs.read("prices").where(_is_before("effective_date", close_date))
    is_late = ~recorded_before(close_date)
    lines = sold_lines(
        filter_by_batch_keys(
            inputs.read("invoice_lines"), prices.where(is_late), "product_id"
        ),
        closed_amounts,
    )
    priced = join_billed_prices(
        lines, billed_prices(prices, bool_or(is_late).alias("entered_late"))
    )
    return priced.where("entered_late").select("invoice_id", "invoice_date").distinct()


def _compute_invoice_amounts(sales: Sales) -> DataFrame:
    """Return every invoice with the sum of its priced lines, or null if it has none."""
    return sales.invoices.select("invoice_id", "invoice_date").join(
        gross_amounts(sales), "invoice_id", "left"
    )


def _is_before(date: str, cutoff: str) -> Column:
    return col(date) < lit(cutoff).cast("date")
