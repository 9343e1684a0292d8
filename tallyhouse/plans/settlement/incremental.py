"""Incremental settlement of `invoice` and `invoice_line`, with a cost that scales with batch size.

The tables are range-partitioned by invoice id. A batch reads only the partitions its rows fall in,
rewrites only those that receive new rows, and settles only the invoices it affects.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tallyhouse.model import DISCOUNT, INVOICE, INVOICE_LINE, PRICE, Sales, Table
from tallyhouse.operators.joins import lookup_join, filter_by_batch_keys
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.transforms import union_all
from tallyhouse.plans.loads.sales import append_sales
from tallyhouse.plans.settlement.discounts import join_eligible_rules
from tallyhouse.plans.settlement.pricing import with_header
from tallyhouse.plans.settlement.settle import SETTLED_COLUMNS, settle
from tallyhouse.plans.stored import is_warehouse, read_stored_sales
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import Inputs, recorded_before
from tallyhouse.sources.ranges import Partitions
from tallyhouse.sources.tables import Commit, TableStore

INCOMING_INVOICES = "incoming_invoice"
PURGED_LINES = "purged_line"
RULE_CHANGES = "discount_change"


def merge_batch(commit: Commit, batch: Sales) -> None:
    """Resettle every invoice that has a new header or line in a batch of unvalidated extracts.

    Raw headers and the lines of purged invoices are stored separately. As a result, a line can arrive before
    its header, a purged invoice can be restored, no provisional discount carries over, and replaying a row
    is idempotent. An invoice written by a full settlement starts from its stored values. Once the store has
    rule changes, its discount rules override the batch's.
    """
    if commit.has(RULE_CHANGES):
        batch = batch._replace(discounts=commit.read(DISCOUNT.name))
    batch_partitions = commit.touched_by(
        batch.invoices.select(INVOICE.key).union(batch.lines.select(INVOICE.key)),
        INVOICE.key,
    )

    def read_existing_lines(partitions: Partitions) -> DataFrame:
        tables = (INVOICE_LINE.name, PURGED_LINES)
        return union_all(
            commit.read_partitions(name, partitions, batch.lines) for name in tables
        )

    def filter_new_rows(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
        return commit.scratch.materialize(
            KeySet.in_both(df, existing, key, commit.scratch).drop(df)
        )

    new_headers, new_lines = run_concurrently(
        commit.spark,
        lambda: filter_new_rows(
            batch.invoices,
            commit.read_partitions(INCOMING_INVOICES, batch_partitions, batch.invoices),
            INVOICE.key,
        ),
        lambda: filter_new_rows(
            batch.lines, read_existing_lines(batch_partitions), INVOICE_LINE.key
        ),
    )
    affected_ids = new_headers.select(INVOICE.key).union(new_lines.select(INVOICE.key))
    partitions = commit.touched_by(affected_ids, INVOICE.key)
    incoming = commit.read_partitions(
        INCOMING_INVOICES, partitions, new_headers
    ).unionByName(new_headers)
    incoming = commit.replace_partitions(
        INCOMING_INVOICES, incoming, partitions, scanned=True
    )
    stored = commit.read_partitions(INVOICE.name, partitions, incoming)
    invoices = (
        KeySet.of(incoming, INVOICE.key, commit.scratch)
        .drop(stored)
        .unionByName(incoming)
    )
    lines = read_existing_lines(partitions).unionByName(new_lines)
    purged_keys = _resettle_partitions(
        commit, partitions, affected_ids, batch._replace(invoices=invoices, lines=lines)
    )
    commit.replace_partitions(PURGED_LINES, purged_keys.keep(lines), partitions)


def merge_checked(commit: Commit, extracts: Mapping[Table, DataFrame]) -> None:
    """Append extracts to a warehouse, enforcing its constraints, and settle the invoices affected by the new rows.

    The result is equivalent to resettling the whole warehouse. Historical data is scanned only when there are
    new prices or rules, to find the invoices they affect retroactively.
    """
    added = append_sales(commit, extracts)
    sales = read_stored_sales(commit)
    affected_dfs = [
        sales.invoices.limit(0),
        *(added[table] for table in (INVOICE, INVOICE_LINE) if table in added),
    ]
    if PRICE in added and not added[PRICE].isEmpty():
        earliest_dates = (
            added[PRICE]
            .groupBy("product_id")
            .agg(F.min("effective_date").alias("since"))
        )
        candidate_lines = with_header(
            lookup_join(sales.lines, earliest_dates, "product_id"), sales.invoices
        )
        affected_dfs.append(candidate_lines.where("invoice_date >= since"))
    if DISCOUNT in added and not added[DISCOUNT].isEmpty():
        affected_dfs.append(join_eligible_rules(sales.invoices, added[DISCOUNT]))
    affected_ids = commit.scratch.materialize(
        union_all(df.select(INVOICE.key) for df in affected_dfs).distinct()
    )
    partitions = commit.touched_by(affected_ids, INVOICE.key)
    invoices, lines = (
        commit.read_partitions(table.name, partitions)
        for table in (INVOICE, INVOICE_LINE)
    )
    _resettle_partitions(
        commit, partitions, affected_ids, sales._replace(invoices=invoices, lines=lines)
    )


def run_increment(inputs: Inputs, store: TableStore) -> DataFrame:
    """Merge the extracts into the settled tables as one batch, validating them first if the store is a warehouse."""
    with store.commit() as commit:
        if is_warehouse(commit):
            merge_checked(commit, inputs.extracts())
        else:
            merge_batch(commit, inputs.sales(commit.scratch))
    return store.read(INVOICE.name)


def settle_increment(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Settle the rows recorded before `cutoff`, merge the rest, and return each invoice with its change type."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.temporary(spark)
    before_cutoff = recorded_before(cutoff)
    before, after = (
        run_increment(inputs.where(predicate, "invoices", "invoice_lines"), store)
        for predicate in (before_cutoff, ~before_cutoff)
    )
    values = struct(*SETTLED_COLUMNS)
    change_type = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == values, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select("invoice_id", values.alias("earlier")), "invoice_id", "left"
    )
    return joined.select("invoice_id", *SETTLED_COLUMNS, change_type.alias("change"))


def _resettle_partitions(
    commit: Commit, partitions: Partitions, affected_ids: DataFrame, sales: Sales
) -> KeySet:
    """Resettle `affected_ids` and overwrite `partitions`, whose rows `sales` must contain. Return the purged keys."""
    affected_keys = KeySet.of(affected_ids, INVOICE.key, commit.scratch)
    invoices = affected_keys.keep(sales.invoices)
    lines = affected_keys.keep(sales.lines)
    settled = settle(
        Sales(
            invoices,
            lines,
            filter_by_batch_keys(sales.prices, lines, "product_id"),
            sales.discounts,
        )
    )
    stored = commit.read_partitions(INVOICE.name, partitions, like=settled)
    retained = commit.replace_partitions(
        INVOICE.name, affected_keys.drop(stored).unionByName(settled), partitions
    )
    purged_keys = KeySet.only_in(sales.invoices, retained, INVOICE.key, commit.scratch)
    commit.replace_partitions(
        INVOICE_LINE.name, purged_keys.drop(sales.lines), partitions, scanned=True
    )
    return purged_keys
