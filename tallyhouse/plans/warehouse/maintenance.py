"""Append to and truncate warehouse tables while enforcing their constraints."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.model import (
    CHILDREN_FIRST,
    CLIENT,
    INVOICE,
    PRICE,
    STOCK,
    TABLES,
    Table,
)
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.ordering import get_next_key, with_sequential_id
from tallyhouse.operators.screening import filter_valid, require_no_rejects
from tallyhouse.operators.transforms import union_tagged
from tallyhouse.plans.loads.aliases import MERGED_CLIENTS, apply_survivor_ids
from tallyhouse.plans.loads.calendar import add_missing_years
from tallyhouse.plans.loads.products import refresh_products
from tallyhouse.plans.loads.sales import encode_key_as_integer, validate_table
from tallyhouse.plans.loads.stock import INGESTED_FILES
from tallyhouse.plans.warehouse.build import run_build
from tallyhouse.plans.warehouse.catalog import Warehouse
from tallyhouse.plans.warehouse.integrity import validate_constraints
from tallyhouse.sources.inputs import Inputs, recorded_before
from tallyhouse.sources.tables import Commit

CLEAR_LOG = "clear_request"


def append_rows(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Append typed rows to a table atomically. Any constraint violation raises, and nothing is appended.

    If a generated key column is missing, keys are assigned sequentially after the highest existing one. For invoices,
    the calendar is extended to cover their dates and merged client ids are remapped to their survivor ids.
    """
    with warehouse.store.commit() as commit:
        existing = commit.read(table.name)
        if table.generated_key and table.key not in rows.columns:
            rows = with_sequential_id(
                rows, table.key, start=get_next_key(existing, table.key)
            )
        rows = apply_survivor_ids(commit, rows) if table is INVOICE else rows
        # Validate the written rows so the source is read only once. They become visible only if the commit succeeds.
        written = commit.append(table.name, rows.to(table.schema))
        if table is INVOICE:
            add_missing_years(commit, written)
        require_no_rejects(
            validate_constraints(commit, table, written, existing), table.name
        )
    warehouse.publish()


def run_clear(warehouse: Warehouse, table_names: Collection[str]) -> DataFrame:
    """Truncate the given tables atomically, unless a row in another table references one of them.

    Returns the request's audit log: for each of the ten tables, the status (`done` or `refused`), the row counts
    before and after, and `blocking_rows`. Truncated tables keep their schema and can be reloaded.
    """
    if unknown := set(table_names) - TABLES.keys():
        raise ValueError(f"unknown tables {sorted(unknown)}")
    with warehouse.store.commit() as commit:
        counts = {
            name: _count_blocking_rows(commit, table, table_names)
            for name, table in TABLES.items()
        }
        counts = commit.scratch.materialize(union_tagged(counts, "table_name"))
        can_clear = counts.where("blocking_rows > 0").isEmpty()
        cleared_tables = [
            name for name in CHILDREN_FIRST if can_clear and name in table_names
        ]
        for name in cleared_tables:
            commit.clear(name)
        for table, state_table in ((STOCK, INGESTED_FILES), (CLIENT, MERGED_CLIENTS)):
            if table.name in cleared_tables and commit.has(state_table):
                commit.clear(state_table)

        commit.notes[CLEAR_LOG] = commit.notes.get(CLEAR_LOG, 0) + 1
        log = counts.select(
            lit(commit.notes[CLEAR_LOG]).alias("request"),
            "table_name",
            lit("done" if can_clear else "refused").alias("status"),
            "rows_before",
            when(col("table_name").isin(cleared_tables), 0)
            .otherwise(col("rows_before"))
            .alias("rows_after"),
            "blocking_rows",
        )
        log = commit.append(CLEAR_LOG, log)
    if can_clear:
        warehouse.publish()
    return log


def clear_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and return the log of two truncate requests: first without `invoice_line`, then with it."""
    warehouse = Warehouse.temporary(spark)
    run_build(Inputs(spark, data_dir), warehouse)
    table_names = ["invoice", "calendar", "employee", "geography", "client", "discount"]
    return run_clear(warehouse, table_names).union(
        run_clear(warehouse, [*table_names, "invoice_line"])
    )


def append_prices(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Return the price table after two strict appends of valid prices: those recorded before `cutoff`, then the rest."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.store.commit() as commit:
        parents = {"product": refresh_products(commit, inputs)}
    for in_batch in (recorded_before(cutoff), ~recorded_before(cutoff)):
        append_rows(
            warehouse,
            PRICE,
            filter_valid(
                validate_table(inputs.read("prices").where(in_batch), PRICE, parents)
            ),
        )
    return warehouse.table(PRICE.name)


def _count_blocking_rows(
    commit: Commit, table: Table, tables_to_clear: Collection[str]
) -> DataFrame:
    """Count total rows and rows that block the truncation, using parent key sets to avoid shuffling the table."""
    foreign_keys = {} if table.name in tables_to_clear else table.foreign_keys
    references = {
        column: parent
        for column, parent in foreign_keys.items()
        if parent[0] in tables_to_clear
    }
    df = commit.read(table.name).withColumn("blocks", lit(False))
    for column, (parent, parent_column) in references.items():
        parent_df = commit.read(parent)
        keys = KeySet.of(
            parent_df.select(
                encode_key_as_integer(parent_df, parent_column).alias(column)
            ),
            column,
            commit.scratch,
        )
        flagged = keys.mark(
            df.withColumn(column, encode_key_as_integer(df, column)), "found"
        )
        df = flagged.withColumn("blocks", expr("blocks OR found")).drop("found")
    return df.selectExpr("count(*) AS rows_before", "count_if(blocks) AS blocking_rows")
