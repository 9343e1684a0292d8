"""Settlement as six checkpointed updates and deletes, for runs that need to be monitored, stopped and resumed.

Each step commits its table and its log entry atomically, so a restarted run can determine the next step from the
store alone. The result matches `settle`, which is faster when checkpoints are not needed.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr, isnull, lit

from tallyhouse.model import INVOICE, INVOICE_LINE, Sales
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.mutations import delete_matching, delete_where, update_from
from tallyhouse.plans.settlement.discounts import (
    MATCHED,
    with_best_rule,
    with_discounted_amount,
    with_total,
)
from tallyhouse.plans.settlement.pricing import gross_amounts
from tallyhouse.plans.stored import (
    SALES_TABLES,
    StoredSales,
    is_warehouse,
    read_stored_sales,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Commit, TableStore

LOG_SCHEMA = "step int, step_name string, attempt int, rows_affected bigint, invoices_after bigint, lines_after bigint"
_PROGRESS = "stepwise_settlement"


def update_amount(sales: Sales) -> DataFrame:
    return update_from(
        sales.invoices, gross_amounts(sales), "invoice_id", ["amount"], flag=MATCHED
    )


def delete_lines(sales: Sales) -> DataFrame:
    """Delete the lines of purged invoices. Only stored invoices use a key set; others would have to be repriced."""
    purged = sales.invoices.where("amount IS NULL")
    if isinstance(sales, StoredSales):
        return KeySet.of(purged, "invoice_id", Scratch(purged.sparkSession)).drop(
            sales.lines
        )
    return delete_matching(sales.lines, purged, "invoice_id")


def delete_invoices(sales: Sales) -> DataFrame:
    return delete_where(sales.invoices, isnull("amount"))


def update_discount(sales: Sales) -> DataFrame:
    return with_best_rule(sales.invoices, sales.discounts)


def update_discounted(sales: Sales) -> DataFrame:
    return with_discounted_amount(sales.invoices, sales.discounts)


def update_total(sales: Sales) -> DataFrame:
    return with_total(sales.invoices).withColumn(MATCHED, lit(True))


class Step(NamedTuple):
    """A settlement step. `apply` returns the new contents of `table`; update steps also flag the matched rows."""

    table: str
    apply: Callable[[Sales], DataFrame]


STEPS = (
    Step(INVOICE.name, update_amount),
    Step(INVOICE_LINE.name, delete_lines),
    Step(INVOICE.name, delete_invoices),
    Step(INVOICE.name, update_discount),
    Step(INVOICE.name, update_discounted),
    Step(INVOICE.name, update_total),
)


def begin_settlement(inputs: Inputs, store: TableStore) -> None:
    """Initialize progress and, unless the store is a warehouse, persist the extracts so retries see the same rows."""
    with store.commit() as commit:
        if not is_warehouse(commit):
            extracts = zip(SALES_TABLES, inputs.sales(commit.scratch))
            run_concurrently(
                store.spark,
                *(partial(commit.replace, *extract) for extract in extracts)
            )
        row_counts = {
            name: commit.read(name).count()
            for name in (INVOICE.name, INVOICE_LINE.name)
        }
        commit.notes[_PROGRESS] = {"sizes": row_counts, "log": []}


def continue_settlement(store: TableStore, stop_after: int = len(STEPS)) -> DataFrame:
    """Run the pending steps through step number `stop_after` and return the log."""
    completed_steps = store.snapshot().notes[_PROGRESS]["log"]
    attempt = completed_steps[-1]["attempt"] + 1 if completed_steps else 1
    for step_number, step in enumerate(
        STEPS[len(completed_steps) : stop_after], start=len(completed_steps) + 1
    ):
        with store.commit() as commit:
            row_counts, log = (
                commit.notes[_PROGRESS]["sizes"],
                commit.notes[_PROGRESS]["log"],
            )
            metrics = _write(commit, step.table, step.apply(read_stored_sales(commit)))
            deleted_count, row_counts[step.table] = (
                row_counts[step.table] - metrics["rows"],
                metrics["rows"],
            )
            log.append(
                {
                    "step": step_number,
                    "step_name": step.apply.__name__,
                    "attempt": attempt,
                    "rows_affected": metrics.get(MATCHED, deleted_count),
                    "invoices_after": row_counts[INVOICE.name],
                    "lines_after": row_counts[INVOICE_LINE.name],
                }
            )
    return store.spark.createDataFrame(
        store.snapshot().notes[_PROGRESS]["log"], LOG_SCHEMA
    )


def run_stepwise_settlement(
    inputs: Inputs, store: TableStore, stop_after: int = len(STEPS)
) -> DataFrame:
    """Resume the store's unfinished settlement, or begin a new one if there is none."""
    progress = store.snapshot().notes.get(_PROGRESS)
    if progress is None or len(progress["log"]) == len(STEPS):
        begin_settlement(inputs, store)
    return continue_settlement(store, stop_after)


def resume_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a settlement between deleting lines and deleting invoices, resume it and return the log."""
    store = TableStore.temporary(spark)
    run_stepwise_settlement(Inputs(spark, data_dir), store, stop_after=2)
    return continue_settlement(TableStore(spark, store.root.location))


def _write(commit: Commit, table_name: str, rows: DataFrame) -> dict[str, int]:
    """Overwrite a table and return the total and (if flagged) matched row counts observed during the write."""
    metric_exprs = [expr("count(*) AS rows")]
    if MATCHED in rows.columns:
        metric_exprs.append(count_if(MATCHED).alias(MATCHED))
    observation = Observation()
    commit.replace(table_name, rows.observe(observation, *metric_exprs).drop(MATCHED))
    return observation.get
