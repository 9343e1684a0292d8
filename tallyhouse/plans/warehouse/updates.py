"""Update an existing warehouse while enforcing constraints: append sales, rerun settlement and merge clients."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.functions.money import net_sum
from tallyhouse.model import CALENDAR, CLIENT, INVOICE, INVOICE_LINE
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import find_orphans
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.screening import RejectedRowError
from tallyhouse.operators.transforms import union_all
from tallyhouse.plans.loads.aliases import (
    MERGED_CLIENTS,
    SURVIVOR_ID,
    record_merges,
    remap_client_ids,
)
from tallyhouse.plans.loads.sales import append_sales
from tallyhouse.plans.models.clients import resolve_client_identities
from tallyhouse.plans.settlement.incremental import merge_checked
from tallyhouse.plans.settlement.settle import SETTLED_COLUMNS, settle_stored
from tallyhouse.plans.warehouse.build import run_build
from tallyhouse.plans.warehouse.catalog import Warehouse
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Commit


def run_sales_append(
    inputs: Inputs, warehouse: Warehouse, settle: bool = False
) -> None:
    """Append the extracts to the sales tables and add any missing years to the calendar.

    Rows that violate a constraint are quarantined. If `settle` is true, invoices affected by the new rows are
    settled in the same commit.
    """
    with warehouse.store.commit() as commit:
        (merge_checked if settle else append_sales)(commit, inputs.extracts())
    warehouse.publish()


def run_stored_settlement(warehouse: Warehouse) -> None:
    """Run settlement on the warehouse tables, using their stored values as input."""
    with warehouse.store.commit() as commit:
        settle_stored(commit)
    warehouse.publish()


def run_client_merge(warehouse: Warehouse, pairs: DataFrame | None = None) -> DataFrame:
    """Reassign duplicate clients' invoices to each group's lowest id, then delete the rest and record them as aliases.

    Groups are clients with matching details or, if `pairs` (columns `a`, `b`) is given, its connected components.
    Returns the `client_id` and `survivor_id` rows added to `merged_client`. All three tables change in one commit,
    so an interrupted merge leaves no orphans and is safe to retry.
    """
    with warehouse.store.commit() as commit:
        if pairs is None:
            groups = resolve_client_identities(
                commit.read(CLIENT.name)
            ).withColumnRenamed("group_id", SURVIVOR_ID)
        else:
            groups = connected_components(
                _resolve_client_pairs(commit, pairs), commit.scratch
            ).toDF(CLIENT.key, SURVIVOR_ID)
        merged = record_merges(commit, groups.where("client_id != survivor_id"))
        duplicate_ids = KeySet.of(merged, CLIENT.key, commit.scratch)
        affected_partitions = commit.touched_by(
            duplicate_ids.keep(commit.read(INVOICE.name)), INVOICE.key
        )
        partition_invoices = commit.read_partitions(INVOICE.name, affected_partitions)
        # Only reassigned invoices are shuffled. The rest are rewritten without a shuffle.
        commit.replace_partitions(
            INVOICE.name,
            duplicate_ids.drop(partition_invoices),
            affected_partitions,
            scanned=True,
        )
        commit.append(
            INVOICE.name,
            remap_client_ids(duplicate_ids.keep(partition_invoices), merged),
        )
        commit.replace(CLIENT.name, duplicate_ids.drop(commit.read(CLIENT.name)))
    warehouse.publish()
    return merged


def settle_warehouse(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Build a warehouse from sales recorded before `cutoff`, append the rest, settle, and return the invoices.

    Each invoice includes its `previous_total`, line count, and row count in `best_discounts` read from a new session.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    initial_inputs, incremental_inputs = inputs.split_at(cutoff)
    run_build(initial_inputs, warehouse)
    previous_totals = warehouse.store.read(INVOICE.name).selectExpr(
        "invoice_id", "total_amount AS previous_total"
    )
    run_sales_append(incremental_inputs, warehouse)
    run_stored_settlement(warehouse)

    def count_by_invoice(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(INVOICE.key).agg(count("*").alias(alias))

    view = spark.newSession().table(f"`{warehouse.name}`.best_discounts")
    best_rule_counts = Scratch(spark).materialize(
        count_by_invoice(view, "n_best_rules")
    )
    result = warehouse.table(INVOICE.name).select(INVOICE.key, *SETTLED_COLUMNS)
    for metrics in (
        previous_totals,
        count_by_invoice(warehouse.table(INVOICE_LINE.name), "n_lines"),
        best_rule_counts,
    ):
        result = result.join(metrics, INVOICE.key, "left")
    return result.fillna(0, ["n_lines", "n_best_rules"])


def merge_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, merge duplicates, and return each client's survivor id and sales before and after."""
    warehouse = Warehouse.temporary(spark)
    run_build(Inputs(spark, data_dir), warehouse)
    before = warehouse.store.snapshot()
    merged = run_client_merge(warehouse)
    after = warehouse.store.snapshot()

    result = before.read(CLIENT.name).join(merged, CLIENT.key, "left")
    result = result.join(
        after.read(CLIENT.name).selectExpr(CLIENT.key, "true AS kept"),
        CLIENT.key,
        "left",
    )
    for suffix, snapshot in (("before", before), ("after", after)):
        sales_aggs = count("*").alias(f"invoices_{suffix}"), net_sum(
            "total_amount"
        ).alias(f"total_{suffix}")
        result = result.join(
            snapshot.read(INVOICE.name).groupBy(CLIENT.key).agg(*sales_aggs),
            CLIENT.key,
            "left",
        )
    metric_columns = (
        "invoices_before",
        "invoices_after",
        "total_before",
        "total_after",
    )
    return result.selectExpr(
        "client_id",
        "coalesce(survivor_id, client_id) AS survivor_id",
        "kept IS NOT NULL AS kept",
        *(f"coalesce({name}, 0) AS {name}" for name in metric_columns),
    )


def extend_calendar(
    spark: SparkSession, data_dir: str, first_year: int = 2022, last_year: int = 2023
) -> DataFrame:
    """Build a warehouse for the given years, append later sales, backfill earlier sales, and return the calendar.

    Each day includes the `batch` that added it and its final invoice count and net amount.
    """
    warehouse = Warehouse.temporary(spark)
    calendars = []
    with Scratch(spark) as scratch:
        inputs = Inputs(spark, data_dir)
        for batch, extracts in enumerate(
            _batches_by_year(inputs, first_year, last_year, scratch), start=1
        ):
            if batch == 1:
                run_build(inputs.relocated(**extracts), warehouse)
            else:
                run_sales_append(Inputs(spark, **extracts), warehouse, settle=True)
            calendars.append(
                warehouse.store.read(CALENDAR.name).select(
                    CALENDAR.key, lit(batch).alias("batch")
                )
            )
    first_batches = (
        union_all(calendars).groupBy(CALENDAR.key).agg(F.min("batch").alias("batch"))
    )
    by_day = warehouse.table(INVOICE.name).groupBy(
        col("invoice_date").alias("calendar_date")
    )
    daily_sales = by_day.agg(
        count("*").alias("n_invoices"), net_sum("total_amount").alias("net_amount")
    )
    days = (
        warehouse.table(CALENDAR.name)
        .join(first_batches, CALENDAR.key)
        .join(daily_sales, "calendar_date", "left")
    )
    return days.withColumns(
        {name: coalesce(name, lit(0)) for name in ("n_invoices", "net_amount")}
    )


def _batches_by_year(
    inputs: Inputs, first_year: int, last_year: int, scratch: Scratch
) -> Iterator[dict[str, str]]:
    """Write invoices and lines in three batches and yield each batch's locations.

    Batch 2 contains years after `last_year`, batch 3 years before `first_year`, and batch 1 everything else.
    """
    year = F.year("invoice_date")
    invoice_batch = when(year > last_year, 2).when(year < first_year, 3).otherwise(1)
    invoices = inputs.read("invoices")
    lines = inputs.read("invoice_lines")
    for batch in (1, 2, 3):
        headers = invoices.where(invoice_batch == batch)
        if batch == 1:
            batch_lines = KeySet.only_in(invoices, headers, INVOICE.key, scratch).drop(
                lines
            )
        else:
            batch_lines = KeySet.of(headers, INVOICE.key, scratch).keep(lines)
        extracts = {"invoices": headers, "invoice_lines": batch_lines}
        locations = {name: scratch.new_path() for name in extracts}
        for name, df in extracts.items():
            df.write.parquet(locations[name])
        yield locations


def _resolve_client_pairs(commit: Commit, pairs: DataFrame) -> DataFrame:
    """Replace already merged ids in `pairs` with their survivor ids. Raise `RejectedRowError` for an unknown id."""
    for column in ("a", "b"):
        if commit.has(MERGED_CLIENTS):
            pairs = remap_client_ids(pairs, commit.read(MERGED_CLIENTS), column)
        if orphan := find_orphans(
            pairs, column, commit.read(CLIENT.name), CLIENT.key
        ).first():
            raise RejectedRowError(f"there is no client {orphan.missing_key} to merge")
    return pairs
