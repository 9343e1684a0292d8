"""Archive and restore old warehouse sales, along with the prices and discount rules that later sales do not need."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.model import DISCOUNT, INVOICE, INVOICE_LINE, PRICE, Table
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.mutations import delete_matching, delete_where
from tallyhouse.operators.screening import RejectedRowError
from tallyhouse.operators.transforms import union_tagged
from tallyhouse.plans.loads.aliases import apply_survivor_ids
from tallyhouse.plans.loads.retries import retry_orphans
from tallyhouse.plans.loads.sales import append_sales, get_sales_quarantine
from tallyhouse.plans.settlement.settle import SETTLED_COLUMNS
from tallyhouse.plans.stored import ARCHIVED_BEFORE
from tallyhouse.plans.warehouse.build import run_build
from tallyhouse.plans.warehouse.catalog import Warehouse, get_database_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Commit, Snapshot, TableStore, get_quarantine_name

# The tables to archive, children first, mapped to the range partition key used to rewrite each one.
_RANGE_KEY_BY_TABLE = {
    INVOICE_LINE: INVOICE.key,
    INVOICE: INVOICE.key,
    DISCOUNT: DISCOUNT.key,
    PRICE: PRICE.key,
}
# Metadata key for an archive's start date. The value is empty unless earlier sales were moved to another archive.
_ARCHIVED_SINCE = "archived_since"


def superseded_prices(prices: DataFrame, cutoff: date) -> DataFrame:
    """Return the prices superseded as of the cutoff. Prices sharing a product and effective date stay together."""
    started_prices = prices.where(col("effective_date") <= cutoff)
    latest_dates = started_prices.groupBy("product_id").agg(
        F.max("effective_date").alias("in_force")
    )
    return (
        lookup_join(started_prices, latest_dates, "product_id")
        .where("effective_date < in_force")
        .select(prices.columns)
    )


def expired_rules(
    discounts: DataFrame, remaining_invoices: DataFrame, cutoff: date
) -> DataFrame:
    """Return the rules that ended before the cutoff and are not referenced by `remaining_invoices`."""
    referenced_ids = remaining_invoices.select(DISCOUNT.key).distinct()
    return delete_matching(
        discounts.where(col("end_date") < cutoff), referenced_ids, DISCOUNT.key
    )


def run_archive(warehouse: Warehouse, cutoff: str, location: str) -> TableStore:
    """Move the invoices dated before `cutoff` to the store at `location`, and return that store.

    Their lines, `superseded_prices` and `expired_rules` are archived too; the remaining sales settle as before.
    Afterwards, the warehouse quarantines invoices dated before the cutoff because it can no longer price them.

    Rows are upserted into the archive, which commits first. An interrupted run therefore loses no data, and the
    next run completes it regardless of its own cutoff. Only the affected range partitions are rewritten.
    """
    archive = TableStore(
        warehouse.spark, location, warehouse.store.snapshot().range_bytes
    )
    if get_database_name(archive):
        raise ValueError(f"{location} is a warehouse and cannot serve as an archive")
    cutoff = max(
        date.fromisoformat(cutoff).isoformat(),
        archive.snapshot().notes.get(ARCHIVED_BEFORE, ""),
    )
    with warehouse.store.commit() as commit:
        rows_to_archive = _select_rows_to_archive(commit, date.fromisoformat(cutoff))
        with archive.commit() as archive_commit:
            archive_commit.adopt_ranges(commit)
            run_concurrently(
                commit.spark,
                *(
                    partial(_store, archive_commit, *item)
                    for item in rows_to_archive.items()
                ),
            )
            if ARCHIVED_BEFORE not in archive_commit.notes:
                archive_commit.notes[_ARCHIVED_SINCE] = commit.notes.get(
                    ARCHIVED_BEFORE, ""
                )
            archive_commit.notes[ARCHIVED_BEFORE] = cutoff
        run_concurrently(
            commit.spark,
            *(partial(_delete, commit, *item) for item in rows_to_archive.items()),
        )
        commit.notes[ARCHIVED_BEFORE] = max(
            cutoff, commit.notes.get(ARCHIVED_BEFORE, "")
        )
    warehouse.publish()
    return archive


def run_restore(warehouse: Warehouse, since: str, location: str) -> TableStore:
    """Restore the invoices dated on or after `since` from the archive at `location`, and return that archive.

    Their lines, prices and rules are restored too, as if `since` had been the cutoff. Invoices keep their settled
    values and are remapped to current client ids. Invoices in that period quarantined as `archived` are revalidated,
    and orphans are retried; rows loaded this way are left for the next settlement.

    If a row cannot be restored because its key was reused or its parent is missing, `RejectedRowError` identifies it
    and nothing changes. The warehouse commits first and skips existing rows, so an interrupted restore can be rerun.
    """
    archive = TableStore(warehouse.spark, location)
    notes = archive.snapshot().notes
    if get_database_name(archive) or ARCHIVED_BEFORE not in notes:
        raise ValueError(f"{location} holds no archived sales")
    if (
        warehouse.store.snapshot().notes.get(ARCHIVED_BEFORE, "")
        > notes[ARCHIVED_BEFORE]
    ):
        raise ValueError(
            f"restore the sales since {notes[ARCHIVED_BEFORE]} first: their archive has prices for these"
        )
    since = min(
        max(date.fromisoformat(since).isoformat(), notes.get(_ARCHIVED_SINCE, "")),
        notes[ARCHIVED_BEFORE],
    )
    with archive.commit() as archive_commit:
        with warehouse.store.commit() as commit:
            rows_to_restore = _select_rows_to_restore(
                archive_commit, commit, date.fromisoformat(since)
            )
            _restore_rows(commit, rows_to_restore, since)
        warehouse.publish()
        run_concurrently(
            commit.spark,
            *(
                partial(_delete, archive_commit, *item)
                for item in rows_to_restore.items()
            ),
        )
        archive_commit.notes[ARCHIVED_BEFORE] = since
        if since == notes.get(_ARCHIVED_SINCE):
            del archive_commit.notes[ARCHIVED_BEFORE]
    return archive


def get_row_locations(warehouse: Snapshot, archive: Snapshot) -> DataFrame:
    """Return the location (`place`) of every sales row in both stores, plus the total for invoices."""
    locations = {
        table.name: _places(table, warehouse, archive) for table in _RANGE_KEY_BY_TABLE
    }
    return union_tagged(locations, "table_name", fill_missing=True)


def archive_sales(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01"
) -> DataFrame:
    """Build a warehouse, archive the sales before `cutoff` and return the location of each sales row."""
    warehouse = Warehouse.temporary(spark)
    run_build(Inputs(spark, data_dir), warehouse)
    archive = run_archive(warehouse, cutoff, Scratch(spark).new_path())
    return get_row_locations(warehouse.store.snapshot(), archive.snapshot())


def restore_archive(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-01-01",
    since: str = "2022-07-01",
) -> DataFrame:
    """Archive sales, restore those from `since` onward, and return each sales row's location and `restored` flag."""
    warehouse = Warehouse.temporary(spark)
    scratch = Scratch(spark)
    location = scratch.new_path()
    run_build(Inputs(spark, data_dir), warehouse)
    archive_before = run_archive(warehouse, cutoff, location).snapshot()
    snapshots_before = {
        "was_archived": archive_before,
        "was_stored": warehouse.store.snapshot(),
    }
    archive_after = run_restore(warehouse, since, location).snapshot()
    warehouse_after = warehouse.store.snapshot()

    def get_location_history(table: Table) -> tuple[str, DataFrame]:
        rows = _places(table, warehouse_after, archive_after)
        for flag_column, snapshot in snapshots_before.items():
            ids = snapshot.read(table.name).selectExpr(f"{table.key} AS row_id")
            rows = KeySet.of(ids, "row_id", scratch).mark(rows, flag_column)
        return table.name, rows

    locations = dict(
        run_concurrently(
            spark,
            *(partial(get_location_history, table) for table in _RANGE_KEY_BY_TABLE),
        )
    )
    is_restored = expr(
        "place != CASE WHEN was_archived THEN 'archive' WHEN was_stored THEN 'warehouse' END"
    )
    return (
        union_tagged(locations, "table_name", fill_missing=True)
        .withColumn("restored", is_restored)
        .drop(*snapshots_before)
    )


def _places(table: Table, warehouse: Snapshot, archive: Snapshot) -> DataFrame:
    rows = union_tagged(
        {"warehouse": warehouse.read(table.name), "archive": archive.read(table.name)},
        "place",
    )
    return rows.select(
        col(table.key).alias("row_id"),
        "place",
        *(["total_amount"] if table is INVOICE else []),
    )


def _select_rows_to_archive(commit: Commit, cutoff: date) -> dict[Table, DataFrame]:
    invoices = commit.read(INVOICE.name)
    is_before_cutoff = col("invoice_date") < cutoff
    candidate_lines = commit.read_partitions(
        INVOICE_LINE.name,
        commit.touched_by(invoices.where(is_before_cutoff), INVOICE.key),
    )
    scratch = commit.scratch
    return {
        INVOICE_LINE: KeySet.of(
            invoices.where(is_before_cutoff), INVOICE.key, scratch
        ).keep(candidate_lines),
        INVOICE: invoices.where(is_before_cutoff),
        DISCOUNT: scratch.materialize(
            expired_rules(
                commit.read(DISCOUNT.name), invoices.where(~is_before_cutoff), cutoff
            )
        ),
        PRICE: scratch.materialize(superseded_prices(commit.read(PRICE.name), cutoff)),
    }


def _select_rows_to_restore(
    archive: Commit, warehouse: Snapshot, since: date
) -> dict[Table, DataFrame]:
    """Return the archived rows that would have stayed in the warehouse if `since` had been the cutoff."""
    invoices = archive.read(INVOICE.name).where(col("invoice_date") >= since)
    candidate_lines = archive.read_partitions(
        INVOICE_LINE.name, archive.touched_by(invoices, INVOICE.key)
    )
    rules = archive.read(DISCOUNT.name)
    prices = archive.read(PRICE.name)
    price_history = prices.unionByName(warehouse.read(PRICE.name))
    scratch = archive.scratch
    return {
        INVOICE_LINE: KeySet.of(invoices, INVOICE.key, scratch).keep(candidate_lines),
        INVOICE: invoices,
        DISCOUNT: scratch.materialize(
            delete_matching(rules, expired_rules(rules, invoices, since), DISCOUNT.key)
        ),
        PRICE: KeySet.of(
            superseded_prices(price_history, since), PRICE.key, scratch
        ).drop(prices),
    }


def _restore_rows(
    commit: Commit, rows_to_restore: dict[Table, DataFrame], since: str
) -> None:
    if ARCHIVED_BEFORE in commit.notes:
        commit.notes[ARCHIVED_BEFORE] = min(since, commit.notes[ARCHIVED_BEFORE])
    # Appends skip duplicates of quarantined rows, so remove these from quarantine before restoring the originals.
    quarantined = get_sales_quarantine(commit, INVOICE)
    is_retryable = expr(f"error_code = 'archived' AND invoice_date >= DATE '{since}'")
    if has_retryable := not quarantined.where(is_retryable).isEmpty():
        commit.replace(
            get_quarantine_name(INVOICE.name), delete_where(quarantined, is_retryable)
        )
    added = append_sales(commit, rows_to_restore)
    if has_retryable:
        append_sales(commit, {INVOICE: quarantined.where(is_retryable)})
    retry_orphans(commit)
    checks = (
        partial(_require_stored, commit, table, rows, added[table])
        for table, rows in rows_to_restore.items()
    )
    run_concurrently(commit.spark, *checks)


def _require_stored(
    commit: Commit, table: Table, rows: DataFrame, added: DataFrame
) -> None:
    """Raise `RejectedRowError` unless every row missing from `added` already exists in the warehouse."""
    compare_columns = [
        name
        for name in table.columns
        if table is not INVOICE or name not in SETTLED_COLUMNS
    ]
    skipped_keys = KeySet.only_in(rows, added, table.key, commit.scratch)
    existing = skipped_keys.keep(commit.read(table.name)).select(compare_columns)
    if (
        rejected_row := apply_survivor_ids(commit, skipped_keys.keep(rows))
        .select(compare_columns)
        .subtract(existing)
        .first()
    ):
        raise RejectedRowError(
            f"{table.name} {rejected_row[table.key]} cannot return: its key is taken or a parent is gone"
        )


def _store(commit: Commit, table: Table, rows: DataFrame) -> None:
    affected_partitions = commit.touched_by(rows, _RANGE_KEY_BY_TABLE[table])
    existing = commit.read_partitions(table.name, affected_partitions, like=rows)
    unmatched = KeySet.in_both(existing, rows, table.key, commit.scratch).drop(existing)
    commit.replace_partitions(
        table.name, unmatched.unionByName(rows), affected_partitions, scanned=True
    )


def _delete(commit: Commit, table: Table, rows: DataFrame) -> None:
    affected_partitions = commit.touched_by(rows, _RANGE_KEY_BY_TABLE[table])
    # An invoice's lines are always moved together with it, so they can be deleted by invoice id.
    keys_to_delete = KeySet.of(rows, _RANGE_KEY_BY_TABLE[table], commit.scratch)
    remaining = keys_to_delete.drop(
        commit.read_partitions(table.name, affected_partitions)
    )
    commit.replace_partitions(table.name, remaining, affected_partitions, scanned=True)
