"""Load prices, discounts, invoices and invoice lines, enforcing the data model's constraints."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from tallyhouse.model import (
    CALENDAR,
    CLIENT,
    DISCOUNT,
    EMPLOYEE,
    INVOICE,
    INVOICE_LINE,
    PRICE,
    PRODUCT,
    Table,
)
from tallyhouse.operators.joins import build_key_range_filter
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.ordering import get_next_key, with_sequential_id
from tallyhouse.operators.screening import (
    Check,
    apply_checks,
    deduplicate_by_id,
    validate_foreign_key,
    validate_unique_ids,
)
from tallyhouse.operators.transforms import union_all, union_tagged
from tallyhouse.plans.loads.aliases import apply_survivor_ids
from tallyhouse.plans.loads.calendar import add_missing_years
from tallyhouse.plans.loads.clients import client_rows
from tallyhouse.plans.loads.employees import employee_rows
from tallyhouse.plans.loads.products import product_rows
from tallyhouse.plans.loads.refresh import store_validated
from tallyhouse.plans.settlement.settle import SETTLED_COLUMNS
from tallyhouse.plans.stored import ARCHIVED_BEFORE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import (
    EXTRACTS,
    Inputs,
    recorded_before,
    deduplicate_lines,
)
from tallyhouse.sources.tables import Commit, Snapshot, TableStore, get_quarantine_name

NUMBERED_LINES = "numbered_line"
# Sales quarantine column that holds the key of an orphan row's missing parent.
MISSING_PARENT_KEY = "awaited_key"
# These parent tables grow with sales volume. Joining one too large to broadcast would shuffle all its child rows.
_LARGE_PARENT_KEYS = {
    table.name: table.key for table in (CLIENT, EMPLOYEE, PRODUCT, INVOICE)
}


def validate_table(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame | KeySet]
) -> DataFrame:
    """Validate typed rows for required values, then lengths, then foreign keys to the given `parents`."""
    checks = [Check(f"{name} IS NULL", "missing", name) for name in table.required]
    checks += [
        Check(f"length({name}) > {limit}", "too_long", name)
        for name, limit in table.max_chars.items()
    ]
    validated = apply_checks(rows, checks)
    for column, (parent, parent_column) in table.foreign_keys.items():
        if parent in parents:
            validated = validate_foreign_key(
                validated, column, parents[parent], parent_column
            )
    return validated


def encode_key_as_integer(rows: DataFrame, column: str) -> Column:
    """Encode an id or date (as days since the Unix epoch) as a bigint, so one column can hold any parent key."""
    is_date = isinstance(rows.schema[column].dataType, DateType)
    return (unix_date(column) if is_date else col(column)).cast("bigint")


def with_missing_parent_key(validated: DataFrame, table: Table) -> DataFrame:
    """Add `MISSING_PARENT_KEY`, which retries use to match orphans to new parents. It is null for all other rows."""
    keys = (
        when(col("error_column") == column, encode_key_as_integer(validated, column))
        for column in table.foreign_keys
    )
    missing_key = coalesce(*keys, lit(None).cast("bigint"))
    return validated.withColumn(
        MISSING_PARENT_KEY, when(col("error_code") == "orphan", missing_key)
    )


def get_sales_quarantine(
    commit: Commit, table: Table, like: DataFrame | None = None
) -> DataFrame:
    """Return a sales table's quarantine, backfilling `MISSING_PARENT_KEY` once if it predates that column."""
    quarantined = commit.read(get_quarantine_name(table.name), like)
    if (
        commit.has(get_quarantine_name(table.name))
        and MISSING_PARENT_KEY not in quarantined.columns
    ):
        return commit.replace(
            get_quarantine_name(table.name), with_missing_parent_key(quarantined, table)
        )
    return quarantined


def read_dimensions(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read the dimension tables that the sales tables reference."""
    return {
        table.name: snapshot.read(table.name)
        for table in (CALENDAR, CLIENT, EMPLOYEE, PRODUCT)
    }


def refresh_sales(
    commit: Commit,
    inputs: Inputs,
    dimensions: Mapping[str, DataFrame],
    strict: bool = False,
) -> None:
    """Overwrite the four sales tables and their quarantines in dependency order.

    Exact duplicates are dropped, and conflicting rows that share a key are rejected. Each table is validated
    against those loaded before it, so rejecting an invoice cascades to its lines.
    """
    parents = _build_parent_lookups(commit, dimensions)
    # Clear the archive cutoff, since these extracts include their own prices.
    commit.notes.pop(ARCHIVED_BEFORE, None)

    def load_table(table: Table) -> None:
        rows = _deduplicate_extract(commit, table, inputs.read(EXTRACTS[table]))
        stored = store_validated(
            commit,
            table,
            with_missing_parent_key(validate_table(rows, table, parents), table),
            strict,
        )
        parents.update(_build_parent_lookups(commit, {table.name: stored}))

    load_in_dependency_order(commit.spark, load_table)


def append_sales(
    commit: Commit, extracts: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Append extracts to the sales tables or their quarantines in dependency order, and return the appended rows.

    Rows that are already stored or quarantined are skipped, so replaying a batch is idempotent. A different row
    with an existing key is rejected. The calendar is first extended to cover the invoices, and sales of a merged
    client are remapped to the surviving client id.
    """
    appended = {}

    def append_table(table: Table) -> None:
        if table not in extracts:
            return
        if table is INVOICE:
            add_missing_years(commit, extracts[table])
        rows = _deduplicate_extract(commit, table, extracts[table])
        range_filter = build_key_range_filter(extracts[table], table.key)
        # Settlement updates four columns of a stored invoice, so exclude them when detecting duplicates.
        source_values = struct(
            *(
                name
                for name in table.columns
                if table is not INVOICE or name not in SETTLED_COLUMNS
            )
        )
        quarantined = apply_survivor_ids(
            commit, get_sales_quarantine(commit, table, like=rows)
        )
        existing = commit.read(table.name, like=rows).where(range_filter)
        seen = union_all(
            df.select(table.key, source_values.alias("as_sent"))
            for df in (existing, quarantined.where(range_filter))
        )
        seen_keys = KeySet.in_both(extracts[table], seen, table.key, commit.scratch)
        changed = (
            seen_keys.keep(rows)
            .withColumn("as_sent", source_values)
            .join(seen_keys.keep(seen), seen.columns, "left_anti")
        )
        rows = seen_keys.drop(rows).unionByName(changed.drop("as_sent"))
        # The batch now has one row per key, so a key can only conflict with a stored row.
        existing_keys = KeySet.of(seen_keys.keep(existing), table.key, commit.scratch)
        flagged = existing_keys.mark(
            _validate_against_parents(commit, table, rows, extracts[table]), "_taken"
        )
        validated = apply_checks(
            flagged, [Check("_taken", "duplicate_key", table.key)]
        ).drop("_taken")
        appended[table] = commit.load(
            table.name,
            with_missing_parent_key(validated, table),
            table.columns,
            append=True,
        )

    load_in_dependency_order(commit.spark, append_table)
    return appended


def validate_for_append(commit: Commit, table: Table, rows: DataFrame) -> DataFrame:
    """Validate rows against the stored table and its parents, pruning reads to the rows' key ranges."""
    existing = commit.read(table.name, like=rows).where(
        build_key_range_filter(rows, table.key)
    )
    validated = validate_unique_ids(
        _validate_against_parents(commit, table, rows, rows),
        table.key,
        existing,
        commit.scratch,
    )
    return commit.scratch.materialize(with_missing_parent_key(validated, table))


def flag_archived(snapshot: Snapshot, table: Table, rows: DataFrame) -> DataFrame:
    """Flag invoices as `archived` if the sales, prices and discount rules for their date have been archived."""
    if table is not INVOICE or ARCHIVED_BEFORE not in snapshot.notes:
        return rows
    return apply_checks(
        rows,
        [
            Check(
                f"invoice_date < DATE '{snapshot.notes[ARCHIVED_BEFORE]}'",
                "archived",
                "invoice_date",
            )
        ],
    )


def load_in_dependency_order(
    spark: SparkSession, load: Callable[[Table], None]
) -> None:
    """Run `load` for discounts, invoices and lines in that order, and concurrently for prices."""
    run_concurrently(
        spark,
        lambda: [load(table) for table in (DISCOUNT, INVOICE, INVOICE_LINE)],
        lambda: load(PRICE),
    )


def get_sales_load_results(snapshot: Snapshot) -> DataFrame:
    """Return the outcome of the last load for every row of the four sales tables."""

    def get_outcomes(table: Table) -> DataFrame:
        row_id = f"{table.key} AS row_id"
        rejects = snapshot.read(get_quarantine_name(table.name)).selectExpr(
            row_id, "error_code AS outcome", "error_column"
        )
        return rejects.union(
            snapshot.read(table.name).selectExpr(row_id, "'loaded'", "NULL")
        )

    return union_tagged(
        {table.name: get_outcomes(table) for table in EXTRACTS}, "table_name"
    )


def append_numbered_lines(commit: Commit, lines: DataFrame) -> DataFrame:
    """Append lines with a gap-free `line_key` in invoice order, continuing after the highest stored key."""
    start = (
        get_next_key(commit.read(NUMBERED_LINES), "line_key")
        if commit.has(NUMBERED_LINES)
        else 1
    )
    order = [asc_nulls_last("invoice_id"), "line_id"]
    return commit.append(
        NUMBERED_LINES, with_sequential_id(lines, "line_key", order, start=start)
    )


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the load outcome of every price, discount, invoice and invoice line."""
    inputs = Inputs(spark, data_dir)
    with TableStore.temporary(spark).commit() as commit:
        dimensions = {
            "product": product_rows(inputs),
            "employee": employee_rows(inputs),
            "client": client_rows(inputs),
        }
        refresh_sales(commit, inputs, dimensions)
        return get_sales_load_results(commit)


def number_invoice_lines(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Load the lines recorded before `cutoff`, append the rest, and return every line's surrogate key."""
    extract = Inputs(spark, data_dir).read("invoice_lines")
    store = TableStore.temporary(spark)
    for batch, batch_filter in enumerate(
        (recorded_before(cutoff), ~recorded_before(cutoff)), start=1
    ):
        with store.commit() as commit:
            append_numbered_lines(
                commit,
                deduplicate_lines(extract.where(batch_filter)).withColumn(
                    "batch", lit(batch)
                ),
            )
    return store.read(NUMBERED_LINES).select(
        "line_id", "invoice_id", "batch", "line_key"
    )


def _validate_against_parents(
    commit: Commit, table: Table, rows: DataFrame, source: DataFrame
) -> DataFrame:
    """Run all checks except key uniqueness. The invoice key range comes from `source` to avoid evaluating `rows`."""
    parents = {
        name: commit.read(name)
        for name, _ in table.foreign_keys.values()
        if commit.has(name)
    }
    if table is INVOICE_LINE:
        parents[INVOICE.name] = commit.read(INVOICE.name, like=source).where(
            build_key_range_filter(source, INVOICE.key)
        )
    return validate_table(
        flag_archived(commit, table, rows),
        table,
        _build_parent_lookups(commit, parents),
    )


def _build_parent_lookups(
    commit: Commit, parents: Mapping[str, DataFrame]
) -> dict[str, DataFrame | KeySet]:
    """Return `parents` with each large parent table replaced by a `KeySet` of its keys."""
    large_parents = [name for name in parents if name in _LARGE_PARENT_KEYS]
    jobs = (
        partial(KeySet.of, parents[name], _LARGE_PARENT_KEYS[name], commit.scratch)
        for name in large_parents
    )
    return {
        **parents,
        **dict(zip(large_parents, run_concurrently(commit.spark, *jobs))),
    }


def _deduplicate_extract(commit: Commit, table: Table, extract: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        apply_survivor_ids(commit, extract.select(table.columns)),
        table.key,
        commit.scratch,
    )
