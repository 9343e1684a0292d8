"""Validate the stored tables against the model's constraints."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyhouse.model import CLIENT, TABLES, Table
from tallyhouse.operators.constraints import find_orphans
from tallyhouse.operators.screening import (
    RejectedRowError,
    filter_rejected,
    validate_foreign_key,
    validate_unique_key,
)
from tallyhouse.operators.transforms import union_tagged
from tallyhouse.plans.loads.aliases import MERGED_CLIENTS, SURVIVOR_ID, flag_merged_ids
from tallyhouse.plans.loads.sales import flag_archived, validate_table
from tallyhouse.sources.tables import Snapshot


def validate_constraints(
    snapshot: Snapshot, table: Table, rows: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Validate rows against all of a table's constraints, including key conflicts with the `existing` rows."""
    parents = {
        parent: snapshot.read(parent) for parent, _ in table.foreign_keys.values()
    }
    validated = validate_table(flag_archived(snapshot, table, rows), table, parents)
    for key in (table.key, *table.unique):
        validated = validate_unique_key(validated, key, existing)
    return flag_merged_ids(snapshot, validated) if table is CLIENT else validated


def find_constraint_violations(snapshot: Snapshot) -> DataFrame:
    """Return every row of the ten tables that violates a constraint, and every merged id without a surviving client.

    Only the first error is reported for each row. The result is empty for a consistent warehouse.
    """

    def select_violations(validated: DataFrame, key: str) -> DataFrame:
        return filter_rejected(validated).selectExpr(
            f"bigint({key}) AS row_id", "error_code", "error_column"
        )

    violations = {}
    for name, table in TABLES.items():
        violations[name] = select_violations(
            validate_constraints(snapshot, table, snapshot.read(name)), table.key
        )
    if snapshot.has(MERGED_CLIENTS):
        merges = validate_foreign_key(
            snapshot.read(MERGED_CLIENTS),
            SURVIVOR_ID,
            snapshot.read(CLIENT.name),
            CLIENT.key,
        )
        violations[MERGED_CLIENTS] = select_violations(
            validate_unique_key(merges, CLIENT.key), CLIENT.key
        )
    return union_tagged(violations, "table_name")


def require_no_orphans(snapshot: Snapshot, replaced_tables: Collection[str]) -> None:
    """Raise `RejectedRowError` if a row in another table references a parent missing from one of `replaced_tables`."""
    children = [
        table
        for name, table in TABLES.items()
        if name not in replaced_tables and snapshot.has(name)
    ]
    for child in children:
        for column, (parent, parent_column) in child.foreign_keys.items():
            if parent not in replaced_tables:
                continue
            if orphan := find_orphans(
                snapshot.read(child.name), column, snapshot.read(parent), parent_column
            ).first():
                raise RejectedRowError(
                    f"{orphan.n_rows} rows of {child.name} need the {parent} {orphan.missing_key}"
                )
