"""Shared helpers for full refreshes of the dimension tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyhouse.model import Table
from tallyhouse.operators.screening import (
    require_no_rejects,
    deduplicate_and_flag_conflicts,
)
from tallyhouse.operators.transforms import union_tagged
from tallyhouse.sources.tables import Commit, Snapshot, get_quarantine_name


def store_validated(
    commit: Commit, table: Table, validated: DataFrame, strict: bool
) -> DataFrame:
    """Overwrite a table with the valid rows and its quarantine with the rejected rows.

    With `strict`, any rejected row raises instead, which aborts the commit and preserves the existing data.
    """
    stored = commit.load(table.name, validated, table.columns)
    if strict:
        require_no_rejects(commit.read(get_quarantine_name(table.name)), table.name)
    return stored


def store_dimension(
    commit: Commit, table: Table, validated: DataFrame, key_field: str, strict: bool
) -> DataFrame:
    """Drop exact duplicates, reject all conflicting rows that share a key, and write with `store_validated`."""
    deduplicated = deduplicate_and_flag_conflicts(
        commit.scratch.materialize(validated), table.key, table.columns, key_field
    )
    return store_validated(commit, table, deduplicated, strict)


def summarize_load(snapshot: Snapshot, table_names: Iterable[str]) -> DataFrame:
    """Return each table's loaded row count and its quarantined row counts by error."""

    def get_outcomes(name: str) -> DataFrame:
        rejects = snapshot.read(get_quarantine_name(name)).selectExpr(
            "error_code AS outcome", "error_column"
        )
        return rejects.union(snapshot.read(name).selectExpr("'loaded'", "NULL"))

    outcomes = union_tagged(
        {name: get_outcomes(name) for name in table_names}, "table_name"
    )
    return (
        outcomes.groupBy(outcomes.columns)
        .count()
        .withColumnRenamed("count", "n_rows")
        .orderBy(outcomes.columns)
    )
