"""Reprocess quarantined sales rows once their late-arriving parent rows are loaded.

Each quarantine is range-partitioned by the missing parent key. A retry starts from the parents written since the last
retry, and revalidates and rewrites only the affected data, regardless of how many other rows are quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.model import CLIENT, Table
from tallyhouse.operators.joins import build_key_range_filter, lookup_join
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.screening import filter_valid, filter_rejected
from tallyhouse.operators.transforms import union_all, union_tagged
from tallyhouse.plans.loads.aliases import MERGED_CLIENTS, apply_survivor_ids
from tallyhouse.plans.loads.clients import exported_before, merge_clients
from tallyhouse.plans.loads.employees import refresh_employees
from tallyhouse.plans.loads.geography import refresh_geography
from tallyhouse.plans.loads.products import refresh_products
from tallyhouse.plans.loads.sales import (
    MISSING_PARENT_KEY,
    append_sales,
    encode_key_as_integer,
    load_in_dependency_order,
    refresh_sales,
    get_sales_quarantine,
    validate_for_append,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import EXTRACTS, Inputs
from tallyhouse.sources.tables import Commit, Snapshot, TableStore, get_quarantine_name

_LAST_RETRY = "retried_in_version"
_MISSING_PARENT_COLUMNS = ["error_column", MISSING_PARENT_KEY]


def retry_orphans(commit: Commit) -> None:
    """Revalidate orphans whose parents have arrived, in dependency order so a recovered invoice unblocks its lines.

    Rows that pass move to their table unchanged and unsettled; the others stay quarantined under their next missing
    parent. A retry cannot fix a missing value or a key conflict, so those rows are left as they are.
    """
    last_retry_version = commit.notes.get(_LAST_RETRY, 0)

    def retry_table(table: Table) -> None:
        quarantine_name = get_quarantine_name(table.name)
        new_key_dfs = _get_new_parent_keys(commit, table, last_retry_version)
        if not (new_key_dfs and commit.folders(quarantine_name)):
            return
        new_keys = union_all(new_key_dfs)
        candidates = get_sales_quarantine(commit, table).where(
            build_key_range_filter(new_keys, MISSING_PARENT_KEY)
        )
        matched_keys = KeySet.of(candidates, MISSING_PARENT_KEY, commit.scratch).keep(
            new_keys
        )
        retryable = commit.scratch.materialize(
            lookup_join(candidates, matched_keys, _MISSING_PARENT_COLUMNS, "left_semi")
        )
        if retryable.isEmpty():
            return
        validated = validate_for_append(
            commit, table, apply_survivor_ids(commit, retryable.select(table.columns))
        )
        commit.append(table.name, filter_valid(validated).select(table.columns))
        partitions = commit.touched_by(
            retryable.unionByName(filter_rejected(validated)), MISSING_PARENT_KEY
        )
        quarantined = commit.read_partitions(quarantine_name, partitions)
        resolved_keys = retryable.select(_MISSING_PARENT_COLUMNS).distinct()
        remaining = lookup_join(
            quarantined, resolved_keys, _MISSING_PARENT_COLUMNS, "left_anti"
        )
        commit.replace_partitions(
            quarantine_name,
            remaining.unionByName(filter_rejected(validated)),
            partitions,
        )

    load_in_dependency_order(commit.spark, retry_table)
    commit.notes[_LAST_RETRY] = commit.version


def quarantine_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each sales row quarantined in either snapshot, with both outcomes and any parent key still missing."""

    def diff_quarantine(table: Table) -> DataFrame:
        id_columns = [name for name in table.columns if name.endswith("_id")]
        when_clauses = " ".join(
            f"WHEN error_code = 'orphan' AND error_column = '{name}' THEN {name}"
            for name in id_columns
        )
        initial = before.read(get_quarantine_name(table.name)).select(
            table.key, "error_code", "error_column"
        )
        initial = initial.toDF(table.key, "first_outcome", "first_error_column")
        return initial.join(
            after.read(get_quarantine_name(table.name)), table.key, "full"
        ).selectExpr(
            f"{table.key} AS row_id",
            "first_outcome",
            "first_error_column",
            "coalesce(error_code, 'loaded') AS outcome",
            "error_column",
            f"CASE {when_clauses} END AS missing_key",
        )

    return union_tagged(
        {table.name: diff_quarantine(table) for table in EXTRACTS}, "table_name"
    )


def retry_quarantine(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Compare the quarantine after loading sales and clients before `cutoff` with that after the rest and a retry."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.temporary(spark)
    (early_inputs, late_inputs), documents = inputs.split_at(cutoff), inputs.read(
        "customer_xml"
    )
    with store.commit() as first_commit:
        run_concurrently(
            spark,
            lambda: merge_clients(
                first_commit,
                documents.where(exported_before(cutoff)),
                refresh_geography(first_commit, inputs),
            ),
            lambda: refresh_products(first_commit, inputs),
            lambda: refresh_employees(first_commit, inputs),
        )
        refresh_sales(
            first_commit,
            early_inputs,
            {
                name: first_commit.read(name)
                for name in ("client", "product", "employee")
            },
        )
    with store.commit() as second_commit:
        merge_clients(
            second_commit,
            documents.where(~exported_before(cutoff)),
            second_commit.read("geography"),
        )
        append_sales(second_commit, late_inputs.extracts())
        retry_orphans(second_commit)
    return quarantine_changes(first_commit, second_commit)


def _get_new_parent_keys(
    snapshot: Snapshot, table: Table, since_version: int
) -> list[DataFrame]:
    """Return the parent keys written since `since_version` for each foreign key, including merged client ids."""
    references = [(column, *parent) for column, parent in table.foreign_keys.items()]
    references += [
        (column, MERGED_CLIENTS, key)
        for column, parent, key in references
        if parent == CLIENT.name
    ]
    new_key_dfs = []
    for column, parent, key in references:
        if folders := snapshot.written_since(parent, since_version):
            rows = snapshot.read_folders(parent, folders)
            new_key_dfs.append(
                rows.select(lit(column), encode_key_as_integer(rows, key)).toDF(
                    *_MISSING_PARENT_COLUMNS
                )
            )
    return new_key_dfs
