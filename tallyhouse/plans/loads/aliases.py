"""The persistent mapping from merged client ids to survivor ids, applied by every load.

Source systems keep using an id after the warehouse has merged it. Its sales must be assigned to the survivor, and its
client records must not recreate it. The mapping is fully resolved: no survivor is a merged id, so one lookup is enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallyhouse.model import CLIENT
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.mutations import delete_matching
from tallyhouse.operators.screening import Check, apply_checks
from tallyhouse.sources.tables import Commit, Snapshot

MERGED_CLIENTS = "merged_client"
SURVIVOR_ID = "survivor_id"


def remap_client_ids(
    rows: DataFrame, id_mapping: DataFrame, column: str = CLIENT.key
) -> DataFrame:
    """Replace each value of `column` that matches a `client_id` in `id_mapping` with its `survivor_id`."""
    lookup = id_mapping.select(
        col(CLIENT.key).alias(column), col(SURVIVOR_ID).alias("_moved_to")
    )
    remapped = lookup_join(rows, lookup, column, "left").withColumn(
        column, coalesce("_moved_to", column)
    )
    return remapped.select(rows.columns)


def apply_survivor_ids(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Remap merged client ids in sales rows before storage. Rows without a client id are unchanged."""
    needs_remap = snapshot.has(MERGED_CLIENTS) and CLIENT.key in rows.columns
    return (
        remap_client_ids(rows, snapshot.read(MERGED_CLIENTS)) if needs_remap else rows
    )


def exclude_merged_ids(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    """Drop client records with merged ids. A survivor keeps its own values even if the dropped records are newer."""
    if not snapshot.has(MERGED_CLIENTS):
        return records
    return delete_matching(records, snapshot.read(MERGED_CLIENTS), CLIENT.key)


def flag_merged_ids(snapshot: Snapshot, clients: DataFrame) -> DataFrame:
    """Flag validated clients as `merged_id` if their id has been merged into another."""
    if not snapshot.has(MERGED_CLIENTS):
        return clients
    joined = lookup_join(clients, snapshot.read(MERGED_CLIENTS), CLIENT.key, "left")
    return apply_checks(
        joined, [Check(f"{SURVIVOR_ID} IS NOT NULL", "merged_id", CLIENT.key)]
    ).drop(SURVIVOR_ID)


def record_merges(commit: Commit, new_merges: DataFrame) -> DataFrame:
    """Append to the mapping and remap existing entries whose survivor is now merged. Return the appended rows."""
    new_merges = commit.scratch.materialize(new_merges.select(CLIENT.key, SURVIVOR_ID))
    if commit.has(MERGED_CLIENTS):
        commit.replace(
            MERGED_CLIENTS,
            remap_client_ids(commit.read(MERGED_CLIENTS), new_merges, SURVIVOR_ID),
        )
    return commit.append(MERGED_CLIENTS, new_merges)


def prune_orphaned_aliases(commit: Commit, clients: DataFrame) -> None:
    """Remove mappings whose survivor is missing from a full refresh, so the merged client can be loaded again."""
    if commit.has(MERGED_CLIENTS):
        survivors = clients.select(col(CLIENT.key).alias(SURVIVOR_ID))
        commit.replace(
            MERGED_CLIENTS,
            lookup_join(
                commit.read(MERGED_CLIENTS), survivors, SURVIVOR_ID, "left_semi"
            ),
        )
