"""Load the client table from the retail and wholesale XML exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.functions.dates import parse_feed_date
from tallyhouse.functions.text import parse_id
from tallyhouse.model import CLIENT
from tallyhouse.operators.screening import (
    Field,
    filter_valid,
    get_non_conflicting_rows,
    filter_rejected,
    validate_fields,
    validate_foreign_key,
    deduplicate_and_flag_conflicts,
)
from tallyhouse.plans.loads.aliases import prune_orphaned_aliases, exclude_merged_ids
from tallyhouse.plans.loads.geography import geography_rows
from tallyhouse.plans.loads.refresh import store_validated
from tallyhouse.sources.inputs import CLIENT_TYPE_BY_ROOT, CUSTOMER_XML, Inputs
from tallyhouse.sources.tables import Commit, TableStore, get_quarantine_name
from tallyhouse.sources.xml import parse_documents

STAGING = "client_staging"
SOURCES = "client_source"
_SOURCE_COLUMNS = ["client_id", "first_seen", "last_seen", "file_name", "record_no"]

# City and state are not loaded; they are looked up by postal code.
CLIENT_FIELDS = (
    Field("CUSTOMER_ID", "client_id", parse_id),
    Field("FULL_NAME", "client_name", max_chars=50),
    Field("BIRTH_DATE", "birth_date", parse_feed_date),
    Field("ZIPCODE", "postal_code", lambda text: parse_id(text).try_cast("int")),
)


def client_records(documents: DataFrame) -> DataFrame:
    """Parse both feeds into text records, deriving `client_type` from each document's root element."""
    cases = " ".join(
        f"WHEN '{root}' THEN '{client_type}'"
        for root, client_type in CLIENT_TYPE_BY_ROOT.items()
    )
    records = parse_documents(documents, CUSTOMER_XML)
    return records.selectExpr(
        "* EXCEPT (root)", f"CASE root {cases} END AS client_type"
    )


def validate_clients(documents: DataFrame, geography: DataFrame) -> DataFrame:
    """Return every record with typed values and its validation result, plus one rejected row per malformed document."""
    records = (
        client_records(documents)
        .withColumn("record", struct(*CUSTOMER_XML.fields))
        .drop("CITY", "STATE")
    )
    return validate_foreign_key(
        validate_fields(records, CLIENT_FIELDS),
        "postal_code",
        geography,
        "postal_code",
        "ZIPCODE",
    )


def client_rows(inputs: Inputs) -> DataFrame:
    """Return the client rows that a refresh would produce, without writing them."""
    return get_non_conflicting_rows(
        validate_clients(inputs.read("customer_xml"), geography_rows(inputs)),
        CLIENT.key,
        CLIENT.columns,
    )


def refresh_clients(
    commit: Commit, inputs: Inputs, geography: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the client table and its quarantine, rejecting ids with conflicting records (e.g. in both feeds).

    Merged ids remain excluded as long as their survivor is loaded.
    """
    validated = commit.scratch.materialize(
        validate_clients(inputs.read("customer_xml"), geography)
    )
    prune_orphaned_aliases(
        commit, get_non_conflicting_rows(validated, CLIENT.key, CLIENT.columns)
    )
    validated = exclude_merged_ids(commit, validated)
    commit.replace(
        SOURCES,
        _get_latest_records(_with_seen_timestamps(filter_valid(validated))).select(
            _SOURCE_COLUMNS
        ),
    )
    return store_validated(
        commit,
        CLIENT,
        deduplicate_and_flag_conflicts(
            validated, CLIENT.key, CLIENT.columns, "CUSTOMER_ID"
        ),
        strict,
    )


def ingest_exports(
    commit: Commit, table_name: str, documents: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return a batch's valid records and write the rest to the quarantine for `table_name`, once per export."""
    validated = commit.scratch.materialize(validate_clients(documents, geography))
    quarantined = (
        commit.read(get_quarantine_name(table_name), like=validated)
        .select("file_name", "exported_at")
        .distinct()
    )
    commit.quarantine(
        table_name,
        filter_rejected(validated).join(quarantined, quarantined.columns, "left_anti"),
    )
    return filter_valid(validated)


def merge_clients(
    commit: Commit, documents: DataFrame, geography: DataFrame
) -> DataFrame:
    """Upsert exports into the client table, keeping the latest valid record for each client.

    `client_source` tracks each row's lineage, so batches can arrive out of order or be replayed. Records with
    merged ids are skipped. Returns all clients, with the timestamps of their first and last valid records.
    """
    records = _with_seen_timestamps(
        exclude_merged_ids(
            commit, ingest_exports(commit, CLIENT.name, documents, geography)
        )
    )
    affected_partitions = commit.touched_by(records, CLIENT.key)
    clients = commit.read_partitions(
        CLIENT.name, affected_partitions, like=records.select(CLIENT.columns)
    )
    sources = commit.read_partitions(
        SOURCES, affected_partitions, like=records.select(_SOURCE_COLUMNS)
    )
    merged = commit.scratch.materialize(
        _get_latest_records(
            clients.join(sources, CLIENT.key, "left").unionByName(records)
        )
    )
    commit.replace_partitions(
        CLIENT.name, merged.select(CLIENT.columns), affected_partitions
    )
    commit.replace_partitions(
        SOURCES, merged.select(_SOURCE_COLUMNS), affected_partitions
    )
    return (
        commit.read(CLIENT.name)
        .join(commit.read(SOURCES), CLIENT.key, "left")
        .drop("file_name", "record_no")
    )


def exported_before(cutoff: str) -> Column:
    return col("exported_at") < lit(cutoff).cast("timestamp_ntz")


def read_clients_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both XML feeds into a staging table as unvalidated text. Malformed documents are quarantined."""
    column_mapping = {field: field.lower() for field in CUSTOMER_XML.fields}
    records = client_records(
        Inputs(spark, data_dir).read("customer_xml")
    ).withColumnsRenamed(column_mapping)
    with TableStore.temporary(spark).commit() as commit:
        return commit.load(
            STAGING, records, ["file_name", "client_type", *column_mapping.values()]
        )


def load_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from both feeds and return the client table."""
    inputs = Inputs(spark, data_dir)
    with TableStore.temporary(spark).commit() as commit:
        return refresh_clients(commit, inputs, geography_rows(inputs))


def upsert_clients(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Upsert the exports made before `cutoff`, then the remaining ones, and return the current clients."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.temporary(spark)
    documents = inputs.read("customer_xml")
    geography = geography_rows(inputs)
    for batch_filter in (exported_before(cutoff), ~exported_before(cutoff)):
        with store.commit() as commit:
            current_clients = merge_clients(
                commit, documents.where(batch_filter), geography
            )
    return current_clients


def _with_seen_timestamps(records: DataFrame) -> DataFrame:
    timestamp_exprs = ("exported_at AS first_seen", "exported_at AS last_seen")
    return records.selectExpr(
        *CLIENT.columns, *timestamp_exprs, "file_name", "record_no"
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    aggregated = records.groupBy(CLIENT.key).agg(
        F.max(struct("last_seen", "file_name", "record_no", *CLIENT.columns[1:])).alias(
            "latest"
        ),
        F.min("first_seen").alias("first_seen"),
    )
    return aggregated.select(CLIENT.key, "latest.*", "first_seen")
