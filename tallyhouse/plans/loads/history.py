"""Build SCD Type 2 client history from successive exports and join sales to it as of the invoice date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, max_by, row_number, struct

from tallyhouse.model import CLIENT
from tallyhouse.operators.joins import asof_join, lookup_join
from tallyhouse.operators.screening import filter_valid
from tallyhouse.plans.loads.clients import (
    exported_before,
    validate_clients,
    ingest_exports,
)
from tallyhouse.plans.loads.geography import geography_rows
from tallyhouse.plans.settlement.settle import settle
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Commit, TableStore

HISTORY = "client_history"
RECORDS = "client_record"
_TRACKED_COLUMNS = CLIENT.columns[1:]


def deduplicate_per_export(records: DataFrame) -> DataFrame:
    """Keep the last record per client and export time, ordered by file name and then record number."""
    last_record = F.max(struct("file_name", "record_no", *_TRACKED_COLUMNS)).alias(
        "last"
    )
    return (
        records.groupBy(CLIENT.key, "exported_at")
        .agg(last_record)
        .select(CLIENT.key, "exported_at", "last.*")
    )


def build_scd2_versions(records: DataFrame) -> DataFrame:
    """Create a `version` for each record that differs from the previous one, valid until the next version starts.

    `records` must come from `deduplicate_per_export`, which bounds each client's window by the number of exports.
    """
    window = Window.partitionBy(CLIENT.key).orderBy("exported_at")
    values = struct(*_TRACKED_COLUMNS)
    changes = records.withColumn(
        "opens", ~values.eqNullSafe(lag(values).over(window))
    ).where("opens")
    return changes.select(
        CLIENT.key,
        row_number().over(window).alias("version"),
        *_TRACKED_COLUMNS,
        col("exported_at").alias("valid_from"),
        lead("exported_at").over(window).alias("valid_to"),
    )


def merge_history(
    commit: Commit, documents: DataFrame, geography: DataFrame
) -> DataFrame:
    """Merge exports into `client_history`, rewriting only the partitions that contain their clients.

    Unchanged records are also kept, in `client_record`, because a late-arriving older export can turn one into
    a change back to earlier values. This makes the merge idempotent and independent of batch order.
    """
    incoming = deduplicate_per_export(
        ingest_exports(commit, HISTORY, documents, geography)
    )
    partitions = commit.touched_by(incoming, CLIENT.key)
    records = deduplicate_per_export(
        commit.read_partitions(RECORDS, partitions, like=incoming).unionByName(incoming)
    )
    commit.replace_partitions(
        HISTORY,
        build_scd2_versions(commit.replace_partitions(RECORDS, records, partitions)),
        partitions,
    )
    return commit.read(HISTORY)


def join_residence_as_of(
    invoices: DataFrame, history: DataFrame, geography: DataFrame
) -> DataFrame:
    """Join each invoice to its client's location as of the invoice date, falling back to the first version.

    A change takes effect from the start of its day. `placement` is `in_force`, `before_first`, or `unknown` if the
    client, date or version is missing. `moved_since` is true if the latest version has a different postal code.
    """
    latest_postal_code = max_by("postal_code", "version").over(
        Window.partitionBy(CLIENT.key)
    )
    versions = history.withColumn(
        "moved_since", col("postal_code") != latest_postal_code
    )
    placements_sql = """inline(array(
        named_struct('placement', 'in_force', 'since', date(valid_from)),
        named_struct('placement', 'before_first', 'since', if(version = 1, DATE '0000-01-01', NULL))))"""
    dated_versions = versions.selectExpr(
        CLIENT.key, "version", "postal_code", "moved_since", placements_sql
    )
    is_last_of_day = F.max("version").over(
        Window.partitionBy(CLIENT.key, "since")
    ) == col("version")
    daily_versions = lookup_join(
        dated_versions.withColumn("last", is_last_of_day).where("last"),
        geography,
        "postal_code",
    )
    joined = asof_join(
        invoices,
        daily_versions,
        [CLIENT.key],
        "invoice_date",
        "since",
        "left",
        one_per_date=True,
    )
    return joined.selectExpr(
        *("invoice_id", "client_id", "invoice_date", "total_amount"),
        "coalesce(placement, 'unknown') AS placement",
        *("version", "postal_code", "region", "state", "city", "moved_since"),
    )


def client_history(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Merge the exports in two batches, split at `cutoff`, and return the stored history."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.temporary(spark)
    for batch_filter in (exported_before(cutoff), ~exported_before(cutoff)):
        with store.commit() as commit:
            merge_history(
                commit,
                inputs.read("customer_xml").where(batch_filter),
                geography_rows(inputs),
            )
    return store.read(HISTORY)


def sales_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every settled invoice with its client's region, state and city as of the invoice date."""
    inputs = Inputs(spark, data_dir)
    geography = materialize(geography_rows(inputs))
    history = build_scd2_versions(
        deduplicate_per_export(
            filter_valid(validate_clients(inputs.read("customer_xml"), geography))
        )
    )
    return join_residence_as_of(settle(inputs.sales()), history, geography)
