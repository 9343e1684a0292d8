"""Streaming jobs that ingest invoice headers and settle them together with their lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import INVOICE, INVOICE_LINE, Sales
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import filter_valid, filter_rejected
from tallyhouse.plans.loads.clients import client_rows
from tallyhouse.plans.loads.employees import employee_rows
from tallyhouse.plans.loads.sales import validate_table
from tallyhouse.plans.settlement.incremental import merge_batch, merge_checked
from tallyhouse.plans.settlement.settle import SETTLED_COLUMNS
from tallyhouse.plans.stored import is_warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import Inputs, deduplicate_invoices, deduplicate_lines
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Commit, TableStore, get_quarantine_name
from tallyhouse.streaming.jobs import StreamJob, deduplicate_across_batches

ACCEPTED_TABLE = "accepted_invoice"


def settlement_job(inputs: Inputs) -> StreamJob:
    """Build a job that settles `invoice` from header and line streams, using static or warehouse prices and rules."""

    def process_batch(
        commit: Commit, headers_df: DataFrame, lines_df: DataFrame
    ) -> None:
        if is_warehouse(commit):
            merge_checked(commit, {INVOICE: headers_df, INVOICE_LINE: lines_df})
        else:
            headers_df = deduplicate_invoices(headers_df, commit.scratch)
            lines_df = deduplicate_lines(lines_df, commit.scratch)
            merge_batch(
                commit,
                Sales(
                    headers_df,
                    lines_df,
                    inputs.read("prices"),
                    inputs.read("discounts"),
                ),
            )

    return StreamJob("settlement", ("invoices", "invoice_lines"), process_batch)


def intake_job(inputs: Inputs) -> StreamJob:
    """Build a job that appends each header once: to `accepted_invoice`, or to quarantine if a value or parent row is missing."""
    employees_df, clients_df = run_concurrently(
        inputs.spark,
        lambda: materialize(employee_rows(inputs).select("employee_id")),
        lambda: materialize(client_rows(inputs).select("client_id", "client_type")),
    )

    def process_batch(commit: Commit, headers_df: DataFrame) -> None:
        new_headers_df = deduplicate_across_batches(
            commit,
            "seen_invoice",
            deduplicate_invoices(headers_df, commit.scratch),
            "invoice_id",
        )
        validated_df = validate_table(
            new_headers_df, INVOICE, {"employee": employees_df, "client": clients_df}
        )
        enriched_df = commit.scratch.materialize(
            lookup_join(validated_df, clients_df, "client_id", "left")
        )
        affected = commit.touched_by(new_headers_df, "invoice_id")
        outputs = {
            ACCEPTED_TABLE: filter_valid(enriched_df).drop(
                "error_code", "error_column"
            ),
            get_quarantine_name(ACCEPTED_TABLE): filter_rejected(enriched_df),
        }
        for name, df in outputs.items():
            commit.replace_partitions(
                name,
                commit.read_partitions(name, affected, like=df).unionByName(df),
                affected,
            )

    return StreamJob("intake", ("invoices",), process_batch)


def read_intake_outcomes(store: TableStore) -> DataFrame:
    """Return the union of accepted and quarantined invoices, with one row per invoice."""
    snapshot = store.snapshot()
    invoices_df = snapshot.read(ACCEPTED_TABLE).unionByName(
        snapshot.read(get_quarantine_name(ACCEPTED_TABLE)), allowMissingColumns=True
    )
    return invoices_df.selectExpr(
        "invoice_id",
        "coalesce(error_code, 'accepted') AS outcome",
        "error_column",
        "client_type",
    )


def stream_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all headers and lines as two streams and return the settled invoices."""
    inputs = Inputs(spark, data_dir)
    store = settlement_job(inputs).replay(inputs, TableStore.temporary(spark))
    return store.read(INVOICE.name).select("invoice_id", *SETTLED_COLUMNS)


def stream_invoice_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all headers as a stream and return whether each was accepted or quarantined."""
    inputs = Inputs(spark, data_dir)
    return read_intake_outcomes(
        intake_job(inputs).replay(inputs, TableStore.temporary(spark))
    )
