"""Match streamed invoice lines to streamed headers recorded within 24 hours of them.

A watermarked stream-stream join would drop late data. Instead, each line is buffered in a pending
table until its header arrives, however late, and is then classified by comparing the two event times.
A missing counterpart is only reported once `finalize_matching` declares the feeds complete.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keysets import KeySet, deduplicate
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Commit, TableStore
from tallyhouse.streaming.jobs import StreamJob

MATCHES_TABLE = "line_match"
HEADERS_TABLE = "header_time"
PENDING_LINES_TABLE = "waiting_line"
MAX_LAG = "INTERVAL 24 HOURS"


def _match_batch(commit: Commit, headers: DataFrame, lines: DataFrame) -> None:
    headers = headers.select("invoice_id", "recorded_at")
    lines = lines.select("line_id", "invoice_id", "recorded_at")
    affected_partitions = commit.touched_by(
        headers.select("invoice_id").union(lines.select("invoice_id")), "invoice_id"
    )
    headers = commit.read_partitions(
        HEADERS_TABLE, affected_partitions, like=headers
    ).union(headers)
    headers = deduplicate(headers, "invoice_id", commit.scratch, whole_rows=True)
    header_times = commit.replace_partitions(
        HEADERS_TABLE, headers, affected_partitions, scanned=True
    ).toDF("invoice_id", "header_at")

    reported_lines = commit.read_partitions(
        MATCHES_TABLE, affected_partitions, like=lines
    )
    candidate_lines = lines.unionByName(
        commit.read_partitions(PENDING_LINES_TABLE, affected_partitions, like=lines)
    )
    unreported_lines = KeySet.in_both(
        candidate_lines, reported_lines, "line_id", commit.scratch
    ).drop(candidate_lines)
    unique_lines = deduplicate(unreported_lines, "line_id", commit.scratch)
    joined = commit.scratch.materialize(
        lookup_join(unique_lines, header_times, "invoice_id", "left")
    )

    is_pending = expr("header_at IS NULL AND invoice_id IS NOT NULL")
    is_matched = f"abs(recorded_at - header_at) <= {MAX_LAG}"
    results = joined.where(~is_pending).selectExpr(
        "invoice_id",
        "line_id",
        f"if({is_matched}, 'matched', 'line_alone') AS status",
        f"if({is_matched}, (recorded_at - header_at) DIV INTERVAL 1 SECOND, NULL) AS lag_seconds",
    )
    write_results = (
        commit.append
        if commit.has(MATCHES_TABLE)
        else partial(commit.replace_partitions, partitions=affected_partitions)
    )
    run_concurrently(
        commit.spark,
        lambda: write_results(MATCHES_TABLE, results),
        lambda: commit.replace_partitions(
            PENDING_LINES_TABLE,
            joined.where(is_pending).drop("header_at"),
            affected_partitions,
        ),
    )


def matching_job(_: Inputs) -> StreamJob:
    """Build the job that appends each line to `line_match` once, as soon as its header's timestamp is known."""
    return StreamJob("matching", ("invoices", "invoice_lines"), _match_batch)


def finalize_matching(
    store: TableStore, complete_through: str | None = None
) -> DataFrame:
    """Report the lines and headers that can no longer be matched, and return all results.

    `complete_through` is the time up to which both feeds are known to be complete; None means they have ended.
    """
    is_expired = lit(True)
    if complete_through:
        is_expired = expr(f"recorded_at + {MAX_LAG}") <= lit(complete_through).cast(
            "timestamp_ntz"
        )
    with store.commit() as commit:
        pending_lines = commit.read(PENDING_LINES_TABLE)
        resolved_headers = commit.read(MATCHES_TABLE).where("status != 'line_alone'")
        headers = KeySet.of(resolved_headers, "invoice_id", commit.scratch).drop(
            commit.read(HEADERS_TABLE).where(is_expired)
        )
        unmatched_lines = pending_lines.where(is_expired).selectExpr(
            "invoice_id",
            "line_id",
            "'line_alone' AS status",
            "cast(NULL AS bigint) AS lag_seconds",
        )
        unmatched_headers = headers.selectExpr(
            "invoice_id", "NULL", "'header_alone'", "NULL"
        )
        commit.append(MATCHES_TABLE, unmatched_lines.union(unmatched_headers))
        commit.replace(
            PENDING_LINES_TABLE, pending_lines.where(~is_expired), "invoice_id"
        )
    return store.read(MATCHES_TABLE)


def stream_line_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and return each line's match status, plus all unmatched headers."""
    inputs = Inputs(spark, data_dir)
    return finalize_matching(
        matching_job(inputs).replay(inputs, TableStore.temporary(spark))
    )
