"""Metadata keys and sales table helpers for the jobs that share a table store."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest

from tallyhouse.model import INVOICE, INVOICE_LINE, Sales
from tallyhouse.operators.transforms import union_all
from tallyhouse.sources.ranges import Span
from tallyhouse.sources.tables import Snapshot

SALES_TABLES = ("invoice", "invoice_line", "price", "discount")
# Metadata key for the database name under which a store was last opened as a warehouse.
DATABASE = "database"
# Metadata key for the archive cutoff date. Earlier sales have been moved to an archive.
ARCHIVED_BEFORE = "archived_before"
# A bucketed join runs one task per bucket. Large tables are joined in up to this many sections for more parallelism.
MAX_SECTIONS = 64
RANGES_PER_SECTION = 4
# An update sorts full invoice rows several times, so each task handles fewer ranges.
RANGES_PER_UPDATE = 2


class StoredSales(Sales):
    """The complete sales tables of a `snapshot`. Copies created with `_replace` do not retain the snapshot."""

    snapshot: Snapshot | None = None


def is_warehouse(snapshot: Snapshot) -> bool:
    """Return whether the store is a warehouse, where all new rows must be validated against the model's constraints."""
    return DATABASE in snapshot.notes


def read_stored_sales(snapshot: Snapshot) -> Sales:
    sales = StoredSales(*map(snapshot.read, SALES_TABLES))
    sales.snapshot = snapshot.frozen()
    return sales


def bucketed_snapshot(sales: Sales) -> Snapshot | None:
    """Return the snapshot backing `sales` if its invoices and lines are co-bucketed, otherwise None."""
    snapshot = sales.snapshot if isinstance(sales, StoredSales) else None
    buckets = snapshot and snapshot.buckets(INVOICE.name)
    return (
        snapshot if buckets and buckets == snapshot.buckets(INVOICE_LINE.name) else None
    )


def lines_with_headers(snapshot: Snapshot, *columns: str) -> DataFrame:
    """Inner join the lines of a `bucketed_snapshot` to the given invoice columns without a shuffle.

    An invoice whose lines fill an entire range would skew its bucket's task. Its lines are read without
    bucketing instead, and its header is broadcast. The broadcast has at most one row per range in the store.
    """
    key = INVOICE.key
    header_folders = set(snapshot.folders(INVOICE.name))
    line_folders = set(snapshot.folders(INVOICE_LINE.name))
    hot_key_by_folder = {
        folder: span.low
        for folder in line_folders
        if (span := Span.of(folder)).low == span.high
    }
    joins = []
    for section in _split_into_sections(
        header_folders | (line_folders - hot_key_by_folder.keys()), RANGES_PER_SECTION
    ):
        invoices = snapshot.read_folders(
            INVOICE.name, section & header_folders, in_buckets=True
        ).select(key, *columns)
        joins.append(
            snapshot.read_folders(
                INVOICE_LINE.name, section & line_folders, in_buckets=True
            ).join(invoices, key)
        )
    if hot_key_by_folder:
        invoices = (
            snapshot.read(INVOICE.name)
            .where(col(key).isin(set(hot_key_by_folder.values())))
            .select(key, *columns)
        )
        joins.append(
            snapshot.read_folders(INVOICE_LINE.name, hot_key_by_folder).join(
                broadcast(invoices), key
            )
        )
    return _union_sections(joins).select(*INVOICE_LINE.columns, *columns)


def update_bucketed_invoices(
    snapshot: Snapshot,
    updates: DataFrame,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `updates` to the bucketed invoices by `invoice_id` using `update_fn`. Only `updates` is shuffled."""
    updated_sections = []
    for section in _split_into_sections(
        set(snapshot.folders(INVOICE.name)), RANGES_PER_UPDATE
    ):
        bounds = [bound for folder in section for bound in Span.of(folder)]
        section_updates = updates.where(
            col(INVOICE.key).between(min(bounds, default=0), max(bounds, default=0))
        )
        updated_sections.append(
            update_fn(
                snapshot.read_folders(INVOICE.name, section, in_buckets=True),
                section_updates,
            )
        )
    return _union_sections(updated_sections)


def _union_sections(sections: Sequence[DataFrame]) -> DataFrame:
    if len(sections) > 1:
        # A union would merge co-partitioned sections into one task per bucket. A no-op on the key hides the partitioning.
        sections = [
            df.withColumn(INVOICE.key, greatest(INVOICE.key, INVOICE.key))
            for df in sections
        ]
    return union_all(sections)


def _split_into_sections(
    folders: set[str], ranges_per_section: int
) -> Sequence[set[str]]:
    """Split folders into one or more sections of consecutive id ranges, keeping overlapping folders together."""
    clusters, max_high = [], -math.inf
    for folder in sorted(folders, key=Span.of):
        span = Span.of(folder)
        if span.low > max_high:
            clusters.append(set())
        clusters[-1].add(folder)
        max_high = max(max_high, span.high)
    section_size = max(ranges_per_section, math.ceil(len(clusters) / MAX_SECTIONS))
    return [
        set().union(*clusters[start : start + section_size])
        for start in range(0, max(len(clusters), 1), section_size)
    ]
