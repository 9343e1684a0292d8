"""Copy-on-write Parquet tables with atomic commits.

Spark cannot update Parquet in place, and an overwrite that fails halfway loses the old rows. Every
write therefore goes to a new folder, and a small versioned commit file under `_commits` lists the
folders that make up each table. Until that file exists, readers see the previous state of all tables,
so a job can safely be interrupted and rerun. This module never deletes table data. A store supports
one writer at a time and any number of readers.
"""

import copy
import json
import logging
import math
import re
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, spark_partition_id, struct
from pyspark.sql.types import DateType, StructType

from tallyhouse.sources.buckets import (
    bucket_id,
    read_buckets,
    table_writer,
    write_buckets,
)
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.ranges import (
    Partitions,
    Span,
    find_split_points,
    range_growth_factor,
    range_label,
    range_spans,
)
from tallyhouse.sources.scratch import Scratch, switched_on

log = logging.getLogger(__name__)

RANGE_BYTES = 256 << 20
BUCKETS_PER_RANGE = 8
# Files smaller than a range by this factor are not worth splitting, so the row count is skipped.
SMALL_TABLE_COMPRESSION_RATIO = 32
# Up to this many partitions, each task writes one file per partition and no shuffle is needed.
MAX_PARTITIONS_PER_TASK = 2
# The shuffle is also skipped if the average output file is at least the range size divided by this factor.
FILES_PER_RANGE = 256
MIN_FILE_ROWS = 1000
# Compaction threshold: once appends leave this many similarly sized folders in a range, they are merged into one.
MERGED_AT_ONCE = 16
_PART = "part"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes without a shuffle sorts its whole input split, which would spill at Spark's default split size.
_SMALL_SPLITS = {
    "setting": "spark.sql.files.maxPartitionBytes",
    "on": "16m",
    "off": f"{128 << 20}b",
}


def get_quarantine_name(name: str) -> str:
    """Return the name of the quarantine table that holds a table's rejected rows."""
    return f"{name}_rejects"


class TableStore:
    """Named tables under one root folder, plus progress metadata for the jobs that load them.

    Tables updated by id are range-partitioned into about `range_bytes` of uncompressed rows each, a size fixed by the
    first commit. Tables with the same id column share range boundaries, and a batch rewrites the ranges it affects.
    """

    def __init__(self, spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES):
        self.spark = spark
        self.root = Folder(spark, root)
        self._new_state = {
            "range_bytes": range_bytes,
            "range_starts": {},
            "buckets": {},
            "notes": {},
            "tables": {},
        }
        self._state = {**self._new_state, "version": 0}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in the checkpoint directory for the lifetime of the application."""
        return cls(spark, Scratch(spark).new_path())

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot as of `version` (the latest commit by default), isolated from later commits."""
        if version:
            state = self._new_state | json.loads(
                self.root.read_text(self._commit_file(version))
            )
            if state.pop("range_width", None):
                # Legacy stores used fixed-width ranges. Their tables are repartitioned lazily, when a batch needs it.
                state["tables"] = {
                    name: {**table, "partition_by": None}
                    for name, table in state["tables"].items()
                }
            return Snapshot(self, state)
        latest, step = self._state["version"], 1
        while step:
            found = self.root.has(self._commit_file(latest + step))
            latest, step = (latest + step, step * 2) if found else (latest, step // 2)
        if latest > self._state["version"]:
            self._state = self.snapshot(latest).state
        return Snapshot(self, self._state)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage changes to any tables and commit them atomically. Nothing is committed if the block raises."""
        previous = self.snapshot().state
        state = copy.deepcopy(previous)
        state["version"] += 1
        with Scratch(self.spark) as scratch:
            yield Commit(self, state, scratch)
        self.root.create_text(self._commit_file(state["version"]), json.dumps(state))
        changed = [
            name
            for name, table in state["tables"].items()
            if table != previous["tables"].get(name)
        ]
        log.info(
            "commit %d of %s changed %s",
            state["version"],
            self.root.location,
            ", ".join(changed) or "no table",
        )

    @staticmethod
    def _commit_file(version: int) -> str:
        return f"_commits/{version:012d}.json"


class Snapshot:
    """A view of a store at one version."""

    def __init__(self, store: TableStore, state: dict[str, Any]):
        self.spark = store.spark
        self.state = state
        self.version: int = state["version"]
        self.range_bytes: int = state["range_bytes"]
        self.notes: dict[str, Any] = state["notes"]
        self._store = store
        self._root = store.root
        self._tables: dict[str, dict[str, Any]] = state["tables"]

    def frozen(self) -> "Snapshot":
        """Return a snapshot of the current tables, isolated from further writes in an open commit."""
        return Snapshot(self._store, {**self.state, "tables": dict(self._tables)})

    def has(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if self.has(name) else []

    def buckets(self, name: str) -> int | None:
        """Return the number of buckets per range, or None if the table is not bucketed."""
        return self._tables[name].get("buckets")

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders, for readers that do not use this library."""
        return [self._root.path(folder) for folder in self._tables[name]["folders"]]

    def superseded_locations(self) -> list[str]:
        """Return unreferenced write folders. They are safe to delete once no job is reading or writing the store."""
        in_use = {
            "/".join(folder.split("/")[:2])
            for table in self._tables.values()
            for folder in table["folders"]
        }
        write_folders = (
            f"{name}/{child}"
            for name in self._tables
            for child in self._root.children(name)
        )
        return [
            self._root.path(folder) for folder in write_folders if folder not in in_use
        ]

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it does not exist yet and `like` is given, return an empty DataFrame with that schema."""
        if self.has(name):
            return self._read(self._tables[name])
        if like is None:
            raise LookupError(
                f"the store {self._root.location} has no table {name} yet"
            )
        return like.limit(0)

    def written_since(self, name: str, version: int) -> list[str]:
        """Return the table's folders written at or after `version`. They contain every row added since then."""
        return [
            folder
            for folder in self.folders(name)
            if int(re.search(r"/write=v(\d+)", folder)[1]) >= version
        ]

    def read_folders(
        self, name: str, folders: Iterable[str], in_buckets: bool = False
    ) -> DataFrame:
        """Read the given folders of a table, using regular input splits or, with `in_buckets`, one task per bucket."""
        table = {**self._tables[name], "folders": sorted(folders)}
        if not (in_buckets and table["folders"]):
            return self._read(table)
        location = self._root.pattern(table["folders"])
        schema = StructType.fromJson(table["schema"])
        return read_buckets(
            self.spark, location, schema, table["partition_by"], table["buckets"]
        )

    def _read(self, table: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        if not table["folders"]:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(
            *map(self._root.path, table["folders"])
        )


class Commit(Snapshot):
    """An open transaction that builds the next version of a store. Its reads see its own uncommitted writes."""

    def __init__(self, store: TableStore, state: dict[str, Any], scratch: Scratch):
        super().__init__(store, state)
        self.scratch = scratch
        self._starts: dict[str, list[int]] = state["range_starts"]
        self._adding_starts = threading.Lock()

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows`. Like the other writes, return the written rows read back from storage."""
        return self._switch(name, self._write(name, rows, partition_by), kept=[])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows in new folders using the table's partitioning. Small folders are compacted as they accumulate."""
        return self._add(name, self._write(name, rows, self._partition_by(name)))

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        self.append(get_quarantine_name(name), rejected_df)

    def bucket_together(self, names: Sequence[str], column: str) -> None:
        """Derive the ranges of `column` from these stored tables, then bucket them all with the same bucket count."""
        for name in names:
            self._add_ranges(self._tables[name], column)
        doublings = round(
            math.log2(range_growth_factor(len(self._starts.get(column, []))))
        )
        self.state["buckets"].update(
            dict.fromkeys(names, BUCKETS_PER_RANGE << doublings)
        )
        for name in names:
            if not self._has_layout(name, column):
                self._switch(
                    name,
                    self._write(name, self.read(name), column, scanned=True),
                    kept=[],
                )

    def replace_buckets(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a bucketed table without a shuffle. `rows` must have been computed from it bucket by bucket."""
        return self._switch(
            name,
            self._write_files(name, rows, self._partition_by(name), in_buckets=True),
            kept=[],
        )

    def adopt_ranges(self, source: Snapshot) -> None:
        """Add another store's range boundaries, so that rows copied from it are written only once."""
        for column, starts in source.state["range_starts"].items():
            self._starts[column] = sorted({*self._starts.get(column, []), *starts})

    def touched_by(self, batch_df: DataFrame, column: str) -> Partitions:
        labels = batch_df.select(self._partition(batch_df, column)).distinct().collect()
        return Partitions(column, sorted(Span.of(label) for (label,) in labels))

    def read_partitions(
        self, name: str, partitions: Partitions, like: DataFrame | None = None
    ) -> DataFrame:
        if not self.has(name):
            return self.read(name, like)
        self._lay_out(name, partitions)
        return self.read_folders(name, filter(partitions.hold, self.folders(name)))

    def replace_partitions(
        self, name: str, rows: DataFrame, partitions: Partitions, scanned: bool = False
    ) -> DataFrame:
        """Overwrite only the given partitions with `rows`, writing one folder per range.

        Set `scanned` for rows read from files: they are checked first, and not shuffled if already clustered by range.
        """
        self._lay_out(name, partitions)
        retained = [
            folder for folder in self.folders(name) if not partitions.hold(folder)
        ]
        return self._switch(
            name,
            self._write(name, rows, partitions.column, len(partitions.spans), scanned),
            retained,
        )

    def rewrite(
        self,
        name: str,
        affected: Partitions,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` and bring the whole table into its current range and bucket layout.

        `transform` must only change the `affected` ranges. Any other range that is already a single folder with the
        current bucketing is not rewritten.
        """
        retained = [
            folder
            for folder in self._laid_out(name, affected.column)
            if not affected.hold(folder)
        ]
        rows = transform(
            self.read_folders(name, set(self.folders(name)).difference(retained))
        )
        self._switch(
            name, self._write(name, rows, affected.column, scanned=True), retained
        )

    def merge(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `rows` with `combine` applied to the union of existing and new rows."""
        rows = self.scratch.materialize(rows)
        affected = self.touched_by(rows, partition_by)
        self.replace_partitions(
            name,
            combine(self.read_partitions(name, affected, rows).unionByName(rows)),
            affected,
        )

    def load(
        self,
        name: str,
        validated_df: DataFrame,
        columns: Sequence[str],
        append: bool = False,
    ) -> DataFrame:
        """In one pass, write rows without an `error_code` to the table and the rest to its quarantine table.

        When appending and either table is partitioned, the rows are staged in an intermediate table first.
        """
        if append and (
            self._partition_by(name) or self._partition_by(get_quarantine_name(name))
        ):
            validated_df = self.scratch.materialize(validated_df)
            self.quarantine(name, validated_df.where("error_code IS NOT NULL"))
            valid_df = validated_df.where("error_code IS NULL").select(*columns)
            return self._add(
                name,
                self._write(name, valid_df, self._partition_by(name), scanned=True),
            )
        folder = self._new_folder(name)
        status = expr("if(error_code IS NULL, 'loaded', 'rejected')")
        # With one concurrent writer per `verdict` value, a task does not have to buffer and sort all its rows.
        with switched_on(validated_df.sparkSession, _MAX_WRITERS_CONF, on="2", off="0"):
            writer = table_writer(validated_df.withColumn("verdict", status))
            writer.partitionBy("verdict").parquet(self._root.path(folder))
        subfolders = self._root.children(folder)

        def register_output(
            table_name: str, subfolder: str, schema: StructType
        ) -> DataFrame:
            folders = [f"{folder}/{subfolder}"] if subfolder in subfolders else []
            entry = {
                "schema": schema.jsonValue(),
                "partition_by": None,
                "folders": folders,
            }
            return (
                self._add(table_name, entry)
                if append
                else self._switch(table_name, entry, kept=[])
            )

        register_output(
            get_quarantine_name(name), "verdict=rejected", validated_df.schema
        )
        return register_output(
            name,
            "verdict=loaded",
            StructType([validated_df.schema[column] for column in columns]),
        )

    def compact(self, name: str, selected_folders: set[str] | None = None) -> None:
        """Compact a table, or only its `selected_folders`, into one folder per range."""
        folders = selected_folders or set(self.folders(name))
        partition_by = self._partition_by(name)
        rows = self.read_folders(name, folders) if selected_folders else self.read(name)
        compacted = self._write(
            name, rows if partition_by else rows.hint("rebalance"), partition_by
        )
        self._switch(
            name,
            compacted,
            kept=[folder for folder in self.folders(name) if folder not in folders],
        )

    def clear(self, name: str, schema: StructType | None = None) -> None:
        """Truncate a table and keep its schema, or create an empty table with the given `schema`."""
        table = (
            {"schema": schema.jsonValue(), "partition_by": None}
            if schema
            else self._tables[name]
        )
        self._tables[name] = {**table, "folders": []}

    def _new_folder(self, name: str) -> str:
        return f"{name}/write=v{self.version}-{uuid.uuid4().hex[:12]}"

    def _partition_by(self, name: str) -> str | None:
        return self._tables[name]["partition_by"] if self.has(name) else None

    def _partition(self, rows: DataFrame, column: str) -> Column:
        """Return the partition value: the year and month for a date (0 if null), or the range label for an id."""
        if isinstance(rows.schema[column].dataType, DateType):
            return expr(
                f"string(coalesce(year({column}) * 100 + month({column}), 0)) AS {_PART}"
            )
        return range_label(column, self._starts.get(column, [])).alias(_PART)

    def _range_rows(self, rows: DataFrame) -> int:
        return max(self.range_bytes // rows._jdf.schema().defaultSize(), 1)

    def _add_ranges(self, table: dict[str, Any], column: str) -> Partitions:
        """Add boundaries that split the table's oversized ranges, and return the first id of each new range."""
        cumulative_sizes = accumulate(map(self._root.size, table["folders"]))
        is_date = isinstance(
            StructType.fromJson(table["schema"])[column].dataType, DateType
        )
        if is_date or not any(
            size * SMALL_TABLE_COMPRESSION_RATIO > self.range_bytes
            for size in cumulative_sizes
        ):
            return Partitions(column, [])
        rows = self._read(table)
        split_points = find_split_points(
            rows, column, self._starts.get(column, []), self._range_rows(rows)
        )
        with self._adding_starts:
            split_points.difference_update(self._starts.get(column, []))
            self._starts[column] = sorted(
                [*self._starts.get(column, []), *split_points]
            )
        return Partitions(
            column, [Span(start, start) for start in sorted(split_points)]
        )

    def _has_layout(self, name: str, column: str) -> bool:
        return (self._partition_by(name), self.buckets(name)) == (
            column,
            self.state["buckets"].get(name),
        )

    def _laid_out(self, name: str, column: str) -> list[str]:
        """Return each folder that is the only one in a current range, provided the table's layout is up to date."""
        if not self._has_layout(name, column):
            return []
        folder_counts = Counter(map(Span.of, self.folders(name)))
        compacted_spans = {
            span
            for span in range_spans(self._starts.get(column, []))
            if folder_counts[span] == 1
        }
        return [
            folder
            for folder in self.folders(name)
            if Span.of(folder) in compacted_spans
        ]

    def _lay_out(self, name: str, partitions: Partitions) -> None:
        """Lazily partition the table, or split folders with outdated ranges, when a batch needs these partitions."""
        column = partitions.column
        folders = self.folders(name)
        if folders and self._partition_by(name) != column:
            self._add_ranges(self._tables[name], column)
            self._switch(
                name, self._write(name, self.read(name), column, scanned=True), kept=[]
            )
        elif folders:
            self._tables[name] = self._cut(name, self._tables[name], partitions)

    def _cut(
        self, name: str, table: dict[str, Any], partitions: Partitions
    ) -> dict[str, Any]:
        """Rewrite the folders that span a boundary of `partitions`, using the current ranges."""
        to_split = set(filter(partitions.divide, table["folders"]))
        if not to_split:
            return table
        rows = self._read({**table, "folders": sorted(to_split)})
        written = self._write_files(name, rows, partitions.column, scanned=True)
        return {
            **table,
            "folders": [folder for folder in table["folders"] if folder not in to_split]
            + written["folders"],
        }

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None,
        at_most: int | None = None,
        scanned: bool = False,
    ) -> dict:
        """Write `rows`, then split any oversized ranges, since sizes are only known once the rows are computed."""
        written = self._write_files(name, rows, partition_by, at_most, scanned)
        return (
            self._cut(name, written, self._add_ranges(written, partition_by))
            if partition_by
            else written
        )

    def _write_files(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None,
        at_most: int | None = None,
        scanned: bool = False,
        in_buckets: bool = False,
    ) -> dict:
        folder = self._new_folder(name)
        table = {
            "schema": rows.schema.jsonValue(),
            "partition_by": partition_by,
            "folders": [folder],
        }
        if not partition_by:
            table_writer(rows).parquet(self._root.path(folder))
            return table
        labeled_df = rows.select("*", self._partition(rows, partition_by))
        location = self._root.path(folder)
        min_avg_rows = max(self._range_rows(rows) // FILES_PER_RANGE, MIN_FILE_ROWS)
        with (
            switched_on(rows.sparkSession, **_SMALL_SPLITS)
            if scanned
            else nullcontext()
        ):
            if num_buckets := self.state["buckets"].get(name):
                bucket = bucket_id(partition_by, num_buckets)
                skip_shuffle = in_buckets or (
                    scanned and _is_clustered(labeled_df, min_avg_rows, bucket)
                )
                write_buckets(
                    labeled_df,
                    location,
                    _PART,
                    partition_by,
                    num_buckets,
                    deal=not skip_shuffle,
                )
            else:
                if (at_most is None or at_most > MAX_PARTITIONS_PER_TASK) and not (
                    scanned and _is_clustered(labeled_df, min_avg_rows)
                ):
                    # Rebalancing writes a small partition as one file and spreads a large one over many tasks.
                    labeled_df = labeled_df.hint("rebalance", _PART)
                table_writer(
                    labeled_df.sortWithinPartitions(_PART, partition_by)
                ).partitionBy(_PART).parquet(location)
        subfolders = sorted(
            (child for child in self._root.children(folder) if "=" in child),
            key=Span.of,
        )
        return {
            **table,
            "buckets": num_buckets,
            "folders": [f"{folder}/{subfolder}" for subfolder in subfolders],
        }

    def _add(self, name: str, written: dict[str, Any]) -> DataFrame:
        """Add the written folders to the table, and compact ranges that now have too many similarly sized folders."""
        appended_df = self._switch(name, written, self.folders(name))
        column = written["partition_by"]
        folders_by_range = defaultdict(set)
        for folder in self.folders(name):
            folders_by_range[Span.of(folder) if column else None].add(folder)
        affected = (
            folders
            for folders in folders_by_range.values()
            if not folders.isdisjoint(written["folders"])
        )
        if to_compact := {
            folder for folders in affected for folder in self._piled_up(folders)
        }:
            self.compact(name, to_compact)
        return appended_df

    def _piled_up(self, folders: set[str]) -> list[str]:
        """Return the folders of a range that are due for compaction, excluding any of `range_bytes` or larger.

        Compaction is size-tiered, so both the folder count and the write amplification grow logarithmically
        with the number of appends.
        """
        if len(folders) < MERGED_AT_ONCE:
            return []
        tiers = defaultdict(list)
        for folder in folders:
            if (size := self._root.size(folder)) < self.range_bytes:
                tiers[int(math.log(size + 1, MERGED_AT_ONCE))].append(folder)
        return [
            folder
            for tier in tiers.values()
            if len(tier) >= MERGED_AT_ONCE
            for folder in tier
        ]

    def _switch(self, name: str, written: dict[str, Any], kept: list[str]) -> DataFrame:
        if kept and _get_layout(written) != _get_layout(self._tables[name]):
            raise ValueError(
                f"the new rows of {name} differ from the stored ones in columns or partitioning"
            )
        self._tables[name] = {**written, "folders": kept + written["folders"]}
        return self._read(written)


def _is_clustered(labeled_df: DataFrame, min_avg_rows: int, *bucket: Column) -> bool:
    """Check whether a write without a shuffle would produce few files, or files averaging at least `min_avg_rows`."""
    file_keys_df = labeled_df.select(
        spark_partition_id().alias("task"), struct(_PART, *bucket).alias(_PART)
    )
    row_counts_df = file_keys_df.groupBy(file_keys_df.columns).agg(
        count("*").alias("n_rows")
    )
    has_few_files = f"count(*) <= {MAX_PARTITIONS_PER_TASK} * (count(DISTINCT task) + count(DISTINCT {_PART}))"
    return row_counts_df.selectExpr(
        f"{has_few_files} OR avg(n_rows) >= {min_avg_rows}"
    ).first()[0]


def _get_layout(table: dict[str, Any]) -> tuple:
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(table["schema"])
    }
    return table["partition_by"], table.get("buckets"), column_types
