"""Run streaming jobs against a table store and replay stored inputs through them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, width_bucket
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.transforms import union_tagged
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Commit, TableStore


@dataclass(frozen=True)
class StreamJob:
    """A streaming job. `apply` merges a micro-batch into the store, given one DataFrame per input in `sources`.

    A single-source job can set `aggregate` to run a stateful streaming aggregation first; `apply` then
    receives only the updated groups.
    """

    name: str
    sources: tuple[str, ...]
    apply: Callable[..., None]
    aggregate: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        inputs: Inputs,
        store: TableStore,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint and process all available data, or keep polling if `interval` is set.

        Each batch's changes are committed atomically with its batch ID, so a batch that Spark retries
        after a failure is not applied twice.
        """
        streams = {name: inputs.stream(name, files_per_batch) for name in self.sources}
        if self.aggregate:
            streams = {name: self.aggregate(stream) for name, stream in streams.items()}
        last_batch_key = f"{self.name}_last_batch"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with store.commit() as commit:
                # Materialize first so the sources are read once and the rest is planned as a regular batch job.
                batch_df = commit.scratch.materialize(batch_df)
                if batch_id > commit.notes.get(last_batch_key, -1):
                    source_dfs = [
                        batch_df.where(col("source") == name).select(
                            streams[name].columns
                        )
                        for name in streams
                    ]
                    self.apply(commit, *source_dfs)
                    commit.notes[last_batch_key] = batch_id

        return (
            union_tagged(streams, "source", fill_missing=True)
            .writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", store.root.path(f"_streams/{self.name}"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def replay(
        self, inputs: Inputs, store: TableStore, deliveries: int = 3
    ) -> TableStore:
        """Populate a new store by replaying stored inputs in several deliveries, restarting the query for each."""
        with Scratch(inputs.spark) as scratch:
            area = Folder(inputs.spark, scratch.new_path())
            landing_inputs = inputs.relocated(
                **{name: area.make(f"{name}.parquet") for name in self.sources}
            )
            write_tasks = [
                partial(_write_deliveries, inputs.read(name), area, name, deliveries)
                for name in self.sources
            ]
            run_concurrently(inputs.spark, *write_tasks)
            for delivery in (f"delivery={index}" for index in range(deliveries)):
                for name in self.sources:
                    if area.has(f"{name}/{delivery}"):
                        area.move(f"{name}/{delivery}", f"{name}.parquet/{delivery}")
                self.start(landing_inputs, store).awaitTermination()
        return store


def deduplicate_across_batches(
    commit: Commit, seen_keys_table: str, rows: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose `key` was not seen in an earlier batch. `key` must be an integer, unique in `rows`.

    Duplicates can arrive months later, so a watermark cannot safely expire seen keys. They are stored in
    `seen_keys_table` instead of executor state, and each batch reads only the ID ranges it touches.
    """
    affected_partitions = commit.touched_by(rows, key)
    seen_keys = commit.read_partitions(
        seen_keys_table, affected_partitions, like=rows.select(key)
    )
    new_rows = commit.scratch.materialize(
        KeySet.in_both(rows, seen_keys, key, commit.scratch).drop(rows)
    )
    commit.replace_partitions(
        seen_keys_table,
        seen_keys.union(new_rows.select(key)),
        affected_partitions,
        scanned=True,
    )
    return new_rows


def _write_deliveries(
    rows: DataFrame, area: Folder, name: str, deliveries: int
) -> None:
    """Write the rows partitioned by delivery. Empty input still gets one partition so the job creates its tables."""
    rows.withColumn("delivery", _assign_delivery(rows, deliveries)).write.partitionBy(
        "delivery"
    ).parquet(area.path(name))
    if not any(child.startswith("delivery=") for child in area.children(name)):
        rows.write.parquet(area.path(f"{name}/delivery=0"))


def _assign_delivery(rows: DataFrame, deliveries: int) -> Column:
    """Bucket extracts chronologically by `recorded_at`, and file feeds by file name hash so no file is split."""
    if "recorded_at" not in rows.columns:
        return expr(f"pmod(xxhash64(file_name), {deliveries})")
    day = expr("unix_date(cast(recorded_at AS date))")
    day_range = rows.select(
        struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    return (
        width_bucket(day, day_range["first"], day_range["last"] + 1, lit(deliveries))
        - 1
    )
