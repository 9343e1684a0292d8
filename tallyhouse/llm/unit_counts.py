"""Count text units, such as words or byte n-grams, across a corpus and aggregate their values per document."""

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from tallyhouse.llm.arrays import KeyIndex, to_list_array, sum_runs
from tallyhouse.llm.tasks import map_batches, map_texts, iter_slices, to_struct_array
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch

SLICE_BYTES = 1 << 20
# Each task aggregates counts map-side and flushes them once they exceed this many keys.
KEYS_PER_TASK = 400_000
# Longer keys are never broadcast, so limiting the key count also limits the broadcast size in bytes.
MAX_BROADCAST_KEY_LENGTH = 32


class Units(NamedTuple):
    """A type of text unit. `split` tokenises each text into a list of keys of SQL type `key_type`."""

    name: str
    split: Callable[[pa.Array], pa.ListArray]
    key_type: str


def count_units(texts: DataFrame, units: Units) -> DataFrame:
    """Return every distinct `key` in `text`, with `uses` counting its occurrences in rows flagged as `training`."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        return pa.table({"key": sums["key"], "uses": sums["uses_sum"]})

    def count_partition(batches):
        buffer = []
        for batch in batches:
            for rows in iter_slices(batch["text"], SLICE_BYTES):
                keys = units.split(batch["text"][rows])
                counts = np.repeat(
                    batch["training"][rows].cast(pa.int64()).to_numpy(),
                    keys.value_lengths().to_numpy(),
                )
                buffer.append(
                    merge_counts([pa.table({"key": keys.values, "uses": counts})])
                )
                if sum(map(len, buffer)) > 2 * KEYS_PER_TASK:
                    buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > KEYS_PER_TASK:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = map_batches(
        texts.select("text", "training"),
        count_partition,
        f"key {units.key_type}, uses long",
    )
    return partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))


def sum_units(
    texts: DataFrame,
    tables: dict[Units, DataFrame],
    max_broadcast_keys: int,
    scratch: Scratch,
) -> DataFrame:
    """Replace the `text` column with one struct of `count`, `known` and `total` per unit type.

    Each lookup table has `key`, `uses` and `value`. `known` counts a text's units that match the table, and `total`
    sums their values. Up to `max_broadcast_keys` of the most frequent keys are broadcast for a map-side lookup.
    Only the remaining units are joined, which keeps the shuffle small and avoids skew from hot keys.
    """
    partial_sums = texts.withColumn(
        "sums", _lookup_frequent(tables, max_broadcast_keys)
    ).select("*", "sums.*")
    # Materialize the generated row ids so that task retries cannot change them.
    rows_df = scratch.materialize(
        partial_sums.withColumn("row", monotonically_increasing_id()).drop(
            "text", "sums"
        )
    )
    names = [units.name for units in tables]
    result_df = rows_df.withColumns(
        {
            name: struct(f"{name}.count", f"{name}.known", f"{name}.total")
            for name in names
        }
    )
    for (name, _, _), table in tables.items():
        rare_df = lookup_join(
            rows_df.select("row", explode(f"{name}.rare").alias("key")), table, "key"
        )
        rare_sums = scratch.materialize(
            rare_df.groupBy("row").agg(
                count("*").alias("known"), F.sum("value").alias("total")
            )
        )
        sum_cols = [
            expr(f"{name}.{field} + coalesce({field}, 0) AS {field}")
            for field in ("known", "total")
        ]
        merged_struct = struct(f"{name}.count", *sum_cols)
        result_df = (
            result_df.join(rare_sums, "row", "left")
            .withColumn(name, merged_struct)
            .drop("known", "total")
        )
    return result_df.drop("row")


def _lookup_frequent(tables: dict[Units, DataFrame], max_broadcast_keys: int) -> Column:
    """Look up frequent keys for all unit types in one UDF, since each UDF needs a Python worker and a copy of the text."""
    broadcasts = {
        units: broadcast_frequent(table, max_broadcast_keys)
        for units, table in tables.items()
    }

    def look_up(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            **{
                units.name: _lookup_units(texts, units.split, keys)
                for units, keys in broadcasts.items()
            }
        )

    sum_fields = "count: long, known: long, total: double"
    return_type = ", ".join(
        f"{units.name} struct<{sum_fields}, rare: array<{units.key_type}>>"
        for units in tables
    )
    return map_texts(look_up, return_type, col("text"), limit=SLICE_BYTES)


def broadcast_frequent(table: DataFrame, max_broadcast_keys: int) -> Broadcast:
    """Broadcast `key` and `value` for up to `max_broadcast_keys` rows with the highest `uses`."""
    eligible_df = table.where(
        octet_length(col("key").cast("string")) <= MAX_BROADCAST_KEY_LENGTH
    )
    # Eight log-scale buckets per doubling of `uses` keep the histogram to a few hundred rows at any table size.
    bucket_col = floor(log2(col("uses") + 1) * 8).alias("level")
    min_bucket = float("inf")
    remaining_capacity = max_broadcast_keys
    for bucket, n_keys in sorted(
        eligible_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if n_keys > remaining_capacity:
            break
        min_bucket = bucket
        remaining_capacity = remaining_capacity - n_keys
    frequent = (
        eligible_df.where(bucket_col >= min_bucket)
        .select("key", "value")
        .toArrow()
        .combine_chunks()
    )
    return table.sparkSession.sparkContext.broadcast(frequent)


@lru_cache(maxsize=2)
def indexed(frequent: Broadcast) -> tuple[KeyIndex, np.ndarray]:
    """Return an index of the broadcast keys and an array of their values, with a trailing zero for unmatched keys."""
    return KeyIndex(frequent.value["key"].combine_chunks()), np.append(
        frequent.value["value"].to_numpy(), 0.0
    )


def _lookup_units(
    texts: pa.Array, split: Callable[[pa.Array], pa.ListArray], frequent: Broadcast
) -> pa.StructArray:
    keys, (index, values) = split(texts), indexed(frequent)
    offsets = keys.offsets.to_numpy().astype(np.int64)
    value_indices = index.find(keys.values)
    rare_positions = np.flatnonzero(value_indices < 0)
    rare_offsets = np.searchsorted(rare_positions, offsets)
    return to_struct_array(
        count=np.diff(offsets),
        known=np.diff(offsets - rare_offsets),
        total=sum_runs(values[value_indices], offsets),
        rare=to_list_array(rare_offsets, keys.values.take(rare_positions)),
    )
