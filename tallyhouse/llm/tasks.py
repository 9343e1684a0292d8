"""Helpers for running vectorised code on size-bounded slices in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallyhouse.llm.arrays import run_start_mask, lengths_to_offsets
from tallyhouse.sources.folders import TemporaryFolder
from tallyhouse.sources.scratch import get_checkpoint_dir

# Bytes of text a task processes at once, sized so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18


def text_of(column: str = "text") -> Column:
    """Normalise a text column for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def cast_id(column: str = "doc_id") -> Column:
    return col(column).cast("long").alias(column)


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `limit` bytes or tokens. An oversized text gets its own slice, unsplit."""
    lengths = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    offsets = lengths_to_offsets(lengths.to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def iter_shards(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by `text` size using `iter_slices`, independently of Spark's batch boundaries."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        *full_slices, remainder = iter_slices(buffer["text"], limit)
        yield from (buffer[rows] for rows in full_slices)
        buffer = buffer[remainder]
    if buffer:
        yield buffer


def map_texts(
    function: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `function` as an Arrow UDF to size-bounded slices of `text` and the matching rows of `extra_cols`."""
    has_extra_cols = bool(extra_cols)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _manage_task_memory():
            for columns in batches if has_extra_cols else zip(batches):
                for rows in iter_slices(columns[0], limit):
                    yield function(*(column[rows] for column in columns))

    _ship_package()
    # Mark the UDF as nondeterministic so Spark does not duplicate the call in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(text, *extra_cols)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def apply(batches):
        with _manage_task_memory():
            yield from function(batches)

    _ship_package()
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    rows: int = 1,
) -> DataFrame:
    """Repartition by a numeric key and apply `function` to complete groups, batched until they reach `rows` rows.

    The caller must ensure that each group is bounded in size.
    """

    def apply(batches):
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            group_starts = np.flatnonzero(run_start_mask(buffer[key].to_numpy()))
            offset = 0
            while (next_group := np.searchsorted(group_starts, offset + rows)) < len(
                group_starts
            ):
                yield function(buffer[offset : group_starts[next_group]])
                offset = group_starts[next_group]
            buffer = buffer[offset:]
        if buffer:
            yield function(buffer)

    return map_batches(df.repartition(key).sortWithinPartitions(key), apply, schema)


@contextmanager
def _manage_task_memory() -> Iterator[None]:
    """Reuse freed memory during a task and release unused Arrow memory before the worker goes idle."""
    # Freeing one large block makes glibc keep smaller ones, instead of faulting in new pages for every array.
    np.empty(16 << 20, np.uint8)
    yield
    pa.default_memory_pool().release_unused()


def _ship_package() -> None:
    _ship_to_executors(SparkSession.active().sparkContext.applicationId)


@lru_cache(maxsize=1)
def _ship_to_executors(application_id: str) -> None:
    """Distribute this package to the application's executors so it does not have to be installed on them."""
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return  # The package was imported from an archive that spark-submit has already distributed.
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    archive_name = f"{package_dir.name}-{application_id}.zip"
    folder.create(archive_name, archive.getvalue())
    spark.sparkContext.addPyFile(folder.path(archive_name))
