"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import TemporaryFolder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_switch = threading.Lock()
_open_blocks: Counter[tuple[SparkSession, str]] = Counter()
_scope: ContextVar["Scratch | None"] = ContextVar("scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-process session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


class Scratch:
    """Temporary storage for intermediate tables, cleaned up when its `with` block or the application ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        self._tables: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.close()

    def new_path(self) -> str:
        return self._folder.path(uuid.uuid4().hex)

    def materialize(
        self, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage and giving it a known size.

        The `replacing` table, such as the result of a previous iteration, is released afterwards.
        """
        folder = TemporaryFolder(self._spark, self._folder.location)
        # Have Spark delete the shuffle files as soon as the write ends, instead of waiting for garbage collection.
        with switched_on(df.sparkSession, SHUFFLE_CLEANUP):
            df.write.parquet(folder.path("rows"))
        materialized_df = self._spark.read.schema(df.schema).parquet(
            folder.path("rows")
        )
        self._tables[materialized_df] = folder
        self.release(replacing)
        return materialized_df

    def release(self, df: DataFrame | None) -> None:
        """Delete the files backing `df`. Does nothing if this instance did not materialize it."""
        if folder := self._tables.pop(df, None):
            folder.close()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` for the lifetime of the enclosing `materialize_with_cleanup`, or else of the application."""
    return (_scope.get() or Scratch(df.sparkSession)).materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], into: Scratch | None = None
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate tables it created with `materialize`."""
    with Scratch(spark) as scratch:
        token = _scope.set(scratch)
        try:
            result_df = build_df()
        finally:
            _scope.reset(token)
        return into.materialize(result_df) if into else materialize(result_df)


@contextmanager
def switched_on(
    spark: SparkSession, setting: str, on: str = "true", off: str = "false"
) -> Iterator[None]:
    """Temporarily change a Spark setting from `off` to `on`. Any other existing value is left unchanged.

    Only use this for settings that do not affect results. If blocks in several threads overlap, the setting
    stays on until the last one exits.
    """
    key = spark, setting
    with _switch:
        if is_overridden := key in _open_blocks or spark.conf.get(setting) == off:
            spark.conf.set(setting, on)
            _open_blocks[key] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _switch:
                _open_blocks[key] -= 1
                if not _open_blocks[key]:
                    del _open_blocks[key]
                    spark.conf.unset(setting)
