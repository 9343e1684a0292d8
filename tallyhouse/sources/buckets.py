"""Bucketed Parquet reads and writes without a permanent catalog table.

Spark supports bucketing only through its catalog, so the folders are temporarily registered as an external table.
Dropping the table keeps its files, and DataFrames already read from it remain valid.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from tallyhouse.functions.text import sql_literal


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Zstandard writer. Tables are mostly ids and amounts, which it compresses far better than Snappy."""
    return rows.write.option("compression", "zstd")


def bucket_id(key: str, n_buckets: int) -> Column:
    return pmod(F.hash(key), lit(n_buckets))


def write_buckets(
    rows: DataFrame,
    location: str,
    partition_by: str,
    key: str,
    n_buckets: int,
    deal: bool = True,
) -> None:
    """Write each partition bucketed and sorted by `key`. Buckets skewed by a hot key are split across tasks.

    If `deal` is false, the rebalance shuffle is skipped and each task writes one file per bucket present in its rows.
    """
    if deal:
        rows = rows.withColumn("_bucket", bucket_id(key, n_buckets)).hint(
            "rebalance", partition_by, "_bucket"
        )
    writer = (
        table_writer(rows.drop("_bucket"))
        .partitionBy(partition_by)
        .bucketBy(n_buckets, key)
        .sortBy(key)
    )
    with _external_table(rows.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=location)


def read_buckets(
    spark: SparkSession, location: str, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read partitions written by `write_buckets`, so that joins and aggregations on `key` need no shuffle."""
    with _external_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n_buckets} BUCKETS LOCATION {sql_literal(location)}"
        )
        return spark.table(name)


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
