"""Random samples of an exact size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# Split each stratum into 2 ** 12 equal-width hash buckets to keep sorts small, even for the largest stratum.
_HASH_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample ceil(n / `one_in`) rows from each stratum of n rows, and add n as `stratum_size`.

    Selects the rows with the lowest hash of the seed and their unique `key`, so the sample does not
    depend on row order. Row counts per hash bucket identify the buckets that contain sampled rows;
    the rest are never sorted. Null is treated as a regular stratum value.
    """
    row_hash = xxhash64(lit(seed), key)
    rows = materialize(df).withColumns(
        {"_ticket": row_hash, "_stratum": struct(*strata)}
    )
    rows = rows.withColumn("_lot", shiftright("_ticket", 64 - _HASH_BUCKET_BITS))
    stratum_window = Window.partitionBy("_stratum")
    bucket_quotas = (
        rows.groupBy("_stratum", "_lot")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "before", F.sum("count").over(stratum_window.orderBy("_lot")) - col("count")
        )
        .selectExpr(
            "_stratum",
            "_lot",
            "stratum_size",
            f"(stratum_size - 1) DIV {one_in} + 1 - before AS _wanted",
        )
        .where("_wanted > 0")
    )
    row_number = F.row_number().over(
        Window.partitionBy("_stratum", "_lot").orderBy("_ticket", key)
    )
    sampled = (
        lookup_join(rows, bucket_quotas, ["_stratum", "_lot"])
        .withColumn("_place", row_number)
        .where("_place <= _wanted")
    )
    return sampled.select(*df.columns, "stratum_size")
