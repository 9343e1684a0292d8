"""Row numbers, running totals and ranks over groups too large for one task.

A plain window sends each group, or the whole table, through a single task. These operators range
partition the rows by sort key and process each partition independently. Only one subtotal per partition
passes through the window that computes the offsets. The partitions are materialized first, because
their sampled boundaries would change on recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

Order = Sequence[Column | str]
# At 128 MB per block, this covers more than 100 TB.
MAX_BROADCAST_BLOCKS = 1_000_000


def with_sequential_id(
    df: DataFrame,
    output_column: str,
    order_by: Order = (),
    within: Sequence[str] = (),
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Add a gapless sequential id that restarts for each `within` group.

    Without ordering or grouping, rows are numbered in their existing partitions to avoid a shuffle.
    """
    sort_keys = [*within, *order_by]
    if sort_keys:
        df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = number_rows_by_block(
        df.withColumn("_range", spark_partition_id()), output_column, "_range", within
    )
    return numbered.withColumn(
        output_column, expr(f"{start} + (`{output_column}` - 1) * {step}")
    ).drop("_range")


def get_next_key(existing: DataFrame, key: str) -> int:
    """Return the next key for an append: the maximum existing key plus 1, or 1 if there is none."""
    return existing.selectExpr(f"coalesce(max(`{key}`), 0) + 1").first()[0]


def number_rows_by_block(
    df: DataFrame, output_column: str, block_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 in block order. Each block's rows must be contiguous and sorted within one partition."""
    rows = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    joined = _join_group_values(
        rows,
        _compute_block_offsets(rows, block_column, within),
        [*within, block_column],
        col("_shift"),
        few=not within,
    )
    return joined.withColumn(output_column, expr("_serial + _shift")).drop(
        "_serial", "_shift"
    )


def number_scanned_rows_by_block(
    scan: DataFrame, output_column: str, block_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number a plain scan of immutable files like `number_rows_by_block`, reading it twice instead of copying it.

    Only the block offsets are materialized. Spark would reassign files to partitions for each query, based on the
    current settings and executors, so both reads share the RDD planned here.
    """
    indexed_jdf = scan.withColumn("_serial", monotonically_increasing_id())._jdf
    spark = scan.sparkSession
    rows = DataFrame(
        spark._jsparkSession.createDataFrame(indexed_jdf.rdd(), indexed_jdf.schema()),
        spark,
    )
    offsets = materialize(_compute_block_offsets(rows, block_column, within))
    joined = _join_group_values(
        rows,
        offsets,
        [*within, block_column],
        col("_shift"),
        few=offsets.count() <= MAX_BROADCAST_BLOCKS,
    )
    return joined.withColumn(output_column, expr("_serial + _shift")).drop(
        "_serial", "_shift"
    )


def with_running_totals(
    df: DataFrame,
    totals: dict[str, Column],
    order_by: Order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum for each entry in `totals`. Requires non-null values and a total ordering."""
    partitioned = df.withColumns(totals).repartitionByRange(*within, *order_by)
    rows = materialize(partitioned.withColumn("_range", spark_partition_id()))
    subtotals = rows.groupBy(*within, "_range").agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    offsets = struct(
        *(_sum_preceding_blocks(name, within, "_range").alias(name) for name in totals)
    )
    running_window = (
        Window.partitionBy(*within, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _join_group_values(
            rows,
            subtotals,
            [*within, "_range"],
            offsets.alias("_offsets"),
            few=not within,
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window) + col("_offsets")[name]
                for name in totals
            }
        )
        .drop("_range", "_offsets")
    )


def with_rank(
    df: DataFrame, output_column: str, score_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank the rows of each group by descending score. As with SQL RANK, ties share a rank and leave gaps."""
    df = materialize(df)
    score_counts = df.groupBy(*within, score_column).agg(count("*").alias("_ties"))
    running_counts = with_running_totals(
        score_counts, {"_through": col("_ties")}, [desc(score_column)], within
    )
    return _join_group_values(
        df,
        running_counts,
        [*within, score_column],
        expr("_through - _ties + 1").alias(output_column),
    )


def top_n_per_group(
    df: DataFrame, output_column: str, n: int, order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Return the top `n` rows per group with row numbers. Each task keeps only its local top `n` before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(output_column, row_number).where(col(output_column) <= n)


def _compute_block_offsets(
    rows: DataFrame, block_column: str, within: Sequence[str]
) -> DataFrame:
    """Compute each block's offset (`_shift`), which converts a task-assigned `_serial` to the final row number."""
    block_stats = rows.groupBy(*within, block_column).agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    return block_stats.select(
        *within,
        block_column,
        (
            _sum_preceding_blocks("_size", within, block_column) - col("_first") + 1
        ).alias("_shift"),
    )


def _sum_preceding_blocks(
    subtotal_column: str, within: Sequence[str], block_column: str
) -> Column:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(block_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(subtotal_column).over(preceding_window), lit(0))


def _join_group_values(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    value: Column,
    few: bool = False,
) -> DataFrame:
    """Join a per-group value onto each row. Keys are compared as one struct, which makes the join null-safe.

    Set `few` to broadcast the values, but only when their number is known to be small: one per task, or counted.
    """
    join_key = struct(*keys).alias("_group")
    group_values = groups.select(join_key, value)
    if few:
        group_values = broadcast(group_values)
    return lookup_join(rows.select("*", join_key), group_values, "_group", "left").drop(
        "_group"
    )
