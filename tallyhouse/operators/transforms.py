"""Row-level transformations shared by the load jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit


def with_column_evaluated_once(
    df: DataFrame, output_column: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters reference it.

    Predicate pushdown through a projection inlines the column's expression at every reference.
    Wrapping the expression in a generator prevents this, because the filter cannot be pushed below it.
    """
    return df.withColumn(output_column, explode(array(expression)))


def spread(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition to the shuffle partition count, or `at_least` if larger, before a step that multiplies rows.

    Adaptive execution sizes tasks by input size, so it would run a small but expensive input in a single task.
    """
    return df.repartition(
        max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), at_least),
        *keys,
    )


def normalize_empty_strings(
    df: DataFrame, columns: Sequence[str], retain_nulls: bool = False
) -> DataFrame:
    """Replace nulls with empty strings so they pass not-null checks, or do the reverse if `retain_nulls` is set."""
    sql_function = "nullif" if retain_nulls else "coalesce"
    return df.withColumns(
        {name: expr(f"{sql_function}(`{name}`, '')") for name in columns}
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_column: str, fill_missing: bool = False
) -> DataFrame:
    """Union DataFrames, prepending a `tag_column` that holds the name of each row's source."""
    tagged = (df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items())
    return union_all(tagged, fill_missing)
