"""Checks for constraint violations. Unlike a database, Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    isnull,
    when,
)

from tallyhouse.functions.text import is_full_match


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count (`n_rows`) and distinct row count (`n_versions`)."""
    versions = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    counts = versions.groupBy(*key_columns).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_versions")
    )
    return counts.where("n_rows > 1")


def find_null_violations(
    df: DataFrame, required_columns: Sequence[str], keep_columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per null in a required column, with `keep_columns` and `column_name`."""
    invalid_rows = df.where(
        " OR ".join(f"`{name}` IS NULL" for name in required_columns)
    )
    null_columns = array(*(when(isnull(name), name) for name in required_columns))
    return invalid_rows.select(
        *keep_columns, explode(array_compact(null_columns)).alias("column_name")
    )


def find_orphans(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key missing from `parent` (`missing_key`) with its child row count (`n_rows`).

    The child table is aggregated before the join, so frequent keys cannot skew it.
    """
    child_keys = child.select(col(child_column).alias("missing_key")).where(
        "missing_key IS NOT NULL"
    )
    key_counts = child_keys.groupBy("missing_key").agg(count("*").alias("n_rows"))
    return key_counts.join(
        parent.select(col(parent_column).alias("missing_key")).distinct(),
        "missing_key",
        "left_anti",
    )


def find_length_violations(
    df: DataFrame, limits: Mapping[str, int], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per string that exceeds its column's length limit.

    The output has `keep_columns`, `column_name`, the untruncated `value`, `n_chars` and `max_chars`.
    """
    stack_args = ", ".join(
        f"'{name}', `{name}`, length(`{name}`), {limit}"
        for name, limit in limits.items()
    )
    stack_expr = expr(
        f"stack({len(limits)}, {stack_args}) AS (column_name, value, n_chars, max_chars)"
    )
    return df.select(*keep_columns, stack_expr).where("n_chars > max_chars")


def find_range_violations(
    df: DataFrame, bounds: Mapping[str, tuple[int, int]], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null string that is not an integer within its column's bounds.

    The output has `keep_columns`, `column_name`, `value` and `problem`.
    """
    stack_args = ", ".join(
        f"'{name}', `{name}`, {low}L, {high}L" for name, (low, high) in bounds.items()
    )
    unpivoted = df.select(
        *keep_columns,
        expr(f"stack({len(bounds)}, {stack_args}) AS (column_name, value, low, high)"),
    )
    # An integer that overflows bigint casts to null and also counts as out of range.
    is_out_of_range = expr(
        "(try_cast(value AS bigint) BETWEEN low AND high) IS NOT TRUE"
    )
    violation_type = when(
        ~is_full_match(col("value"), r"[+-]?\d+"), "not_integer"
    ).when(is_out_of_range, "out_of_range")
    checked = unpivoted.where("value IS NOT NULL").select(
        *keep_columns, "column_name", "value", violation_type.alias("problem")
    )
    return checked.where("problem IS NOT NULL")
