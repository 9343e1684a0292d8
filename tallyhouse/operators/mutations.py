"""UPDATE, DELETE and upsert for immutable tables: each returns the table's next state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from tallyhouse.operators.joins import select_best_match, lookup_join


def update_from(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    tie_break: Sequence[Column | str] = (),
    flag: str | None = None,
) -> DataFrame:
    """Update `columns` from the source row with the same key, leaving unmatched rows unchanged.

    Nulls in a matched source row overwrite the target. Source keys must be unique unless `tie_break` is
    given, in which case the first row in that order is used. `flag` names an extra column marking matched rows.
    """
    if tie_break:
        source = select_best_match(source, key, tie_break)
    joined = target.join(
        source.select(key, struct(*columns).alias("_new")), key, "left"
    )
    select_exprs = [
        (
            f"if(_new IS NULL, `{name}`, _new.`{name}`) AS `{name}`"
            if name in columns
            else f"`{name}`"
        )
        for name in target.columns
    ]
    if flag:
        select_exprs.append(f"_new IS NOT NULL AS `{flag}`")
    return joined.selectExpr(*select_exprs)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Delete rows that match `condition`. As in SQL, rows where it evaluates to null are kept."""
    return target.where(~condition.eqNullSafe(True))


def delete_matching(target: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Delete rows whose `on` value appears in `keys`. Rows with a null join key are kept."""
    return lookup_join(target, keys.select(on), on, "left_anti")


def upsert(
    target: DataFrame, rows: DataFrame, key: str, affected_keys: DataFrame | None = None
) -> DataFrame:
    """Insert `rows`, replacing any target rows with the same key.

    `affected_keys` lists every recomputed key; those without a new row are deleted.
    """
    return delete_matching(
        target, rows if affected_keys is None else affected_keys, key
    ).unionByName(rows)
