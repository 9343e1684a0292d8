"""Row-level validation of incoming data before anything is written.

A validated DataFrame keeps all its rows and gains two columns: `error_code`, which is null for valid rows,
and `error_column`, the field that failed. Only the first error is recorded for each row.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keysets import KeySet, split_duplicate_candidates
from tallyhouse.operators.transforms import with_column_evaluated_once
from tallyhouse.sources.scratch import Scratch


class RejectedRowError(ValueError):
    """Raised when a strict load encounters an invalid row."""


class Check(NamedTuple):
    """A validation rule. A row fails if the SQL predicate `failed` is true, and passes if it is false or null."""

    failed: str
    error_code: str
    error_column: str | None = None


class Field(NamedTuple):
    """A mapping from text field `source` to column `name`, converted by `parse` or kept as text up to `max_chars`."""

    source: str
    name: str
    parse: Callable[[Column], Column] | None = None
    max_chars: int | None = None
    trim: bool = True

    @property
    def text(self) -> str:
        """The SQL expression for the text to parse or store."""
        return f"trim(`{self.source}`)" if self.trim else f"`{self.source}`"


def apply_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Record the first failed check for each row, preserving any existing error."""
    cases = (
        ["WHEN error_code IS NOT NULL THEN array(error_code, error_column)"]
        if "error_code" in df.columns
        else []
    )
    for condition, code, column in checks:
        cases.append(
            f"WHEN {condition} THEN array('{code}', {repr(column) if column else 'NULL'})"
        )
    data_columns = [
        f"`{name}`" for name in df.columns if name not in ("error_code", "error_column")
    ]
    validated = df.selectExpr(*data_columns, f"CASE {' '.join(cases)} END AS _error")
    return validated.selectExpr(
        *data_columns, "_error[0] AS error_code", "_error[1] AS error_column"
    )


def validate_fields(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace text fields with typed, renamed columns, validating them in the order given.

    Nulls are flagged as `missing`, as are empty strings in parsed fields. Unparseable values are flagged
    as `conversion`. Values over the length limit are flagged as `too_long` and never truncated.
    """
    values, checks = [], []
    for field in fields:
        text_sql = field.text
        value_sql = f"_values.`{field.name}`"
        if field.parse:
            values.append(field.parse(expr(text_sql)).alias(field.name))
            checks.append(
                Check(
                    f"{value_sql} IS NULL AND {text_sql} != ''",
                    "conversion",
                    field.source,
                )
            )
        else:
            values.append(expr(text_sql).alias(field.name))
        checks.append(Check(f"{value_sql} IS NULL", "missing", field.source))
        if field.max_chars:
            checks.append(
                Check(
                    f"length({value_sql}) > {field.max_chars}", "too_long", field.source
                )
            )
    validated = apply_checks(
        with_column_evaluated_once(records, "_values", struct(*values)), checks
    )
    return (
        validated.drop(*(field.source for field in fields))
        .select("*", "_values.*")
        .drop("_values")
    )


def validate_foreign_key(
    df: DataFrame,
    column: str,
    parent: DataFrame | KeySet,
    parent_column: str,
    error_column: str | None = None,
) -> DataFrame:
    """Flag rows as `orphan` if their non-null `column` is not in `parent`, a `KeySet` or table with unique keys."""
    if isinstance(parent, KeySet):
        flagged = parent.mark(df, "_has_parent")
    else:
        parent_keys = parent.select(
            col(parent_column).alias(column), lit(True).alias("_has_parent")
        )
        flagged = lookup_join(df, parent_keys, column, "left")
    orphan_check = Check(
        f"`{column}` IS NOT NULL AND _has_parent IS NOT TRUE",
        "orphan",
        error_column or column,
    )
    return apply_checks(flagged, [orphan_check]).drop("_has_parent")


def validate_unique_key(
    df: DataFrame,
    key: str,
    stored: DataFrame | None = None,
    error_column: str | None = None,
) -> DataFrame:
    """Flag valid rows as `duplicate_key` if they share a key with another valid row or a stored row."""
    keys = filter_valid(df).select(key)
    if stored is not None:
        keys = keys.union(stored.select(key))
    return _flag_duplicate_keys(
        df, keys.groupBy(key).count().where("count > 1"), key, error_column
    )


def validate_unique_ids(
    df: DataFrame, key: str, stored: DataFrame, scratch: Scratch
) -> DataFrame:
    """Validate a large table's integer key like `validate_unique_key`, shuffling only potential duplicates."""
    keys = filter_valid(df).select(key).union(stored.select(key))
    duplicate_keys = (
        KeySet.maybe_repeated(keys, key, scratch)
        .keep(keys)
        .groupBy(key)
        .count()
        .where("count > 1")
    )
    flagged = KeySet.of(duplicate_keys, key, scratch).mark(df, "_refused")
    return apply_checks(flagged, [Check("_refused", "duplicate_key", key)]).drop(
        "_refused"
    )


def deduplicate_by_id(df: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Keep one row per integer key, flagging it as `duplicate_key` if the key's rows are not all identical."""
    unique_rows, candidates = split_duplicate_candidates(df, key, scratch)
    value_columns = [f"`{name}`" for name in df.columns if name != key]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_sql = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in value_columns)})"
    )
    deduplicated = candidates.groupBy(key).agg(
        *(expr(f"first({name}) AS {name}") for name in value_columns),
        expr(f"min({hash_sql}) != max({hash_sql}) AS _differ"),
    )
    combined = deduplicated.unionByName(unique_rows, allowMissingColumns=True)
    return apply_checks(combined, [Check("_differ", "duplicate_key", key)]).drop(
        "_differ"
    )


def get_non_conflicting_rows(
    validated: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key whose valid rows are identical in `columns`, omitting keys with conflicts."""
    return (
        _min_max_by_key(validated, key, columns)
        .where("lowest = highest")
        .select("lowest.*")
    )


def deduplicate_and_flag_conflicts(
    validated: DataFrame,
    key: str,
    columns: Sequence[str],
    error_column: str | None = None,
) -> DataFrame:
    """Deduplicate valid rows with `get_non_conflicting_rows` and flag all conflicting rows as `duplicate_key`."""
    conflicting_keys = _min_max_by_key(validated, key, columns).where(
        "lowest != highest"
    )
    rejects = filter_rejected(
        _flag_duplicate_keys(validated, conflicting_keys, key, error_column)
    )
    return rejects.unionByName(
        get_non_conflicting_rows(validated, key, columns), allowMissingColumns=True
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.where("error_code IS NULL")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.where("error_code IS NOT NULL")


def require_no_rejects(validated: DataFrame, dataset_name: str) -> None:
    """Raise `RejectedRowError` with an example row if any row was rejected."""
    if rejected_row := filter_rejected(validated).first():
        raise RejectedRowError(
            f"{dataset_name}: {rejected_row.error_code} in {rejected_row.error_column or 'line'}: {rejected_row}"
        )


def _min_max_by_key(
    validated: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's min and max valid row. Comparing them detects conflicts and allows partial aggregation."""
    row = struct(*columns)
    return (
        filter_valid(validated)
        .groupBy(key)
        .agg(F.min(row).alias("lowest"), F.max(row).alias("highest"))
    )


def _flag_duplicate_keys(
    df: DataFrame, duplicate_keys: DataFrame, key: str, error_column: str | None
) -> DataFrame:
    flagged = lookup_join(
        df, duplicate_keys.select(key, lit(True).alias("_refused")), key, "left"
    )
    return apply_checks(
        flagged, [Check("_refused", "duplicate_key", error_column or key)]
    ).drop("_refused")
