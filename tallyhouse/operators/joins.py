"""Lookup, interval and as-of joins.

All are equi-joins without a broadcast hint. Spark broadcasts a side that is below the broadcast
threshold and otherwise shuffles both sides, splitting any partition skewed by a hot key.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    log1p,
    percentile_approx,
    row_number,
    signum,
)

from tallyhouse.functions.dates import is_active_on


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a lookup table, keeping the plan eligible for AQE skew join handling.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Grouping by the key, in the lookup or after the
    join, would silently disable this. Joining on a computed copy of the key gives the join a dedicated
    shuffle. `how` is inner, left, left_semi or left_anti.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    derived_keys = {f"_key_{key}": greatest(key, key) for key in join_keys}
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
    if how in ("inner", "left_semi"):
        facts = facts.where(keys_not_null)
    lookup = lookup.where(keys_not_null).withColumns(derived_keys).drop(*join_keys)
    return (
        facts.withColumns(derived_keys)
        .join(lookup, list(derived_keys), how)
        .drop(*derived_keys)
    )


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key is in `batch`. If the batch is small, the table is not shuffled."""
    return lookup_join(table, batch.select(key).distinct(), key, "left_semi")


def build_key_range_filter(batch: DataFrame, key: str, max_ranges: int = 32) -> Column:
    """Build a range predicate that covers all integer keys in `batch` and allows Parquet row group pruning.

    Keys are bucketed by the logarithm of their distance from the median, giving fewer than 3,000 buckets for both
    dense and sparse ids. The predicate excludes the widest gaps between buckets, using at most `max_ranges` ranges.
    """
    keys = batch.select(key).dropna()
    distance = (
        col(key).cast("double") - keys.agg(percentile_approx(key, 0.5, 100)).scalar()
    )
    bucket = signum(distance) * ceil(32 * log1p(F.abs(distance)))
    bounds = (
        keys.withColumn("_group", bucket).groupBy("_group").agg(F.min(key), F.max(key))
    )
    ranges = sorted(row[1:] for row in bounds.collect())
    gaps = {
        i: gap
        for i in range(1, len(ranges))
        if (gap := ranges[i][0] - ranges[i - 1][1] - 1)
    }
    split_indices = sorted(gaps, key=gaps.get, reverse=True)[: max_ranges - 1]
    segments = pairwise(sorted({0, *split_indices, len(ranges)}))
    return expr(
        " OR ".join(
            f"`{key}` BETWEEN {ranges[start][0]} AND {ranges[stop - 1][1]}"
            for start, stop in segments
        )
        or "false"
    )


class TimeSlots(NamedTuple):
    """Buckets dates into spans of `days` days and maps each span to a slot, modulo `count`.

    A date maps to one slot and a period to every slot it overlaps, so the slot can serve as a join key.
    Wrapping around limits an open-ended or very long period to `count` copies without scanning the data. The
    two parameters trade period replication against comparisons per row; they never affect the result.
    """

    days: int
    count: int

    def of_date(self, date: str) -> str:
        """Return the SQL expression for a date's slot."""
        return f"pmod({self._span(date)}, {self.count})"

    def spans(self, start_col: str, end_col: str) -> str:
        """Return the SQL expression for a period's spans, capped at `count` spans. The slot is span modulo `count`."""
        first_span = self._span(start_col)
        return f"sequence({first_span}, least({self._span(end_col)}, {first_span} + {self.count - 1}))"

    def spread(
        self, periods: DataFrame, start_col: str, end_col: str, slot_col: str
    ) -> DataFrame:
        """Explode each valid period into one row per slot it overlaps, with the slot in `slot_col`."""
        spans = explode(expr(self.spans(start_col, end_col)))
        valid_periods = periods.where(
            f"`{start_col}` IS NOT NULL AND (`{end_col}` IS NULL OR `{end_col}` >= `{start_col}`)"
        )
        return valid_periods.withColumn(slot_col, spans).withColumn(
            slot_col, expr(f"pmod({slot_col}, {self.count})")
        )

    def _span(self, date: str) -> str:
        return f"floor(unix_date(cast(`{date}` AS date)) / {self.days})"


# For a few periods that apply to every row: replication is cheap and comparisons are expensive.
FINE_SLOTS = TimeSlots(days=8, count=256)
# For per-key histories over many keys: replication costs more, and the join key already limits comparisons.
COARSE_SLOTS = TimeSlots(days=128, count=16)


def interval_join(
    left: DataFrame,
    periods: DataFrame,
    date_col: str,
    start_col: str,
    end_col: str,
    by: Sequence[str] = (),
    condition: Column | None = None,
    how: str = "inner",
    slots: TimeSlots = FINE_SLOTS,
) -> DataFrame:
    """Join each row to the periods containing its `date_col`. Bounds are inclusive and a null end is open-ended.

    Rows must also match on the `by` columns and satisfy `condition`. The inputs must share no other column names.
    Even without `by`, this is an equi-join on the time slot and never a nested loop join.
    """
    right_keys = {key: f"_period_{key}" for key in (*by, "_slot")}
    right = slots.spread(periods, start_col, end_col, "_slot").withColumnsRenamed(
        right_keys
    )
    keys_match = expr(
        " AND ".join(f"`{key}` = `{renamed}`" for key, renamed in right_keys.items())
    )
    join_condition = keys_match & is_active_on(
        col(date_col), col(start_col), col(end_col)
    )
    if condition is not None:
        join_condition &= condition
    left_with_slot = left.withColumn("_slot", expr(slots.of_date(date_col)))
    return left_with_slot.join(right, join_condition, how).drop(
        "_slot", *right_keys.values()
    )


def with_next_date(
    history: DataFrame, by: Sequence[str], date: str, output_col: str
) -> DataFrame:
    """Add each key's next date as `output_col`. `history` must have one row per key and date."""
    return history.withColumn(
        output_col, lead(date).over(Window.partitionBy(*by).orderBy(date))
    )


def asof_join(
    left: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    date_col: str,
    effective_date_col: str,
    how: str = "inner",
    one_per_date: bool = False,
    slots: TimeSlots = COARSE_SLOTS,
) -> DataFrame:
    """Join each row to its key's history rows with the latest `effective_date_col` on or before `date_col`.

    The distinct history dates are converted to disjoint periods, so each row is compared only with periods in
    its time slot and there is no intermediate fan-out of the left side. The only window is over each key's dates,
    so its size is bounded by the calendar. A second join then fetches all history rows for the matched date.
    Set `one_per_date` to skip that join when the history is known to be unique per key and date.
    """
    dates = (
        history if one_per_date else history.select(*by, effective_date_col).distinct()
    )
    periods = with_next_date(
        dates.where(isnotnull(effective_date_col)), by, effective_date_col, "_next_date"
    )
    is_before_next = expr(f"_next_date IS NULL OR `{date_col}` < _next_date")
    joined = interval_join(
        left,
        periods,
        date_col,
        effective_date_col,
        "_next_date",
        by,
        is_before_next,
        how,
        slots,
    ).drop("_next_date")
    return (
        joined
        if one_per_date
        else lookup_join(joined, history, [*by, effective_date_col], how)
    )


def select_best_match(
    candidates: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top-ranked candidate per key by `order_by`, including all tied candidates if `keep_ties` is set.

    Spark drops lower-ranked rows within each task before the shuffle.
    """
    rank = (F.rank() if keep_ties else row_number()).over(
        Window.partitionBy(key).orderBy(*order_by)
    )
    return candidates.withColumn("_place", rank).where("_place = 1").drop("_place")
