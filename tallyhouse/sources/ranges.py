"""Range partitioning of an id column into roughly equal-sized partitions, regardless of the id distribution.

A column's ranges are defined by their sorted lower bounds, `starts`. Bounds come from the data's quantiles and are
never removed, so a folder written for an earlier range always covers a union of current ranges.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, col, get, lit, split, when

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
SAMPLES_PER_RANGE = 100
# Above this many ranges, both the range count and the range size grow with the square root of the table size.
MANY_RANGES = 256


class Span(NamedTuple):
    """An inclusive id range from `low` to `high`, or a single month."""

    low: int
    high: int

    @classmethod
    def of(cls, folder: str) -> "Span":
        """Parse a span from a `range_label` value or a partition folder name."""
        low, _, high = folder.rpartition("=")[2].partition("_")
        return cls(int(low), int(high or low))


class Partitions(NamedTuple):
    """A sorted selection of id ranges or months of `column`, applicable to any table with that column."""

    column: str
    spans: Sequence[Span]

    def hold(self, folder: str) -> bool:
        """Return whether the folder's range is fully contained in one of the selected spans."""
        span = Span.of(folder)
        return any(
            selected.low <= span.low and span.high <= selected.high
            for selected in self._last_up_to(span.high)
        )

    def divide(self, folder: str) -> bool:
        """Return whether the folder's range overlaps a selected span without being fully contained in it."""
        span = Span.of(folder)
        return any(
            selected.high >= span.low for selected in self._last_up_to(span.high)
        ) and not self.hold(folder)

    def _last_up_to(self, value: int) -> Sequence[Span]:
        count = bisect_right(self.spans, Span(value, HIGHEST_ID))
        return self.spans[max(count - 1, 0) : count]


def range_spans(starts: Sequence[int]) -> list[Span]:
    return [
        Span(low, next_low - 1)
        for low, next_low in pairwise([LOWEST_ID, *starts, HIGHEST_ID + 1])
    ]


def range_label(column: str, starts: Sequence[int]) -> Column:
    """Return the `low_high` label of each id's range using binary search. Null is treated as the lowest id."""
    lower_bounds = [LOWEST_ID, *starts]
    labels = ",".join(f"{low}_{high}" for low, high in range_spans(starts))
    if not starts:
        return lit(labels)
    bounds_array = split(lit(",".join(map(str, lower_bounds))), ",").cast(
        "array<bigint>"
    )
    steps = array(
        *(lit(1 << power) for power in reversed(range(len(starts).bit_length())))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step) <= col(column), index + step
        ).otherwise(index)

    return get(split(lit(labels), ","), aggregate(steps, lit(0), advance))


def range_growth_factor(n_ranges: int) -> float:
    """Return the multiplier applied to the target range size for the given number of ranges."""
    return max(1.0, n_ranges / MANY_RANGES)


def find_split_points(
    rows: DataFrame, column: str, starts: Sequence[int], range_rows: int
) -> set[int]:
    """Return split points, if any, for ranges containing more than twice the target size of `range_rows` rows.

    Quantiles are estimated from a fixed-size sample per new range. A hot key that fills a range gets its own, and
    a new range starts above the maximum id so that future appends do not rewrite existing partitions.
    """
    key = coalesce(col(column).cast("bigint"), lit(LOWEST_ID))
    keys = rows.select(range_label(column, starts).alias("label"), key.alias("key"))
    sizes = keys.groupBy("label").agg(
        F.count("*").alias("n_rows"), F.max("key").alias("highest")
    )
    oversized = sizes.where(
        col("n_rows") > 2 * range_rows * range_growth_factor(len(starts))
    ).collect()
    oversized = [row for row in oversized if len(set(Span.of(row.label))) > 1]
    if not oversized:
        return set()
    n_rows = sum(row.n_rows for row in oversized)
    ideal_n_ranges = n_rows / range_rows
    n_ranges = math.ceil(
        min(
            ideal_n_ranges / range_growth_factor(len(starts)),
            math.sqrt(ideal_n_ranges * MANY_RANGES),
        )
    )
    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows)
    sample_df = keys.sample(fraction, seed=0).where(
        col("label").isin([row.label for row in oversized])
    )
    sample = sorted(key for (key,) in sample_df.select("key").collect())
    hot_keys = [
        key for key, count in Counter(sample).items() if count * n_ranges >= len(sample)
    ]
    split_points = {
        sample[len(sample) * index // n_ranges] for index in range(1, n_ranges)
    }
    split_points.update(
        hot_keys,
        (key + 1 for key in hot_keys),
        [max(row.highest for row in oversized) + 1],
    )
    return {point for point in split_points if LOWEST_ID < point <= HIGHEST_ID}
