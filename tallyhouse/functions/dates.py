"""Date parsing, formatting and comparison. Invalid input returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    dayofmonth,
    floor,
    lit,
    make_dt_interval,
    month,
    struct,
    substring,
    trunc,
    try_make_timestamp_ntz,
    try_to_date,
    when,
    year,
)

from tallyhouse.functions.text import is_full_match

_YEAR_PATTERN = r"(?!0000)\d{4}"
_MINUTE_SECOND_PATTERN = r"(?:[0-5]\d|60)"
_STOCK_TIMESTAMP_PATTERN = rf"\d\d/\d\d/{_YEAR_PATTERN} (?:0[1-9]|1[0-2]):{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN} [ap]\.m\."


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date using the first Spark datetime pattern that yields a valid date."""
    return coalesce(*(try_to_date(text, pattern) for pattern in formats))


def parse_feed_date(text: Column) -> Column:
    """Parse a date from the employee or customer feed: `5/3/2011` (day first) or `2011-03-05`."""
    day_first = when(
        is_full_match(text, rf"\d\d?/\d\d?/{_YEAR_PATTERN}"),
        try_to_date(text, "d/M/yyyy"),
    )
    return day_first.when(
        is_full_match(text, rf"{_YEAR_PATTERN}-\d\d-\d\d"), text.try_cast("date")
    )


def month_first_text(date: Column) -> Column:
    """Format a date month first, e.g. 4 March 2020 as `3-4-2020`."""
    return date_format(date, "M-d-y")


def reread_day_first(date: Column) -> Column:
    """Swap day and month where the result is valid, to fix dates parsed with the wrong field order."""
    return parse_date(month_first_text(date), ["d-M-y", "M-d-y"])


def parse_day_month(text: Column) -> Column:
    """Parse a day and month such as `9-Jan` (case-insensitive) into a struct of month and day."""
    # Use the leap year 2000 so that 29 February is valid; 30 February is still rejected.
    date = when(
        is_full_match(text, r"\d\d?-[A-Za-z]{3}"),
        try_to_date(concat(text, lit("-2000")), "d-MMM-yyyy"),
    )
    return when(
        date.isNotNull(),
        struct(month(date).alias("month"), dayofmonth(date).alias("day")),
    )


def parse_stock_time(text: Column) -> Column:
    """Parse a timestamp such as `04/27/2023 01:05:60 p.m.`. A minute or second of 60 rolls over."""

    def extract_int(position: int, length: int = 2) -> Column:
        return substring(text, position, length).try_cast("int")

    zero = lit(0)
    midnight = try_make_timestamp_ntz(
        extract_int(7, 4), extract_int(1), extract_int(4), zero, zero, zero
    )
    hour = extract_int(12) % 12 + when(text.endswith("p.m."), 12).otherwise(0)
    return when(
        is_full_match(text, _STOCK_TIMESTAMP_PATTERN),
        midnight + make_dt_interval(zero, hour, extract_int(15), extract_int(18)),
    )


def is_active_on(as_of: Column, start: Column, end: Column) -> Column:
    """Check whether `as_of` is between `start` and `end`, inclusive. A null `end` means open-ended."""
    return (as_of >= start) & (end.isNull() | (as_of <= end))


def half_year(date: Column) -> Column:
    return ((month(date) + 5) / 6).cast("int")


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date.cast("date"), "week")


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return age in whole years, negative before birth. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(date: Column) -> Column:
        return year(date) * 10000 + month(date) * 100 + dayofmonth(date)

    return floor((to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)) / 10000).cast("int")
