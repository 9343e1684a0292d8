"""Load the calendar dimension, including holidays and business days."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, struct

from tallyhouse.functions.dates import half_year, parse_day_month
from tallyhouse.model import CALENDAR
from tallyhouse.operators.ordering import get_next_key, with_sequential_id
from tallyhouse.operators.screening import (
    Check,
    Field,
    filter_valid,
    filter_rejected,
    require_no_rejects,
    apply_checks,
    validate_fields,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Commit, TableStore, get_quarantine_name

HOLIDAYS = "holiday"
HOLIDAY_FIELDS = (
    Field("DATE", "falls_on", parse_day_month),
    Field("HOLIDAY", "holiday_name", max_chars=50),
)


def validate_holidays(inputs: Inputs) -> DataFrame:
    """Return every holiday record with its month and day (`falls_on`), name and validation result."""
    validated = validate_fields(inputs.records("holiday_file"), HOLIDAY_FIELDS)
    return apply_checks(validated, [Check("holiday_name = ''", "missing", "HOLIDAY")])


def generate_calendar_days(df: DataFrame, date: str) -> DataFrame:
    """Generate one row per day for the full years spanned by the `date` column. Monday is day 1 of the week."""
    return (
        df.selectExpr(
            f"year(min(`{date}`)) AS first_year", f"year(max(`{date}`)) AS last_year"
        )
        .selectExpr(
            "make_date(first_year, 1, 1) AS first_day",
            "explode(sequence(first_year, last_year)) AS year",
        )
        .selectExpr(
            "first_day",
            "make_date(year, 1, 1) AS new_year",
            "dayofyear(make_date(year, 12, 31)) AS n_days",
        )
        .selectExpr(
            "first_day",
            "explode(transform(sequence(0, n_days - 1), n -> new_year + n)) AS calendar_date",
        )
        .selectExpr(
            "datediff(calendar_date, first_day) + 1L AS date_id",
            "calendar_date",
            "day(calendar_date) AS day",
            "month(calendar_date) AS month",
            "date_format(calendar_date, 'MMMM') AS month_name",
            "dayofyear(calendar_date) AS day_of_year",
            "weekday(calendar_date) + 1 AS day_of_week",
            "date_format(calendar_date, 'EEEE') AS weekday_name",
            "quarter(calendar_date) AS quarter",
        )
        .withColumn("half_year", half_year(col("calendar_date")))
    )


def with_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flag holidays and business days. Holidays recur yearly; if two share a day, the name that sorts first is used."""
    holiday_names = holidays.groupBy("falls_on.month", "falls_on.day").agg(
        F.min("holiday_name").alias("holiday_name")
    )
    # Safe to broadcast: at most 366 rows, regardless of the file's size.
    return (
        days.join(broadcast(holiday_names), ["month", "day"], "left")
        .withColumn("is_holiday", isnotnull("holiday_name"))
        .withColumn("is_business_day", expr("day_of_week <= 5 AND NOT is_holiday"))
    )


def calendar_rows(inputs: Inputs) -> DataFrame:
    """Return the calendar rows that a refresh would produce, without writing them."""
    days = generate_calendar_days(inputs.read("invoices"), "invoice_date")
    return with_holidays(days, filter_valid(validate_holidays(inputs))).select(
        CALENDAR.columns
    )


def refresh_calendar(commit: Commit, inputs: Inputs, strict: bool = False) -> DataFrame:
    """Rebuild the calendar to cover all invoices, and overwrite its quarantine with the invalid holiday records.

    The holidays are also stored, so that `add_missing_years` can apply them later.
    """
    holidays = _store_holidays(commit, inputs, strict)
    days = generate_calendar_days(inputs.read("invoices"), "invoice_date")
    return commit.replace(
        CALENDAR.name, with_holidays(days, holidays).select(CALENDAR.columns)
    )


def refresh_holidays(
    commit: Commit, inputs: Inputs, since: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply a new holiday file to the stored calendar, and return the changed days with their `previous_name`.

    Keys are preserved and no invoices are read. Existing days before `since` are unchanged, so that a new
    holiday does not rewrite historical business days. Years added later use the new holidays.
    """
    existing = commit.read(CALENDAR.name)
    holidays = _store_holidays(commit, inputs, strict)
    should_update = (
        col("calendar_date") >= datetime.date.fromisoformat(since)
        if since
        else lit(True)
    )
    updated = with_holidays(
        existing.where(should_update).withColumnRenamed(
            "holiday_name", "previous_name"
        ),
        holidays,
    )
    commit.replace(
        CALENDAR.name,
        existing.where(~should_update).unionByName(updated.select(CALENDAR.columns)),
    )
    changed = updated.where("holiday_name IS DISTINCT FROM previous_name")
    return changed.select(
        CALENDAR.key,
        "calendar_date",
        "previous_name",
        "holiday_name",
        "is_business_day",
    )


def add_missing_years(commit: Commit, invoices: DataFrame) -> None:
    """Extend the calendar, if it exists, with the full years needed to cover `invoices` without gaps.

    Existing rows are unchanged. New rows get keys in date order after the maximum key, even if their dates are earlier.
    """
    if not commit.has(CALENDAR.name):
        return
    existing = commit.read(CALENDAR.name)
    dates = invoices.select("invoice_date").union(existing.select("calendar_date"))
    missing_days = (
        generate_calendar_days(dates, "invoice_date")
        .drop(CALENDAR.key)
        .join(existing, "calendar_date", "left_anti")
    )
    if missing_days.isEmpty():
        return
    # If the calendar was not loaded from a holiday file, infer the holidays from its existing rows.
    inferred_holidays = existing.where("is_holiday").select(
        struct("month", "day").alias("falls_on"), "holiday_name"
    )
    holidays = commit.read(HOLIDAYS) if commit.has(HOLIDAYS) else inferred_holidays
    days = with_sequential_id(
        missing_days,
        CALENDAR.key,
        ["calendar_date"],
        start=get_next_key(existing, CALENDAR.key),
    )
    commit.append(CALENDAR.name, with_holidays(days, holidays).select(CALENDAR.columns))


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and date parts for all years spanned by the invoices, without holiday flags."""
    return generate_calendar_days(
        Inputs(spark, data_dir).read("invoices"), "invoice_date"
    )


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the calendar table."""
    with TableStore.temporary(spark).commit() as commit:
        return refresh_calendar(commit, Inputs(spark, data_dir))


def _store_holidays(commit: Commit, inputs: Inputs, strict: bool) -> DataFrame:
    validated = validate_holidays(inputs)
    rejects = commit.replace(
        get_quarantine_name(CALENDAR.name), filter_rejected(validated)
    )
    if strict:
        require_no_rejects(rejects, CALENDAR.name)
    return commit.replace(
        HOLIDAYS, filter_valid(validated).select("falls_on", "holiday_name")
    )
