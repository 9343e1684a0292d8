"""Tests for updating holidays in an extended calendar. The holidays are synthetic."""

from datetime import date

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.screening import RejectedRowError
from tallyhouse.plans.loads.calendar import (
    add_missing_years,
    refresh_calendar,
    refresh_holidays,
)
from tallyhouse.sources.inputs import Inputs
from tests.compare import rows
from tests.inputs import make_file_lines, make_df, make_invoice, write_inputs

HEADER = '"DATE","HOLIDAY"'


def extend_calendar_to(commit, day):
    add_missing_years(commit, make_df(commit.spark, "invoice_date date", [(day,)]))


@pytest.fixture
def grown(spark, store, tmp_path):
    """Return a store with a 2020 calendar backfilled with 2019, so its keys are not in date order."""
    holidays = make_file_lines(
        "h.csv", HEADER, '"1-Jan","New Year"', '"2-Jul","Old Day"'
    )
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "first",
            holiday_file=holidays,
            invoices=[make_invoice(1, "2020-06-01")],
        ),
    )
    with store.commit() as commit:
        refresh_calendar(commit, inputs)
        extend_calendar_to(commit, "2019-03-01")
    return store


def test_holiday_change_preserves_keys_and_history_and_applies_to_later_years(
    grown, tmp_path
):
    original_keys = rows(grown.read("calendar"), "date_id", "calendar_date")
    holiday_path = tmp_path / "new.csv"
    holiday_path.write_text(f'{HEADER}\n"1-Jan","New Year"\n"3-Jul","New Day"\n')
    main(
        [
            "change-holidays",
            "--since=2020-07-02",
            f"--input=holiday_file={holiday_path}",
            f"--store={grown.root.location}",
        ]
    )
    assert rows(grown.read("calendar"), "date_id", "calendar_date") == original_keys

    with grown.commit() as commit:
        extend_calendar_to(commit, "2021-01-02")
    july = grown.read("calendar").where("month = 7")
    assert dict(rows(july.where("is_holiday"), "calendar_date", "holiday_name")) == {
        date(2019, 7, 2): "Old Day",
        date(2020, 7, 3): "New Day",
        date(2021, 7, 3): "New Day",
    }
    assert rows(
        july.where("year(calendar_date) = 2020 AND day < 6 AND is_business_day"), "day"
    ) == [(1,), (2,)]


def test_refresh_reports_changed_dates_once_and_strict_mode_rejects_invalid_line(
    spark, grown, tmp_path
):
    holidays = make_file_lines(
        "h.csv", HEADER, '"1-Jan","New Year"', '"2-July","Misspelt"'
    )
    inputs = Inputs(spark, write_inputs(tmp_path / "second", holiday_file=holidays))
    with pytest.raises(RejectedRowError), grown.commit() as commit:
        refresh_holidays(commit, inputs, strict=True)

    with grown.commit() as commit:
        assert rows(refresh_holidays(commit, inputs)) == [
            (184, date(2020, 7, 2), "Old Day", None, True),
            (366 + 183, date(2019, 7, 2), "Old Day", None, True),
        ]
        assert rows(refresh_holidays(commit, inputs)) == []
    assert grown.read("calendar_rejects").count() == 1
