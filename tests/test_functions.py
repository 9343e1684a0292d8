from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import dates, money, text, units
from tests.inputs import make_df

# The malformed values are synthetic test data.
CASES = {
    text.decode_cp1252: ("binary", {b"\xf1\x80\x9f": "ñ€Ÿ", b"": "", None: None}),
    text.trim_white_space: ("string", {" \t\r\na  b\n": "a  b", "\xa0a": "\xa0a"}),
    text.parse_id: (
        "string",
        {
            "007": 7,
            "9" * 18: 10**18 - 1,
            "1" * 19: None,
            "+1": None,
            "1\x85": None,
            "": None,
        },
    ),
    text.parse_postal_code: ("string", {"00123": 123, "0" * 10: None, "1.0": None}),
    text.parse_quantity: ("string", {"-12": -12, "+12": None, "1.5": None, "٣": None}),
    text.zero_padded: ("int", {123: "00123", 1234567: "1234567", None: None}),
    dates.parse_feed_date: (
        "string",
        {
            "5/3/2011": date(2011, 3, 5),
            "2011-03-05": date(2011, 3, 5),
            "31/04/2011": None,
            "005/3/2011": None,
        },
    ),
    dates.month_first_text: ("date", {"2020-03-04": "3-4-2020", None: None}),
    dates.reread_day_first: (
        "date",
        {"2020-03-04": date(2020, 4, 3), "2020-03-25": date(2020, 3, 25)},
    ),
    dates.parse_day_month: (
        "string",
        {"29-Feb": (2, 29), "04-mAY": (5, 4), "31-Feb": None, "Sep-21": None},
    ),
    dates.parse_stock_time: (
        "string",
        {
            "05/06/2020 11:60:60 a.m.": datetime(2020, 5, 6, 12, 1),
            "05/06/2020 12:60:20 p.m.": datetime(2020, 5, 6, 13, 0, 20),
            "05/06/2020 12:05:00 a.m.": datetime(2020, 5, 6, 0, 5),
            "12/31/2020 11:59:60 p.m.": datetime(2021, 1, 1),
            "13/06/2020 01:00:00 a.m.": None,
            "05/06/2020 13:00:00 p.m.": None,
            "5/6/2020 01:00:00 a.m.": None,
        },
    ),
    dates.half_year: (
        "date",
        {"2020-01-01": 1, "2020-06-30": 1, "2020-07-01": 2, "2020-12-31": 2},
    ),
    dates.week_start: (
        "date",
        {"2024-09-30": date(2024, 9, 30), "2023-01-01": date(2022, 12, 26)},
    ),
    units.parse_litres: (
        "string",
        {
            "2 Liter": 2,
            "330 cm3 can": Decimal("0.33"),
            "670CM3": Decimal("0.67"),
            "large": None,
            "can 1 Liter": None,
        },
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_single_column_function(spark, function):
    column_type, expected = CASES[function]
    df = make_df(spark, f"value {column_type}", [(value,) for value in expected])
    assert [row[0] for row in df.select(function(col("value"))).collect()] == list(
        expected.values()
    )


def test_decode_cp1252_handles_all_defined_bytes(spark):
    defined_chars = bytes(range(256)).decode("cp1252", errors="ignore")
    assert (
        spark.range(1)
        .select(text.decode_cp1252(lit(defined_chars.encode("cp1252"))))
        .first()[0]
        == defined_chars
    )


def test_apply_discount_preserves_precision(spark):
    df = make_df(
        spark,
        "amount decimal(18,2), pct decimal(5,2)",
        [("9999999999999999.99", "0.01"), (5, None)],
    )
    results = [
        row[0]
        for row in df.select(money.apply_discount(col("amount"), col("pct"))).collect()
    ]
    assert results == [Decimal("9998999999999999.990001"), None]


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(spark):
    days = make_df(
        spark,
        "day date",
        list(
            zip(["2000-02-28", "2000-02-29", "2001-02-28", "2001-03-01", "2004-02-29"])
        ),
    )
    ages = days.select(dates.age_in_years(lit(date(2000, 2, 29)), col("day")))
    assert [row[0] for row in ages.collect()] == [-1, 0, 0, 1, 4]
