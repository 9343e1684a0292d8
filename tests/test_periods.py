"""Tests for the month-end close, using hand-calculated expected results."""

from datetime import date
from itertools import count

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.warehouse.periods import CLOSED_MONTHS, POSTINGS, close_period
from tests.compare import rows
from tests.failures import StoppedError, stop_at_commit
from tests.inputs import make_invoice, make_line, make_price, write_inputs


def month(month_number: int) -> str:
    return f"2020-{month_number:02}-15 00:00:00"


HISTORY = {
    "prices": [
        make_price(1, 1, "2020-01-01", 10),
        make_price(2, 1, "2020-01-05", 12, month(3)),
        make_price(3, 1, "2020-01-03", 99, month(4)),
        make_price(4, 1, "2020-01-05", 1, month(5)),
        make_price(5, 2, "2020-01-01", 0, month(2)),
    ],
    "discounts": [(1, "2020-01-01", "2020-01-31", 10, 100)],
    "discount_changes": [
        (1, 1, "2020-01-01", "2020-01-31", 90, 100, month(6)),
        (2, 1, "2020-01-01", "2020-01-31", 50, 100, month(6)),
        (3, 1, "2019-01-01", "2019-01-31", 50, 100, month(7)),
        (4, 9, None, None, 20, None, month(7)),
    ],
    "invoices": [
        *[make_invoice(1, "2020-01-10")] * 2,
        make_invoice(2, "2020-01-10"),
        make_invoice(3, "2020-03-01", amount=5, discount=9, discounted=3),
        make_invoice(4, None, amount=5),
    ],
    "invoice_lines": [
        make_line(1, 1, 1, 6),
        *[make_line(2, 1, 1, 4, month(2))] * 2,
        make_line(3, 2, 2, 1),
    ],
}
# (invoice ID, posting month, kind, amount posted, total posted)
EXPECTED_POSTINGS = [
    (1, 1, "sale", 60, 60),
    (1, 2, "correction", 40, 30),
    (1, 3, "correction", 20, 18),
    (1, 5, "correction", 10, 9),
    (1, 6, "correction", 0, -52),
    (1, 7, "correction", 0, 65),
    (2, 2, "late_sale", 0, 0),
    (3, 3, "sale", 5, 3),
    (3, 7, "correction", 0, 1),
]


@pytest.fixture
def close(store, tmp_path):
    """Return a function that runs close-period through a given month on HISTORY plus any extra rows."""
    run_ids = count()

    def run_close_period(through_month, **extra_rows):
        tables = {
            name: base_rows + extra_rows.get(name, [])
            for name, base_rows in HISTORY.items()
        }
        data_dir = write_inputs(tmp_path / str(next(run_ids)), **tables)
        main(
            [
                "close-period",
                through_month,
                "--store",
                store.root.location,
                "--inputs",
                data_dir,
                "--database",
                tmp_path.name,
            ]
        )

    return run_close_period


def collect_postings(postings_df):
    return rows(
        postings_df.selectExpr(
            "invoice_id",
            "month(posting_month)",
            "kind",
            "amount_posted",
            "total_posted",
        )
    )


@pytest.mark.parametrize("first_close", ["2019-06", "2020-03", "2021-01"])
def test_postings_are_independent_of_month_batching(spark, tmp_path, first_close):
    assert (
        collect_postings(
            close_period(spark, write_inputs(tmp_path, **HISTORY), first_close)
        )
        == EXPECTED_POSTINGS
    )


def test_closed_months_are_immutable_and_late_invoices_post_to_open_month(close, store):
    close("2020-03")
    closed_snapshot = store.snapshot()
    late_invoices = [make_invoice(5, "2020-01-20", amount=8)]
    close("2020-02", invoices=late_invoices)
    with pytest.raises(StoppedError), stop_at_commit(1):
        close("2020-08", invoices=late_invoices)
    assert store.snapshot().version == closed_snapshot.version

    close("2020-08", invoices=late_invoices)
    assert collect_postings(store.read(POSTINGS)) == [
        *EXPECTED_POSTINGS,
        (5, 4, "late_sale", 8, 8),
    ]
    assert store.snapshot().locations(POSTINGS)[:3] == closed_snapshot.locations(
        POSTINGS
    )
    closed_months = rows(
        store.read(CLOSED_MONTHS), "posting_month", "n_postings", "total_posted"
    )
    expected_totals = [
        (1, 60),
        (2, 30),
        (2, 21),
        (1, 8),
        (1, 9),
        (1, -52),
        (2, 66),
        (0, 0),
    ]
    assert closed_months == [
        (date(2020, month_number, 1), *total)
        for month_number, total in enumerate(expected_totals, start=1)
    ]


def test_close_period_without_sales_returns_no_postings(spark, tmp_path):
    assert close_period(spark, write_inputs(tmp_path)).collect() == []
