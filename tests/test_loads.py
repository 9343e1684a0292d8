"""Tests for how loads modify stored tables. All personal data and malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from tallyhouse.operators.screening import RejectedRowError
from tallyhouse.plans.loads.clients import merge_clients, refresh_clients
from tallyhouse.plans.loads.employees import append_employees, refresh_employees
from tallyhouse.plans.loads.geography import refresh_geography
from tallyhouse.plans.loads.history import merge_history, sales_by_residence
from tallyhouse.plans.loads.sales import refresh_sales, get_sales_load_results
from tallyhouse.plans.loads.stock import append_stock
from tallyhouse.sources.inputs import SCHEMAS, Inputs
from tallyhouse.sources.tables import get_quarantine_name
from tests.compare import rows
from tests.failures import StoppedError, stop_at_commit
from tests.inputs import (
    make_customer_xml,
    make_xml_export,
    make_file_lines,
    make_df,
    make_invoice,
    make_line,
    make_staff_file,
    write_inputs,
)


def make_staff_line(employee_id, hired="4/3/2020"):
    return f"{employee_id};Eva Núñez;;{hired};25/3/1990;Secondary;F"


@pytest.fixture
def inputs_of(spark, tmp_path_factory):
    return lambda **tables: Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def geography(spark):
    return make_df(spark, "postal_code int", [(1000,)])


def test_refresh_overwrites_only_target_table_and_rolls_back_on_failure(
    store, inputs_of
):
    first_batch = inputs_of(
        employee_file=make_staff_file("a.csv", make_staff_line(1)),
        region_file=make_file_lines("r.txt", b"N|S|C|01000"),
    )
    second_batch = inputs_of(
        employee_file=make_staff_file(
            "a.csv", make_staff_line(2), make_staff_line(3, hired="soon")
        )
    )
    with store.commit() as commit:
        refresh_employees(commit, first_batch, strict=True)
        refresh_geography(commit, first_batch)

    with pytest.raises(
        RejectedRowError, match="EMPLOYMENT_DATE"
    ), store.commit() as commit:
        refresh_employees(commit, second_batch, strict=True)
    assert rows(store.read("employee"), "employee_id", "category", "hire_date") == [
        (1, "", date(2020, 3, 4))
    ]

    with store.commit() as commit:
        refresh_employees(commit, second_batch, swap_dates=True)
    swapped_rows = rows(
        store.read("employee"), "employee_id", "hire_date", "birth_date"
    )
    assert swapped_rows == [(2, date(2020, 4, 3), date(1990, 3, 25))]
    assert rows(store.read("employee_rejects"), "line_no", "raw_line") == [
        (3, make_staff_line(3, hired="soon"))
    ]
    assert rows(store.read("geography")) == [("N", "S", "C", 1000)]


def test_employee_append_is_atomic_per_file(store, inputs_of):
    second_batch = [
        *make_staff_file("clash.csv", make_staff_line(2), make_staff_line(1)),
        *make_staff_file("bad.csv", make_staff_line(3), "x"),
        *make_staff_file("good.csv", make_staff_line(4)),
    ]
    for lines in (make_staff_file("first.csv", make_staff_line(1)), second_batch):
        with store.commit() as commit:
            report_df = append_employees(commit, inputs_of(employee_file=lines))

    assert rows(store.read("employee"), "employee_id") == [(1,), (4,)]
    assert rows(report_df, "file_name", "rows_loaded", "offence.raw_line") == [
        ("bad.csv", 0, "x"),
        ("clash.csv", 0, make_staff_line(1)),
        ("good.csv", 1, None),
    ]


def test_conflicting_invoice_duplicates_are_rejected_with_their_lines(store, inputs_of):
    day = "2020-01-01"
    headers = [
        make_invoice(1, day),
        make_invoice(1, day),
        make_invoice(2, day, branch=5),
        make_invoice(2, day, branch=None, discount=5),
    ]
    with store.commit() as commit:
        refresh_sales(
            commit,
            inputs_of(
                invoices=headers,
                invoice_lines=[make_line(1, 1, 1, 1), make_line(2, 2, 1, 1)],
            ),
            {},
        )
    assert rows(get_sales_load_results(store.snapshot())) == [
        ("invoice", 1, "loaded", None),
        ("invoice", 2, "duplicate_key", "invoice_id"),
        ("invoice_line", 1, "loaded", None),
        ("invoice_line", 2, "orphan", "invoice_id"),
    ]


def test_interrupted_stock_append_can_be_retried(spark, store, inputs_of):
    products_df = spark.range(1, 2).toDF("product_id")
    january = make_file_lines("01.txt", "1\t\t5", "1\t\t5")
    february = make_file_lines("02.txt", "9\t\t1", "1\t\t7")

    def append_batch(lines):
        with store.commit() as commit:
            append_stock(commit, inputs_of(stock_file=lines), products_df)

    append_batch(january)
    with pytest.raises(StoppedError), stop_at_commit(1):
        append_batch(january + february)
    append_batch(january + february)
    assert rows(store.read("stock"), "stock_id", "quantity") == [(1, 5), (2, 5), (3, 7)]
    assert rows(store.read("stock_rejects"), "file_name", "error_code") == [
        ("02.txt", "orphan")
    ]


def test_invalid_records_and_malformed_documents_are_quarantined(
    store, inputs_of, geography
):
    documents = [
        make_xml_export(
            "retail.xml",
            make_customer_xml(1),
            make_customer_xml(2),
            make_customer_xml("x"),
            make_customer_xml(3, code=7),
            make_customer_xml(4, name=None),
        ),
        make_xml_export(
            "wholesale.xml", make_customer_xml(2), root="clientesMayoristas"
        ),
        ("cut.xml", "2020-01-01 00:00:00", "<clientesMinoristas><cli"),
    ]
    with store.commit() as commit:
        refresh_clients(commit, inputs_of(customer_xml=documents), geography)

    assert rows(store.read("client"), "client_id") == [(1,)]
    assert rows(
        store.read("client_rejects"), "record.CUSTOMER_ID", "error_code", "document"
    ) == [
        (None, "malformed", "<clientesMinoristas><cli"),
        *[("2", "duplicate_key", None)] * 2,
        ("3", "orphan", None),
        ("4", "missing", None),
        ("x", "conversion", None),
    ]


def test_replayed_older_export_does_not_overwrite_newer_records(
    spark, store, geography
):
    older = make_xml_export(
        "old.xml",
        make_customer_xml(1, "Old"),
        make_customer_xml(2, "Kept"),
        make_customer_xml("x"),
        at="2020-01-01 00:00:00",
    )
    newer = make_xml_export(
        "new.xml",
        make_customer_xml(1, "Typo"),
        make_customer_xml(1, "New"),
        make_customer_xml(2, born="?"),
        at="2021-01-01 00:00:00",
    )
    for document in (newer, older, older):
        with store.commit() as commit:
            current_df = merge_clients(
                commit, make_df(spark, SCHEMAS["customer_xml"], [document]), geography
            )

    assert rows(current_df, "client_id", "client_name", "first_seen", "last_seen") == [
        (1, "New", datetime(2020, 1, 1), datetime(2021, 1, 1)),
        (2, "Kept", datetime(2020, 1, 1), datetime(2020, 1, 1)),
    ]
    assert rows(store.read(get_quarantine_name("client")), "file_name") == [
        ("new.xml",),
        ("old.xml",),
    ]


def test_late_arriving_export_is_merged_into_history_in_order(spark, store, geography):
    names_by_year = {2020: "Ana", 2022: "Ana", 2021: "Anna"}
    for year in (*names_by_year, 2021):
        document = make_xml_export(
            f"{year}.xml",
            make_customer_xml(1, names_by_year[year]),
            at=f"{year}-01-01 00:00:00",
        )
        with store.commit() as commit:
            history_df = merge_history(
                commit, make_df(spark, SCHEMAS["customer_xml"], [document]), geography
            )
    assert rows(
        history_df.selectExpr(
            "version", "client_name", "year(valid_from)", "year(valid_to)"
        )
    ) == [
        (1, "Ana", 2020, 2021),
        (2, "Anna", 2021, 2022),
        (3, "Ana", 2022, None),
    ]


def test_sales_by_residence_uses_address_as_of_invoice_date(spark, tmp_path):
    # The client data is synthetic.
    exports = [
        make_xml_export("a.xml", make_customer_xml(1)),
        make_xml_export(
            "b.xml", make_customer_xml(1, code=2000), at="2020-03-01 23:00:00"
        ),
    ]
    days = ["2019-12-31", "2020-02-29", "2020-03-01", None]
    data_dir = write_inputs(
        tmp_path,
        region_file=make_file_lines(
            "r.txt", b"North|N1|Alto|01000", b"South|S1|Bajo|02000"
        ),
        customer_xml=exports,
        invoices=[
            *(make_invoice(n, day, amount=5) for n, day in enumerate(days)),
            make_invoice(4, days[1], client=9, amount=5),
        ],
    )
    result_df = sales_by_residence(spark, data_dir)
    assert rows(
        result_df, "invoice_id", "placement", "version", "city", "moved_since"
    ) == [
        (0, "before_first", 1, "Alto", True),
        (1, "in_force", 1, "Alto", True),
        (2, "in_force", 2, "Bajo", False),
        (3, "unknown", None, None, None),
        (4, "unknown", None, None, None),
    ]
