"""Tests that update commands use a built warehouse's own tables and preserve their integrity. All people are fictional."""

import shutil
from datetime import date
from itertools import count

import pytest

from tallyhouse.cli import main
from tallyhouse.model import CLIENT, INVOICE
from tallyhouse.operators.screening import RejectedRowError
from tallyhouse.plans.reports.revenue import revenue_by_period
from tallyhouse.plans.stored import ARCHIVED_BEFORE
from tallyhouse.plans.warehouse.archive import get_row_locations
from tallyhouse.plans.warehouse.catalog import Warehouse
from tallyhouse.plans.warehouse.integrity import find_constraint_violations
from tallyhouse.plans.warehouse.maintenance import append_rows
from tallyhouse.plans.warehouse.updates import merge_duplicate_clients, settle_warehouse
from tallyhouse.sources.tables import TableStore
from tests.compare import rows
from tests.failures import StoppedError, stop_at_commit
from tests.inputs import (
    make_customer_xml,
    make_xml_export,
    make_file_lines,
    make_df,
    make_invoice,
    make_line,
    make_price,
    make_staff_file,
    write_inputs,
)

DAY = "2020-06-01"
FIRST_INPUTS = {
    "holiday_file": make_file_lines(
        "h.csv", '"DATE","HOLIDAY"', '"1-Jan","New Year"', '"29-Feb","Leap Day"'
    ),
    "region_file": make_file_lines("r.txt", b"North|N1|Alto|01000"),
    "product_file": make_file_lines("p.txt", "1|Cola|2 Liter", "2|Tonic|1 Liter"),
    "employee_file": make_staff_file("s.csv", "1;Eva;;4/3/2020;25/3/1990;Secondary;F"),
    "customer_xml": [
        make_xml_export(
            "c.xml", make_customer_xml(1, "Ana Ruiz"), make_customer_xml(2, "Anna Ruiz")
        )
    ],
    "prices": [make_price(1, 1, "2020-01-01", 10), make_price(2, 2, "2020-01-01", 1)],
    "discounts": [(1, DAY, None, 50, 100)],
    # Invoice 3 references a client that does not exist yet.
    "invoices": [make_invoice(n, DAY, client=n) for n in (1, 2, 3)],
    "invoice_lines": [
        make_line(1, 1, 1, 1),
        make_line(2, 2, 2, 2),
        make_line(3, 3, 1, 3),
    ],
}


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    build_dir = tmp_path_factory.mktemp("first_build")
    input_dir = write_inputs(build_dir / "inputs", **FIRST_INPUTS)
    main(
        [
            "build",
            "--database",
            build_dir.name,
            "--store",
            str(build_dir / "store"),
            "--inputs",
            input_dir,
        ]
    )
    return build_dir / "store"


@pytest.fixture
def run(first_build, store, tmp_path):
    """Return a function that runs a CLI command with the given input rows on a warehouse built from `FIRST_INPUTS`."""
    run_ids = count()

    def run_command(*args, **inputs):
        input_dir = write_inputs(tmp_path / str(next(run_ids)), **inputs)
        main([*args, "--store", store.root.location, "--inputs", input_dir])

    shutil.copytree(first_build, tmp_path / "store")
    Warehouse(store, tmp_path.name)
    return run_command


def read_invoice_totals(store):
    return dict(rows(store.read("invoice"), "invoice_id", "total_amount"))


def test_all_settlement_modes_validate_rows_and_reports_include_late_rows(
    spark, run, store
):
    for mode in ("whole", "stepwise"):
        run("settle", "--mode", mode, **FIRST_INPUTS)
        assert read_invoice_totals(store) == {1: 10, 2: 2}

    late_inputs = {
        "invoice_lines": [make_line(4, 1, 1, 9), make_line(1, 1, 1, 77)],
        "prices": [make_price(3, 2, "2020-05-01", 4)],
    }
    run("settle", "--mode", "increment", **FIRST_INPUTS | late_inputs)
    assert read_invoice_totals(store) == {1: 50, 2: 8}
    headers = [make_invoice(4, DAY), make_invoice(5, DAY)]
    lines = [make_line(5, 4, 1, 2), make_line(4, 1, 1, 9)]
    run("stream", "settlement", invoices=headers, invoice_lines=lines)
    assert read_invoice_totals(store) == {1: 50, 2: 8, 4: 20}

    assert rows(store.read("invoice_line_rejects"), "line_id", "error_code") == [
        (1, "duplicate_key"),
        (3, "orphan"),
    ]
    assert rows(
        revenue_by_period(spark, store.root.location).where("grain = 'year'"),
        "net_amount",
    ) == [(78,)]
    run("verify")


def test_retry_loads_invoice_of_new_client_and_merge_reassigns_it(
    spark, run, store, tmp_path
):
    newer_export = make_xml_export(
        "d.xml",
        make_customer_xml(3, "ana ruiz"),
        make_customer_xml(2, "Bea Sol"),
        at="2021-01-01 00:00:00",
    )
    older_export = make_xml_export(
        "b.xml", make_customer_xml(1, "Outdated"), at="2019-01-01 00:00:00"
    )
    run("append", "client", customer_xml=[newer_export, older_export])
    assert rows(spark.table(f"{tmp_path.name}.client"), "client_name") == [
        ("Ana Ruiz",),
        ("Bea Sol",),
        ("ana ruiz",),
    ]

    for command in ("retry", "merge-clients"):
        with pytest.raises(StoppedError), stop_at_commit(1):
            run(command)
        run(command)
    assert rows(store.read("invoice"), "invoice_id", "client_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert rows(store.read("merged_client")) == [(3, 1)] and rows(
        store.read("client"), "client_id"
    ) == [(1,), (2,)]
    assert (
        store.read("invoice_line").count() == 3
        and store.read("invoice_line_rejects").isEmpty()
    )
    run("verify")


def test_merging_clients_preserves_invoices_and_totals(spark, tmp_path):
    merged_df = merge_duplicate_clients(spark, write_inputs(tmp_path, **FIRST_INPUTS))
    assert rows(merged_df) == [(1, 1, True, 1, 2, 10, 12), (2, 1, False, 1, 0, 2, 0)]


def test_sales_in_new_years_extend_calendar_and_preserve_existing_date_keys(
    spark, run, store, tmp_path
):
    initial_days = rows(store.read("calendar"))
    # Invoice 5 is rejected, but the calendar is still extended to cover its year.
    batch = {
        "invoices": [
            make_invoice(4, "2021-01-02"),
            make_invoice(5, "2024-05-05", client=None),
        ]
    }
    with pytest.raises(StoppedError), stop_at_commit(1):
        run("append", "sales", **batch)
    assert rows(store.read("calendar")) == initial_days
    for _ in range(2):
        run(
            "settle",
            "--mode",
            "increment",
            **batch,
            invoice_lines=[make_line(4, 4, 1, 10)],
        )
    append_rows(
        Warehouse(store, tmp_path.name),
        INVOICE,
        make_df(spark, INVOICE.ddl, [make_invoice(6, "2019-07-01")[:-1]]),
    )

    calendar_df = spark.table(f"{tmp_path.name}.calendar")
    days = rows(calendar_df, "date_id", "calendar_date")
    assert rows(calendar_df)[:366] == initial_days and [key for key, _ in days] == list(
        range(1, 2193)
    )
    assert (days[366][1], days[1826][1], days[1827][1]) == (
        date(2021, 1, 1),
        date(2024, 12, 31),
        date(2019, 1, 1),
    )
    holidays = rows(
        calendar_df.where("is_holiday AND year(calendar_date) = 2024"),
        "holiday_name",
        "is_business_day",
    )
    assert holidays == [("Leap Day", False), ("New Year", False)]
    assert read_invoice_totals(store) == {1: 10, 2: 2, 4: 50, 6: None}
    run("verify")


def test_client_merge_persists_across_new_sales_replays_and_rebuild(
    spark, run, store, tmp_path
):
    run("merge-clients")
    newer_export = make_xml_export(
        "d.xml", make_customer_xml(2, "Renamed"), at="2021-01-01 00:00:00"
    )
    run("append", "client", customer_xml=[*FIRST_INPUTS["customer_xml"], newer_export])
    run(
        "settle",
        "--mode",
        "increment",
        invoices=[*FIRST_INPUTS["invoices"], make_invoice(4, DAY, client=2, amount=7)],
    )
    assert rows(store.read("client"), "client_id", "client_name") == [(1, "Ana Ruiz")]
    assert rows(store.read("invoice"), "invoice_id", "client_id") == [
        (1, 1),
        (2, 1),
        (4, 1),
    ]
    assert rows(store.read("invoice_rejects"), "invoice_id") == [(3,)]
    merged_client_df = make_df(
        spark, CLIENT.ddl, [(2, "Anna Ruiz", "1980-01-01", "retail", 1000)]
    )
    with pytest.raises(RejectedRowError, match="merged_id"):
        append_rows(Warehouse(store, tmp_path.name), CLIENT, merged_client_df)

    run("build", **FIRST_INPUTS)
    assert rows(store.read("client"), "client_id") == [(1,)]
    assert rows(store.read("invoice"), "client_id") == [(1,), (1,)]
    run("build", **FIRST_INPUTS | {"customer_xml": [newer_export]})
    assert (
        rows(store.read("invoice"), "invoice_id", "client_id") == [(2, 2)]
        and store.read("merged_client").isEmpty()
    )


def test_chained_merges_map_to_final_survivor_and_retry_resolves_merged_ids(
    spark, run, store
):
    run(
        "append",
        "client",
        customer_xml=[
            make_xml_export(
                "d.xml", make_customer_xml(3, "Bea Sol"), make_customer_xml(4, "Cruz")
            )
        ],
    )
    with pytest.raises(RejectedRowError, match="no client 9"):
        run("merge-clients", "--pair", "3", "9")
    run("merge-clients", "--pair", "3", "2", "--pair", "4", "3")
    run("merge-clients", "--pair", "4", "1")
    assert rows(store.read("merged_client")) == [(2, 1), (3, 1), (4, 1)]
    run("retry")
    assert rows(store.read("invoice"), "invoice_id", "client_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]

    with store.commit() as commit:
        commit.append(
            "merged_client",
            make_df(spark, "client_id bigint, survivor_id bigint", [(5, 2)]),
        )
    assert rows(find_constraint_violations(store.snapshot())) == [
        ("merged_client", 5, "orphan", "survivor_id")
    ]


def test_archive_recovers_from_interruption_and_retains_rows_needed_by_later_sales(
    spark, run, store, tmp_path
):
    prices = [
        make_price(3, 1, "2020-09-01", 4),
        make_price(4, 1, "2020-09-01", 5),
        make_price(5, 1, "2021-01-01", 6),
    ]
    run(
        *("settle", "--mode", "increment"),
        prices=[*prices, make_price(6, 2, "2021-01-02", 3)],
        discounts=[
            (2, DAY, "2020-12-31", 10, 999),
            (3, DAY, "2020-12-31", 25, 999),
            (4, DAY, "2021-01-01", 1, 999),
        ],
        invoices=[make_invoice(4, "2021-01-01", discount=3)],
        invoice_lines=[make_line(4, 4, 1, 1), make_line(5, 4, 2, 2)],
    )
    archive = TableStore(spark, str(tmp_path / "archive"))
    with pytest.raises(StoppedError), stop_at_commit(2):
        run("archive", "2021-01-01", archive.root.location)
    assert read_invoice_totals(store) == {1: 10, 2: 2, 4: 6}
    run("archive", "2020-07-01", archive.root.location)

    locations_df = get_row_locations(store.snapshot(), archive.snapshot())
    archived_keys = {
        "discount": [2],
        "invoice": [1, 2],
        "invoice_line": [1, 2],
        "price": [1, 3, 4],
    }
    retained_keys = {
        "discount": [1, 3, 4],
        "invoice": [4],
        "invoice_line": [4, 5],
        "price": [2, 5, 6],
    }
    keys_by_location = {"archive": archived_keys, "warehouse": retained_keys}
    expected = [
        (location, name, key)
        for location, tables in keys_by_location.items()
        for name, keys in tables.items()
        for key in keys
    ]
    assert rows(locations_df, "place", "table_name", "row_id") == expected

    run("append", "sales", invoices=FIRST_INPUTS["invoices"][:1])
    run("settle")
    assert (read_invoice_totals(store), read_invoice_totals(archive)) == (
        {4: 6},
        {1: 10, 2: 2},
    )
    assert rows(store.read("invoice_rejects"), "invoice_id", "error_code") == [
        (1, "archived"),
        (3, "orphan"),
    ]
    with pytest.raises(ValueError, match="cannot serve as an archive"):
        run("archive", "2022-01-01", store.root.location)
    run("verify")


def test_restore_remaps_merged_clients_and_loads_sales_rejected_as_archived(
    spark, run, store, tmp_path
):
    archive = TableStore(spark, str(tmp_path / "archive"))
    run("append", "sales", prices=[make_price(3, 1, "2020-09-01", 4)])
    run("archive", "2021-01-01", archive.root.location)
    run("merge-clients", "--pair", "1", "2")
    # Invoice 1 is replayed, and invoice 4 arrives late.
    late_inputs = {
        "invoices": [make_invoice(1, DAY), make_invoice(4, DAY)],
        "invoice_lines": [make_line(1, 1, 1, 1), make_line(4, 4, 1, 20)],
    }
    run("append", "sales", **late_inputs)
    with pytest.raises(StoppedError), stop_at_commit(2):
        run("restore", DAY, archive.root.location)
    assert read_invoice_totals(archive) == {1: 10, 2: 2}
    run("restore", DAY, archive.root.location)

    assert (
        rows(
            get_row_locations(store.snapshot(), archive.snapshot()).where(
                "place = 'archive'"
            )
        )
        == []
    )
    restored_invoices = rows(
        store.read("invoice"), "invoice_id", "client_id", "total_amount"
    )
    assert restored_invoices == [(1, 1, 10), (2, 1, 2), (4, 1, None)]
    assert rows(store.read("invoice_rejects"), "invoice_id") == [(3,)]
    run("settle")
    assert read_invoice_totals(store) == {1: 10, 2: 2, 4: 100}
    run("verify")


def test_restore_fails_without_changes_when_out_of_order_or_on_key_conflict(
    spark, run, store, tmp_path
):
    older_archive = str(tmp_path / "older")
    newer_archive = str(tmp_path / "newer")
    with pytest.raises(ValueError, match="no archived sales"):
        run("restore", DAY, older_archive)
    run("archive", "2020-07-01", older_archive)
    run("archive", "2020-08-01", newer_archive)
    with pytest.raises(ValueError, match="since 2020-07-01 first"):
        run("restore", DAY, older_archive)
    run("restore", DAY, newer_archive)
    assert store.snapshot().notes[ARCHIVED_BEFORE] == "2020-07-01"

    run("append", "sales", invoices=[make_invoice(2, "2020-12-01", amount=5)])
    version = store.snapshot().version
    with pytest.raises(RejectedRowError, match="invoice 2 cannot return"):
        run("restore", DAY, older_archive)
    assert store.snapshot().version == version and read_invoice_totals(
        TableStore(spark, older_archive)
    ) == {1: 10, 2: 2}


def test_settling_late_rows_matches_hand_calculated_values(spark, tmp_path):
    late_ts = "2024-07-01 00:00:00"
    extra_inputs = {
        "invoices": [
            make_invoice(4, DAY),
            make_invoice(5, "2024-07-01", amount=200, at=late_ts),
        ],
        "invoice_lines": [
            make_line(4, 1, 1, 9, late_ts),
            make_line(5, 4, 1, 1, late_ts),
        ],
        "prices": [make_price(3, 2, "2020-05-01", 4, late_ts)],
    }
    input_dir = write_inputs(
        tmp_path,
        **{
            name: initial_rows + extra_inputs.get(name, [])
            for name, initial_rows in FIRST_INPUTS.items()
        },
    )
    assert rows(settle_warehouse(spark, input_dir)) == [
        (1, 100, 1, 50, 50, 10, 2, 1),
        (2, 8, None, None, 8, 2, 1, 0),
        (5, 200, 1, 100, 100, None, 0, 1),
    ]
