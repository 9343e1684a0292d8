"""Streaming tests with manually fed batches, covering out-of-order rows, redelivery and mid-batch failures."""

from datetime import date
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import SCHEMAS, Inputs
from tallyhouse.sources.tables import get_quarantine_name
from tallyhouse.streaming import invoices, matching, products
from tests.compare import rows
from tests.failures import StoppedError, stop_at_commit
from tests.inputs import (
    make_arrow_table,
    make_file_lines,
    make_invoice,
    make_line,
    make_price,
    write_inputs,
)

DAY = "2020-01-01"


@pytest.fixture
def feed(spark, store, tmp_path):
    """`feed(job)` returns a function that writes source rows and restarts the job to process all available data."""
    static_tables = {
        "invoices": [make_invoice(1, DAY), make_invoice(2, "2020-03-01")],
        "prices": [make_price(1, 1, DAY, 10)],
    }
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "static", discounts=[(1, DAY, None, 50, 100)], **static_tables
        ),
    )
    file_counter = count()

    def make_runner(make_job):
        job = make_job(inputs)
        source_dirs = {name: tmp_path / f"{name}.parquet" for name in job.sources}
        for source_dir in source_dirs.values():
            source_dir.mkdir()

        def run_batch(**rows_by_source):
            for name, new_rows in rows_by_source.items():
                pq.write_table(
                    make_arrow_table(SCHEMAS[name], new_rows),
                    source_dirs[name] / f"{next(file_counter)}.parquet",
                )
            job.start(inputs.relocated(**source_dirs), store).awaitTermination()
            # Each partition has exactly one folder, regardless of how many batches have run.
            for table in store.snapshot().state["tables"].values():
                assert len(
                    {folder.partition("/part=")[2] for folder in table["folders"]}
                ) == len(table["folders"])

        return run_batch

    return make_runner


def test_late_arriving_return_revokes_provisional_discount(feed, store):
    run_batch = feed(invoices.settlement_job)
    run_batch(invoice_lines=[make_line(1, 1, 1, 10)])
    assert store.read("invoice").isEmpty()
    run_batch(invoices=[make_invoice(1, DAY)], invoice_lines=[make_line(1, 1, 1, 10)])
    assert rows(store.read("invoice"), "amount", "discount_id", "total_amount") == [
        (100, 1, 50)
    ]
    run_batch(invoices=[make_invoice(1, DAY)], invoice_lines=[make_line(2, 1, 1, -1)])
    assert rows(store.read("invoice"), "amount", "discount_id", "total_amount") == [
        (90, None, 90)
    ]


def test_intake_deduplicates_redelivered_headers(feed, store):
    run_batch = feed(invoices.intake_job)
    run_batch(invoices=[make_invoice(1, DAY), make_invoice(1, DAY)])
    run_batch(invoices=[make_invoice(1, DAY), make_invoice(2, None)])
    assert rows(invoices.read_intake_outcomes(store), "invoice_id", "outcome") == [
        (1, "orphan"),
        (2, "missing"),
    ]


def test_lines_are_counted_exactly_once_when_job_fails_before_or_after_commit(
    feed, store
):
    run_batch = feed(products.daily_sales_job)
    original_create_text = Folder.create_text

    def commit_then_fail(*args):
        original_create_text(*args)
        raise StoppedError

    with pytest.raises(StreamingQueryException), stop_at_commit(1):
        run_batch(invoice_lines=[make_line(1, 1, 1, 3), make_line(2, 2, 1, 1)])
    with pytest.raises(StreamingQueryException), patch.object(
        Folder, "create_text", commit_then_fail
    ):
        run_batch()
    march_partition = store.snapshot().locations(products.DAILY_SALES_TABLE)[1]
    run_batch(invoice_lines=[make_line(1, 1, 1, 3), make_line(3, 1, 1, 4)])

    totals = rows(
        store.read(products.DAILY_SALES_TABLE),
        "invoice_date",
        "n_lines",
        "gross_amount",
    )
    assert totals == [(date(2020, 1, 1), 2, 70), (date(2020, 3, 1), 1, 10)]
    assert march_partition in store.snapshot().locations(products.DAILY_SALES_TABLE)


def test_backdated_price_does_not_overwrite_latest_price(feed, store):
    run_batch = feed(products.latest_prices_job)
    run_batch(prices=[make_price(1, 1, "2020-06-01", 5), make_price(2, 2, DAY, 1)])
    run_batch(prices=[make_price(3, 1, DAY, 9, at="2020-07-01 00:00:00")])
    latest_prices = rows(
        store.read(products.LATEST_PRICES_TABLE),
        "product_id",
        "unit_price",
        "n_prices",
        "n_backdated",
    )
    assert latest_prices == [(1, 5, 2, 1), (2, 1, 1, 0)]


def test_matching_uses_event_time_regardless_of_arrival_time(feed, store):
    run_batch = feed(matching.matching_job)
    june_ts = "2020-06-01 00:00:00"
    early_line = make_line(1, 1, 1, 1)
    run_batch(
        invoices=[make_invoice(2, DAY), make_invoice(3, DAY, at=june_ts)],
        invoice_lines=[early_line, make_line(4, 4, 1, 1, june_ts)],
    )
    run_batch(
        invoices=[make_invoice(1, DAY, at="2020-01-01 12:00:09")],
        invoice_lines=[early_line, make_line(2, 2, 1, 1, june_ts)],
    )

    expected_at_cutoff = [
        (1, 1, "matched", -9),
        (2, None, "header_alone", None),
        (2, 2, "line_alone", None),
    ]
    assert (
        rows(matching.finalize_matching(store, complete_through=june_ts))
        == expected_at_cutoff
    )
    expected_final = [
        *expected_at_cutoff,
        (3, None, "header_alone", None),
        (4, 4, "line_alone", None),
    ]
    assert rows(matching.finalize_matching(store)) == expected_final
    assert rows(matching.finalize_matching(store)) == expected_final


def test_stock_text_files_are_ingested_once_on_arrival(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    static_dir = write_inputs(
        tmp_path / "static", product_file=make_file_lines("p.txt", "1|Tonic|")
    )
    inputs = Inputs(spark, static_dir, stock_file=landing_dir)
    job = products.weekly_stock_job(inputs)
    # The malformed line is synthetic test data.
    files = {
        "01.txt": "1\t01/06/2020 12:00:00 a.m.\t5\r\nbroken\r\n",
        "02.txt": "1\t01/12/2020 11:59:59 p.m.\t7",
    }
    for name, text in files.items():
        (landing_dir / name).write_bytes(text.encode())
        job.start(inputs, store).awaitTermination()

    weekly_stock = rows(
        store.read(products.WEEKLY_STOCK_TABLE),
        "week_start",
        "n_records",
        "total_quantity",
    )
    assert weekly_stock == [(date(2020, 1, 6), 2, 12)]
    assert rows(
        store.read(get_quarantine_name(products.WEEKLY_STOCK_TABLE)), "raw_line"
    ) == [("broken",)]
