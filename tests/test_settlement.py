"""Tests for settlement, using a small dataset with hand-calculated expected results."""

from datetime import date
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameReader

from tallyhouse.model import Sales
from tallyhouse.plans.reports.discounts import discount_rule_cost
from tallyhouse.plans.settlement import incremental, restatement, rule_changes, steps
from tallyhouse.plans.settlement.pricing import gross_amounts, invoice_amounts
from tallyhouse.plans.settlement.settle import (
    SETTLED_COLUMNS,
    run_settlement,
    settle,
    settle_invoices,
)
from tallyhouse.plans.settlement.views import register_views
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import TableStore
from tests.compare import get_physical_plan, rows
from tests.failures import StoppedError, stop_at_commit
from tests.inputs import (
    INVOICE_BYTES,
    make_invoice,
    make_line,
    make_price,
    write_inputs,
)

PRICES = [
    make_price(1, 1, "2020-01-10", 10),
    make_price(2, 1, "2020-02-01", 12),
    make_price(3, 2, "2020-01-20", 5),
    make_price(4, 3, "2020-01-10", 2),
    make_price(5, 3, "2020-01-10", 3),
]
DISCOUNTS = [
    (1, "2020-01-01", "2020-01-31", 10, 100),
    (2, "2020-02-01", None, 5, 50),
    (3, "2020-02-01", "2020-02-29", 20, 200),
    (4, "2020-02-15", "2020-02-29", 20, 200),
    (5, "2020-01-01", None, None, 0),
    (6, "2020-01-01", None, 90, None),
]
# Each case holds the invoice header, its (product, quantity) lines, and the expected settled values (None if purged).
CASES = {
    "before any price": (make_invoice(1, "2020-01-05"), [(1, 3)], None),
    "no lines": (make_invoice(2, "2020-01-15"), [], None),
    "price date and threshold are inclusive": (
        make_invoice(3, "2020-01-10"),
        [(1, 10)],
        (100, 1, 90, 90),
    ),
    "partly priced": (
        make_invoice(4, "2020-01-15"),
        [(1, 2), (2, 100)],
        (20, None, None, 20),
    ),
    "end date is inclusive": (
        make_invoice(5, "2020-01-31"),
        [(1, 10), (2, 4)],
        (120, 1, 108, 108),
    ),
    "best of two rules": (make_invoice(6, "2020-02-01"), [(1, 20)], (240, 3, 192, 192)),
    "the lower id wins a tie": (
        make_invoice(7, "2020-02-20"),
        [(1, 25)],
        (300, 3, 240, 240),
    ),
    "open end": (
        make_invoice(8, "2020-06-01", amount=1, discount=6),
        [(1, 25)],
        (300, 2, 285, 285),
    ),
    "same-day prices both count": (
        make_invoice(9, "2020-01-15"),
        [(3, 4)],
        (20, None, None, 20),
    ),
    "an incoming amount survives": (
        make_invoice(10, "2020-06-01", amount=80),
        [],
        (80, 2, 76, 76),
    ),
    "an incoming discount survives": (
        make_invoice(11, "2020-06-01", discount=3),
        [(2, 2)],
        (10, 3, 8, 8),
    ),
    "a rule without a percentage": (
        make_invoice(12, None, amount=7, discount=5, discounted=1),
        [],
        (7, 5, None, 7),
    ),
    "an unknown rule": (
        make_invoice(13, None, amount=7, discount=99, discounted=1),
        [],
        (7, 99, 1, 1),
    ),
}
HEADERS = [header for header, _, _ in CASES.values()]
LINES = [
    make_line(header[0] * 10 + n, header[0], *item)
    for header, items, _ in CASES.values()
    for n, item in enumerate(items)
]
EXPECTED_SETTLED = [
    (header[0], *settled_values)
    for header, _, settled_values in CASES.values()
    if settled_values
]
REMAINING_LINES = [row[:4] for row in LINES if row[1] != 1]


@pytest.fixture
def example(spark, tmp_path):
    """Return an Inputs factory using the sample prices and rules. By default, every invoice and line appears twice."""

    def make_inputs(
        name: str = "all",
        headers=HEADERS * 2,
        lines=LINES * 2,
        prices=PRICES,
        **extra_tables,
    ) -> Inputs:
        tables = {
            "invoices": headers,
            "invoice_lines": lines,
            "prices": prices,
            "discounts": DISCOUNTS,
        }
        return Inputs(spark, write_inputs(tmp_path / name, **tables, **extra_tables))

    return make_inputs


def collect_settled_values(invoices_df):
    return rows(invoices_df, "invoice_id", *SETTLED_COLUMNS)


def assert_settled(store):
    assert collect_settled_values(store.read("invoice")) == EXPECTED_SETTLED
    assert rows(store.read("invoice_line")) == REMAINING_LINES


def test_settlement_writes_both_tables_and_is_idempotent(example, store):
    inputs = example()
    run_settlement(inputs, store)
    assert_settled(store)

    get_locations = store.snapshot().locations
    run_settlement(
        inputs.relocated(
            invoices=get_locations("invoice")[0],
            invoice_lines=get_locations("invoice_line")[0],
        ),
        store,
    )
    assert_settled(store)


def test_failed_step_is_not_committed_and_restart_resumes_from_store(
    spark, example, store
):
    with pytest.raises(StoppedError), stop_at_commit(4):
        steps.run_stepwise_settlement(example(), store)
    assert store.read("invoice").count() == len(HEADERS)
    assert rows(store.read("invoice_line")) == REMAINING_LINES

    log_df = steps.run_stepwise_settlement(
        Inputs(spark), TableStore(spark, store.root.location)
    )
    log_rows = rows(log_df, "step", "attempt", "rows_affected")
    assert log_rows == [
        (1, 1, 8),
        (2, 1, 1),
        (3, 2, 2),
        (4, 2, 6),
        (5, 2, 8),
        (6, 2, 11),
    ]
    assert_settled(store)


def test_best_discounts_view_keeps_ties(spark, example):
    sales = example().sales()
    register_views(sales._replace(invoices=settle(sales)))
    assert rows(
        spark.sql("SELECT discount_id FROM best_discounts WHERE invoice_id = 7")
    ) == [(3,), (4,)]


def test_incremental_batches_match_full_settlement_and_skip_unaffected_partitions(
    spark, example, tmp_path
):
    store = TableStore(spark, str(tmp_path / "store"), range_bytes=INVOICE_BYTES)
    high_id_invoice = make_invoice(5 * 2**20, None, amount=1)
    first_batch = example("first", [high_id_invoice, *HEADERS[::2]], LINES[::2])
    second_batch = example("second", HEADERS[1::2], LINES[1:])
    incremental.run_increment(first_batch, store)
    unaffected_partition = store.snapshot().locations("invoice")[-1]

    for _ in range(2):
        assert collect_settled_values(
            incremental.run_increment(second_batch, store)
        ) == [*EXPECTED_SETTLED, (high_id_invoice[0], 1, None, None, 1)]
        assert unaffected_partition in store.snapshot().locations("invoice")


def test_late_arriving_line_updates_output_of_full_settlement(example, store):
    run_settlement(example(), store)
    settled_df = incremental.run_increment(
        example("late", [], [make_line(999, 4, 1, 8)]), store
    )
    assert collect_settled_values(settled_df) == [
        (4, 100, 1, 90, 90) if row[0] == 4 else row for row in EXPECTED_SETTLED
    ]
    assert rows(store.read("invoice_line")) == [*REMAINING_LINES, (999, 4, 1, 8)]


def test_batch_io_does_not_grow_with_history_size(spark, example, tmp_path):
    def count_processed_rows(history_size: int) -> int:
        store = TableStore(
            spark,
            str(tmp_path / f"store{history_size}"),
            range_bytes=100 * INVOICE_BYTES,
        )
        headers, lines = zip(
            *(
                (make_invoice(n, "2020-06-01"), make_line(n, n, 1, 1))
                for n in range(history_size)
            )
        )
        incremental.run_increment(
            example(f"history{history_size}", headers, lines), store
        )
        batch = example(
            "batch",
            [make_invoice(10**6, "2020-06-01")],
            [make_line(10**6, 10**6, 1, 1), make_line(10**6 + 1, 150, 1, 1)],
        )
        # All written data is read back, so tracking reads also captures writes.
        with patch.object(
            DataFrameReader,
            "parquet",
            autospec=True,
            side_effect=DataFrameReader.parquet,
        ) as parquet_spy:
            with store.commit() as commit:
                incremental.merge_batch(commit, batch.sales())
        folders = {
            path
            for call in parquet_spy.call_args_list
            for path in call.args[1:]
            if store.root.location in path
        }
        return sum(
            ds.dataset(folder.removeprefix("file:")).count_rows() for folder in folders
        )

    assert 0 < count_processed_rows(300) == count_processed_rows(3000) < 700


def test_withdrawn_rule_is_fully_reverted_and_stale_change_is_ignored(example, store):
    def make_rule_change(change_id: int, pct: int | None) -> Inputs:
        change_record = (
            change_id,
            7,
            "2020-06-01",
            None,
            pct,
            0,
            f"2021-0{change_id}-01 00:00:00",
        )
        return example(f"change{change_id}", discount_changes=[change_record])

    incremental.run_increment(example(), store)
    adjustments_df = rule_changes.run_rule_changes(make_rule_change(1, 50), store)
    assert rows(adjustments_df, "invoice_id", "old_discount_id", "difference") == [
        (8, 2, -135),
        (10, 2, -36),
        (11, 3, -3),
    ]
    assert rule_changes.run_rule_changes(make_rule_change(3, None), store).count() == 3
    assert rule_changes.run_rule_changes(make_rule_change(2, 60), store).isEmpty()
    assert_settled(store)


def test_backdated_price_restates_only_affected_invoices_exactly_once(example, store):
    inputs = example(
        prices=[*PRICES, make_price(6, 1, "2020-01-01", 7, at="2020-03-01 00:00:00")]
    )
    restatement.close_books(inputs, store, "2020-03-01")
    closed_amounts = rows(
        store.read(restatement.CLOSED_AMOUNTS), "invoice_id", "amount"
    )

    assert rows(restatement.run_restatement(inputs, store)) == [
        (1, date(2020, 1, 5), None, 21, 21)
    ]
    assert rows(restatement.run_restatement(inputs, store)) == []
    assert rows(store.read(restatement.CLOSED_AMOUNTS), "invoice_id", "amount") == [
        (1, 21),
        *closed_amounts[1:],
    ]


def test_skewed_invoice_uses_skew_join_and_sums_correctly(spark, at_scale):
    start_date_expr = "DATE '2020-01-01'"
    invoices_df = spark.range(10_000).selectExpr(
        "id AS invoice_id", f"{start_date_expr} + int(id % 900) AS invoice_date"
    )
    lines_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id DIV 8) AS invoice_id",
        "pmod(xxhash64(id), 5000) AS product_id",
        "2 AS quantity",
    )
    prices_df = spark.range(5000).selectExpr(
        "id AS product_id", f"{start_date_expr} AS effective_date", "1.50 AS unit_price"
    )
    amounts_df = gross_amounts(
        Sales(invoices_df.dropDuplicates(["invoice_id"]), lines_df, prices_df, None)
    )
    assert dict(amounts_df.collect())[0] == 3 * 40_004
    assert "skew=true" in get_physical_plan(amounts_df)


def test_pricing_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(invoice_amounts(spark, small_dir))
    assert "recorded_at" not in plan and "client_id" not in plan
    assert "IsNotNull(quantity)" in plan and "IsNotNull(unit_price)" in plan
