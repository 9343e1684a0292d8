"""Jobs that store sales shuffle full invoice line rows only for pricing or storage layout, never for an id lookup."""

import re
from contextlib import ExitStack
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.model import CLIENT, DISCOUNT, INVOICE_LINE
from tallyhouse.plans.loads.sales import append_sales, refresh_sales
from tallyhouse.plans.settlement import (
    incremental,
    rule_changes,
    settle,
    steps,
    timeline,
    views,
)
from tallyhouse.plans.settlement.settle import settle_stored
from tallyhouse.plans.warehouse import archive, maintenance, periods, updates
from tallyhouse.plans.warehouse.catalog import Warehouse
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import Scratch, switched_on
from tallyhouse.sources.tables import TableStore
from tallyhouse.streaming import invoices, matching, products
from tests.compare import get_physical_plan, rows, written_plans
from tests.inputs import make_invoice, make_line, make_price, write_inputs

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def inputs(spark, tmp_path):
    """Three invoices from different years, with two lines each. The first has no price, so settlement purges it."""
    headers = [
        make_invoice(n, f"{year}-06-01") for n, year in enumerate((2021, 2022, 2024))
    ]
    lines = [make_line(n, n // 2, 1, 1) for n in range(6)]
    prices = [make_price(1, 1, "2022-01-01", 2)]
    return Inputs(
        spark,
        write_inputs(
            tmp_path / "in", invoices=headers, invoice_lines=lines, prices=prices
        ),
    )


@pytest.fixture
def loaded(inputs, store):
    with store.commit() as commit:
        refresh_sales(commit, inputs, {})
    return store


@pytest.fixture
def ranged(spark, tmp_path):
    """A store with 300 invoices and 600 lines in several range partitions. The last 50 invoices are in a later year."""
    headers = [
        make_invoice(n, "2022-06-01" if n < 250 else "2024-06-01") for n in range(300)
    ]
    lines = [make_line(n, n // 2, 1, 1) for n in range(600)]
    prices = [make_price(1, 1, "2022-01-01", 2)]
    data_dir = write_inputs(
        tmp_path / "many", invoices=headers, invoice_lines=lines, prices=prices
    )
    store = TableStore(spark, str(tmp_path / "ranged"), range_bytes=6000)
    with store.commit() as commit:
        refresh_sales(commit, Inputs(spark, data_dir), {})
    return store


def find_shuffle_joins(plans, join_types="LeftSemi|LeftAnti"):
    return re.findall(
        rf"(?:SortMerge|ShuffledHash)Join \[(?:_key_)?(?:invoice|line)_id.*, (?:{join_types})",
        "".join(plans),
    )


def find_line_id_aggregations(plans):
    """Return the aggregations keyed on line_id, excluding those over rows with a null line_id."""
    aggregations = re.findall(
        r"Aggregate\(keys?=\[[^\]]*line_id.*?FileScan[^\n]*", "".join(plans), re.DOTALL
    )
    return [
        aggregation
        for aggregation in aggregations
        if "isnull(line_id" not in aggregation
    ]


def test_load_validates_lines_without_shuffle(inputs, store):
    with written_plans() as plans, store.commit() as commit:
        refresh_sales(commit, inputs, {})
    assert store.read("invoice_line").count() == 6
    assert not find_line_id_aggregations(plans) and not find_shuffle_joins(
        plans, "LeftOuter"
    )


def test_lines_are_batched_by_year_without_shuffle(spark, inputs):
    with written_plans() as plans, Scratch(spark) as scratch:
        batches = updates._batches_by_year(inputs, 2022, 2023, scratch)
        line_ids = [
            rows(Inputs(spark, **batch).read("invoice_lines"), "line_id")
            for batch in batches
        ]
    assert line_ids == [
        [(2,), (3,)],
        [(4,), (5,)],
        [(0,), (1,)],
    ] and not find_shuffle_joins(plans, "LeftOuter")


def test_incremental_settlement_selects_lines_without_shuffle(inputs, store):
    with written_plans() as plans:
        settled_df = incremental.run_increment(inputs, store)
    assert rows(settled_df, "invoice_id", "amount") == [(1, 4), (2, 4)]
    assert not find_line_id_aggregations(plans) and not find_shuffle_joins(plans)


def test_micro_batch_shuffles_only_duplicate_lines(inputs, store):
    with written_plans() as plans, store.commit() as commit:
        invoices.settlement_job(inputs).apply(
            commit, inputs.read("invoices"), inputs.read("invoice_lines")
        )
    assert store.read("invoice_line").count() == 4 and not find_line_id_aggregations(
        plans
    )


def test_archive_selects_and_deletes_lines_without_shuffle(loaded, tmp_path):
    with written_plans() as plans:
        archived = archive.run_archive(
            Warehouse(loaded, "archived_in_place"),
            "2023-01-01",
            str(tmp_path / "archive"),
        )
    assert (
        rows(loaded.read("invoice_line"), "line_id") == [(4,), (5,)]
        and archived.read("invoice_line").count() == 4
    )
    assert not find_shuffle_joins(plans)


def test_settle_stored_purges_lines_without_shuffle(loaded):
    with written_plans() as plans, loaded.commit() as commit:
        settle_stored(commit)
    assert loaded.read("invoice_line").count() == 4 and not find_shuffle_joins(plans)


def test_restatement_selects_invoices_without_shuffle(spark, tmp_path):
    change = (1, 7, "2020-01-01", None, 50, 0, "2025-01-01 00:00:00")
    data_dir = write_inputs(
        tmp_path,
        invoices=[make_invoice(1, "2020-06-01", amount=8)],
        discount_changes=[change],
    )
    with written_plans() as plans:
        restated_df = rule_changes.restate_discounts(spark, data_dir)
    assert rows(restated_df, "invoice_id", "difference") == [
        (1, -4)
    ] and not find_shuffle_joins(plans)


def test_clear_counts_blocking_rows_without_shuffle(loaded):
    with written_plans() as plans:
        log_df = maintenance.run_clear(
            Warehouse(loaded, "cleared_in_place"), ["invoice"]
        )
    assert rows(log_df.where("blocking_rows > 0"), "table_name", "blocking_rows") == [
        ("invoice_line", 6)
    ]
    assert not find_shuffle_joins(plans, "LeftOuter")


def test_period_close_does_not_aggregate_by_line_id(inputs, store):
    with written_plans() as plans:
        periods.run_close(inputs, Warehouse(store, "closed_in_place"), "2024-06")
    assert rows(store.read("posting"), "invoice_id", "total_posted") == [(1, 4), (2, 4)]
    assert not find_line_id_aggregations(plans)


def test_period_close_scales_partitions_with_invoice_count(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(timeline, "INVOICES_PER_TASK", 2)
    data_dir = write_inputs(
        tmp_path / "many",
        invoices=[make_invoice(n, "2020-01-01", amount=1) for n in range(21)],
    )
    with written_plans() as plans:
        periods.run_close(
            Inputs(spark, data_dir), Warehouse(store, "closed_in_parts"), "2020-01"
        )
    assert store.read("posting").count() == 21 and re.search(
        r"partitioning\(invoice_id#\d+L, 11\)", "".join(plans)
    )


def test_daily_sales_detects_new_lines_without_shuffle(inputs, store):
    with written_plans() as plans, store.commit() as commit:
        for max_id in (2, 5):
            products.daily_sales_job(inputs).apply(
                commit, inputs.read("invoice_lines").where(f"line_id <= {max_id}")
            )
    assert rows(store.read(products.DAILY_SALES_TABLE), "n_lines") == [(2,)] * 3
    assert not find_line_id_aggregations(plans) and not find_shuffle_joins(plans)


def test_view_deduplication_shuffles_only_duplicate_lines(spark, inputs, tmp_path):
    with written_plans() as plans:
        result_df = views.warehouse_views(spark, str(tmp_path / "in"))
    assert not find_line_id_aggregations([*plans, get_physical_plan(result_df)])
    assert rows(result_df, "invoice_id", "line_amount") == [(1, 4), (2, 4)]


def test_matching_does_not_rewrite_reported_lines(inputs, store):
    job = matching.matching_job(inputs)
    headers_df = inputs.read("invoices")
    lines_df = inputs.read("invoice_lines")
    with store.commit() as commit:
        job.apply(commit, headers_df, lines_df.where("line_id <= 2"))
        initial_folders = set(commit.folders(matching.MATCHES_TABLE))
        job.apply(commit, headers_df, lines_df)
    assert initial_folders < set(commit.folders(matching.MATCHES_TABLE))
    assert rows(store.read(matching.MATCHES_TABLE), "line_id") == list(zip(range(6)))


def test_stepwise_settlement_writes_and_deletes_lines_without_shuffle(inputs, store):
    with written_plans() as plans:
        steps.run_stepwise_settlement(inputs, store, stop_after=2)
    assert store.read("invoice_line").count() == 4
    assert not find_line_id_aggregations(plans) and not find_shuffle_joins(plans)


def test_append_validates_new_lines_without_shuffle(spark, loaded, tmp_path):
    late_inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "late",
            invoice_lines=[make_line(n, 1, 1, 1) for n in range(6, 11)],
        ),
    )
    with written_plans() as plans, loaded.commit() as commit:
        append_sales(commit, {INVOICE_LINE: late_inputs.read("invoice_lines")})
    assert loaded.read("invoice_line").count() == 11
    assert not find_line_id_aggregations(plans) and not find_shuffle_joins(
        plans, "LeftAnti|LeftOuter"
    )


def test_multi_partition_archive_is_written_once(ranged, tmp_path):
    archived = archive.run_archive(
        Warehouse(ranged, "archived_once"), "2023-01-01", str(tmp_path / "archive")
    ).snapshot()
    assert rows(archived.read("invoice_line"), "line_id") == list(zip(range(500)))
    assert len(archived.folders("invoice_line")) > 1
    assert not [
        location
        for location in archived.superseded_locations()
        if "/archive/invoice" in location
    ]


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    with ExitStack() as stack:
        with switched_on(spark, conf_key, on="16m", off=original_value):
            stack.enter_context(
                switched_on(spark, conf_key, on="16m", off=original_value)
            )
        assert spark.conf.get(conf_key) == "16m"
    assert spark.conf.get(conf_key) == original_value


def test_settlement_rerun_rewrites_only_partitions_with_changed_lines(
    spark, ranged, tmp_path
):
    late_dir = write_inputs(
        tmp_path / "late",
        invoices=[make_invoice(300, "2021-06-01")],
        invoice_lines=[make_line(600, 300, 1, 1)],
    )
    with ranged.commit() as commit:
        settle_stored(commit)
        settled_folders = set(commit.folders("invoice_line"))
        append_sales(commit, Inputs(spark, late_dir).extracts())
        assert commit.read("invoice_line").count() == 601
        settle_stored(commit)
    assert (
        len(settled_folders) > 1
        and set(ranged.snapshot().folders("invoice_line")) == settled_folders
    )
    assert rows(ranged.read("invoice_line"), "line_id") == list(zip(range(600)))


def test_lines_are_bucketed_without_shuffle_when_files_are_large_enough(
    spark, inputs, tmp_path
):
    store = TableStore(spark, str(tmp_path / "filled"), range_bytes=4 << 20)
    lines_df = (
        spark.range(0, 60_000, 1, 6)
        .selectExpr("id", "id DIV 2", "1L", "1")
        .toDF(*INVOICE_LINE.columns)
    )
    with store.commit() as commit, switched_on(
        spark, "spark.sql.files.minPartitionNum", on="6", off=None
    ):
        refresh_sales(commit, inputs, {})
        commit.replace("invoice_line", lines_df)
        with written_plans() as plans:
            settle_stored(commit)
    assert store.read("invoice_line").count() == 59_998 and store.snapshot().buckets(
        "invoice_line"
    )
    assert not [plan for plan in plans if "line_id" in plan and "REBALANCE" in plan]


@pytest.mark.parametrize("max_rules", [0, 1])
def test_settlement_rebalances_invoices_only_when_rules_exceed_broadcast_limit(
    spark, ranged, monkeypatch, max_rules
):
    monkeypatch.setattr(settle, "MAX_BROADCAST_RULES", max_rules, raising=False)
    rule = (7, date(2024, 1, 1), None, Decimal(50), Decimal(0))
    with written_plans() as plans, ranged.commit() as commit:
        commit.replace("discount", spark.createDataFrame([rule], DISCOUNT.ddl))
        settle_stored(commit)
    assert rows(ranged.read("invoice"), "invoice_id", "total_amount") == [
        (n, 4 if n < 250 else 2) for n in range(300)
    ]
    (discount_plan,) = (plan for plan in plans if "rule_id" in plan)
    assert ("REBALANCE" in discount_plan) == (max_rules == 0)


def test_client_merge_shuffles_only_reassigned_invoices(spark, loaded):
    clients_df = (
        spark.range(3)
        .selectExpr("id", "'Ana'", "DATE '1990-01-01'", "'retail'", "1")
        .toDF(*CLIENT.columns)
    )
    with loaded.commit() as commit:
        commit.replace("client", clients_df)
        headers_df = commit.read("invoice")
        commit.replace(
            "invoice", headers_df.withColumn("client_id", headers_df.invoice_id)
        )
        settle_stored(commit)
    with written_plans() as plans:
        updates.run_client_merge(
            Warehouse(loaded, "merged_in_place"), spark.sql("SELECT 0L AS a, 2L AS b")
        )
    assert rows(loaded.read("invoice"), "invoice_id", "client_id") == [(1, 1), (2, 0)]
    assert rows(loaded.read("client"), "client_id") == [(0,), (1,)]
    shuffle_plans = [
        plan
        for plan in plans
        if "total_amount" in plan and "Exchange hashpartitioning" in plan
    ]
    assert shuffle_plans and all("LeftSemi" in plan for plan in shuffle_plans)


def test_load_does_not_shuffle_sales_for_dimension_lookups(spark, inputs, store):
    dimensions = {
        name: spark.range(1000).toDF(f"{name}_id") for name in ("client", "employee")
    }
    with written_plans() as plans, store.commit() as commit:
        refresh_sales(
            commit,
            inputs,
            dimensions | {"product": spark.range(2, 1000).toDF("product_id")},
        )
    assert store.read("invoice").count() == 3
    assert (
        rows(store.read("invoice_line_rejects"), "error_code", "error_column")
        == [("orphan", "product_id")] * 6
    )
    assert not re.search(
        r"partitioning\(_key_(product|client|employee)_id", "".join(plans)
    )


def test_append_writes_lines_once(spark, loaded, tmp_path):
    duplicate = make_line(0, 0, 1, 1)
    key_conflict = make_line(1, 0, 1, 9)
    new_line = make_line(6, 1, 1, 1)
    orphan = make_line(7, 99, 1, 1)
    late_inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "late",
            invoice_lines=[duplicate, key_conflict, new_line, new_line, orphan],
        ),
    )
    with written_plans() as plans, loaded.commit() as commit:
        appended = append_sales(
            commit, {INVOICE_LINE: late_inputs.read("invoice_lines")}
        )
    assert (
        rows(appended[INVOICE_LINE]) == [(6, 1, 1, 1)]
        and loaded.read("invoice_line").count() == 7
    )
    assert rows(loaded.read("invoice_line_rejects"), "line_id", "error_code") == [
        (1, "duplicate_key"),
        (7, "orphan"),
    ]
    assert sum("quantity" in plan for plan in plans) == 1
