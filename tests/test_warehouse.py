import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.model import CALENDAR, DISCOUNT, PRICE, PRODUCT, TABLES
from tallyhouse.operators.screening import RejectedRowError
from tallyhouse.plans.reports.revenue import revenue_by_geography
from tallyhouse.plans.reports.stock import stock_against_sales
from tallyhouse.plans.settlement.views import register_views
from tallyhouse.plans.stored import read_stored_sales
from tallyhouse.plans.warehouse.build import run_build
from tallyhouse.plans.warehouse.catalog import Warehouse
from tallyhouse.plans.warehouse.integrity import find_constraint_violations
from tallyhouse.plans.warehouse.maintenance import append_rows, run_clear
from tallyhouse.plans.warehouse.views import view_definitions
from tallyhouse.sources.inputs import EXTRACTS, Inputs
from tallyhouse.sources.tables import TableStore
from tests.compare import assert_matches_sql, get_physical_plan, rows
from tests.failures import StoppedError, stop_at_commit
from tests.inputs import make_df, make_invoice, write_inputs, write_original_files

PRODUCT_SCHEMA_WITHOUT_ID = "product_name string, capacity string"


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


def test_new_warehouse_has_ten_empty_tables_with_schemas_and_constraints(
    spark, warehouse
):
    tables_df = spark.sql(f"SHOW TABLES IN {warehouse.name}").where("NOT isTemporary")
    assert rows(tables_df, "tableName") == sorted(
        zip([*TABLES, *view_definitions(warehouse.name)])
    )
    assert all(
        warehouse.table(name).schema == table.schema for name, table in TABLES.items()
    )
    assert rows(warehouse.control_totals(), "n_rows", "key_sum") == [(0, 0)] * 10
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {warehouse.name}.client").collect()
    )
    assert properties["primary_key"] == "client_id"
    assert properties["foreign_keys"] == "postal_code -> geography.postal_code"


def test_build_from_source_files_resumes_after_failure_and_is_idempotent(
    spark, odd_dir, warehouse, tmp_path
):
    inputs = Inputs(spark, odd_dir, **write_original_files(odd_dir, tmp_path))
    with pytest.raises(StoppedError), stop_at_commit(3):
        run_build(inputs, warehouse)

    reopened = Warehouse(TableStore(spark, warehouse.store.root.location), "reopened")
    assert reopened.table("invoice").isEmpty()
    assert_matches_sql(run_build(Inputs(spark), reopened), odd_dir, "build_warehouse")

    stored_tables = {name: reopened.table(name) for name in TABLES}
    assert rows(find_constraint_violations(reopened.store.snapshot())) == []
    assert rows(reopened.table("invoice_totals")) == rows(
        stored_tables["invoice"], "invoice_id", "total_amount"
    )
    register_views(read_stored_sales(reopened.store.snapshot()))
    for view in view_definitions("reopened"):
        assert rows(spark.newSession().sql(f"SELECT * FROM reopened.{view}")) == rows(
            spark.table(view)
        )
    assert_matches_sql(
        run_build(Inputs(spark, odd_dir), reopened), odd_dir, "build_warehouse"
    )

    with pytest.raises(RejectedRowError, match="duplicate_key in calendar_date"):
        append_rows(reopened, CALENDAR, stored_tables["calendar"].drop("date_id"))


def test_reports_on_warehouse_match_reports_on_loaded_raw_rows(
    spark, small_dir, warehouse, tmp_path
):
    run_build(Inputs(spark, small_dir), warehouse)
    loaded_dir = write_inputs(tmp_path, base=small_dir)
    for table, name in EXTRACTS.items():
        is_loaded = pc.field(table.key).isin(
            warehouse.table(table.name).toArrow()[table.key]
        )
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").filter(is_loaded),
            f"{loaded_dir}/{name}.parquet",
        )

    for report in (revenue_by_geography, stock_against_sales):
        report_df = report(spark, warehouse.store.root.location)
        assert_matches_sql(report_df, loaded_dir, report.__name__)
        assert "unit_price" not in get_physical_plan(report_df)


def test_append_continues_key_sequence_and_rejects_batch_with_invalid_row(
    spark, warehouse
):
    for name in ("Tonic", "Soda"):
        append_rows(
            warehouse,
            PRODUCT,
            make_df(spark, PRODUCT_SCHEMA_WITHOUT_ID, [(name, "1 Liter")]),
        )

    invalid_batches = {
        "missing": (PRODUCT, [(3, "Fine", "", None), (4, None, "", None)]),
        "too_long": (PRODUCT, [(3, "x" * 51, "", None)]),
        "duplicate_key": (PRODUCT, [(2, "Again", "", None)]),
        "orphan": (PRICE, [(1, 9, "2020-01-01", 1)]),
    }
    for error_code, (table, values) in invalid_batches.items():
        with pytest.raises(RejectedRowError, match=error_code):
            append_rows(warehouse, table, make_df(spark, table.ddl, values))
    assert rows(warehouse.table("product"), "product_id", "product_name") == [
        (1, "Tonic"),
        (2, "Soda"),
    ]


def test_finds_constraint_violations_in_rows_that_bypassed_validation(spark, warehouse):
    prices = [
        (1, 1, "2020-01-01", 1),
        (1, 1, "2020-01-02", 1),
        (2, 9, "2020-01-01", 1),
        (3, 1, None, 1),
    ]
    with warehouse.store.commit() as commit:
        commit.replace("product", make_df(spark, PRODUCT.ddl, [(1, "Tonic", "", None)]))
        commit.replace("price", make_df(spark, PRICE.ddl, prices))
    violations = rows(
        find_constraint_violations(warehouse.store.snapshot()),
        "table_name",
        "row_id",
        "error_code",
    )
    assert violations == [
        *[("price", 1, "duplicate_key")] * 2,
        ("price", 2, "orphan"),
        ("price", 3, "missing"),
    ]


def test_clear_enforces_referential_integrity_and_preserves_schema(spark, warehouse):
    append_rows(
        warehouse, PRODUCT, make_df(spark, PRODUCT_SCHEMA_WITHOUT_ID, [("Tonic", "")])
    )
    append_rows(warehouse, PRICE, make_df(spark, PRICE.ddl, [(1, 1, "2020-01-01", 1)]))
    append_rows(
        warehouse, DISCOUNT, make_df(spark, "start_date date", [("2020-01-01",)])
    )

    def clear_and_summarize(*table_names):
        log_df = run_clear(warehouse, table_names).where("rows_before > 0")
        return {
            row.table_name: (row.status, row.rows_after, row.blocking_rows)
            for row in log_df.collect()
        }

    expected_refused = {
        "discount": ("refused", 1, 0),
        "price": ("refused", 1, 1),
        "product": ("refused", 1, 0),
    }
    assert clear_and_summarize("product", "discount") == expected_refused
    expected_done = {
        "discount": ("done", 1, 0),
        "price": ("done", 0, 0),
        "product": ("done", 0, 0),
    }
    assert clear_and_summarize("product", "price") == expected_done
    append_rows(
        warehouse, PRODUCT, make_df(spark, PRODUCT_SCHEMA_WITHOUT_ID, [("Soda", "")])
    )
    assert rows(warehouse.table("product")) == [(1, "Soda", "", None)]
    assert warehouse.table("price").isEmpty()
