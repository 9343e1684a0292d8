"""Check that range partitions are sized by data volume, not ID span, and that headers and lines join without a shuffle."""

import json
from bisect import bisect_right

import pyarrow.dataset as ds
import pytest

from tallyhouse.model import DISCOUNT, INVOICE, PRICE
from tallyhouse.plans.settlement.pricing import (
    all_sold_lines,
    gross_amounts,
    sold_lines,
)
from tallyhouse.plans.settlement.settle import settle_stored
from tallyhouse.plans.stored import read_stored_sales
from tallyhouse.sources import ranges
from tallyhouse.sources.ranges import (
    HIGHEST_ID,
    LOWEST_ID,
    Span,
    find_split_points,
    range_label,
)
from tallyhouse.sources.tables import BUCKETS_PER_RANGE, TableStore
from tests.compare import get_physical_plan, rows
from tests.inputs import INVOICE_BYTES, make_df


@pytest.fixture
def hundreds(spark, tmp_path):
    """Return a store sized for 100 ID-only rows per range partition."""
    return TableStore(spark, str(tmp_path), range_bytes=800)


def count_rows_per_folder(store, table_name):
    return [
        ds.dataset(folder.removeprefix("file:")).count_rows()
        for folder in store.snapshot().locations(table_name)
    ]


def build_settled_sales(store, n_invoices, invoice_id_expr, n_lines):
    spark = store.spark
    headers = spark.range(n_invoices).selectExpr(
        "id AS invoice_id", "DATE '2020-01-01' AS invoice_date"
    )
    line_exprs = (
        "id AS line_id",
        f"{invoice_id_expr} AS invoice_id",
        "1L AS product_id",
        "2 AS quantity",
    )
    with store.commit() as commit:
        commit.replace("invoice", headers.to(INVOICE.schema))
        commit.replace(
            "invoice_line", spark.range(0, n_lines, 1, 8).selectExpr(*line_exprs)
        )
        commit.replace(
            "price", make_df(spark, PRICE.ddl, [(1, 1, "2020-01-01", "1.50")])
        )
        commit.clear("discount", DISCOUNT.schema)
        settle_stored(commit)
    return read_stored_sales(store.snapshot())


@pytest.mark.parametrize(
    "starts",
    [[], [0], [-7, 0, 1], [LOWEST_ID + 1, -3, 2, 5, 8, 9, 2**60 + 1, HIGHEST_ID]],
)
def test_range_label_maps_each_id_to_its_range(spark, starts):
    ids = [LOWEST_ID, *range(-9, 12), 2**60, 2**60 + 1, HIGHEST_ID]
    bounds = [LOWEST_ID, *starts, HIGHEST_ID + 1]
    labels = dict(
        make_df(spark, "id bigint", list(zip([None, *ids])))
        .select("id", range_label("id", starts))
        .collect()
    )
    assert labels.pop(None) == labels[LOWEST_ID]
    for key, label in labels.items():
        assert Span.of(label) == (
            bounds[bisect_right(bounds, key) - 1],
            bounds[bisect_right(bounds, key)] - 1,
        )


@pytest.mark.parametrize(
    "ids", ["id", "id * 100000", "xxhash64(id)", "id * id * id", f"{HIGHEST_ID} - id"]
)
def test_dense_and_sparse_ids_produce_equal_sized_sorted_partitions(
    spark, hundreds, ids
):
    with hundreds.commit() as commit:
        commit.replace("t", spark.range(1000).selectExpr(f"{ids} AS id"), "id")
    assert count_rows_per_folder(hundreds, "t") == [100] * 10
    for path in hundreds.read("t").inputFiles():
        stored_ids = (
            ds.dataset(path.removeprefix("file://")).to_table()["id"].to_pylist()
        )
        assert stored_ids == sorted(stored_ids)


def test_merge_adds_partitions_for_new_ids_and_splits_oversized_partitions(
    spark, hundreds
):
    def merge_and_count_rewrites(*range_args):
        previous_folders = set(hundreds.snapshot().folders("t"))
        with hundreds.commit() as commit:
            commit.merge("t", spark.range(*range_args), "id", lambda combined: combined)
        return len(previous_folders.difference(hundreds.snapshot().folders("t")))

    assert [
        merge_and_count_rewrites(0, 3000, 10),
        merge_and_count_rewrites(5000, 5300),
        merge_and_count_rewrites(1001, 1999, 2),
    ] == [0, 0, 1]
    assert (
        sum(count_rows_per_folder(hundreds, "t")) == 1099
        and max(count_rows_per_folder(hundreds, "t")) == 100
    )


def test_table_adopts_split_points_from_another_table_on_update(spark, hundreds):
    with hundreds.commit() as commit:
        commit.replace("few", spark.range(0, 500, 50), "id")
        commit.replace("many", spark.range(500), "id")
    assert count_rows_per_folder(hundreds, "few") == [10]
    with hundreds.commit() as commit:
        affected_partitions = commit.touched_by(spark.range(120, 121), "id")
        assert rows(commit.read_partitions("few", affected_partitions)) == [
            (100,),
            (150,),
        ]
        commit.replace_partitions("few", spark.range(120, 121), affected_partitions)
    assert rows(hundreds.read("few")) == list(zip([0, 50, 120, *range(200, 500, 50)]))


def test_hot_key_and_nulls_get_dedicated_partitions(spark, hundreds):
    with hundreds.commit() as commit:
        commit.replace(
            "t",
            spark.range(1500).selectExpr("array(id, 600, NULL)[id % 3] AS id"),
            "id",
        )
    sizes = dict(
        zip(
            map(Span.of, hundreds.snapshot().folders("t")),
            count_rows_per_folder(hundreds, "t"),
        )
    )
    assert (sizes.pop((600, 600)), sizes.pop((LOWEST_ID, LOWEST_ID))) == (
        501,
        500,
    ) and max(sizes.values()) <= 100


def test_large_table_partition_count_scales_with_square_root_of_size(
    spark, monkeypatch
):
    monkeypatch.setattr(ranges, "MANY_RANGES", 4)
    assert [
        len(find_split_points(spark.range(n), "id", [], range_rows=100))
        for n in (1600, 160_000)
    ] == [8, 80]


def test_store_with_fixed_width_ranges_is_repartitioned(spark, store):
    spark.range(40_000, 40_002).write.parquet(store.root.path("t/write=v1-old/part=2"))
    table_metadata = {
        "schema": spark.range(1).schema.jsonValue(),
        "partition_by": "id",
        "folders": ["t/write=v1-old/part=2"],
    }
    manifest = {
        "version": 1,
        "range_width": 16384,
        "notes": {},
        "tables": {"t": table_metadata},
    }
    store.root.create_text("_commits/000000000001.json", json.dumps(manifest))
    with store.commit() as commit:
        commit.merge(
            "t", spark.range(40_001, 40_003), "id", lambda combined: combined.distinct()
        )
    assert rows(store.read("t")) == [(40_000,), (40_001,), (40_002,)]


def test_stored_headers_and_lines_join_without_shuffle_after_incremental_write(
    spark, store, at_scale
):
    sales = build_settled_sales(store, 500, "id DIV 4", 2000)
    with store.commit() as commit:
        commit.append("invoice_line", sales.lines.where("line_id < 100"))
        affected_partitions = commit.touched_by(sales.invoices, "invoice_id")
        commit.replace_partitions(
            "invoice", sales.invoices.where("invoice_id != 499"), affected_partitions
        )

    sales = read_stored_sales(store.snapshot())
    joined = all_sold_lines(sales, "amount")
    assert (
        rows(joined) == rows(sold_lines(sales.lines, sales.invoices, "amount"))
        and joined.count() == 2096
    )
    plan = get_physical_plan(joined.groupBy("invoice_id").count())
    assert (
        "SortMergeJoin" in plan
        and "Exchange" not in plan
        and plan.count("Bucketed: true") == 2
    )
    assert (
        all_sold_lines(sales._replace(lines=sales.lines.where("line_id = 500"))).count()
        == 1
    )
    assert not spark.catalog.listTables(pattern="buckets_*")


def test_large_store_joins_in_chunks_and_splits_skewed_invoice_across_tasks(
    spark, tmp_path, at_scale
):
    store = TableStore(spark, str(tmp_path), range_bytes=1000 * INVOICE_BYTES)
    # Use small files to simulate the row groups of large Parquet files.
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2000)
    try:
        sales = build_settled_sales(
            store, 10_000, "if(id % 3 = 0, 77, id DIV 6)", 60_000
        )
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    joined = all_sold_lines(sales)
    assert "hashpartitioning" not in get_physical_plan(joined)
    rows_per_task = [
        count
        for _, count in joined.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(rows_per_task) == 60_000
        and len(rows_per_task) > 3 * BUCKETS_PER_RANGE
        and max(rows_per_task) < 15_000
    )
    assert dict(gross_amounts(sales).collect()) == dict.fromkeys(range(10_000), 12) | {
        77: 3 * 20_004
    }
