"""Check that retries load orphans once their parent rows arrive, at a cost that scales with the new parents. All personal data is synthetic."""

import pyarrow.dataset as ds

from tallyhouse.model import INVOICE
from tallyhouse.plans.loads.retries import retry_orphans, retry_quarantine
from tallyhouse.plans.loads.sales import append_sales
from tallyhouse.sources.tables import TableStore
from tests.compare import rows
from tests.inputs import (
    INVOICE_BYTES,
    make_customer_xml,
    make_xml_export,
    make_file_lines,
    make_invoice,
    make_line,
    make_staff_file,
    write_inputs,
)

# A quarantined invoice also stores two strings for the rejection reason and the missing parent key.
HELD_INVOICE_BYTES = INVOICE_BYTES + 48


def test_load_status_before_and_after_retry(spark, tmp_path):
    late_timestamp = "2024-07-01 00:00:00"
    data_dir = write_inputs(
        tmp_path,
        region_file=make_file_lines("r.txt", b"North|N1|Alto|01000"),
        product_file=make_file_lines("p.txt", "1|Cola|2 Liter"),
        employee_file=make_staff_file("s.csv", "1;Eva;;4/3/2020;25/3/1990;Secondary;F"),
        customer_xml=[
            make_xml_export("a.xml", make_customer_xml(1)),
            make_xml_export("b.xml", make_customer_xml(2), at=late_timestamp),
        ],
        invoices=[
            make_invoice(1, "2020-01-01", client=2),
            make_invoice(2, "2020-01-01", client=2, discount=7),
            make_invoice(3, "2020-01-01", employee=2),
            make_invoice(4, "2020-01-01", at=late_timestamp),
            make_invoice(5, None, at=late_timestamp),
        ],
        invoice_lines=[
            make_line(1, 1, 1, 1),
            make_line(2, 1, 8, 1),
            make_line(3, 2, 1, 1),
            make_line(4, 4, 1, 1),
        ],
    )
    assert rows(retry_quarantine(spark, data_dir)) == [
        ("invoice", 1, "orphan", "client_id", "loaded", None, None),
        ("invoice", 2, "orphan", "client_id", "orphan", "discount_id", 7),
        ("invoice", 3, "orphan", "employee_id", "orphan", "employee_id", 2),
        ("invoice", 5, None, None, "missing", "invoice_date", None),
        ("invoice_line", 1, "orphan", "invoice_id", "loaded", None, None),
        ("invoice_line", 2, "orphan", "invoice_id", "orphan", "product_id", 8),
        ("invoice_line", 3, "orphan", "invoice_id", "orphan", "invoice_id", 2),
        ("invoice_line", 4, "orphan", "invoice_id", "loaded", None, None),
    ]


def test_rows_rewritten_by_retry_do_not_grow_with_quarantine_size(spark, tmp_path):
    def retry_and_count_written_rows(
        store: TableStore, new_client_id: int | None
    ) -> int:
        with store.commit() as commit:
            if new_client_id:
                commit.append(
                    "client",
                    spark.range(new_client_id, new_client_id + 1).toDF("client_id"),
                )
            retry_orphans(commit)
        written_folders = (
            commit.written_since(name, commit.version)
            for name in ("invoice", "invoice_rejects")
        )
        paths = [
            store.root.path(folder).removeprefix("file:")
            for folders in written_folders
            for folder in folders
        ]
        return sum(ds.dataset(path).count_rows() for path in paths)

    for n_quarantined in (300, 3000):
        store = TableStore(
            spark,
            str(tmp_path / str(n_quarantined)),
            range_bytes=100 * HELD_INVOICE_BYTES,
        )
        header_exprs = (
            "id AS invoice_id",
            "1 AS employee_id",
            "id AS client_id",
            "DATE '2020-01-01' AS invoice_date",
        )
        with store.commit() as commit:
            commit.replace("client", spark.range(-1, 0).toDF("client_id"))
            append_sales(
                commit,
                {
                    INVOICE: spark.range(n_quarantined)
                    .selectExpr(*header_exprs)
                    .to(INVOICE.schema)
                },
            )
        # The first retry that releases any rows rewrites the whole quarantine table into range partitions.
        assert [
            retry_and_count_written_rows(store, client_id)
            for client_id in (7, 150, None)
        ] == [n_quarantined, 100, 0]
        assert rows(store.read("invoice"), "invoice_id") == [(7,), (150,)]
        assert store.read("invoice_rejects").count() == n_quarantined - 2
