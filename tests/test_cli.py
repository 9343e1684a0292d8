import pytest

from tallyhouse.cli import main
from tallyhouse.operators.screening import RejectedRowError
from tests.compare import assert_matches_sql, rows


@pytest.fixture
def run(store, small_dir):
    return lambda *args: main(
        [*args, "--inputs", small_dir, "--store", store.root.location]
    )


def test_settle_and_report_commands_match_sql(run, store, small_dir):
    run("settle")
    run("report", "price_periods")
    assert_matches_sql(store.read("invoice"), small_dir, "settle_invoices")
    assert_matches_sql(store.read("price_periods"), small_dir, "price_periods")


def test_load_append_and_clear_commands_with_text_files(run, store, tmp_path):
    # The malformed line is synthetic test data.
    (tmp_path / "products.txt").write_bytes(b"01  |Tonic   |354 cm3 can\r\nbroken\r\n")
    (tmp_path / "stock.txt").write_bytes(b"01\t01/02/2020 04:20:60 p.m.\t71\r\n")
    with pytest.raises(RejectedRowError):
        run(
            "load",
            "product",
            "--strict",
            "--input",
            f"product_file={tmp_path}/products.txt",
        )
    run("load", "product", "--input", f"product_file={tmp_path}/products.txt")
    for _ in range(2):
        run("append", "stock", "--input", f"stock_file={tmp_path}/stock.txt")
    with pytest.raises(SystemExit, match="refused: rows of stock"):
        run("clear", "product")
    (tmp_path / "other_products.txt").write_bytes(b"02|Soda|1 Liter")
    with pytest.raises(RejectedRowError, match="1 rows of stock need the product 1"):
        run("load", "product", "--input", f"product_file={tmp_path}/other_products.txt")
    assert rows(store.read("product"), "product_name") == [("Tonic",)]
    assert rows(store.read("stock"), "stock_id", "product_id", "quantity") == [
        (1, 1, 71)
    ]
