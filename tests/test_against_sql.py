"""Compare each job with an exact result to its reference SQL, using the sample tables plus edge-case rows."""

import pytest

from tallyhouse.plans.loads import (
    sales,
    stock,
)
from tallyhouse.plans.reports import discounts, prices
from tests.compare import assert_matches_sql, rows


def test_stock_load_matches_sql_and_has_contiguous_keys(spark, odd_dir):
    stock_df = stock.load_stock(spark, odd_dir)
    assert_matches_sql(stock_df.drop("stock_id"), odd_dir, "stock_records")
    assert rows(stock_df, "stock_id") == [
        (key,) for key in range(1, stock_df.count() + 1)
    ]
