"""Row count reconciliation for the delimited feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import EMPLOYEE, GEOGRAPHY, PRODUCT
from tallyhouse.operators.constraints import find_duplicate_keys
from tallyhouse.operators.screening import filter_valid, filter_rejected
from tallyhouse.operators.transforms import union_all, union_tagged
from tallyhouse.plans.loads.employees import validate_employees
from tallyhouse.plans.loads.geography import validate_geography
from tallyhouse.plans.loads.products import product_rows, validate_products
from tallyhouse.plans.loads.stock import validate_stock
from tallyhouse.sources.inputs import Inputs

# The stock feed has no natural key, so it cannot have key conflicts or duplicates.
_KEYED_FEEDS = {
    "employee_file": EMPLOYEE,
    "region_file": GEOGRAPHY,
    "product_file": PRODUCT,
}


def validate_feeds(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        "employee_file": validate_employees(inputs),
        "region_file": validate_geography(inputs),
        "product_file": validate_products(inputs),
        "stock_file": validate_stock(inputs.read("stock_file"), product_rows(inputs)),
    }


def reconcile_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each feed's line count into skipped, invalid, conflicting, duplicate and loaded lines."""
    inputs = Inputs(spark, data_dir)
    counts_by_feed = {}
    for feed, validated_df in validate_feeds(inputs).items():
        count_dfs = [
            inputs.read(feed).selectExpr("count(*) AS n_read"),
            validated_df.selectExpr(
                "count(*) AS n_data", "count(error_code) AS n_invalid"
            ),
        ]
        if table := _KEYED_FEEDS.get(feed):
            duplicate_keys = find_duplicate_keys(
                filter_valid(validated_df).select(table.columns), [table.key]
            )
            n_conflicts = "if(n_versions > 1, n_rows, 0)"
            n_duplicates = "if(n_versions = 1, n_rows - 1, 0)"
            count_dfs.append(
                duplicate_keys.selectExpr(
                    f"{n_conflicts} AS n_clashing", f"{n_duplicates} AS n_repeats"
                )
            )
        counts_by_feed[feed] = union_all(count_dfs, fill_missing=True)
    all_counts = union_tagged(counts_by_feed, "feed", fill_missing=True).fillna(0)
    totals = all_counts.groupBy("feed").agg(
        *(F.sum(name).alias(name) for name in all_counts.columns[1:])
    )
    return totals.selectExpr(
        "feed",
        "n_read",
        "n_read - n_data AS n_skipped",
        "n_invalid",
        "n_clashing",
        "n_repeats",
        "n_data - n_invalid - n_clashing - n_repeats AS n_loaded",
    )


def invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines from all four feeds that fail row-level validation, with location, raw text and first error."""
    columns = ["file_name", "line_no", "raw_line", "error_code", "error_column"]
    feeds = validate_feeds(Inputs(spark, data_dir))
    return union_tagged(
        {feed: filter_rejected(df).select(columns) for feed, df in feeds.items()},
        "feed",
    )
