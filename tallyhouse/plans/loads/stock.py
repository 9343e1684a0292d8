"""Load the stock table from monthly tab-delimited files.

The feed does not specify whether a quantity is a stock level or a movement, so every valid line is kept,
including duplicates, and no balance is derived.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import parse_stock_time
from tallyhouse.functions.text import parse_id, parse_quantity
from tallyhouse.model import STOCK
from tallyhouse.operators.joins import filter_by_batch_keys
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.ordering import get_next_key, with_sequential_id
from tallyhouse.operators.screening import (
    Field,
    filter_valid,
    filter_rejected,
    validate_fields,
    validate_foreign_key,
)
from tallyhouse.operators.transforms import with_column_evaluated_once
from tallyhouse.plans.loads.products import product_rows
from tallyhouse.plans.loads.refresh import store_validated
from tallyhouse.sources.delimited import parse_lines
from tallyhouse.sources.inputs import LAYOUTS, Inputs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Commit, TableStore

INGESTED_FILES = "stock_file_taken"
RUNS = "stock_run"

STOCK_FIELDS = (
    Field("code", "product_id", parse_id),
    Field("time", "stock_time_raw", max_chars=50),
    Field("quantity", "quantity", parse_quantity),
)


def validate_stock(lines: DataFrame, products: DataFrame | KeySet) -> DataFrame:
    """Parse and validate every data line. The time remains a string and its format is not checked."""
    validated = validate_fields(parse_lines(lines, LAYOUTS["stock_file"]), STOCK_FIELDS)
    return validate_foreign_key(validated, "product_id", products, "product_id", "code")


def stock_records(validated: DataFrame) -> DataFrame:
    """Convert valid lines to stock rows without the surrogate key. `stock_time` is null if it cannot be parsed."""
    parsed = with_column_evaluated_once(
        filter_valid(validated), "stock_time", parse_stock_time(col("stock_time_raw"))
    )
    return parsed.select(STOCK.columns[1:])


def stock_rows(inputs: Inputs) -> DataFrame:
    """Return the rows that a full refresh would load, without writing them or assigning keys."""
    return stock_records(
        validate_stock(inputs.read("stock_file"), product_rows(inputs))
    )


def refresh_stock(
    commit: Commit, inputs: Inputs, products: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the stock table, its quarantine and the list of ingested files."""
    lines = inputs.read("stock_file")
    commit.replace(INGESTED_FILES, lines.select("file_name").distinct())
    validated = validate_stock(lines, KeySet.of(products, "product_id", commit.scratch))
    # Only quarantined rows need the raw line.
    validated = commit.scratch.materialize(
        validated.withColumn("raw_line", expr("nvl2(error_code, raw_line, NULL)"))
    )
    return store_validated(
        commit, STOCK, _assign_surrogate_keys(validated, start=1), strict
    )


def append_stock(
    commit: Commit, inputs: Inputs, products: DataFrame, cutoff_file: str | None = None
) -> DataFrame:
    """Append files not yet ingested, continuing after the highest stored key, and return the run log.

    The rows and their file names are committed atomically, so an interrupted run is safe to retry.
    If `cutoff_file` is set, only files whose names sort before it are ingested.
    """
    files = inputs.file_names("stock_file")
    if cutoff_file:
        files = files.where(col("file_name") < cutoff_file)
    new_files = commit.append(
        INGESTED_FILES,
        files.join(commit.read(INGESTED_FILES, like=files), "file_name", "left_anti"),
    )
    n_files, first_file, last_file = new_files.selectExpr(
        "count(*)", "min(file_name)", "max(file_name)"
    ).first()

    # Files are named by month, so filtering on the range of new names prunes older files from the scan.
    lines = inputs.read(
        "stock_file", files=col("file_name").between(first_file, last_file)
    )
    validated = commit.scratch.materialize(
        validate_stock(filter_by_batch_keys(lines, new_files, "file_name"), products)
    )
    start = (
        get_next_key(commit.read(STOCK.name), STOCK.key)
        if commit.has(STOCK.name)
        else 1
    )
    appended = commit.load(
        STOCK.name, _assign_surrogate_keys(validated, start), STOCK.columns, append=True
    )

    commit.notes[RUNS] = commit.notes.get(RUNS, 0) + 1
    run_log = appended.selectExpr(
        f"{commit.notes[RUNS]} AS run",
        f"{n_files}L AS n_files",
        "count(*) AS rows_added",
        "coalesce(sum(quantity), 0) AS quantity_added",
        "min(stock_id) AS first_id",
        "max(stock_id) AS last_id",
        f"{commit.read(STOCK.name).count()}L AS rows_after",
    )
    return commit.append(RUNS, run_log)


def load_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the stock table, with surrogate keys and parsed timestamps."""
    inputs = Inputs(spark, data_dir)
    with TableStore.temporary(spark).commit() as commit:
        return refresh_stock(commit, inputs, product_rows(inputs))


def append_stock_files(
    spark: SparkSession, data_dir: str, first_late_file: str = "stock_2024"
) -> DataFrame:
    """Return the run log of three appends: the files before `first_late_file`, the rest, and a no-op rerun."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.temporary(spark)
    products = materialize(product_rows(inputs).select("product_id"))
    for cutoff_file in (first_late_file, None, None):
        with store.commit() as commit:
            append_stock(commit, inputs, products, cutoff_file)
    return store.read(RUNS)


def _assign_surrogate_keys(validated: DataFrame, start: int) -> DataFrame:
    """Assign keys to valid rows only, so rejected rows leave no gaps in the sequence."""
    numbered = with_sequential_id(stock_records(validated), STOCK.key, start=start)
    return numbered.unionByName(filter_rejected(validated), allowMissingColumns=True)
