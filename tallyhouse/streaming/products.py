"""Per-product aggregates over streams of invoice lines, prices and stock files.

Daily and weekly totals are partitioned by month. Each batch merges its totals into the affected partitions,
so a late row counts toward the correct day or week and no other month is rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.money import gross_sum
from tallyhouse.operators.joins import build_key_range_filter
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.mutations import upsert
from tallyhouse.operators.screening import filter_rejected
from tallyhouse.plans.loads.products import product_rows
from tallyhouse.plans.loads.stock import validate_stock, stock_records
from tallyhouse.plans.settlement.pricing import (
    join_billed_prices,
    billed_prices,
    filter_complete_prices,
    latest_price,
    sold_lines,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import Inputs, deduplicate_invoices, deduplicate_lines
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Commit, TableStore
from tallyhouse.streaming.jobs import StreamJob, deduplicate_across_batches

DAILY_SALES_TABLE = "daily_product_sales"
LATEST_PRICES_TABLE = "latest_price"
WEEKLY_STOCK_TABLE = "weekly_stock"


def daily_sales_job(inputs: Inputs) -> StreamJob:
    """Build the job that updates `daily_product_sales` from a stream of lines. Invoices and prices are static."""
    invoices = inputs.read("invoices")
    prices = inputs.read("prices")

    def aggregate_sales(sales: DataFrame) -> DataFrame:
        counts = (
            F.sum(name).alias(name) for name in ("n_lines", "units", "n_unpriced")
        )
        gross_amount = gross_sum("gross_amount").alias("gross_amount")
        return sales.groupBy("product_id", "invoice_date").agg(*counts, gross_amount)

    def apply_batch(commit: Commit, lines: DataFrame) -> None:
        new_lines = deduplicate_across_batches(
            commit, "seen_line", deduplicate_lines(lines, commit.scratch), "line_id"
        )

        def filter_to_batch_keys(df: DataFrame, key: str) -> DataFrame:
            return KeySet.of(new_lines, key, commit.scratch).keep(
                df.where(build_key_range_filter(new_lines, key))
            )

        headers = deduplicate_invoices(filter_to_batch_keys(invoices, "invoice_id"))
        batch_prices = billed_prices(filter_to_batch_keys(prices, "product_id"))
        sales = join_billed_prices(
            sold_lines(new_lines, headers), batch_prices, how="left"
        ).selectExpr(
            "product_id",
            "invoice_date",
            "1 AS n_lines",
            "quantity AS units",
            "int(gross_amount IS NULL) AS n_unpriced",
            "gross_amount",
        )
        commit.merge(
            DAILY_SALES_TABLE, aggregate_sales(sales), "invoice_date", aggregate_sales
        )

    return StreamJob("daily_sales", ("invoice_lines",), apply_batch)


def latest_prices_job(_: Inputs) -> StreamJob:
    """Build the job that updates `latest_price` from a stream of price entries. Its state is one row per product."""

    def aggregate_latest_prices(prices: DataFrame) -> DataFrame:
        return (
            filter_complete_prices(prices)
            .groupBy("product_id")
            .agg(
                *(
                    latest_price()[name].alias(name)
                    for name in ("price_id", "effective_date", "unit_price")
                ),
                expr("count(*) AS n_prices"),
                expr(
                    "count_if(cast(recorded_at AS date) > effective_date) AS n_backdated"
                ),
            )
        )

    def apply_batch(commit: Commit, updates: DataFrame) -> None:
        affected_partitions = commit.touched_by(updates, "product_id")
        existing = commit.read_partitions(
            LATEST_PRICES_TABLE, affected_partitions, like=updates
        )
        commit.replace_partitions(
            LATEST_PRICES_TABLE,
            upsert(existing, updates, "product_id"),
            affected_partitions,
        )

    return StreamJob(
        "latest_prices", ("prices",), apply_batch, aggregate=aggregate_latest_prices
    )


def weekly_stock_job(inputs: Inputs) -> StreamJob:
    """Build the job that updates `weekly_stock` from stock files and quarantines invalid lines. Products are static."""
    products = materialize(product_rows(inputs).select("product_id"))

    def aggregate_stock(metrics: DataFrame) -> DataFrame:
        return metrics.groupBy("product_id", "week_start").agg(
            F.sum("n_records").alias("n_records"),
            F.sum("total_quantity").alias("total_quantity"),
            F.min("min_quantity").alias("min_quantity"),
            F.max("max_quantity").alias("max_quantity"),
            F.max("last_time").alias("last_time"),
        )

    def apply_batch(commit: Commit, lines: DataFrame) -> None:
        validated = validate_stock(lines, products)
        records = stock_records(validated).where("stock_time IS NOT NULL")
        metrics = records.withColumn(
            "week_start", week_start(col("stock_time"))
        ).selectExpr(
            "product_id",
            "week_start",
            "1 AS n_records",
            "quantity AS total_quantity",
            "quantity AS min_quantity",
            "quantity AS max_quantity",
            "stock_time AS last_time",
        )
        run_concurrently(
            commit.spark,
            lambda: commit.merge(
                WEEKLY_STOCK_TABLE,
                aggregate_stock(metrics),
                "week_start",
                aggregate_stock,
            ),
            lambda: commit.quarantine(WEEKLY_STOCK_TABLE, filter_rejected(validated)),
        )

    return StreamJob("weekly_stock", ("stock_file",), apply_batch)


def stream_daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lines as a stream and return line counts, units and gross sales per product and invoice date."""
    inputs = Inputs(spark, data_dir)
    return (
        daily_sales_job(inputs)
        .replay(inputs, TableStore.temporary(spark))
        .read(DAILY_SALES_TABLE)
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all price entries and return each product's latest price. A backdated entry never overwrites it."""
    inputs = Inputs(spark, data_dir)
    return (
        latest_prices_job(inputs)
        .replay(inputs, TableStore.temporary(spark))
        .read(LATEST_PRICES_TABLE)
    )


def stream_stock_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stock files and return stock metrics per product and event-time week."""
    inputs = Inputs(spark, data_dir)
    return (
        weekly_stock_job(inputs)
        .replay(inputs, TableStore.temporary(spark))
        .read(WEEKLY_STOCK_TABLE)
    )
