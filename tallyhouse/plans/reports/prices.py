"""Price history reports: validity periods and month-end snapshots.

Window functions run over each product's distinct dates, not its individual price records.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, expr, lag, months_between, trunc

from tallyhouse.functions.money import GROSS_TYPE
from tallyhouse.operators.joins import with_next_date
from tallyhouse.plans.books import open_report_tables
from tallyhouse.plans.settlement.pricing import (
    billed_prices,
    filter_complete_prices,
    latest_price,
)
from tallyhouse.sources.inputs import Inputs


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each billed unit price and its change from the previous price."""
    prices = open_report_tables(spark, data_dir).table("price")
    periods = with_next_date(
        billed_prices(prices), ["product_id"], "effective_date", "next_date"
    )
    previous_price = lag("billed_price").over(
        Window.partitionBy("product_id").orderBy("effective_date")
    )
    return periods.withColumn("previous_price", previous_price).selectExpr(
        "product_id",
        "effective_date AS valid_from",
        "date_sub(next_date, 1) AS valid_to",
        "n_prices",
        "billed_price",
        f"cast(billed_price - previous_price AS {GROSS_TYPE}) AS price_change",
    )


def month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest price as of every month end.

    Prices are forward-filled from the product's first price through the last month with any price record.
    """
    prices = filter_complete_prices(Inputs(spark, data_dir).read("prices"))
    month = trunc("effective_date", "month")
    monthly_prices = prices.groupBy("product_id", month.alias("month")).agg(
        latest_price().alias("price")
    )
    exclusive_end = prices.select(add_months(F.max(month), 1)).scalar()
    return (
        with_next_date(monthly_prices, ["product_id"], "month", "next_change")
        .withColumn(
            "n_months",
            months_between(coalesce("next_change", exclusive_end), "month").cast("int"),
        )
        .withColumn("months_later", expr("explode(sequence(0, n_months - 1))"))
        .selectExpr(
            "product_id",
            "last_day(add_months(month, months_later)) AS month_end",
            "price.price_id",
            "price.effective_date",
            "price.unit_price",
        )
    )
