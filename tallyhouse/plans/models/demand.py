"""Product demand models: price elasticity and weekly forecasting."""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
)

from tallyhouse.plans.books import open_report_tables
from tallyhouse.plans.settlement.pricing import all_sold_lines, billed_lines
from tallyhouse.sources.scratch import materialize

WEEKS_PER_YEAR = 52
HALF_LIFE_WEEKS = 52
# Seasonal factors are smoothed with a centred moving average covering this many weeks on each side.
SEASONAL_RADIUS_WEEKS = 3


def price_elasticity(
    spark: SparkSession, data_dir: str, min_lines: int = 30
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product, using lines with exactly one price."""
    return (
        billed_lines(open_report_tables(spark, data_dir).sales())
        .where("n_prices = 1 AND quantity > 0 AND billed_price > 0")
        .selectExpr(
            "product_id", "billed_price", "ln(quantity) AS y", "ln(billed_price) AS x"
        )
        .groupBy("product_id")
        .agg(
            expr("count(*) AS n_lines"),
            expr("regr_slope(y, x) AS elasticity"),
            expr("regr_intercept(y, x) AS intercept"),
            expr("min(billed_price) < max(billed_price) AS price_varies"),
        )
        .where(f"n_lines >= {min_lines} AND price_varies")
        .drop("price_varies")
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_monday: str = "2024-09-30",
    weeks: int = 13,
) -> DataFrame:
    """Return forecast and actual units per product for each week starting from `first_monday`.

    The forecast is the product's level (an exponentially weighted mean of weekly units) adjusted for
    business-wide seasonality. The seasonal effect is damped by half because individual products follow it
    only partially. The model is fitted on all demand before `first_monday` and none from that date on.
    """
    sales = open_report_tables(spark, data_dir).sales()
    start_date = lit(first_monday).cast("date")
    weekly_demand = materialize(
        all_sold_lines(sales)
        .where("quantity > 0")
        .groupBy(
            "product_id",
            floor(datediff("invoice_date", start_date) / 7).cast("int").alias("week"),
        )
        .agg(F.sum("quantity").alias("units"), count("*").alias("n_lines"))
    )
    history = weekly_demand.where("week < 0")
    seasonality = posexplode(lit(_seasonal_factors(history, weeks))).alias(
        "week", "season"
    )
    return (
        _weekly_levels(history)
        .select("*", seasonality)
        .join(weekly_demand.where("week >= 0"), ["product_id", "week"], "left")
        .select(
            "product_id",
            date_add(start_date, col("week") * 7).alias("week_start"),
            expr("coalesce(units, 0) AS actual_units"),
            expr("level * (1 + season) / 2 AS forecast_units"),
        )
    )


def _weekly_levels(history: DataFrame) -> DataFrame:
    """Compute each product's exponentially weighted mean of weekly units since its first sale.

    Weights halve every `HALF_LIFE_WEEKS`. The mean spans at least a year, because a recent first sale
    does not imply that a slow-moving product is new.
    """
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    total_weight = (
        f"(1 - pow({decay}D, greatest(-min(week), {WEEKS_PER_YEAR}))) / {1 - decay}D"
    )
    # Sum as decimals to avoid floating-point results that depend on row order.
    weighted_sum = (
        f"double(sum(cast(units * pow({decay}D, -1 - week) AS decimal(38,18))))"
    )
    return history.groupBy("product_id").agg(
        expr(f"{weighted_sum} / ({total_weight}) AS level")
    )


def _seasonal_factors(history: DataFrame, weeks: int) -> list[float]:
    """Compute each forecast week's seasonal index from all prior years, or 1.0 with less than a year of history.

    Uses line counts instead of units so that a single bulk order cannot skew the index.
    """
    by_week = (
        history.groupBy(pmod("week", lit(WEEKS_PER_YEAR)))
        .agg(F.sum("n_lines"), F.min("week"))
        .collect()
    )
    counts = {week: total for week, total, _ in by_week}
    n_weeks = -min((first for *_, first in by_week), default=0)
    if n_weeks < WEEKS_PER_YEAR:
        return [1.0] * weeks
    means = [
        counts.get(week, 0) / ((n_weeks + week) // WEEKS_PER_YEAR)
        for week in range(WEEKS_PER_YEAR)
    ]
    window = range(-SEASONAL_RADIUS_WEEKS, SEASONAL_RADIUS_WEEKS + 1)
    return [
        fmean(means[(week + offset) % WEEKS_PER_YEAR] for offset in window)
        / fmean(means)
        for week in range(weeks)
    ]
