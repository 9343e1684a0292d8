"""Settled revenue reports by geography, period, employee and client.

Each report first aggregates invoices to its finest grain, so windows and rollups run on pre-aggregated data.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, month, trunc, year

from tallyhouse.functions.dates import age_in_years
from tallyhouse.functions.money import NET_SUM_TYPE, gross_sum, net_sum, safe_divide
from tallyhouse.operators.joins import lookup_join, with_next_date
from tallyhouse.operators.ordering import with_rank
from tallyhouse.plans.books import open_report_tables

UNKNOWN = "(unknown)"


def _total_aggregates() -> list[Column]:
    return [
        expr("count(*) AS n_invoices"),
        gross_sum("amount").alias("gross_amount"),
        net_sum("total_amount").alias("net_amount"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        expr("coalesce(sum(n_invoices), 0) AS n_invoices"),
        gross_sum("gross_amount").alias("gross_amount"),
        net_sum("net_amount").alias("net_amount"),
    ]


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and client counts by city (level 3), state (2), region (1) and grand total (0).

    Each client has one address, so counting per-client rows gives the distinct client count at every level.
    """
    tables = open_report_tables(spark, data_dir)
    geo_columns = ["region", "state", "city"]
    by_client = tables.settled().groupBy("client_id").agg(*_total_aggregates())
    level = expr("3 - bit_count(grouping_id()) AS level")
    return (
        by_client.join(
            tables.located_clients().select("client_id", *geo_columns),
            "client_id",
            "left",
        )
        .fillna(UNKNOWN, geo_columns)
        .rollup(*geo_columns)
        .agg(level, expr("count(client_id) AS n_clients"), *_rollup_aggregates())
        .fillna("(all)", geo_columns)
        .select(
            "level",
            *geo_columns,
            "n_invoices",
            "n_clients",
            "gross_amount",
            "net_amount"
        )
    )


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, quarter, half-year and year, with a year-over-year comparison."""
    prior_year_window = (
        Window.partitionBy("grain", "period").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        open_report_tables(spark, data_dir)
        .settled("invoice_date")
        .groupBy(
            year("invoice_date").alias("year"), month("invoice_date").alias("month")
        )
        .agg(*_total_aggregates())
        .selectExpr(
            "*",
            "stack(4, 'month', 1, 'quarter', 3, 'half', 6, 'year', 12) AS (grain, n_months)",
        )
        .groupBy("grain", "year", expr("cast(ceil(month / n_months) AS int) AS period"))
        .agg(*_rollup_aggregates())
        .withColumn("prior_net_amount", F.max("net_amount").over(prior_year_window))
        .withColumn("ratio", safe_divide(col("net_amount"), col("prior_net_amount")))
    )


def revenue_by_day_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily revenue for holidays, weekends and business days, including days without sales."""
    tables = open_report_tables(spark, data_dir)
    daily_totals = (
        tables.settled("invoice_date").groupBy("invoice_date").agg(*_total_aggregates())
    )
    day_kind = "CASE WHEN is_holiday THEN 'holiday' WHEN is_business_day THEN 'business' ELSE 'weekend' END AS day_kind"
    return (
        tables.table("calendar")
        .join(daily_totals, expr("calendar_date = invoice_date"), "left")
        .groupBy(year("calendar_date").alias("year"), expr(day_kind))
        .agg(expr("count(*) AS n_days"), *_rollup_aggregates())
        .drop("gross_amount")
        .withColumn("net_per_day", safe_divide(col("net_amount"), col("n_days")))
    )


def employee_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by yearly revenue within their staff category. Ties share a rank."""
    tables = open_report_tables(spark, data_dir)
    totals = (
        tables.settled("invoice_date", "employee_id")
        .groupBy(year("invoice_date").alias("year"), "employee_id")
        .agg(
            expr("count(*) AS n_invoices"),
            expr("count(DISTINCT client_id) AS n_clients"),
            net_sum("total_amount").alias("net_amount"),
            net_sum(expr("amount - total_amount")).alias("discount_given"),
        )
    )
    employee_totals = lookup_join(
        totals,
        tables.table("employee").select("employee_id", "category"),
        "employee_id",
    )
    return with_rank(
        employee_totals, "sales_rank", "net_amount", ["year", "category"]
    ).selectExpr(
        "year",
        "employee_id",
        "category",
        "n_invoices",
        "n_clients",
        "net_amount",
        "discount_given",
        "cast(sales_rank AS int) AS sales_rank",
    )


def revenue_by_client_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly revenue by client type and 10-year age band at sale; -1 marks sales before the birth date."""
    tables = open_report_tables(spark, data_dir)
    return (
        lookup_join(
            tables.settled("invoice_date", "client_id"),
            tables.table("client"),
            "client_id",
        )
        .withColumn("age", age_in_years(col("birth_date"), col("invoice_date")))
        .withColumn("age_band", expr("if(age < 0, -1, int(age DIV 10) * 10)"))
        .groupBy(year("invoice_date").alias("year"), "client_type", "age_band")
        .agg(
            expr("count(*) AS n_invoices"),
            expr("count(DISTINCT client_id) AS n_clients"),
            net_sum("total_amount").alias("net_amount"),
        )
    )


def branch_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's daily revenue from first to last sale, with rolling 28-day and year-to-date totals."""
    daily_totals = (
        open_report_tables(spark, data_dir)
        .settled("invoice_date", "branch_id")
        .groupBy("branch_id", "invoice_date")
        .agg(*_total_aggregates())
    )
    gap_filled = (
        with_next_date(daily_totals, ["branch_id"], "invoice_date", "next_sale")
        .withColumn(
            "quiet_days",
            expr(
                "explode(sequence(0, coalesce(datediff(next_sale, invoice_date), 1) - 1))"
            ),
        )
        .selectExpr(
            "branch_id",
            "date_add(invoice_date, quiet_days) AS day",
            "if(quiet_days = 0, n_invoices, 0) AS n_invoices",
            "if(quiet_days = 0, net_amount, 0) AS net_amount",
        )
    )
    rolling_window = Window.partitionBy("branch_id").orderBy("day").rowsBetween(-27, 0)
    ytd_window = Window.partitionBy("branch_id", year("day")).orderBy("day")
    return gap_filled.withColumns(
        {
            "net_28_days": F.sum("net_amount").over(rolling_window).cast(NET_SUM_TYPE),
            "net_year_to_date": F.sum("net_amount").over(ytd_window).cast(NET_SUM_TYPE),
        }
    )


def client_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for client cohorts defined by month of first purchase."""
    client_months = (
        open_report_tables(spark, data_dir)
        .settled("invoice_date", "client_id")
        .groupBy("client_id", trunc("invoice_date", "month").alias("month"))
        .agg(net_sum("total_amount").alias("net_amount"))
    )
    cohort_size = F.max("n_clients").over(Window.partitionBy("cohort_month"))
    return (
        client_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
        .groupBy(
            "cohort_month",
            expr("cast(months_between(month, cohort_month) AS int) AS months_since"),
        )
        .agg(expr("count(*) AS n_clients"), net_sum("net_amount").alias("net_amount"))
        .withColumn("retention", col("n_clients") / cohort_size)
    )
