"""Month-end close. Closed months are immutable: late-arriving data is posted to an open month."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    trunc,
)

from tallyhouse.functions.money import GROSS_TYPE, NET_TYPE, gross_sum, net_sum
from tallyhouse.model import INVOICE, INVOICE_LINE, Sales
from tallyhouse.operators.keysets import deduplicate
from tallyhouse.operators.transforms import union_all
from tallyhouse.plans.settlement.timeline import amounts_by_month, rule_versions
from tallyhouse.plans.warehouse.catalog import Warehouse
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import Scratch

POSTINGS = "posting"
CLOSED_MONTHS = "closed_month"
_CLOSED_THROUGH = "closed_through"
_TIMED_INPUTS = ("invoices", "invoice_lines", "prices", "discount_changes")


def run_close(inputs: Inputs, warehouse: Warehouse, through: str) -> DataFrame:
    """Close all open months up to and including `through` (e.g. `2024-06`) and return every closed month's totals.

    The inputs must contain the raw history of the invoices to post. Each close includes the rows recorded by month
    end; late-arriving rows timestamped in a closed month take effect in the first open month. Lines are priced once,
    however many months are closed. Postings and monthly totals are written to new folders in a single commit.
    """
    last_month = datetime.strptime(through, "%Y-%m").date()
    closed_through = warehouse.store.snapshot().notes.get(_CLOSED_THROUGH)
    if closed_through is None or date.fromisoformat(closed_through) < last_month:
        first_month = closed_through and (
            date.fromisoformat(closed_through) + timedelta(days=31)
        ).replace(day=1)
        with warehouse.store.commit() as commit:
            amounts = amounts_by_month(
                _read_sales_as_of(inputs, first_month, last_month, commit.scratch),
                commit.scratch,
            )
            if closed_through:
                new_postings = commit.append(
                    POSTINGS, build_postings(amounts, commit.read(POSTINGS))
                )
            else:
                new_postings = commit.replace(
                    POSTINGS, build_postings(amounts), "posting_month"
                )
            commit.append(
                CLOSED_MONTHS, _month_totals(new_postings, first_month, last_month)
            )
            commit.notes[_CLOSED_THROUGH] = last_month.isoformat()
    return warehouse.store.read(CLOSED_MONTHS)


def build_postings(
    amounts: DataFrame, prior_postings: DataFrame | None = None
) -> DataFrame:
    """Return a posting for each month in which an invoice's amounts first appear (even if zero) or change.

    `amounts` is the output of `amounts_by_month`. Each posting is the delta from the invoice's cumulative posted
    amounts, including `prior_postings`.
    """
    previous = lag(struct("amount", "total_amount")).over(
        Window.partitionBy(INVOICE.key).orderBy("month")
    )
    if prior_postings is not None:
        sums = F.sum("amount_posted").cast(GROSS_TYPE).alias("amount"), F.sum(
            "total_posted"
        ).cast(NET_TYPE).alias("total_amount")
        amounts = amounts.join(
            prior_postings.groupBy(INVOICE.key).agg(struct(*sums).alias("posted")),
            INVOICE.key,
            "left",
        )
        previous = coalesce(previous, "posted")
    changed = amounts.withColumn("before", previous).where(
        "NOT before <=> struct(amount, total_amount)"
    )
    return changed.selectExpr(
        "invoice_id",
        "month AS posting_month",
        "trunc(invoice_date, 'month') AS invoice_month",
        "if(month = invoice_month, 'sale', if(before IS NULL, 'late_sale', 'correction')) AS kind",
        f"cast(amount - coalesce(before.amount, 0) AS {GROSS_TYPE}) AS amount_posted",
        f"cast(total_amount - coalesce(before.total_amount, 0) AS {NET_TYPE}) AS total_posted",
    )


def get_last_activity_month(inputs: Inputs) -> str | None:
    """Return the latest month of any `recorded_at` or invoice date. Closing later months produces no postings."""
    days = [
        inputs.read(name).selectExpr("date(recorded_at) AS day")
        for name in _TIMED_INPUTS
    ]
    days.append(inputs.read("invoices").selectExpr("invoice_date AS day"))
    return union_all(days).selectExpr("date_format(max(day), 'yyyy-MM')").first()[0]


def close_period(
    spark: SparkSession, data_dir: str, first_close: str = "2024-06"
) -> DataFrame:
    """Close the months through `first_close`, then all later months, and return the stored postings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for month in (first_close, get_last_activity_month(inputs) or first_close):
        run_close(inputs, warehouse, month)
    return warehouse.store.read(POSTINGS)


def _read_sales_as_of(
    inputs: Inputs, first_month: date | None, last_month: date, scratch: Scratch
) -> Sales:
    """Read sales as of the end of `last_month`, tagging each row with the first open `month` that includes it."""

    def read_as_of(name: str, *lower_bounds: Column) -> DataFrame:
        month = greatest(
            expr("trunc(date(recorded_at), 'month')"), lit(first_month), *lower_bounds
        )
        return (
            inputs.read(name)
            .withColumn("month", month)
            .where(col("month") <= last_month)
        )

    dated_invoices = read_as_of("invoices", trunc("invoice_date", "month")).where(
        "invoice_date IS NOT NULL"
    )
    invoices = deduplicate(
        dated_invoices.select(*INVOICE.columns, "month"), INVOICE.key, scratch
    )
    lines = read_as_of("invoice_lines").select(*INVOICE_LINE.columns, "month")
    lines = deduplicate(lines, INVOICE_LINE.key, scratch, whole_rows=True)
    return Sales(
        invoices,
        lines,
        read_as_of("prices"),
        rule_versions(inputs.read("discounts"), read_as_of("discount_changes")),
    )


def _month_totals(
    new_postings: DataFrame, first_month: date | None, last_month: date
) -> DataFrame:
    """Return totals per newly closed month, including empty months. The first close starts at the earliest posting."""
    start_month = coalesce(
        lit(first_month), F.min("posting_month"), lit(last_month)
    ).alias("begin")
    month_spine = explode(
        sequence("begin", lit(last_month), expr("INTERVAL 1 MONTH"))
    ).alias("posting_month")
    sums = gross_sum("amount_posted").alias("amount_posted"), net_sum(
        "total_posted"
    ).alias("total_posted")
    months = new_postings.unionByName(
        new_postings.agg(start_month).select(month_spine), allowMissingColumns=True
    )
    return months.groupBy("posting_month").agg(
        count(INVOICE.key).alias("n_postings"), *sums
    )
