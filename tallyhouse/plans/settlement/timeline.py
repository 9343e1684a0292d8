"""Point-in-time settlement of each invoice at every month end, using only the rows known at that time.

Rerunning settlement for each month would multiply the work by the number of months. Instead, every row carries the
`month` in which it became known, and an invoice is recomputed only for months in which one of its inputs arrived:
its header, a line, a price or a rule version. Months are represented by their first day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.money import GROSS_TYPE, apply_discount
from tallyhouse.model import DISCOUNT, Sales
from tallyhouse.operators.joins import (
    COARSE_SLOTS,
    select_best_match,
    interval_join,
    lookup_join,
    with_next_date,
)
from tallyhouse.operators.transforms import spread, union_all
from tallyhouse.plans.settlement.discounts import with_total
from tallyhouse.plans.settlement.pricing import filter_complete_prices, sold_lines
from tallyhouse.sources.scratch import Scratch

# Approximate cap per task, since each task holds its invoice-month rows in several sorts and aggregations at once.
INVOICES_PER_TASK = 100_000
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_VERSION_VALID_CONDITION = (
    "month >= known_from AND (known_until IS NULL OR month < known_until)"
)


def rule_versions(discounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each rule's month-end versions, valid from `known_from` (inclusive) to `known_until` (exclusive)."""
    initial_rules = discounts.withColumn("month", expr("DATE '0001-01-01'"))
    history = initial_rules.unionByName(
        changes.where("discount_id IS NOT NULL"), allowMissingColumns=True
    )
    keyed = history.withColumn("version", struct(DISCOUNT.key, "month"))
    latest_per_month = select_best_match(
        keyed, "version", [desc("recorded_at"), desc("change_id")]
    )
    versions = latest_per_month.select(
        *DISCOUNT.columns, col("month").alias("known_from")
    )
    return with_next_date(versions, [DISCOUNT.key], "known_from", "known_until")


def price_deltas(days: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the billed price delta (`step`) per `price_month` for each distinct `product_id` and `invoice_date`.

    From the invoice month onward, the running sum of deltas equals the price known as of that month. A price entry is
    joined only to dates it could ever have applied to, so a date matches at most one entry per month, and usually one.
    """
    date_window = (
        Window.partitionBy("product_id", "effective_date")
        .orderBy("month")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    month_window = Window.partitionBy("product_id", "month").orderBy("effective_date")
    date_desc_window = Window.partitionBy("product_id").orderBy(
        -unix_date("effective_date")
    )
    superseded_on = F.min(greatest("effective_date", "month")).over(
        date_desc_window.rangeBetween(_CUMULATIVE_FRAME[0], -1)
    )
    grouped_prices = filter_complete_prices(prices).groupBy(
        "product_id", "effective_date", "month"
    )
    price_intervals = grouped_prices.agg(F.sum("unit_price").alias("added")).select(
        "product_id",
        "effective_date",
        col("month").alias("price_month"),
        F.sum("added").over(date_window).cast(GROSS_TYPE).alias("billed"),
        date_sub(
            least(lead("effective_date").over(month_window), superseded_on), 1
        ).alias("last_day"),
    )
    matched = interval_join(
        days,
        price_intervals,
        "invoice_date",
        "effective_date",
        "last_day",
        ["product_id"],
        slots=COARSE_SLOTS,
    )
    history_window = Window.partitionBy("product_id", "invoice_date").orderBy(
        "price_month"
    )
    effective_price = F.max(struct("effective_date", "price_month", "billed")).over(
        history_window.rowsBetween(*_CUMULATIVE_FRAME)
    )["billed"]
    price_history = matched.withColumn("price", effective_price).withColumn(
        "before", lag("price").over(history_window)
    )
    return price_history.where("NOT price <=> before").selectExpr(
        "product_id",
        "invoice_date",
        "price_month",
        "price - coalesce(before, 0) AS step",
    )


def amounts_by_month(sales: Sales, scratch: Scratch) -> DataFrame:
    """Return `invoice_id`, `month`, `invoice_date`, `amount` and `total_amount` for each month the amounts may change.

    Invoices, lines and prices must have a `month` column, and an invoice cannot be known before its date. Discounts
    must come from `rule_versions`. Months in which the invoice would be purged are omitted.
    """
    headers = scratch.materialize(
        sales.invoices.withColumnRenamed("month", "first_month")
    )
    rules = sales.discounts
    lines = scratch.materialize(sold_lines(sales.lines, headers, "first_month"))
    deltas = price_deltas(
        lines.select("product_id", "invoice_date").distinct(), sales.prices
    )
    line_deltas = lookup_join(lines, deltas, ["product_id", "invoice_date"]).selectExpr(
        "invoice_id",
        "greatest(first_month, month, price_month) AS month",
        f"cast(quantity * step AS {GROSS_TYPE}) AS added",
    )
    events = [
        line_deltas,
        headers.selectExpr("invoice_id", "first_month AS month"),
        _rule_change_months(headers, rules),
    ]
    monthly_deltas = (
        union_all(events, fill_missing=True)
        .groupBy("invoice_id", "month")
        .agg(F.sum("added").alias("added"))
    )
    monthly_deltas = spread(
        monthly_deltas, "invoice_id", at_least=headers.count() // INVOICES_PER_TASK + 1
    )
    line_sum = F.sum("added").over(
        Window.partitionBy("invoice_id")
        .orderBy("month")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    priced = monthly_deltas.withColumn("line_sum", line_sum.cast(GROSS_TYPE)).join(
        headers, "invoice_id"
    )
    retained = priced.withColumn("amount", coalesce("line_sum", "amount")).where(
        "amount IS NOT NULL"
    )
    return with_total(_apply_monthly_discounts(retained, rules)).select(
        "invoice_id", "month", "invoice_date", "amount", "total_amount"
    )


def _rule_change_months(headers: DataFrame, rules: DataFrame) -> DataFrame:
    """Return months after `first_month` when a rule version matching the invoice by date or id starts or ends."""
    boundaries = rules.withColumn(
        "month", explode(array("known_from", "known_until"))
    ).where("year(month) > 1")
    date_matches = interval_join(
        headers, boundaries.drop(DISCOUNT.key), "invoice_date", "start_date", "end_date"
    )
    all_matches = date_matches.unionByName(
        lookup_join(headers, boundaries, DISCOUNT.key)
    )
    return all_matches.where("month > first_month").select("invoice_id", "month")


def _apply_monthly_discounts(invoice_months: DataFrame, rules: DataFrame) -> DataFrame:
    """Set `discounted_amount` from the month's best rule, falling back to the invoice's incoming rule if it exists."""
    candidate_rules = rules.where("pct IS NOT NULL").drop(DISCOUNT.key)
    is_eligible = expr(f"amount >= min_amount AND {_VERSION_VALID_CONDITION}")
    with_candidates = interval_join(
        invoice_months,
        candidate_rules,
        "invoice_date",
        "start_date",
        "end_date",
        condition=is_eligible,
        how="left",
    )
    group_columns = (
        "invoice_id",
        "month",
        "invoice_date",
        "amount",
        "discount_id",
        "discounted_amount",
    )
    with_best_pct = with_candidates.groupBy(*group_columns).agg(
        F.max("pct").alias("best_pct")
    )
    rule_lookup = rules.selectExpr(
        "discount_id AS rule_id", "pct", "known_from", "known_until"
    )
    joined = with_best_pct.join(
        rule_lookup,
        expr(f"discount_id = rule_id AND {_VERSION_VALID_CONDITION}"),
        "left",
    )
    discounted_amount = apply_discount(col("amount"), coalesce("best_pct", "pct"))
    has_rule = expr("best_pct IS NOT NULL OR rule_id IS NOT NULL")
    return joined.withColumn(
        "discounted_amount",
        when(has_rule, discounted_amount).otherwise(col("discounted_amount")),
    )
