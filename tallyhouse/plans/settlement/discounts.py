"""Select and apply each invoice's discount. Discounts never stack."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from tallyhouse.functions.money import NET_TYPE, apply_discount
from tallyhouse.operators.joins import select_best_match, interval_join, lookup_join

# Name of the flag column that marks the rows matched by an update.
MATCHED = "matched"


def join_active_rules(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Join each invoice to every rule active on its date, exposing the rule's id as `rule_id`."""
    rules = discounts.withColumnRenamed("discount_id", "rule_id")
    return interval_join(invoices, rules, "invoice_date", "start_date", "end_date")


def join_eligible_rules(
    invoices: DataFrame, discounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each invoice to every active rule (`rule_id`) whose threshold its gross amount meets.

    A rule with a null percentage, threshold or start date never matches; a 0% rule does.
    """
    rules = discounts.where("pct IS NOT NULL").withColumnRenamed(
        "discount_id", "rule_id"
    )
    meets_threshold = expr("amount >= min_amount")
    return interval_join(
        invoices,
        rules,
        "invoice_date",
        "start_date",
        "end_date",
        condition=meets_threshold,
        how=how,
    )


def best_rules(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Return each invoice's eligible rules with the highest percentage, including ties."""
    best = select_best_match(
        join_eligible_rules(invoices, discounts),
        "invoice_id",
        [desc("pct")],
        keep_ties=True,
    )
    return best.selectExpr("invoice_id", "rule_id AS discount_id", "amount", "pct")


def amounts_after_discount(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute the discounted amount for invoices whose `discount_id` matches a rule."""
    joined = lookup_join(
        invoices, discounts.select("discount_id", "pct"), "discount_id"
    )
    discounted_amount = apply_discount(col("amount"), col("pct"))
    return joined.select(
        "invoice_id",
        "amount",
        "discount_id",
        discounted_amount.alias("discounted_amount"),
    )


def with_total(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn(
        "total_amount", expr(f"cast(coalesce(discounted_amount, amount) AS {NET_TYPE})")
    )


def with_best_rule(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Set `discount_id` to the eligible rule with the highest percentage, breaking ties by lowest id.

    `MATCHED` flags invoices with an eligible rule. The others keep their existing discount.
    """
    best = select_best_match(
        join_eligible_rules(invoices, discounts, "left"),
        "invoice_id",
        [desc("pct"), "rule_id"],
    )
    best = best.withColumn("discount_id", expr("coalesce(rule_id, discount_id)"))
    return best.selectExpr(*invoices.columns, f"rule_id IS NOT NULL AS {MATCHED}")


def with_discounted_amount(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Set `discounted_amount` and `MATCHED` where `discount_id` matches a rule. Unmatched rows keep their values."""
    rules = discounts.selectExpr("discount_id", "pct", f"true AS {MATCHED}")
    discounted_amount = when(
        col(MATCHED), apply_discount(col("amount"), col("pct"))
    ).otherwise(col("discounted_amount"))
    return (
        lookup_join(invoices, rules, "discount_id", "left")
        .withColumn("discounted_amount", discounted_amount)
        .drop("pct")
    )


def apply_best_discount(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Populate `discount_id`, `discounted_amount` and `total_amount`. Expects gross amounts to be set already."""
    invoices_with_rule = with_best_rule(invoices, discounts).drop(MATCHED)
    return with_total(
        with_discounted_amount(invoices_with_rule, discounts).drop(MATCHED)
    )
