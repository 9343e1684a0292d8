"""Discount reports: cost per rule and each invoice's gap to the next discount threshold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from tallyhouse.functions.money import GROSS_TYPE, net_sum
from tallyhouse.operators.joins import select_best_match
from tallyhouse.plans.books import open_report_tables
from tallyhouse.plans.settlement.discounts import join_active_rules
from tallyhouse.sources.scratch import materialize


def discount_rule_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discount rule's cost and invoice counts.

    The counts cover invoices dated in the rule's active period, those eligible for it, those it was
    applied to (`n_won`), and those that only carry its id over from the source data (`n_carried`).
    """
    tables = open_report_tables(spark, data_dir)
    settled = materialize(
        tables.settled().select("invoice_date", "amount", "discount_id", "total_amount")
    )
    discounts = tables.table("discount")
    period_stats = (
        join_active_rules(settled, discounts)
        .withColumn("eligible", expr("pct IS NOT NULL AND amount >= min_amount"))
        .withColumn("won", expr("eligible AND discount_id = rule_id"))
        .groupBy(col("rule_id").alias("discount_id"))
        .agg(
            expr("count(*) AS n_in_period"),
            expr("count_if(eligible) AS n_eligible"),
            expr("count_if(won) AS n_won"),
            net_sum(expr("if(won, amount - total_amount, 0)")).alias("cost"),
        )
    )
    reference_counts = settled.groupBy("discount_id").agg(expr("count(*) AS n_named"))
    return (
        discounts.select("discount_id")
        .join(period_stats, "discount_id", "left")
        .join(reference_counts, "discount_id", "left")
        .fillna(0)
        .selectExpr(
            "discount_id",
            "n_in_period",
            "n_eligible",
            "n_won",
            "n_named - n_won AS n_carried",
            "cost",
        )
    )


def next_discount_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each invoice below the threshold of a higher discount, return the nearest such rule and the shortfall."""
    tables = open_report_tables(spark, data_dir)
    valid_rules = tables.table("discount").where(
        "pct IS NOT NULL AND min_amount IS NOT NULL"
    )
    max_eligible_pct = expr("max(if(amount >= min_amount, pct, NULL))").over(
        Window.partitionBy("invoice_id")
    )
    candidates = (
        join_active_rules(tables.settled(), valid_rules)
        .withColumn(
            "current_pct", coalesce(max_eligible_pct, lit(0)).cast("decimal(5,2)")
        )
        .where("min_amount > amount AND pct > current_pct")
    )
    return select_best_match(
        candidates, "invoice_id", ["min_amount", desc("pct"), "rule_id"]
    ).selectExpr(
        "invoice_id",
        "amount",
        "current_pct",
        "rule_id AS next_discount_id",
        "pct AS next_pct",
        f"cast(min_amount - amount AS {GROSS_TYPE}) AS gap",
    )
