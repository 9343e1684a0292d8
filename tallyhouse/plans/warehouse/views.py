"""The four settlement views, persisted in the warehouse database so that every session can query them.

Persistent views must be defined in SQL. These use the same time-slot equi-joins as the DataFrame code and
assume that the table constraints hold.
"""

from pyspark.sql import SparkSession

from tallyhouse.functions.money import GROSS_TYPE, NET_TYPE
from tallyhouse.operators.joins import COARSE_SLOTS, FINE_SLOTS


def view_definitions(database: str) -> dict[str, str]:
    return {
        "invoice_amounts": f"""
            WITH periods AS (
                SELECT product_id, effective_date, sum(unit_price) AS billed_price,
                       lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date) AS next_date
                FROM `{database}`.price GROUP BY product_id, effective_date
            )
            SELECT invoice_id, cast(sum(quantity * billed_price) AS {GROSS_TYPE}) AS amount
            FROM `{database}`.invoice_line AS line
            JOIN `{database}`.invoice USING (invoice_id)
            JOIN (SELECT *, explode({COARSE_SLOTS.spans("effective_date", "next_date")}) AS span FROM periods) AS price
              ON price.product_id = line.product_id
             AND pmod(span, {COARSE_SLOTS.count}) = {COARSE_SLOTS.of_date("invoice_date")}
             AND invoice_date >= effective_date AND (next_date IS NULL OR invoice_date < next_date)
            GROUP BY invoice_id""",
        "best_discounts": f"""
            WITH rules AS (
                SELECT *, explode({FINE_SLOTS.spans("start_date", "end_date")}) AS span
                FROM `{database}`.discount WHERE pct IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
            ), eligible AS (
                SELECT invoice_id, rules.discount_id, amount, pct,
                       rank() OVER (PARTITION BY invoice_id ORDER BY pct DESC) AS place
                FROM `{database}`.invoice
                JOIN rules ON pmod(span, {FINE_SLOTS.count}) = {FINE_SLOTS.of_date("invoice_date")}
                WHERE amount >= min_amount AND invoice_date BETWEEN start_date AND coalesce(end_date, invoice_date)
            )
            SELECT invoice_id, discount_id, amount, pct FROM eligible WHERE place = 1""",
        "discounted_amounts": f"""
            SELECT invoice_id, amount, discount_id, cast(amount * (100 - pct) * 0.01 AS {NET_TYPE}) AS discounted_amount
            FROM `{database}`.invoice JOIN `{database}`.discount USING (discount_id)""",
        "invoice_totals": f"""
            SELECT invoice_id, cast(coalesce(discounted_amount, amount) AS {NET_TYPE}) AS total_amount
            FROM `{database}`.invoice""",
    }


def create_views(spark: SparkSession, database: str) -> None:
    """Create any missing views. They are not materialized, so they reflect the tables at query time."""
    for name, definition in view_definitions(database).items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.{name} AS {definition}")
