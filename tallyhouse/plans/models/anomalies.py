"""Detect invoices that are anomalous for their client or seller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, var_pop

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.books import open_report_tables
from tallyhouse.sources.scratch import materialize

# asinh puts quantities and totals on a log-like scale while preserving the sign of returns.
MEASURES = {
    "quantity": "asinh(units)",
    "total": "asinh(total_amount)",
    "discount": "discount_share",
}
PARTIES = {"client": "client_id", "seller": "employee_id"}
# Each party's baseline is shrunk toward the global one, with a prior weight of this many invoices.
PRIOR_INVOICES = 5


def score_invoices(
    settled: DataFrame, lines: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute z-scores for every settled invoice against its client and seller baselines.

    Each of the six z-score columns, such as `client_total_z`, compares one measure with one party's other
    invoices. Baselines are leave-one-out, so an outlier cannot mask itself. `score` is the largest absolute
    z-score, `reason` names its party and measure, and `is_unusual` is true if it is at least `threshold`.
    """
    units = lines.groupBy("invoice_id").agg(F.sum("quantity").alias("units"))
    invoices = materialize(
        settled.join(units, "invoice_id", "left").selectExpr(
            "invoice_id",
            "client_id",
            "employee_id",
            "invoice_date",
            "coalesce(units, 0) AS units",
            "total_amount",
            "greatest(least(coalesce(1 - try_divide(double(total_amount), amount), 0), 1), -1) AS discount_share",
        )
    )
    features = invoices.withColumns(
        {name: expr(expression) for name, expression in MEASURES.items()}
    )
    global_stats = features.select(
        *(array(avg(name), var_pop(name)).alias(name) for name in MEASURES)
    ).first()

    scored = features
    for party, key in PARTIES.items():
        sums = [
            expr(f"array(count(*), sum({name}), sum({name} * {name})) AS sums_{name}")
            for name in MEASURES
        ]
        scored = lookup_join(scored, features.groupBy(key).agg(*sums), key, "left")
        z_scores = {
            f"{party}_{name}_z": expr(_z_score_sql(name, *global_stats[name]))
            for name in MEASURES
        }
        scored = scored.withColumns(z_scores).drop(
            *(f"sums_{name}" for name in MEASURES)
        )

    score_names = [f"{party}_{name}" for party in PARTIES for name in MEASURES]
    score_structs = ", ".join(
        f"named_struct('score', abs({name}_z), 'reason', '{name}')"
        for name in score_names
    )
    return scored.withColumn("largest", expr(f"greatest({score_structs})")).selectExpr(
        *invoices.columns,
        *(f"{name}_z" for name in score_names),
        "largest.*",
        f"largest.score >= {threshold} AS is_unusual",
    )


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score settled invoices by how far quantity, total and discount deviate from the client and seller baselines."""
    tables = open_report_tables(spark, data_dir)
    return score_invoices(tables.settled(), tables.table("invoice_line"))


def _z_score_sql(
    name: str, global_mean: float | None, global_variance: float | None
) -> str:
    """Build the SQL for a measure's leave-one-out z-score within its party, or the global z-score if it has none."""
    if not global_variance:
        return "0D"
    weight = f"(coalesce(sums_{name}[0] - 1, 0) + {PRIOR_INVOICES})"
    mean = f"((coalesce(sums_{name}[1] - {name}, 0) + {PRIOR_INVOICES * global_mean}D) / {weight})"
    prior_sum_squares = PRIOR_INVOICES * (global_variance + global_mean**2)
    mean_square = f"((coalesce(sums_{name}[2] - {name} * {name}, 0) + {prior_sum_squares}D) / {weight})"
    return f"round(({name} - {mean}) / sqrt(greatest({mean_square} - {mean} * {mean}, 1e-9)), 4)"
