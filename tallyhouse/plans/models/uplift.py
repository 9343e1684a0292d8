"""Estimate the incremental spending (uplift) caused by each discount rule.

Invoices are bucketed into amount bands by the rules' thresholds, and at most one rule applies per band and day.
A rule's daily exposure (`dose`) is its percentage times the overall share of spending in the bands it applies to.
Overall shares are used because daily shares shift when a rule pushes invoices into a higher band. A Bayesian
regression then models daily log spending on trend, seasonality, weekday, holiday, price level and the exposures.

The normal equations are aggregated in Spark and solved on the driver. The estimate is observational: the effect
of any confounder that coincides with a rule's active period is attributed to the rule.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    struct,
)

from tallyhouse.model import Sales
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.books import open_report_tables
from tallyhouse.plans.settlement.discounts import join_eligible_rules
from tallyhouse.plans.settlement.pricing import (
    all_sold_lines,
    join_billed_prices,
    billed_prices,
    filter_complete_prices,
)
from tallyhouse.sources.scratch import materialize

# Prior standard deviation of the percent change in spending per one percent of discount. Regularises the
# estimates so that short and overlapping rules do not fit noise.
PRIOR_RESPONSE = 1.0
_Z_95 = 1.96

CONTROLS = (
    "date_id / 365.25D",
    "double(is_holiday)",
    "ln(at_list_prices / spending)",
    *(f"double(day_of_week = {day})" for day in range(1, 8)),
    *(
        f"{func}({2 * math.pi * harmonic / 365.25}D * date_id)"
        for harmonic in (1, 2, 3)
        for func in ("sin", "cos")
    ),
)


def spending_by_band(sales: Sales) -> DataFrame:
    """Sum purchases per day and band at each product's mean price (`spending`) and at list price (`at_list_prices`).

    A band's `amount` is the highest threshold that its invoices reach, or null if they reach none.
    """
    prices = filter_complete_prices(sales.prices)
    mean_prices = (
        prices.where("unit_price > 0")
        .groupBy("product_id")
        .agg(avg("unit_price").alias("constant_price"))
    )
    price_history = lookup_join(
        billed_prices(prices), mean_prices, "product_id", "left"
    )
    purchased_units = "if(quantity > 0 AND billed_price > 0, quantity, 0)"
    invoices = (
        join_billed_prices(all_sold_lines(sales), price_history)
        .groupBy("invoice_id", "invoice_date")
        .agg(
            expr("sum(gross_amount) AS amount"),
            expr(f"sum({purchased_units} * double(constant_price)) AS spending"),
            expr(
                f"sum({purchased_units} * double(billed_price) / n_prices) AS at_list_prices"
            ),
        )
    )
    thresholds = sales.discounts.select(collect_set("min_amount")).scalar()
    band = expr(
        "array_max(filter(thresholds, threshold -> threshold <= amount)) AS amount"
    )
    return _sum_spending(
        invoices.where("spending > 0").withColumn("thresholds", thresholds),
        "invoice_date",
        band,
    )


def compute_rule_exposure(bands: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute each rule's daily exposure (`dose`) and `spending` over the bands where it is the best eligible rule."""
    shares = _sum_spending(bands, "amount").select(
        "amount", col("spending") / bands.select(F.sum("spending")).scalar()
    )
    all_bands = (
        shares.toDF("amount", "share")
        .select(collect_list(struct("amount", "share")))
        .scalar()
    )
    days = bands.select("invoice_date").distinct().withColumn("bands", all_bands)
    best_rules = (
        join_eligible_rules(days.select("invoice_date", inline("bands")), discounts)
        .groupBy("invoice_date", "amount", "share")
        .agg(
            expr("min_by(rule_id, struct(-pct, rule_id)) AS discount_id"),
            expr("max(pct) AS pct"),
        )
    )
    return (
        best_rules.join(bands, ["invoice_date", "amount"], "left")
        .groupBy("discount_id", "invoice_date")
        .agg(expr("sum(share * pct / 100) AS dose"), expr("sum(spending) AS spending"))
    )


def estimate_uplift(sales: Sales, calendar: DataFrame) -> DataFrame:
    """Estimate each rule's `uplift` with a 95% credible interval, and the resulting `extra_spending`.

    `spending` and `n_days` cover the purchases that the rule applied to. Uplift is relative to what those
    buyers would have spent without the rule. It is zero for a 0% rule and null for a rule that never
    applied to an invoice; extra spending is zero in both cases.
    """
    bands = materialize(spending_by_band(sales))
    exposure = materialize(compute_rule_exposure(bands, sales.discounts))
    days = _sum_spending(bands, "invoice_date").join(
        calendar, expr("invoice_date = calendar_date")
    )
    usage = exposure.groupBy("discount_id").agg(
        count("spending").alias("n_days"), F.sum("spending").alias("spending")
    )
    effects = usage.where("n_days > 0").join(
        _estimate_responses(days, exposure), "discount_id"
    )
    return sales.discounts.join(effects, "discount_id", "left").selectExpr(
        "discount_id",
        "pct",
        "coalesce(n_days, 0) AS n_days",
        "round(coalesce(spending, 0), 2) AS spending",
        "round(expm1(response * pct / 100), 6) AS uplift",
        f"round(expm1((response - {_Z_95} * error) * pct / 100), 6) AS uplift_low",
        f"round(expm1((response + {_Z_95} * error) * pct / 100), 6) AS uplift_high",
        "round(coalesce(-spending * expm1(-response * pct / 100), 0), 2) AS extra_spending",
    )


def discount_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental spending per discount rule, controlling for seasonality, holidays and price changes."""
    tables = open_report_tables(spark, data_dir)
    return estimate_uplift(tables.sales(), tables.table("calendar"))


def _sum_spending(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("spending", "at_list_prices"))
    )


def _estimate_responses(days: DataFrame, exposure: DataFrame) -> DataFrame:
    """Regress log spending on exposure and return each rule's posterior mean (`response`) and standard `error`."""
    base_sql = ", ".join(("ln(spending)", *CONTROLS))
    terms = days.selectExpr(
        "invoice_date",
        "false AS is_rule",
        f"posexplode(array({base_sql})) AS (number, value)",
    ).union(exposure.selectExpr("invoice_date", "true", "discount_id", "dose"))
    terms = terms.selectExpr("invoice_date", "struct(is_rule, number) AS term", "value")
    term_pairs = terms.join(
        terms.toDF("invoice_date", "other", "factor"), "invoice_date"
    ).groupBy("term", "other")
    cross_products = term_pairs.agg(
        expr("sum(value * factor) AS total"), expr("count(*) AS n")
    ).collect()

    term_index = {
        term: index
        for index, term in enumerate(sorted({row.term for row in cross_products}))
    }
    moments = np.zeros((len(term_index), len(term_index)))
    for row in cross_products:
        moments[term_index[row.term], term_index[row.other]] = row.total
    rule_ids = [term.number for term in term_index if term.is_rule]
    estimates = (
        zip(rule_ids, *_solve(moments, n_days=max(row.n for row in cross_products)))
        if rule_ids
        else []
    )
    return days.sparkSession.createDataFrame(
        list(estimates), "discount_id bigint, response double, error double"
    )


def _solve(moments: np.ndarray, n_days: int) -> tuple[list[float], list[float]]:
    """Solve the normal equations and return the posterior means and standard errors of the rule coefficients.

    `moments` is the cross-product matrix of the target, the controls and the exposures, in that order.
    """
    yty = moments[0, 0]
    xty = moments[0, 1:]
    gram = moments[1:, 1:]
    prior_precision = np.diag(
        [1e-4] * len(CONTROLS) + [PRIOR_RESPONSE**-2] * (len(gram) - len(CONTROLS))
    )
    noise_variance = 1.0
    for _ in range(10):
        precision = gram / noise_variance + prior_precision
        means = np.linalg.solve(precision, xty / noise_variance)
        covariance = _invert_symmetric_matrix(precision)
        rss = yty - 2 * means @ xty + means @ gram @ means
        noise_variance = (
            max(rss, 0)
            / max(n_days - len(gram) + np.trace(covariance @ prior_precision), 1)
            + 1e-6
        )
    return (
        means[len(CONTROLS) :].tolist(),
        np.sqrt(np.diag(covariance)[len(CONTROLS) :]).tolist(),
    )


def _invert_symmetric_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a symmetric matrix by eigendecomposition, scaling it to a unit diagonal for numerical stability.

    `np.linalg.inv` can deadlock in OpenBLAS 0.3.30 once the process has forked, as it does to start Spark.
    """
    scale = np.outer(np.diag(matrix), np.diag(matrix)) ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(matrix * scale)
    return (eigenvectors / eigenvalues) @ eigenvectors.T * scale
