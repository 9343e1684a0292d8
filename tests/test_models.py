"""Validate the models against brute-force implementations, holdout sales and injected effects."""

import math
import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, islice
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tallyhouse.plans.models import anomalies, clients, demand, recommendations, uplift
from tallyhouse.sources.scratch import materialize
from tests.brute_force import components, edit_distance
from tests.compare import get_physical_plan, rows, sql_rows
from tests.inputs import (
    make_file_lines,
    make_df,
    make_invoice,
    make_line,
    make_price,
    write_inputs,
)


@pytest.fixture(scope="module")
def purchases(medium_dir):
    return [line for line in sql_rows(medium_dir, "sold_lines") if line["quantity"] > 0]


def copy_without_invoices_from(cutoff_date: date, data_dir: str, folder) -> str:
    output_dir = write_inputs(folder, base=data_dir)
    invoices_before_cutoff = pq.read_table(f"{data_dir}/invoices.parquet").filter(
        pc.field("invoice_date") < cutoff_date
    )
    pq.write_table(invoices_before_cutoff, f"{output_dir}/invoices.parquet")
    return output_dir


def area_under_curve(scores, labels) -> float:
    n_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def test_duplicate_client_groups_match_brute_force(spark, medium_dir):
    loaded_clients = sql_rows(medium_dir, "load_clients")
    for client in loaded_clients:
        client["name"] = " ".join(
            filter(None, client["client_name"].lower().split(" "))
        )

    def is_match(a, b) -> bool:
        same_name, same_birth_date, same_postal_code = (
            a[column] == b[column] for column in ("name", "birth_date", "postal_code")
        )
        return (same_name and (same_birth_date or same_postal_code)) or (
            same_birth_date
            and same_postal_code
            and edit_distance(a["name"], b["name"]) <= 2
        )

    named_clients = [client for client in loaded_clients if client["name"]]
    groups = components(
        (a["client_id"], b["client_id"])
        for a, b in combinations(named_clients, 2)
        if is_match(a, b)
    )
    groups = {
        client["client_id"]: {client["client_id"]} for client in loaded_clients
    } | groups
    assert max(map(len, groups.values())) > 2
    expected = sorted(
        (client_id, min(group), len(group)) for client_id, group in groups.items()
    )
    assert rows(clients.duplicate_client_groups(spark, medium_dir)) == expected


def test_identity_resolution_is_transitive_across_rules_and_excludes_near_misses(spark):
    # The client data is synthetic.
    records = [
        (2**40, "ÉVA   Núñez", "1980-01-01", 1),
        (5, "éva núñez", "1980-01-01", 2),
        (4, "Éva Núñez", "1999-09-09", 2),
        (3, "Eva Núñe", "1999-09-09", 2),
        (6, "Eva Nunez", "1980-01-01", 1),
        (7, "Éva Núñez", "1970-01-01", 3),
        (8, "", "1970-01-01", 3),
        (9, "", "1970-01-01", 3),
        (10, "🍋", "1970-01-01", 3),
        (11, "Li", "1970-01-01", 3),
    ]
    df = make_df(
        spark,
        "client_id bigint, client_name string, birth_date date, postal_code int",
        records,
    )
    groups = rows(clients.resolve_client_identities(df).where("group_size > 1"))
    assert groups == [
        (3, 3, 4),
        (4, 3, 4),
        (5, 3, 4),
        (10, 10, 2),
        (11, 10, 2),
        (2**40, 3, 4),
    ]


def test_segments_are_compact_and_assign_clients_to_nearest_centroid(spark, medium_dir):
    result = clients.client_segments(spark, medium_dir).toPandas()
    sales_by_client = defaultdict(list)
    for sale in sql_rows(medium_dir, "settle_invoices"):
        if sale["client_id"] is not None and sale["invoice_date"]:
            sales_by_client[sale["client_id"]].append(
                (sale["invoice_date"], sale["total_amount"])
            )
    as_of_date = max(map(max, sales_by_client.values()))[0]
    expected_rfm = {
        client_id: [
            (as_of_date - max(sales)[0]).days,
            len(sales),
            sum(total for _, total in sales),
        ]
        for client_id, sales in sales_by_client.items()
    }
    assert {
        client_id: values for client_id, *values, _ in result.itertuples(index=False)
    } == expected_rfm

    features = np.log1p(
        result[["recency_days", "n_invoices", "net_amount"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.stack([features[result.segment == n].mean(axis=0) for n in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.35 * (features**2).sum()
    )


@pytest.mark.parametrize(
    "amounts", [[7] * 3, [-1] * 200 + [1, "1.01", "1.02", 10**9]], ids=["one", "five"]
)
def test_segment_count_equals_distinct_point_count(spark, tmp_path, amounts):
    headers = [
        make_invoice(n, "2020-01-01", client=n, amount=amount)
        for n, amount in enumerate(amounts)
    ]
    segments_df = clients.client_segments(
        spark, write_inputs(tmp_path, invoices=headers)
    )
    assert set(rows(segments_df, "segment")) == set(zip(range(len(set(amounts)))))


def test_churn_risk_beats_recency_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    risk_df = clients.client_churn_risk(spark, medium_dir)
    result = risk_df.toPandas()
    assert abs(result.risk.mean() - result.lapsed.mean()) <= 0.1
    assert area_under_curve(result.risk, result.lapsed) > area_under_curve(
        result.recency_days, result.lapsed
    )

    train_only_df = clients.client_churn_risk(
        spark, copy_without_invoices_from(date(2024, 7, 1), medium_dir, tmp_path)
    )
    assert rows(train_only_df, "client_id", "risk") == rows(
        risk_df, "client_id", "risk"
    )


def test_churn_risk_runs_in_session_with_observed_metrics(spark, odd_dir):
    """An Observation makes the session unserialisable, along with any fitted model that references it."""
    spark.range(1).observe(Observation(), count("*")).collect()
    assert all(
        0 <= risk <= 1
        for (risk,) in rows(clients.client_churn_risk(spark, odd_dir), "risk")
    )


def test_churn_risk_without_training_data(spark, tmp_path):
    before_cutoff = [(1, "2024-06-30"), (2, "2024-06-01"), (None, "2024-06-01")]
    since_cutoff = [(1, "2024-12-31"), (2, "2025-01-01"), (3, "2024-07-01")]
    headers = [
        make_invoice(n, day, client=client)
        for n, (client, day) in enumerate(before_cutoff + since_cutoff)
    ]
    data_dir = write_inputs(tmp_path, invoices=headers)
    assert rows(clients.client_churn_risk(spark, data_dir)) == [
        (1, 1, False, 0.5),
        (2, 30, True, 0.5),
    ]


def test_forecast_is_competitive_with_yearly_mean_without_data_leakage(
    spark, medium_dir, purchases, tmp_path
):
    origin = date(2024, 9, 30)
    weekly_units = Counter()
    for line in purchases:
        weekly_units[
            line["product_id"], (line["invoice_date"] - origin).days // 7
        ] += line["quantity"]
    known_products = sorted({product for product, week in weekly_units if week < 0})
    baseline = {
        product: sum(weekly_units[product, week] for week in range(-52, 0)) / 52
        for product in known_products
    }

    forecast = rows(demand.demand_forecast(spark, medium_dir))
    expected = [
        (product, origin + timedelta(weeks=n), weekly_units[product, n])
        for product in known_products
        for n in range(13)
    ]
    assert [row[:3] for row in forecast] == expected
    products, _, actual, predicted = zip(*forecast)
    assert min(predicted) >= 0
    assert math.dist(actual, predicted) <= 1.05 * math.dist(
        actual, [baseline[product] for product in products]
    )

    train_only_forecast = rows(
        demand.demand_forecast(
            spark, copy_without_invoices_from(origin, medium_dir, tmp_path)
        )
    )
    assert tuple(row[3] for row in train_only_forecast) == predicted


def test_constant_demand_produces_constant_forecast(spark, tmp_path):
    headers = [
        make_invoice(n, date(2024, 9, 29) - timedelta(weeks=n)) for n in range(130)
    ]
    data_dir = write_inputs(
        tmp_path,
        invoices=headers,
        invoice_lines=[make_line(n, n, 1, 6) for n in range(130)],
    )
    forecast = demand.demand_forecast(spark, data_dir).collect()
    assert [row.forecast_units for row in forecast] == pytest.approx([6] * 13)


def test_oldest_week_affects_forecast_for_long_and_short_histories(spark, tmp_path):
    # (product ID, weeks of history, units in the first week). All other weeks have one unit.
    histories = [(1, 300, 1), (2, 300, 1000), (3, 103, 1), (4, 103, 1000)]
    headers = [
        make_invoice(n, date(2024, 9, 29) - timedelta(weeks=n)) for n in range(300)
    ]
    lines = [
        make_line(
            1000 * product + n, n, product, first_week_units if n == n_weeks - 1 else 1
        )
        for product, n_weeks, first_week_units in histories
        for n in range(n_weeks)
    ]
    forecast_df = demand.demand_forecast(
        spark, write_inputs(tmp_path, invoices=headers, invoice_lines=lines), weeks=1
    )
    units = dict(rows(forecast_df, "product_id", "forecast_units"))
    assert units[2] > 1.1 * units[1] and units[4] > 2 * units[3]


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, medium_dir, purchases
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for line in purchases:
        if line["client_id"] is not None:
            (train if line["invoice_date"] < date(2024, 7, 1) else holdout)[
                line["client_id"]
            ].add(line["product_id"])
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_client = defaultdict(list)
    for client, position, product, score in rows(
        recommendations.product_recommendations(spark, medium_dir)
    ):
        recs_by_client[client].append((-score, product))
        assert position == len(recs_by_client[client])
    hits = baseline_hits = 0
    for client, purchased in train.items():
        recommended = {product for _, product in recs_by_client[client]}
        assert (
            recs_by_client[client] == sorted(recs_by_client[client])
            and len(recommended) == 10
            and recommended <= buyer_counts.keys() - purchased
        )
        hits += len(recommended & holdout[client])
        baseline_hits += len(
            holdout[client].intersection(
                islice((p for p in popular_products if p not in purchased), 10)
            )
        )
    assert hits >= 1.25 * baseline_hits


def test_recommendations_have_no_data_leakage(spark, odd_dir, tmp_path):
    train_only_dir = copy_without_invoices_from(date(2024, 7, 1), odd_dir, tmp_path)
    recs_df, train_only_df = (
        recommendations.product_recommendations(spark, data_dir)
        for data_dir in (odd_dir, train_only_dir)
    )
    assert rows(recs_df) == rows(train_only_df)


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark, tmp_path):
    purchased = [(1, product) for product in range(1100)] + [
        (2, product) for product in range(1102)
    ]
    lines = [
        make_line(n, client, product, 1)
        for n, (client, product) in enumerate(purchased)
    ]
    headers = [make_invoice(n, "2020-01-01", client=n) for n in (1, 2)]
    data_dir = write_inputs(tmp_path, invoices=headers, invoice_lines=lines)
    recs_df = recommendations.product_recommendations(spark, data_dir)
    assert rows(recs_df, "client_id", "position", "product_id") == [
        (1, 1, 1100),
        (1, 2, 1101),
    ]


def test_recommendation_candidates_are_not_broadcast(spark):
    purchases_df = materialize(
        spark.range(600).selectExpr("id % 20 AS client_id", "id DIV 20 AS product_id")
    )
    profiles_df = materialize(
        spark.range(20).selectExpr("id AS client_id", "30L AS n_bought", "0L AS taste")
    )
    scores_df = spark.range(50).selectExpr(
        "id AS product_id", "0L AS taste", "-double(id) AS score"
    )
    recs_df = recommendations.top_unpurchased_products(
        purchases_df, profiles_df, scores_df, 1
    )
    broadcast_join_keys = re.findall(
        r"BroadcastHashJoin \[(\w+)", get_physical_plan(recs_df)
    )
    assert not {"_key_taste", "client_id"}.intersection(broadcast_join_keys)
    assert rows(recs_df, "client_id", "product_id") == [
        (client, 30) for client in range(20)
    ]


def test_invoice_anomalies_are_relative_to_client_history(spark, tmp_path):
    rng = random.Random(4)
    orders = [(1, rng.randint(4, 6)) for _ in range(200)] + [
        (2, rng.randint(400, 600)) for _ in range(200)
    ]
    orders += [(None, 500), (1, 500)]
    data_dir = write_inputs(
        tmp_path,
        invoices=[
            make_invoice(n, "2020-01-01", client=client)
            for n, (client, _) in enumerate(orders)
        ],
        invoice_lines=[
            make_line(n, n, 1, quantity) for n, (_, quantity) in enumerate(orders)
        ],
        prices=[make_price(1, 1, "2020-01-01", 2)],
    )
    scored = anomalies.unusual_invoices(spark, data_dir).collect()
    assert len(scored) == len(orders)
    assert [
        (row.invoice_id, row.reason.partition("_")[0])
        for row in scored
        if row.is_unusual
    ] == [(401, "client")]


def test_uplift_recovers_injected_effect_controlling_for_seasonality_holidays_and_prices(
    spark, tmp_path
):
    rules = [
        (1, date(2021, 4, 1), date(2021, 5, 15), 10, 0),
        (2, date(2021, 12, 10), date(2022, 1, 10), 10, 0),
        (3, date(2022, 6, 1), date(2022, 7, 15), 10, 0),
        (4, date(2021, 1, 1), None, None, 0),
        # These overlap rule 1: a smaller discount, an unreachable threshold, and a 0% rule that ends later.
        (5, date(2021, 4, 1), date(2021, 5, 15), 5, 0),
        (6, date(2021, 4, 1), date(2021, 5, 15), 50, 10**12),
        (7, date(2021, 4, 1), date(2021, 6, 15), 0, 0),
    ]
    rng = random.Random(5)
    days = [date(2020, 1, 1) + timedelta(n) for n in range(1095)]

    def simulate_quantity(day_index: int, day: date) -> int:
        seasonal_factor = math.exp(0.4 * math.cos(2 * math.pi * day_index / 365.25))
        holiday_factor = 3 if (day.month, day.day) == (12, 24) else 1
        price_factor = 0.6 if day >= rules[2][1] else 1
        uplift_factor = 1.2 if rules[0][1] <= day <= rules[0][2] else 1
        return round(
            1000
            * seasonal_factor
            * holiday_factor
            * price_factor
            * uplift_factor
            * rng.uniform(0.95, 1.05)
        )

    data_dir = write_inputs(
        tmp_path,
        invoices=[make_invoice(n, day) for n, day in enumerate(days)],
        invoice_lines=[
            make_line(n, n, 1, simulate_quantity(n, day)) for n, day in enumerate(days)
        ],
        prices=[make_price(1, 1, days[0], 2), make_price(2, 1, rules[2][1], 4)],
        discounts=rules,
        holiday_file=make_file_lines("h.csv", '"DATE","HOLIDAY"', '"24-Dec","Eve"'),
    )
    estimates = uplift.discount_uplift(spark, data_dir).collect()
    uplifts = {rule.discount_id: rule.uplift for rule in estimates}
    assert uplifts == pytest.approx(
        {1: 0.2, 2: 0, 3: 0, 4: None, 5: None, 6: None, 7: 0}, abs=0.03
    )
    assert all(rule.extra_spending == 0 for rule in estimates if rule.discount_id >= 4)


def test_uplift_is_attributed_to_best_rule_in_affected_amount_band(spark, tmp_path):
    all_orders_rule = (1, date(2021, 3, 1), date(2021, 6, 30), 5, 0)
    large_orders_rule = (2, date(2021, 4, 1), date(2021, 4, 30), 20, 500)
    days = [date(2020, 1, 1) + timedelta(n) for n in range(900)]
    orders = [
        (day, size)
        for day in days
        for size in (
            400,
            1300 if large_orders_rule[1] <= day <= large_orders_rule[2] else 1000,
        )
    ]
    data_dir = write_inputs(
        tmp_path,
        invoices=[make_invoice(n, day) for n, (day, _) in enumerate(orders)],
        # The noise sums to zero every five days, so it does not bias any period.
        invoice_lines=[
            make_line(n, n, 1, size + 10 * (n % 5 - 2))
            for n, (_, size) in enumerate(orders)
        ],
        prices=[make_price(1, 1, days[0], 1)],
        discounts=[all_orders_rule, large_orders_rule],
    )
    all_orders_estimate, large_orders_estimate = (
        uplift.discount_uplift(spark, data_dir).sort("discount_id").collect()
    )
    assert (
        all_orders_estimate.uplift_low
        < 0
        < all_orders_estimate.uplift_high
        < 0.02
        < large_orders_estimate.uplift_low
    )
    assert (
        large_orders_estimate.uplift,
        large_orders_estimate.extra_spending,
    ) == pytest.approx((0.3, 30 * 300), rel=0.1)


def test_uplift_solver_with_100_rules_does_not_deadlock_after_fork():
    # Starting Spark forks the process. Run the solver in a subprocess so a deadlock fails only this test.
    script = """
import os
import numpy as np
from tallyhouse.plans.models.uplift import CONTROLS, _solve

terms = np.random.default_rng(0).normal(size=(1000, 1 + len(CONTROLS) + 100))
moments = terms.T @ terms
expected = _solve(moments, len(terms))
if os.fork() == 0:
    os._exit(0)
os.wait()
np.testing.assert_allclose(_solve(moments, len(terms)), expected)
"""
    multithreaded_env = {**os.environ, "OPENBLAS_NUM_THREADS": "8"}
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        env=multithreaded_env,
        check=True,
        timeout=60,
    )
