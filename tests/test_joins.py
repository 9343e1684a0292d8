from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tallyhouse.operators.joins import (
    TimeSlots,
    asof_join,
    select_best_match,
    build_key_range_filter,
    interval_join,
    lookup_join,
)
from tests.compare import get_physical_plan, rows
from tests.inputs import make_df

keys = st.sampled_from([None, 1, 2, 2**40])
days = st.integers(-20, 20).map(
    lambda n: date(1970, 1, 1) + timedelta(n)
) | st.sampled_from([None, date.min, date.max])
time_slots_strategy = st.builds(TimeSlots, st.integers(1, 9), st.integers(1, 6))


def numbered_rows_strategy(*column_strategies):
    tables = st.lists(st.tuples(*column_strategies), min_size=25, max_size=40)
    return tables.map(
        lambda table: [(row_id, *row) for row_id, row in enumerate(table)]
    )


@given(
    numbered_rows_strategy(keys, days),
    numbered_rows_strategy(keys, days),
    time_slots_strategy,
)
def test_asof_join_matches_brute_force(spark, events, history, slots):
    expected = Counter()
    for event, key, day in events:
        key_matches = [
            (entry, valid_from)
            for entry, entry_key, valid_from in history
            if key and key == entry_key
        ]
        candidates = [
            (entry, valid_from)
            for entry, valid_from in key_matches
            if day and valid_from and valid_from <= day
        ]
        latest = max((valid_from for _, valid_from in candidates), default=None)
        expected.update(
            [(event, entry) for entry, valid_from in candidates if valid_from == latest]
            or [(event, None)]
        )

    left = make_df(spark, "event int, k bigint, day date", events)
    right = make_df(spark, "entry int, k bigint, since date", history)
    joined = asof_join(left, right, ["k"], "day", "since", "left", slots=slots)
    assert Counter(rows(joined, "event", "entry")) == expected


@given(
    numbered_rows_strategy(days),
    numbered_rows_strategy(days, days),
    time_slots_strategy,
)
def test_interval_join_matches_brute_force(spark, events, periods, slots):
    expected = [
        (event, period)
        for event, day in events
        for period, start_date, end_date in periods
        if day and start_date and start_date <= day <= (end_date or day)
    ]
    left = make_df(spark, "event int, day date", events)
    right = make_df(spark, "period int, opens date, closes date", periods)
    assert (
        rows(
            interval_join(left, right, "day", "opens", "closes", slots=slots),
            "event",
            "period",
        )
        == expected
    )


def test_asof_join_distinguishes_intraday_timestamps(spark):
    events = make_df(
        spark,
        "k int, moment timestamp_ntz",
        [(1, "2020-01-01 09:00:00"), (1, "2020-01-01 10:00:00")],
    )
    entries = [(1, "2020-01-01 08:00:00", 8), (1, "2020-01-01 10:00:00", 10)]
    history = make_df(spark, "k int, since timestamp_ntz, v int", entries)
    assert rows(
        asof_join(events, history, ["k"], "moment", "since", one_per_date=True), "v"
    ) == [(8,), (10,)]


def test_best_match_keeps_or_breaks_ties(spark):
    candidates = make_df(
        spark,
        "k int, name string, score int",
        [(1, "b", 9), (1, "a", 9), (1, "c", 1), (2, "d", 0)],
    )
    assert rows(
        select_best_match(candidates, "k", [desc("score")], keep_ties=True), "name"
    ) == [("a",), ("b",), ("d",)]
    assert rows(
        select_best_match(candidates, "k", [desc("score"), "name"]), "name"
    ) == [("a",), ("d",)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    facts = make_df(spark, "k string, n int", [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    lookup = make_df(spark, "k string, v int", [("a", 10), ("c", 30), (None, 40)])
    assert rows(lookup_join(facts, lookup, "k", how)) == rows(
        facts.join(lookup, "k", how)
    )


def test_lookup_join_splits_skewed_partition_unlike_standard_join(spark, at_scale):
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "xxhash64(id) AS n"
    )
    lookup = spark.range(60_000).groupBy(expr("id DIV 2 AS k")).count()

    def uses_skew_join(joined) -> bool:
        aggregated = joined.groupBy("k").agg(F.max("n"), F.max("count"))
        aggregated.collect()
        return "skew=true" in get_physical_plan(aggregated)

    assert uses_skew_join(lookup_join(facts, lookup, "k"))
    assert not uses_skew_join(facts.join(lookup, "k"))


def test_asof_join_splits_skewed_partition(spark, at_scale):
    base_date = "DATE '2020-01-01'"
    sales = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS k",
        f"{base_date} + 1 + int(id % 99) AS day",
        "xxhash64(id) AS n",
    )
    prices = spark.range(120_000).selectExpr(
        "id DIV 2 AS k", f"{base_date} + int(id % 2) AS since", "id % 2 AS v"
    )
    aggregated = asof_join(sales, prices, ["k"], "day", "since", one_per_date=True).agg(
        F.sum("v"), F.max("n")
    )
    assert aggregated.collect()[0][0] == 60_000 and "skew=true" in get_physical_plan(
        aggregated
    )


def test_key_range_filter_covers_batch_keys_and_is_pushed_down(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    batch = make_df(spark, "id bigint", [(1,), (3,), (12,), (900,), (None,)])
    filtered = df.where(build_key_range_filter(batch, "id", max_ranges=2))
    assert rows(filtered) == list(
        zip([*range(1, 13), 900])
    ) and "GreaterThanOrEqual(id,1)" in get_physical_plan(filtered)
    assert df.where(build_key_range_filter(batch.limit(0), "id")).isEmpty()
