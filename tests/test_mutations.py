import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.mutations import (
    delete_matching,
    delete_where,
    update_from,
    upsert,
)
from tests.compare import rows
from tests.inputs import make_df

COLUMNS = "k int, v int"


@pytest.fixture
def target(spark):
    return make_df(spark, COLUMNS, [(1, 10), (2, 20), (3, None), (None, 40)])


def test_update_from_applies_null_values_and_preserves_unmatched_rows(spark, target):
    source_df = make_df(spark, COLUMNS, [(1, None), (3, 33), (9, 99), (None, 0)])
    updated_df = update_from(target, source_df, "k", ["v"], flag="hit")
    assert rows(updated_df) == [
        (None, 40, False),
        (1, None, True),
        (2, 20, False),
        (3, 33, True),
    ]


def test_update_from_resolves_multiple_matches_with_tie_break(spark, target):
    updated_df = update_from(
        target,
        make_df(spark, COLUMNS, [(1, 7), (1, 5), (1, 6)]),
        "k",
        ["v"],
        tie_break=["v"],
    )
    assert rows(updated_df) == [(None, 40), (1, 5), (2, 20), (3, None)]


def test_delete_where_keeps_rows_when_predicate_is_null(target):
    assert rows(delete_where(target, col("v") > 15)) == [(1, 10), (3, None)]


def test_delete_matching_does_not_match_null_keys(spark, target):
    keys_df = make_df(spark, "k int", [(1,), (1,), (None,)])
    assert rows(delete_matching(target, keys_df, "k")) == [
        (None, 40),
        (2, 20),
        (3, None),
    ]


def test_upsert_inserts_updates_and_deletes_affected_keys_missing_from_source(
    spark, target
):
    source_df = make_df(spark, COLUMNS, [(1, 11), (5, 55)])
    affected_keys_df = make_df(spark, "k int", [(1,), (2,), (5,)])
    assert rows(upsert(target, source_df, "k", affected_keys_df)) == [
        (None, 40),
        (1, 11),
        (3, None),
        (5, 55),
    ]
