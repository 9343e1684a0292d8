"""Check that key set operations match standard joins, whether broadcast or shuffled."""

import pytest

from tallyhouse.operators import keysets
from tallyhouse.operators.keysets import KeySet, deduplicate, split_duplicate_candidates
from tallyhouse.operators.screening import deduplicate_by_id
from tallyhouse.sources.scratch import Scratch
from tests.compare import get_physical_plan, rows
from tests.inputs import make_df

IDS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**40, 2**63 - 1]


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.mark.parametrize("broadcast", [True, False])
def test_key_set_membership_is_exact(spark, scratch, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(keysets, "MAX_BROADCAST_WORDS", 0)
    df, subset_df = (
        make_df(spark, "id bigint", list(zip(ids))) for ids in (IDS, IDS[::2] * 2)
    )
    key_set = KeySet.of(subset_df, "id", scratch)
    assert ("Broadcast" in get_physical_plan(key_set.keep(df))) == broadcast
    assert rows(key_set.drop(df)) == list(zip([None, *IDS[1::2]]))
    assert rows(key_set.mark(df, "found")) == [(key, key in IDS[2::2]) for key in IDS]
    assert rows(KeySet.in_both(df, subset_df, "id", scratch).keep(df)) == list(
        zip(IDS[2::2])
    )
    assert rows(KeySet.only_in(df, subset_df, "id", scratch).keep(df)) == list(
        zip(IDS[1::2])
    )


def test_removes_duplicates_for_any_repeat_count(spark, scratch):
    counts = {None: 2, -1: 2, -2: 1, 0: 3, 1: 1, 64: 4, 65: 1, 128: 3, 129: 2, 192: 1}
    values = [(key, 0) for key, count in counts.items() for _ in range(count)]
    df = make_df(spark, "id bigint, v int", [*values, (300, 0), (300, 1)])
    assert rows(split_duplicate_candidates(df, "id", scratch)[0]) == [(-2, 0), (192, 0)]
    assert rows(deduplicate(df, "id", scratch, whole_rows=True)) == rows(df.distinct())
    results = rows(deduplicate_by_id(df, "id", scratch), "id", "error_code")
    assert (
        dict(results) == dict.fromkeys(counts) | {300: "duplicate_key"}
        and len(results) == len(counts) + 1
    )
