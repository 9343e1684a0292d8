import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.matching import find_identical_groups, link_by_edit_distance
from tests.brute_force import components, edit_distance
from tests.compare import rows
from tests.inputs import make_df


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain_nodes = random.Random(1).sample(range(200), 200)
    hub_edges = [(2000, n) for n in range(1000, 1300)]
    edges = [
        *pairwise(chain_nodes),
        *hub_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (5000, 5000),
    ]
    expected = sorted(
        (node, min(component))
        for node, component in components(edges).items()
        if node != min(component)
    )
    assert (
        rows(connected_components(make_df(spark, "a bigint, b bigint", edges)))
        == expected
    )


@pytest.mark.parametrize(
    ("max_edits", "max_candidates"), [(1, 200), (2, 200), (2, 3), (2, 0)]
)
def test_edit_distance_components_match_brute_force(spark, max_edits, max_candidates):
    rng = random.Random(max_edits)
    records = [
        (n, n // 3, "".join(rng.choices("ab?🍋", k=rng.randint(1, 6))))
        for n in range(600)
    ]
    expected_edges = [
        (a, b)
        for (a, key_a, name_a), (b, key_b, name_b) in combinations(records, 2)
        if key_a == key_b and edit_distance(name_a, name_b) <= max_edits
    ]
    df = make_df(spark, "id int, k int, name string", records)
    edges_df = link_by_edit_distance(df, "id", ["k"], "name", max_edits, max_candidates)
    assert components(rows(edges_df)) == components(expected_edges)


@pytest.mark.parametrize(
    "row_hash", [xxhash64, lambda *_: lit(0)], ids=["good hash", "all hashes collide"]
)
def test_identical_groups_are_exact_regardless_of_hash_collisions(spark, row_hash):
    rng = random.Random(2)
    values_by_id = {n: rng.choices([1, None], k=rng.randint(1, 4)) for n in range(24)}
    ids_by_multiset = defaultdict(list)
    for n, values in values_by_id.items():
        ids_by_multiset[frozenset(Counter(values).items())].append(n)
    expected = sorted(
        (n, ids[0], len(ids), len(values_by_id[n]))
        for ids in ids_by_multiset.values()
        if len(ids) > 1
        for n in ids
    )

    df = make_df(
        spark,
        "id int, v int",
        [(n, value) for n, values in values_by_id.items() for value in values],
    )
    assert (
        rows(
            find_identical_groups(df, "id", ["v"], row_hash),
            "id",
            "first_id",
            "n_copies",
            "n_rows",
        )
        == expected
    )
