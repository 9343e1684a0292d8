import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.operators.itemsets import find_frequent_itemsets, find_frequent_pairs
from tests.compare import rows
from tests.inputs import make_df


def random_baskets(n_items: int, sizes: list[int]) -> list[list[int]]:
    rng = random.Random(3)
    return [sorted(rng.sample(range(n_items), size)) for size in sizes]


def make_items_df(spark, baskets):
    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, "basket bigint, item bigint", items)


@pytest.mark.parametrize(
    ("min_count", "chunk_size"), [(3, 512), (3, 5), (1, 5), (4, 1)]
)
def test_frequent_pairs_match_brute_force(spark, min_count, chunk_size):
    baskets = random_baskets(40, [40, 30, 30, 22, 9, 6, *[1, 2, 3, 5] * 12])
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = sorted((*pair, n) for pair, n in counts.items() if n >= min_count)
    assert (
        rows(find_frequent_pairs(make_items_df(spark, baskets), min_count, chunk_size))
        == expected
    )


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    """Fully expanding two baskets of 100,000 items would produce ten billion pairs."""
    items = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, id DIV 2)) AS basket", "id AS item"
    )
    pairs = find_frequent_pairs(items, min_count=3)
    assert rows(
        pairs.selectExpr("count(*)", "count_if(b = a + 1 AND n_baskets = 3)")
    ) == [(50_000, 50_000)]


def test_itemsets_of_all_sizes_match_brute_force(spark):
    baskets = random_baskets(10, [10, 8, 7, 7, *[1, 2, 4, 5] * 6])
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 11)
        for subset in combinations(basket, size)
    )
    expected = sorted((list(subset), n) for subset, n in counts.items() if n >= 4)
    assert max(len(subset) for subset, _ in expected) >= 4
    assert rows(find_frequent_itemsets(make_items_df(spark, baskets), 4)) == expected


def test_basket_split_across_tasks_counts_once_per_itemset(spark):
    triples = [[n, n + 70, n + 140] for n in range(70)]
    expected = sorted(
        (list(subset), 2)
        for triple in triples
        for n in (1, 2, 3)
        for subset in combinations(triple, n)
    )
    assert (
        rows(find_frequent_itemsets(make_items_df(spark, [range(210), *triples]), 2))
        == expected
    )
