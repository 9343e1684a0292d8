"""Test the LSH banding join against a brute-force all-pairs Jaccard comparison."""

import random
from unittest.mock import patch

import pytest

from tallyhouse.llm.jaccard import (
    Banding,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyhouse.llm.queries import near_duplicate_classes
from tallyhouse.llm.tasks import map_groups
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def ngrams(doc_id, text, n=5):
    words = (text or "").encode().lower().split() if doc_id is not None else []
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force(rows, threshold=0.8):
    ngram_sets = [ngrams(*row) for row in rows]
    neighbors = [
        {
            j
            for j, b in enumerate(ngram_sets)
            if i != j and a & b and len(a & b) / len(a | b) >= threshold
        }
        for i, a in enumerate(ngram_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            expanded := component.union(*(neighbors[j] for j in component))
        ) != component:
            component = expanded
        yield doc_id, min(rows[j][0] for j in component), len(neighbors[i])


def collect_link_counts(docs, **options):
    clusters_df = cluster_near_duplicates(docs, count_links=True, **options)
    return sort_rows(clusters_df.select("doc_id", "class_id", "n_links").collect())


def get_class_assignments(rows):
    return sort_rows(row[:2] for row in rows)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def make_duplicate_clusters(rng):
    """Generate many near-duplicates around the threshold, a chain of successive edits, exact duplicates and unique texts."""
    base = generate_text(rng, 150)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base, rng.randrange(5)) for _ in range(120)),
        *chain,
        *[generate_text(rng, 30)] * 40,
    ]
    texts += [generate_text(rng, rng.randrange(1, 80)) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.02, 0.999), (1, 0.9)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    banding = Banding.for_recall(threshold, recall)
    assert (
        banding.recall(threshold)
        >= recall
        > Banding(banding.bands - 1, banding.rows).recall(threshold)
    )


@pytest.mark.parametrize("block_ngrams", [2000, 1 << 17])
def test_links_and_clusters_are_independent_of_block_size(spark, block_ngrams):
    rows = make_duplicate_clusters(random.Random(4))
    assert collect_link_counts(
        make_documents_df(spark, rows), block_ngrams=block_ngrams
    ) == sort_rows(brute_force(rows))


def test_reported_pairs_meet_threshold_and_connect_each_cluster(spark):
    rows = make_duplicate_clusters(random.Random(8))
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), block_ngrams=1000
    ).collect()
    assert get_class_assignments(actual) == get_class_assignments(brute_force(rows))
    ngram_sets = [ngrams(*row) for row in rows]
    min_ids = list(range(len(rows)))
    pairs = [
        (row.doc_id, other_id)
        for row in actual
        for other_id in (row.representative_id, *row.linked_ids)
    ]
    assert all(
        len(ngram_sets[a] & ngram_sets[b]) / len(ngram_sets[a] | ngram_sets[b]) >= 0.8
        for a, b in pairs
    )
    for a, b in pairs * len(rows):
        min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    assert get_class_assignments(enumerate(min_ids)) == get_class_assignments(actual)


def test_edge_cases_and_similarity_exactly_at_threshold(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A b\nc d  e f g h i"),
        (3, "a b c d e f g"),
        (4, "x"),
        *make_edge_case_rows(),
    ]
    actual = collect_link_counts(make_documents_df(spark, rows))
    assert actual == sort_rows(brute_force(rows)) and {(2, 1, 1), (3, 3, 0)} <= set(
        actual
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        *make_duplicate_clusters(random.Random(5)),
        (1000, "twice over"),
        (1000, "twice over"),
        (None, "twice over"),
        (1001, None),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, block_ngrams=4000)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        {(class_id,) for _, class_id, _ in brute_force(rows)}
    )


def test_different_texts_with_same_id_are_deduplicated_independently(spark):
    rng = random.Random(7)
    a, b, c, d = (generate_text(rng, 200) for _ in range(4))
    rows = [
        (1, a),
        (5, apply_random_edits(rng, a, 1)),
        (5, b),
        (9, apply_random_edits(rng, b, 3)),
        (2, c),
        (6, c),
        (6, d),
        (6, d),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_link_counts(docs) == sort_rows(brute_force(rows))
    assert sort_rows(drop_near_duplicates(docs).select("doc_id", "text").collect()) == [
        (1, a),
        (2, c),
        (5, b),
        (6, d),
    ]


# Case name -> (function deriving a document from the shared text, expected cluster count for 8,000 documents).
LARGE_CLUSTER_CASES = {
    "close copies": (lambda rng, text: f"{text} {rng.random()}", 1),
    "copies that seldom link directly": (
        lambda rng, text: apply_random_edits(rng, text, 3),
        1,
    ),
    "boilerplate": (lambda rng, text: f"{text} {generate_text(rng, 60)}", 8000),
}


@pytest.mark.parametrize("crowd", LARGE_CLUSTER_CASES)
def test_large_bucket_avoids_all_pairs_comparison(spark, crowd):
    rng, (make_variant, n_clusters), row_counts = (
        random.Random(6),
        LARGE_CLUSTER_CASES[crowd],
        [],
    )
    text = generate_text(rng, 200)

    def count_and_map(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    with patch("tallyhouse.llm.jaccard.map_groups", count_and_map):
        clusters_df = cluster_near_duplicates(
            make_documents_df(
                spark, ((doc_id, make_variant(rng, text)) for doc_id in range(8000))
            )
        )
    assert (
        clusters_df.select("class_id").distinct().count() == n_clusters
        and sum(row_counts) < 3.2 * 8000
    )


def test_query_counts_all_links_in_cluster_spanning_multiple_blocks(spark, tmp_path):
    text = generate_text(random.Random(9), 40)
    rows = [(doc_id, f"{text} {doc_id}") for doc_id in range(700)]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    clusters_df = near_duplicate_classes(spark, str(tmp_path)).select(
        "doc_id", "class_id", "n_links"
    )
    assert sort_rows(clusters_df.collect()) == sort_rows(
        (doc_id, 0, 699) for doc_id in range(700)
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, small_dir):
    expected = brute_force(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    assert get_class_assignments(
        near_duplicate_classes(spark, small_dir).collect()
    ) == get_class_assignments(expected)
