"""Test pruned BM25 search against exhaustive scoring of every document."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm.queries import benchmark_search
from tallyhouse.llm.search import (
    Bm25,
    Postings,
    accumulate_scores,
    search,
    search_index,
    write_index,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items, k, k1_tenths=8, b_percent=90):
    docs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in rows
        if doc_id is not None and tokenize(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in docs)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id].update(tokenize(text))

    def score_term(term, term_freqs):
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = (
            100 - b_percent + b_percent * term_freqs.total() * len(docs) // n_terms
        )
        return idf * (
            10**9
            * term_freqs[term]
            // (1000 * term_freqs[term] + k1_tenths * length_norm)
        )

    for item_id, terms in queries.items():
        scores = sorted(
            (
                -sum(
                    score_term(term, term_freqs) for term in terms & term_freqs.keys()
                ),
                doc_id,
            )
            for doc_id, term_freqs in docs
        )
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(scores[:k], 1)
            if score
        )


def run_search(spark, rows, items, **options):
    queries = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    return sort_rows(
        search(make_documents_df(spark, rows), queries, **options).collect()
    )


@pytest.mark.parametrize(
    "k, ranking, sizes",
    [(10, Bm25(), {}), (3, Bm25(12, 75), {"shard_bytes": 3000, "block_bytes": 3000})],
)
def test_results_match_brute_force(spark, k, ranking, sizes):
    rng = random.Random(12)
    duplicate_text = generate_text(rng, 30, SYLLABLES[:6])
    texts = [
        *(generate_text(rng, rng.randrange(1, 90), SYLLABLES[:6]) for _ in range(200)),
        *[duplicate_text] * 100,
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    rng.shuffle(rows)
    query_texts = [
        *(generate_text(rng, rng.randrange(1, 25), SYLLABLES[:6]) for _ in range(20)),
        duplicate_text,
        "unheard",
        *EDGE_CASE_TEXTS,
    ]
    items = [
        *enumerate(query_texts),
        (0, query_texts[0]),
        (1, "KAKAKA"),
        (None, "lololo"),
        (99, generate_text(rng, 3000)),
    ]
    actual = run_search(spark, rows, items, k=k, ranking=ranking, **sizes)
    assert actual == sort_rows(brute_force(rows, items, k, *ranking))


def test_incremental_index_matches_full_corpus_search(spark, tmp_path):
    rng = random.Random(5)
    index_path = str(tmp_path / "index")
    rows = [
        *(
            (doc_id, generate_text(rng, rng.randrange(1, 60), SYLLABLES[:5]))
            for doc_id in range(100, 190)
        ),
        *make_edge_case_rows(),
    ]
    items = list(enumerate(generate_text(rng, 8, SYLLABLES[:5]) for _ in range(10)))
    index = write_index(make_documents_df(spark, []), index_path)
    for batch in (rows[:30], rows[30:60], rows[60:]):
        previous_files = set(index.inputFiles())
        index = write_index(
            make_documents_df(spark, batch), index_path, extend=True, shard_bytes=2000
        )
        assert previous_files < set(index.inputFiles())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_index(make_documents_df(spark, rows), index_path)

    result_df = search_index(
        index,
        make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id"),
        k=5,
    )
    assert sort_rows(result_df.collect()) == sort_rows(brute_force(rows, items, 5))


def make_postings(impacts: dict[int, int]) -> Postings:
    return Postings(
        np.array(list(impacts)), np.array(list(impacts.values())), max(impacts.values())
    )


def test_common_term_only_updates_existing_accumulators():
    rare = make_postings({3: 10, 500: 10, 700: 1})
    common = make_postings(dict.fromkeys(range(4, 1000), 10))
    rows, scores = accumulate_scores([(9, rare), (1, common)], n_rows=1000, k=2)
    assert (rows.tolist(), scores.tolist()) == ([3, 500], [90, 100])


def test_document_that_can_only_tie_is_not_pruned():
    rows, scores = accumulate_scores(
        [(2, make_postings({7: 5})), (1, make_postings({0: 10, 1: 9}))], n_rows=8, k=1
    )
    assert (rows.tolist(), scores.tolist()) == ([0, 7], [10, 10])


def test_length_norms_stay_exact_beyond_64_bits():
    assert Bm25().damping(
        np.array([10**8], np.int32), n_docs=10**11, n_terms=10**14
    ).tolist() == [8 * 9_000_010]


def test_term_in_every_document_has_zero_weight(spark):
    rows = [(doc_id, "same") for doc_id in range(600)]
    assert run_search(spark, rows, [(1, "same")]) == []


def test_empty_tables(spark):
    for rows, items in (
        ([], [(1, "a")]),
        ([(1, None), (2, "?")], [(1, "a")]),
        ([(1, "a")], []),
    ):
        assert run_search(spark, rows, items) == []


def test_sample_search_matches_sql(spark, medium_dir):
    assert_matches_sql(
        benchmark_search(spark, medium_dir), medium_dir, "benchmark_search"
    )
