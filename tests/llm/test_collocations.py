"""Test the FM-index against sorted rotations and collocations against brute-force n-gram counts."""

import random
import re
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest

from tallyhouse.llm import collocations
from tallyhouse.llm.collocations import count_phrases, find_collocations
from tallyhouse.llm.fm_index import BOUNDARY, BidirectionalIndex
from tallyhouse.llm.queries import top_collocations
from tests.compare import assert_matches_sql
from tests.llm.corpora import make_documents_df, sort_rows, make_edge_case_rows


def reference_counts(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return +counts


def brute_force(rows, top, max_words, min_count):
    counts = reference_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    fragments = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start, end in product(range(len(words) + 1), repeat=2)
        if 0 < end - start < len(words) and 2 * count >= counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - fragments:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        score, _, *weakest_split = min(
            (10**6 * count**2 // (a * b), split, a, b)
            for split, (a, b) in enumerate(split_counts)
        )
        scored.append(
            (lang, " ".join(words), count, *weakest_split, score, counts[lang, ()])
        )
    scored.sort(key=lambda row: (row[0], -row[5], -row[2], row[1].encode()))
    for lang, phrases in groupby(scored, lambda row: row[0]):
        yield from [(lang, rank, *row[1:]) for rank, row in enumerate(phrases, 1)][:top]


def collect_collocations(docs, **options):
    return sort_rows(
        find_collocations(docs, **options)
        .drop("left_extension", "right_extension")
        .collect()
    )


def make_corpus():
    rng = random.Random(11)
    vocabulary = [
        "New York",
        "new york city hall",
        "São Paulo",
        "SÃO paulo",
        "ha ha",
        "￮",
        "🙂",
        *"abcde",
        ",",
        "\v",
        "\t",
    ]
    texts = (" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(150))
    rows = [
        (doc_id, text, rng.choice(["en", "en", "pt", "", "und", None]))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        *((*row, "odd") for row in make_edge_case_rows()),
        (0, "...", "wordless"),
    ]


@pytest.mark.parametrize(
    "sides", list(product(("left", "right"), repeat=3)), ids="-".join
)
def test_both_intervals_are_correct_for_any_extension_order(sides):
    text = [BOUNDARY, *random.Random(3).choices(range(5), k=300), *[2] * 40]
    index = BidirectionalIndex(np.array(text, np.int32), depth=3)
    ngrams = index.empty_ngram
    for size, side in enumerate(sides, 1):
        ngrams = getattr(index, f"{side}_extensions")(ngrams)
        windows = sorted(tuple((text * 2)[i : i + size]) for i in range(len(text)))
        reversed_windows = sorted(window[::-1] for window in windows)
        expected = [
            (w, windows.count(w), windows.index(w), reversed_windows.index(w[::-1]))
            for w in sorted(set(windows))
        ]
        assert sorted(zip(map(tuple, ngrams.words), *ngrams[1:])) == [
            row for row in expected if BOUNDARY not in row[0]
        ]


@pytest.mark.parametrize("fan_out", [64, 4], ids=["dealt once", "dealt three times"])
def test_counts_match_reference_across_shards_and_batches(spark, fan_out):
    rows = make_corpus()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        actual = count_phrases(
            make_documents_df(spark, rows, "lang string"),
            shard_bytes=5000,
            fan_out=fan_out,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = (
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_counts(rows, 3).items()
    )
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("shards_per_task, shuffles", [(256, 1), (8, 2), (2, 3)])
def test_buckets_are_reshuffled_only_when_too_large_for_one_task(
    spark, monkeypatch, shards_per_task, shuffles
):
    monkeypatch.setattr(collocations, "SHARDS_PER_TASK", shards_per_task)
    rows = make_corpus()
    # Four buckets of 16 shards each, repartitioned into buckets of 4 shards and then of 1 shard.
    shard_bytes = sum(len((text or "").encode()) for _, text, _ in rows) // 64
    counts_df = count_phrases(
        make_documents_df(spark, rows, "lang string"),
        shard_bytes=shard_bytes,
        fan_out=4,
    )
    assert (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(lang")
        == shuffles
    )
    expected = (
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_counts(rows, 3).items()
    )
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "top, max_words, min_count, shard_bytes", [(25, 3, 10, 1000), (None, 5, 3, 1 << 22)]
)
def test_collocations_match_brute_force(spark, top, max_words, min_count, shard_bytes):
    rows = make_corpus()
    options = {"top": top, "max_words": max_words, "min_count": min_count}
    actual = collect_collocations(
        make_documents_df(spark, rows, "lang string"),
        **options,
        shard_bytes=shard_bytes,
    )
    assert actual == sort_rows(brute_force(rows, **options))


def test_min_count_is_global_and_fragments_are_dropped_at_half_coverage(spark):
    texts = ["a b c"] * 10 + ["a b"] * 10 + ["b c"] * 11 + ["x y"] * 9
    docs = make_documents_df(spark, [(1, text, "en") for text in texts], "lang string")
    assert sort_rows(find_collocations(docs, shard_bytes=8).collect()) == [
        ("en", 1, "b c", 21, 31, 21, 677_419, 10, 0, 90),
        ("en", 2, "a b c", 10, 20, 21, 238_095, 0, 0, 90),
    ]


def test_scores_stay_exact_beyond_64_bits(spark):
    docs = spark.range(40).selectExpr("'en' AS lang", "repeat('o ', 100000) AS text")
    n_bigrams, n_words = 40 * 99_999, 40 * 100_000
    assert 10**6 * n_bigrams**2 > 2**63
    assert collect_collocations(docs, max_words=2) == [
        (
            "en",
            1,
            "o o",
            n_bigrams,
            n_words,
            n_words,
            10**6 * n_bigrams**2 // n_words**2,
            n_words,
        )
    ]


def test_input_without_words_has_no_collocations(spark):
    for rows in ([], [(1, None, None), (2, "", "en")]):
        assert collect_collocations(make_documents_df(spark, rows, "lang string")) == []


def test_sample_collocations_match_sql(spark, medium_dir):
    assert_matches_sql(
        top_collocations(spark, medium_dir), medium_dir, "top_collocations"
    )
