"""Test repeated substrings against a brute-force window lookup and the BWT merge against sorted suffixes."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import burrows_wheeler
from tallyhouse.llm.arrays import Texts
from tallyhouse.llm.passages import find_shared_passages
from tallyhouse.llm.queries import repeated_substrings
from tallyhouse.llm.repeats import find_repeats, remove_repeats
from tallyhouse.sources.scratch import Scratch
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for i in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[i : i + window], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1) if doc_id is not None else ():
            if min_id_by_window[data[i : i + window]] < doc_id:
                removal_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window, **options):
    results = find_repeats(
        make_documents_df(spark, rows).repartition(3), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


def make_boilerplate_rows(count):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 14)
    return [
        (doc_id, f"{generate_text(rng, 9)} {boilerplate} {generate_text(rng, 9)}")
        for doc_id in range(count)
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.text("ab\0é", min_size=1), min_size=1), min_size=1, max_size=4
    ),
    st.integers(1, 12),
)
def test_bwt_merge_sorts_all_suffixes_and_computes_lcp_array(shards, depth):
    transforms, prefixes = [], []
    for shard in shards:
        symbols = burrows_wheeler.add_terminators(Texts.of(pa.array(shard))).data
        transform, suffix_array = burrows_wheeler.transform(symbols)
        transforms.append(transform)
        prefixes += [
            symbols[start:].tobytes().split(b"\0")[0][:depth] for start in suffix_array
        ]
    merged = burrows_wheeler.merge(transforms, depth)
    sorted_prefixes = sorted(prefixes)
    assert np.array_equal(np.sort(merged.interleave), np.arange(len(prefixes)))
    assert [prefixes[row] for row in merged.interleave] == sorted_prefixes
    assert merged.common.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_prefixes], sorted_prefixes)
    ]


@pytest.mark.parametrize("window", [1, 9])
def test_dense_repeats_over_a_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(150), "".join(rng.choices("abé", k=rng.randrange(60))))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, rows, window, max_variants=40)


def test_edge_cases_duplicates_and_matches_at_minimum_length(spark):
    rng = random.Random(1)
    first = generate_text(rng, 100)
    second = generate_text(rng, 100)
    rows = [
        (1, first),
        (2, second),
        (3, first),
        (4, f"[{first[100:149]}]"),
        (5, f"[{first[200:250]}]"),
        (6, first[-30:] + second[:30]),
        (7, first[:60] + second[-60:]),
        (8, "a" * 50),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(
        spark,
        [*rows, *((2 * 10**12 + n, text) for n, (_, text) in enumerate(rows))],
        50,
    )


def test_detects_full_boilerplate_when_anchors_are_split(spark):
    assert_matches_brute_force(spark, make_boilerplate_rows(300), 50, max_variants=10)


def test_distinct_passages_per_anchor_do_not_exceed_limit(spark):
    texts = make_documents_df(spark, make_boilerplate_rows(300)).selectExpr(
        "doc_id", "0 AS text_hash", "text", "200 AS n_bytes"
    )
    with Scratch(spark) as scratch:
        variants = (
            find_shared_passages(texts, 50, 10, scratch)
            .select("anchor", "passage")
            .distinct()
        )
        assert variants.groupBy("anchor").count().where("count > 10").isEmpty()


def test_long_single_byte_runs_produce_few_passages_and_are_removed_exactly(spark):
    repeated_text = "|".join(["-" * 2_000_000, "ab" * 30, "-" * 3_000_000, "-" * 49])
    rows = [(1, f"<{'-' * 5_000_000}>{'ab' * 2000}"), (2, repeated_text)]
    actual = (
        find_repeats(make_documents_df(spark, rows))
        .selectExpr("doc_id", "spans", "length(kept)")
        .collect()
    )
    spans = [(0, 2_000_000), (2_000_001, 2_000_061), (2_000_062, 5_000_062)]
    assert sorted(actual) == [(1, [], 5_004_002), (2, spans, 52)]
    texts = make_documents_df(spark, rows).selectExpr(
        "doc_id", "0 AS text_hash", "text", "length(text) AS n_bytes"
    )
    with Scratch(spark) as scratch:
        assert find_shared_passages(texts, 50, 8192, scratch).count() < 25_000


def test_removal_preserves_columns_and_character_boundaries(spark):
    shared = generate_text(random.Random(3), 12)
    docs = make_documents_df(
        spark,
        [(1, f"é{shared}é"), (2, f"<©{shared}è>"), (3, shared), (4, None), (5, "")],
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: f"é{shared}é",
        2: "<>",
        4: None,
        5: "",
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_sample_digests_match_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(
            read_sample_rows(small_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert sort_rows(repeated_substrings(spark, small_dir).collect()) == sort_rows(
        expected
    )
