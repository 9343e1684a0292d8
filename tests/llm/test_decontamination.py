"""Test Aho-Corasick contamination detection against a brute-force comparison of every window."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import array_join

from tallyhouse.llm.aho_corasick import UNKNOWN_SYMBOL, Automaton
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.queries import benchmark_overlap
from tallyhouse.plain_sql import build_sql_query
from tests.compare import assert_same_table, get_physical_plan, run_sql, written_plans
from tests.llm.corpora import make_documents_df, sort_rows, make_edge_case_rows


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items, size):
    item_ids_by_window = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - size + 1, bool(words))):
            item_ids_by_window.setdefault(words[i : i + size], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + size, len(words)) + 1):
                if words[start:end] in item_ids_by_window:
                    matched_positions.update(range(start, end))
                    matched_item_ids |= item_ids_by_window[words[start:end]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("seed", range(12))
def test_automaton_finds_nested_and_overlapping_patterns_across_lanes(seed):
    rng = np.random.default_rng(seed)
    alphabet_size = 1 + seed % 4
    source = rng.integers(alphabet_size, size=80)
    starts = rng.integers(70, size=25)
    lengths = rng.integers(1, 10, size=25)
    text = np.concatenate(
        [
            source,
            [UNKNOWN_SYMBOL],
            rng.integers(UNKNOWN_SYMBOL, alphabet_size, size=seed * 37),
            source,
        ]
    )
    automaton = Automaton(source, starts, lengths)
    expected = {
        (end - 1, final_state, length)
        for start, length, final_state in zip(starts, lengths, automaton.finals)
        for end in range(length, len(text) + 1)
        if np.array_equal(text[end - length : end], source[start : start + length])
    }
    positions, final_states = automaton.matches(text)
    assert sorted(
        zip(positions, final_states, automaton.depths(final_states))
    ) == sorted(expected)
    assert (np.diff(positions) >= 0).all()


def test_windows_do_not_cross_document_or_item_boundaries(spark):
    docs = make_documents_df(
        spark, [(1, "x a b"), (2, "c x"), (3, "b c d"), (4, "a b c")]
    ).coalesce(1)
    result_df = find_contamination(
        docs, make_benchmark_df(spark, [(1, "a b c"), (2, "d e f")]), window=3
    )
    assert {row.doc_id: row.n_hit for row in result_df.collect()} == {
        1: 0,
        2: 0,
        3: 0,
        4: 3,
    }


def test_contamination_matches_brute_force(spark):
    rng = random.Random(9)

    def make_text(length):
        return "".join(
            rng.choice(["a", "A", "ab", "é", "É", "7"]) + rng.choice(" ,\n_")
            for _ in range(length)
        )

    items = [
        *((n, make_text(rng.randrange(3, 14))) for n in range(30)),
        (2, make_text(5)),
        (None, make_text(3)),
    ]
    items += [(40, None), (41, "?"), (42, "la la"), (100, items[9][1]), items[0]]
    rows = [*((n, make_text(n)) for n in range(120)), *make_edge_case_rows()]
    input_dfs = make_documents_df(spark, rows), make_benchmark_df(spark, items)
    result_df = find_contamination(*input_dfs, window=4)
    assert sort_rows(result_df.drop("spans").collect()) == sort_rows(
        brute_force(rows, items, 4)
    )


def test_10_mb_benchmark_scans_corpus_once_without_materializing_it(spark):
    items = spark.range(3000).selectExpr(
        "id AS item_id", "transform(sequence(1, 400), n -> hex(hash(id, n))) AS words"
    )
    items = items.withColumn("text", array_join("words", " "))
    docs = items.selectExpr(
        "item_id AS doc_id",
        "array_join(slice(words, 7, int(item_id % 20)), ' ') AS text",
    )
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(docs, items, max_benchmark_bytes=10**7)
    with written_plans() as writes:
        result_df = find_contamination(docs, items).select(
            "doc_id", "n_hit", "item_ids"
        )
    assert not writes and get_physical_plan(result_df).count("EvalPython") == 1
    expected = (
        (n, n % 20, [str(n)]) if n % 20 >= 10 else (n, 0, []) for n in range(3000)
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_question_and_answer_spans_index_into_original_text(spark):
    # A synthetic benchmark item written for this test.
    benchmark = spark.createDataFrame(
        [("q1", "Which café opens first?", "The Blue Heron")], ["item_id", "q", "a"]
    )
    text = "🙂 Quiz: WHICH  café,\nopens first -- or? the blue heron! The blue herons."
    docs = make_documents_df(
        spark, [(1, text), (2, "which café"), (3, "opens first the blue")]
    )
    results_by_id = {
        row.doc_id: row
        for row in find_contamination(docs, benchmark, ["q", "a"]).collect()
    }
    assert [text[span.start : span.end] for span in results_by_id[1].spans] == [
        "WHICH  café,\nopens first",
        "the blue heron",
    ]
    clean_df = drop_contaminated(docs, benchmark, ["q", "a"])
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert sort_rows(result_df.collect()) == [(1, 2, 0, [], []), (2, 0, 0, [], [])]


def test_sample_overlap_matches_sql(spark, medium_dir):
    overlap = benchmark_overlap(spark, medium_dir).toArrow()
    assert any(overlap["contaminated"].to_pylist())
    assert_same_table(
        overlap, run_sql(medium_dir, build_sql_query("benchmark_overlap"))
    )
