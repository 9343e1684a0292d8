"""Test quality metrics against Python and SQL references, and each rule on a text that violates it."""

import random
import re
from collections import Counter

from tallyhouse.llm.quality_rules import (
    RULES,
    Rule,
    evaluate_quality,
    filter_by_quality,
)
from tallyhouse.llm.queries import quality_verdicts
from tallyhouse.plain_sql import build_sql_query
from tests.compare import assert_same_table, get_physical_plan, run_sql
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def reference_base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "#\r\n", "🙂\t"]
    rows = [
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
        *make_edge_case_rows(),
    ]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    actual = quality_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_base_counts(text or "")) for doc_id, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    rng = random.Random(8)
    failing_texts = {
        "too_short": generate_text(rng, 9),
        "repeated_words": (generate_text(rng, 20) + " ") * 2,
        "word_length": " ".join(
            generate_text(rng, 4).replace(" ", "") for _ in range(20)
        ),
        "symbols": generate_text(rng, 60).replace("the", "the ###"),
        "few_letters": " ".join(map(str, range(1000, 1040))),
        "few_stop_words": generate_text(rng, 90).replace("the", "thee"),
        "repeated_lines": generate_text(rng, 200) + "\nread more" * 8,
        "bullet_lines": "\n".join(f" - {generate_text(rng, 9)}" for _ in range(12)),
        "ellipsis_lines": "\n".join(f"{generate_text(rng, 9)}... " for _ in range(12)),
    }
    assert list(failing_texts) == [rule.name for rule in RULES]
    results = (
        evaluate_quality(
            make_documents_df(
                spark, enumerate([*failing_texts.values(), generate_text(rng, 300)])
            )
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.broken_rules, row.kept) for row in results] == [
        *(([name], False) for name in failing_texts),
        ([], True),
    ]


def test_non_english_text_requires_custom_stop_words(spark):
    docs = make_documents_df(
        spark, [(1, generate_text(random.Random(20), 90).replace("the", "и"))]
    )
    assert evaluate_quality(docs).first().broken_rules == ["few_stop_words"]
    assert evaluate_quality(docs, stop_words={"the", "и"}).first().kept


def test_ratio_threshold_is_inclusive(spark):
    docs = make_documents_df(
        spark, [(1, "# # # a b c d e f g"), (2, "# # # a b c d e f"), (3, None)]
    )
    filtered_df = filter_by_quality(
        docs, [Rule("symbols", "n_symbols", per="n_words", at_most=0.3)]
    )
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, 3]


def test_filter_splits_text_once_without_shuffle_or_python_udf(spark, small_dir):
    plan = get_physical_plan(
        filter_by_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("split(") == 1


def test_empty_table(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_sample_results_match_sql_and_labels(spark, medium_dir):
    results = quality_verdicts(spark, medium_dir).toArrow()
    assert_same_table(results, run_sql(medium_dir, build_sql_query("quality_verdicts")))
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    labelled_rows = [
        row
        for row in results.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in labelled_rows
    ) >= 0.99 * len(labelled_rows)
