"""Test language model scores against reference context-tree weighting and unigram implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.llm.context_tree import compute_code_lengths
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


class ReferenceContextTree:
    """Compute a bit's probability as the ratio of the root's weighted probability with and without that bit counted."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = Counter()
        self.children = defaultdict(set)
        self.settled = {}
        for (bit_prefix, context, bit), count in sum(
            map(self.events, texts), Counter()
        ).items():
            for length in range(depth + 1):
                self.counts[bit_prefix, context[:length], bit] += count
                self.children[bit_prefix, context[:length]].add(context[: length + 1])

    def events(self, text):
        padded = b"\xff" * self.depth + text + b"\xff"
        events = Counter()
        for ngram, count in Counter(
            padded[i : i + self.depth + 1] for i in range(len(text) + 1)
        ).items():
            bits = f"{ngram[-1]:08b}"
            events.update(
                {
                    (bits[:position], ngram[-2::-1], bits[position]): count
                    for position in range(8)
                }
            )
        return events

    def log_weighted(self, bit_prefix, node, context=None, bit=None):
        if context is None and (bit_prefix, node) in self.settled:
            return self.settled[bit_prefix, node]
        zeros, ones = (
            self.counts[bit_prefix, node, value] + (value == bit) for value in "01"
        )
        result = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) < self.depth:
            path_child = context and context[: len(node) + 1]
            children_log_prob = sum(
                self.log_weighted(bit_prefix, child)
                for child in self.children[bit_prefix, node] - {path_child}
            )
            children_log_prob += (
                self.log_weighted(bit_prefix, path_child, context, bit)
                if context
                else 0
            )
            result = np.logaddexp(result, children_log_prob) - math.log(2)
        return (
            result if context else self.settled.setdefault((bit_prefix, node), result)
        )

    def log10_probability(self, text):
        return sum(
            count
            * (
                self.log_weighted(bit_prefix, b"", context, bit)
                - self.log_weighted(bit_prefix, b"")
            )
            for (bit_prefix, context, bit), count in self.events(text).items()
        ) / math.log(10)


def reference_base_columns(texts, train_mask):
    counts = Counter(
        token
        for text, is_train in zip(texts, train_mask)
        if is_train
        for token in [*text.split(), None]
    )
    total = counts.total()
    for tokens in ([*text.split(), None] for text in texts):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(counts[token] > 0 for token in tokens), total, score


@pytest.mark.parametrize("depth, broadcast_keys", [(2, 0), (3, 10**6), (4, 60)])
def test_scores_match_reference_for_any_broadcast_key_limit(
    spark, depth, broadcast_keys
):
    rng = random.Random(10)
    rows = [
        *((n, generate_text(rng, n).title()) for n in range(30)),
        *make_edge_case_rows(),
    ]
    texts = [(text or "").encode().lower() for _, text in rows]
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    tree = ReferenceContextTree(
        [text for text, is_train in zip(texts, train_mask) if is_train], depth
    )
    expected = [
        (
            doc_id,
            *base,
            score := float(tree.log10_probability(text)),
            -score / math.log10(2) / (len(text) + 1),
        )
        for (doc_id, _), text, base in zip(
            rows, texts, reference_base_columns(texts, train_mask)
        )
    ]
    scores = score_texts(
        make_documents_df(spark, rows), expr("doc_id % 3 != 0"), depth, broadcast_keys
    ).collect()
    for actual_row, expected_row in zip(
        sort_rows(scores), sort_rows(expected), strict=True
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4:] == pytest.approx(
            expected_row[4:], rel=1e-6
        )


def test_next_byte_probabilities_sum_to_one_for_each_context(spark):
    rng = random.Random(11)
    ngram_counts = [
        (
            int.from_bytes(context + bytes([byte]), "little"),
            rng.choice([0, 0, 1, 10**9]) * (context != b"new"),
        )
        for context in (b"abc", b"xbc", b"xyc", b"new")
        for byte in range(256)
    ]
    code_lengths_df = compute_code_lengths(
        spark.createDataFrame(ngram_counts, "key long, uses long"), depth=3
    )
    totals = (
        code_lengths_df.groupBy(expr("key & 16777215"))
        .agg(expr("sum(pow(2, -value)) AS total"))
        .collect()
    )
    assert [row.total for row in totals] == pytest.approx([1] * 4)


def test_scores_eight_bits_per_byte_without_training_data(spark):
    assert score_texts(make_documents_df(spark, []), lit(True)).collect() == []
    (row,) = score_texts(make_documents_df(spark, [(1, "a b")]), lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )


def test_model_compresses_held_out_sample_documents(spark, medium_dir):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(medium_dir, "documents", "doc_id", "text"))
    )
    train_mask = [zlib.crc32(str(doc_id).encode()) % 5 != 1 for doc_id in doc_ids]
    scores = language_model_scores(spark, medium_dir).sort("doc_id").collect()
    assert [not row.held_out for row in scores] == train_mask
    np.testing.assert_allclose(
        [row[2:6] for row in scores],
        list(
            reference_base_columns(
                [text.encode().lower() for text in texts], train_mask
            )
        ),
        rtol=1e-9,
    )
    assert np.mean([row.bits_per_byte for row in scores if row.held_out]) < 3
