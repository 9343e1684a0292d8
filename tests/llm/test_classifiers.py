"""Test the toxicity and quality classifiers on held-out documents and edge-case rows."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import random_indexing, toxicity
from tallyhouse.llm.learning import sample_labelled_texts, sigmoid, softmax
from tallyhouse.llm.quality_classifier import (
    Network,
    QualityClassifier,
    fit_temperature,
)
from tallyhouse.llm.queries import quality_scores, read_table, toxicity_scores
from tallyhouse.llm.random_indexing import NUM_WORD_SHAPES, WordVectors, word_keys
from tallyhouse.llm.toxicity import ToxicityClassifier, extract_subwords
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.mark.parametrize(
    "query, column, rare",
    [(toxicity_scores, "toxic", 1), (quality_scores, "quality", 0)],
)
def test_minority_class_f1_on_held_out_documents(
    spark, medium_dir, query, column, rare
):
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", column))
    scores = query(spark, medium_dir).collect()
    assert len(scores) == 1000 and all(0 <= row.score <= 1 for row in scores)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    predicted, actual = np.array(pairs).T == rare
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) >= 0.8


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, small_dir, tmp_path, query
):
    flip_held_out = "if(crc32(string(doc_id)) % 5 = 0, 1 - {0}, {0}) AS {0}".format
    modified_tables = {
        "labels": read_table(spark, small_dir, "labels").selectExpr(
            "doc_id", flip_held_out("toxic"), flip_held_out("quality")
        ),
        "documents": read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .repartition(3),
    }
    for name, table in modified_tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    before, after = (
        dict(query(spark, folder).select("doc_id", "score").collect())
        for folder in (small_dir, tmp_path)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
def test_scores_edge_case_rows_when_trained_on_two_one_or_no_classes(spark, classifier):
    rows = make_edge_case_rows(first_id=2)
    docs = make_documents_df(spark, rows)
    empty_docs = make_documents_df(spark, [])
    for labels in (
        [(doc_id, (doc_id or 0) % 2) for doc_id, _ in rows],
        [(1, 1), (2, None)],
    ):
        scores = (
            classifier.fit(docs, make_labels_df(spark, labels), steps=5)
            .score(docs)
            .collect()
        )
        assert sort_rows(row[:1] for row in scores) == sort_rows(
            row[:1] for row in rows
        )
        assert all(0 <= row.score <= 1 for row in scores)
    untrained = classifier.fit(empty_docs, make_labels_df(spark, []))
    assert (
        untrained.score(empty_docs).collect() == []
        and len({row.score for row in untrained.score(docs).collect()}) == 1
    )


def test_detects_unseen_misspellings_from_subwords(spark):
    # The insult is a harmless one, made up for this test.
    rng = random.Random(13)
    train_docs = make_documents_df(
        spark,
        [
            (n, generate_text(rng, 30) + " blunderhead" * (n % 4 == 0))
            for n in range(200)
        ],
    )
    model = ToxicityClassifier.fit(
        train_docs, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    )
    words = ["BLUNDERHEADS!", "blunderh3ad", "bllunderhead", "sunshine", ""]
    scores = model.score(
        make_documents_df(
            spark,
            [(n, f"{generate_text(rng, 20)} {word}") for n, word in enumerate(words)],
        )
    )
    assert [row.score > 0.5 for row in scores.sort("doc_id").collect()] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_subwords_are_character_ngrams_within_word_boundaries():
    def get_subword_bags(*texts):
        ngrams_by_length = [
            np.split(rows, offsets[1:-1])
            for rows, offsets in extract_subwords(pa.array(texts))
        ]
        return [
            sorted(np.concatenate(text_ngrams))
            for text_ngrams in zip(*ngrams_by_length)
        ]

    accented, empty, combined, single_char = get_subword_bags("été", "", "ÉTÉ, a", "a")
    assert (len(accented), len(empty), len(single_char)) == (
        3 + 2 + 1,
        0,
        1,
    ) and combined == sorted(accented + single_char)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    rng = random.Random(14)
    make_sentence = "we drink {} daily and ride {} home".format
    texts = [
        make_sentence(rng.choice(["tea", "juice"]), rng.choice(["trams", "buses"]))
        for _ in range(99)
    ]
    word_vectors = WordVectors.learn(
        make_documents_df(spark, enumerate(texts)), dimensions=256
    )
    tea, juice, trams, buses = word_vectors.pool(
        pa.array(["tea", "juice", "trams", "buses"])
    )
    assert min(tea @ juice, trams @ buses) > max(tea @ trams, juice @ buses) + 0.1


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(15)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels, np.ones(5000)) == pytest.approx(
        3, rel=0.1
    )


def test_sample_respects_limits_and_weights_restore_class_counts(spark):
    docs = make_documents_df(
        spark, [(n, "x" * (100 if n % 10 else 10)) for n in range(302)]
    )
    labels = make_labels_df(
        spark,
        [
            *((n, int(n % 10 == 0)) for n in range(300)),
            (300, 0),
            (300, 1),
            (301, 7),
            (999, 1),
        ],
    )
    weights_by_label = (
        sample_labelled_texts(docs, labels, max_rows=40, max_bytes=1000)
        .to_pandas()
        .groupby("label")
        .weight
    )
    assert (weights_by_label.size().tolist(), weights_by_label.sum().tolist()) == (
        [5, 20],
        [270, 30],
    )


def test_oversized_texts_do_not_exhaust_sample_byte_budget(spark):
    docs = make_documents_df(
        spark, [(n, "x" * (49_000 if n % 5 == 0 else 100)) for n in range(200)]
    )
    sample = sample_labelled_texts(
        docs,
        make_labels_df(spark, [(n, n % 2) for n in range(200)]),
        max_rows=200,
        max_bytes=100_000,
    )
    assert np.bincount(sample["label"]).tolist() == [80, 80]


def assert_gradient(loss_fn, parameters, gradients, rng):
    for values, gradient in zip(parameters, gradients, strict=True):
        step = rng.normal(0, 1e-6, values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_classifier_gradients_match_finite_differences():
    rng = np.random.default_rng(22)
    labels = np.array([0, 1, 1, 0, 1])
    network = Network(*(rng.normal(size=shape) for shape in ((4, 3), 3, 3, 1)))
    inputs = rng.normal(size=(5, 4))

    def network_loss():
        return np.logaddexp(0, (1 - 2 * labels) * network.logits(inputs)).mean()

    assert_gradient(network_loss, network, network.gradients(inputs, labels), rng)
    embeddings, weights, bias = parameters = [
        rng.normal(size=shape) for shape in ((9, 3), (3, 2), 2)
    ]
    bags = [
        (rng.choice(9, 4, replace=False), rng.dirichlet(np.ones(4))) for _ in labels
    ]

    def bag_loss():
        probs = softmax(
            np.array([frequencies @ embeddings[rows] for rows, frequencies in bags])
            @ weights
            + bias
        )
        return -np.log(probs[range(5), labels]).mean()

    assert_gradient(
        bag_loss,
        parameters,
        toxicity._compute_gradients(bags, labels, *parameters),
        rng,
    )


def test_toxicity_score_matches_softmax_of_mean_embedding(spark):
    rng = np.random.default_rng(23)
    size = 1 << toxicity.TABLE_BITS
    model = ToxicityClassifier(
        np.arange(size), *(rng.normal(size=shape) for shape in ((size, 3), (3, 2), 2))
    )
    texts = [text or "" for _, text in make_edge_case_rows()]
    for row, text in zip(
        model.score(make_documents_df(spark, enumerate(texts))).collect(),
        texts,
        strict=True,
    ):
        ngrams = np.concatenate(
            [rows for rows, _ in extract_subwords(pa.array([text]))]
        )
        mean = model.embeddings[ngrams].sum(axis=0) / max(len(ngrams), 1)
        assert row.score == pytest.approx(
            softmax(mean @ model.weights + model.bias)[1], abs=1e-5
        )


def test_pooled_word_vectors_match_reference_and_distinguish_rare_words(spark):
    texts = [generate_text(random.Random(n), 30) for n in range(20)]
    word_vectors = WordVectors.learn(
        make_documents_df(spark, enumerate(texts)), own_contexts=5
    )
    keys_per_text = word_keys(pa.array(texts)).to_pylist()

    def build_index_vector(key):
        indices, signs = random_indexing._build_index_vectors(
            np.array([key]), word_vectors.dimensions
        )
        return np.bincount(indices[:, 0], signs[:, 0], word_vectors.dimensions)

    def get_context_key(key):
        return key if key in word_vectors.words else key % NUM_WORD_SHAPES

    def normalize(vector):
        return vector / (np.linalg.norm(vector) or 1)

    contexts = defaultdict(float)
    for left_key, right_key in (
        pair for keys in keys_per_text for pair in pairwise(keys)
    ):
        contexts[get_context_key(right_key)] += np.roll(
            build_index_vector(left_key), -1
        )
        contexts[get_context_key(left_key)] += np.roll(build_index_vector(right_key), 1)
    for keys, pooled in zip(keys_per_text, word_vectors.pool(pa.array(texts))):
        vectors = np.array(
            [
                normalize(
                    normalize(contexts[get_context_key(key)])
                    + normalize(build_index_vector(key))
                )
                for key in keys
            ]
        )
        assert pooled == pytest.approx(
            np.append(vectors.mean(axis=0), vectors.std(axis=0)), abs=1e-5
        )
    assert (
        len(np.unique(word_vectors.pool(pa.array(["never", "seen", "before"])), axis=0))
        == 3
    )
