"""Test GRU gradients and language predictions on held-out, mixed-language and edge-case texts."""

import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm.gru import PADDING, BiGru
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.queries import language_predictions
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

# Two synthetic languages with the same alphabet, so only letter order distinguishes them.
SYLLABLES = {"up": ["abc", "klm", "xyz"], "down": ["cba", "mlk", "zyx"]}


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(16)
    rows = [
        (n, generate_text(rng, 20, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["up"] * 190 + ["down"] * 10)
    ]
    rows += [(200, None, "none"), (201, "123", "digits"), (202, "unlabelled", None)]
    return LanguageIdentifier.fit(
        make_documents_df(spark, rows, "lang string"), sample_rows=40, steps=60
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(17)
    network = BiGru.random(hidden=3, classes=3, rng=rng, dtype=np.float64)
    windows = rng.integers(4, size=(7, 5))
    labels = rng.integers(3, size=(7, 5))
    windows[4:, 0] = PADDING
    for weights, gradient in zip(network, network.gradients(windows, labels)[1]):
        step = rng.normal(0, 1e-6, weights.shape)
        weights += step
        loss_plus = network.gradients(windows, labels)[0]
        weights -= 2 * step
        loss_minus = network.gradients(windows, labels)[0]
        weights += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_labels_every_byte_of_mixed_language_text(spark, identifier):
    rng = random.Random(18)
    up_text = generate_text(rng, 50, SYLLABLES["up"])
    down_text = generate_text(rng, 30, SYLLABLES["down"])
    labels_by_id = dict(
        identifier.label_bytes(
            make_documents_df(spark, [(1, None), (2, up_text + down_text), (3, "é")])
        ).collect()
    )
    expected = [
        identifier.languages.index(lang)
        for lang in ["up"] * len(up_text) + ["down"] * len(down_text)
    ]
    assert (len(labels_by_id[1]), len(labels_by_id[3])) == (0, 2) and np.mean(
        np.equal(labels_by_id[2], expected)
    ) > 0.9


def reference_probabilities(network, data):
    """Compute language probabilities with the standard GRU equations, one byte and direction at a time."""
    logits = np.tile(network.bias.T.astype(float), (len(data), 1))
    for direction, positions in enumerate(
        (range(len(data)), reversed(range(len(data))))
    ):
        state = np.zeros(network.inputs.shape[2])
        for position in positions:
            input_proj = network.inputs[:, 256 * direction + data[position]]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.outputs[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_predictions_match_reference_forward_pass_over_full_text(spark, identifier):
    rng = random.Random(21)
    texts = [
        generate_text(rng, size, SYLLABLES["up"] + SYLLABLES["down"])
        for size in (1200, 300, 40, 17, *[1, 2, 3] * 200)
    ]
    predictions = identifier.identify(
        make_documents_df(spark, enumerate(texts)).coalesce(1)
    ).collect()
    for row, text in zip(predictions, texts, strict=True):
        mean_probs = reference_probabilities(identifier.network, text.encode()).mean(
            axis=0
        )
        assert row[1:] == (
            identifier.languages[mean_probs.argmax()],
            pytest.approx(mean_probs.max(), abs=1e-4),
        )


def test_ties_resolve_to_first_language(spark, identifier):
    network = identifier.network._replace(
        outputs=0 * identifier.network.outputs, bias=0 * identifier.network.bias
    )
    uniform_model = LanguageIdentifier(identifier.languages, network)
    assert uniform_model.identify(make_documents_df(spark, [(1, "abc")])).collect() == [
        (1, "down", 0.5)
    ]


def test_training_covers_all_parts_of_long_text(spark):
    patterns_by_lang = {"one": ["ab ", "cd ", "ef "], "two": ["gh ", "ij ", "kl "]}
    rows = [
        (0, "".join(pattern * 2000 for pattern in patterns), lang)
        for lang, patterns in patterns_by_lang.items()
    ]
    model = LanguageIdentifier.fit(
        make_documents_df(spark, rows, "lang string"), steps=30
    )
    predictions_df = model.identify(
        make_documents_df(
            spark,
            enumerate(
                pattern * 9
                for patterns in patterns_by_lang.values()
                for pattern in patterns
            ),
        )
    )
    assert [row.lang_pred for row in predictions_df.where("score > 0.9").collect()] == [
        "one"
    ] * 3 + ["two"] * 3


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    masked_lang_expr = "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs.selectExpr("doc_id", "text", masked_lang_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        sort_rows(language_predictions(spark, data_dir).collect())
        for data_dir in (small_dir, tmp_path)
    )
    assert before == after


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = make_edge_case_rows()
    predictions = identifier.identify(make_documents_df(spark, rows)).collect()
    assert identifier.languages == ("down", "up")
    expected = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, row.lang_pred in identifier.languages) for row in predictions
    ) == sort_rows(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    untrained_model = LanguageIdentifier.fit(empty_df)
    assert untrained_model.identify(empty_df).collect() == []
    assert (
        untrained_model.identify(make_documents_df(spark, [(1, "word")]))
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    labels_by_id = dict(read_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions_df = language_predictions(spark, medium_dir)
    held_out = predictions_df.where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n in labels_by_id if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert (
        np.mean([row.lang_pred == labels_by_id[row.doc_id] for row in held_out]) >= 0.97
    )
