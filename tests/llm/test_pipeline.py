"""Test the five pipeline stages end to end on a corpus with one test case per stage."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.bpe import DEFAULT_VOCABULARY
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import make_documents_df, generate_text


@pytest.fixture
def texts():
    rng = random.Random(19)
    return {
        name: generate_text(rng, 200)
        for name in ("clean", "copied", "quoting", "leaking", "question", "anonymous")
    }


@pytest.fixture
def data_dir(spark, tmp_path, texts):
    benchmark = spark.createDataFrame(
        [(1, texts["question"])], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_content(spark, texts, data_dir):
    rows = [
        (1, texts["clean"]),
        (1, texts["clean"]),
        (2, texts["copied"]),
        (3, texts["copied"] + " and more"),
        (4, f"{texts['quoting']} ({texts['clean'][:400]})"),
        (5, f"{texts['leaking']} {texts['question'][:120].upper()}"),
        (6, "buy now " * 50),
        (7, None),
        (None, texts["anonymous"]),
    ]
    docs = input_df = make_documents_df(
        spark, [(*row, None, -1) for row in rows], "lang string, n_chars long"
    )
    ids_after_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        ids_after_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_after_stage == [
        [0, 1, 1, 2, 3, 4, 5],
        [0, 1, 2, 4, 5],
        [0, 1, 2, 4, 5],
        [0, 1, 2, 4],
    ]

    expected = {
        None: texts["anonymous"],
        1: texts["clean"],
        2: texts["copied"],
        4: texts["quoting"] + " ()",
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        n: (t, len(t)) for n, t in expected.items()
    }
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    encoded_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, data_dir).select(
        "doc_id", "ids"
    )
    assert dict(encoded_df.collect()) == {
        doc_id: reference_tokenizer.encode(text).ids
        for doc_id, text in expected.items()
    }


def test_output_is_empty_when_first_stage_drops_all_rows(spark, data_dir):
    make_documents_df(spark, [(1, None), (2, "")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_most_sample_documents_are_retained_and_tokenized(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert 120 < len({row.doc_id for row in rows}) == len(rows) < 200
    assert all(row.n_tokens == len(row.ids) > 0 for row in rows)
