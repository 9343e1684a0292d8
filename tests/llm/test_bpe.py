"""Compare chunked BPE encoding with whole-text encoding by the `tokenizers` library."""

import hashlib
import os
import random
import struct
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import bpe as chunking
from tallyhouse.llm.bpe import DEFAULT_VOCABULARY, ChunkedBpe
from tallyhouse.llm.queries import encode_and_decode, token_digests
from tallyhouse.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
# Fragments whose tokenization depends on context: contractions, combining marks, whitespace and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"''''srevltdm!.  1aAÉ漢Σİ\n\xa0",
    "\N{COMBINING ACUTE ACCENT}",
    "'re",
    "'ll",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_VOCABULARY))


def expected(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 40, 256])
def test_encoding_and_decoding_are_independent_of_chunk_boundaries(
    spark, library, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(200)))
        for _ in range(1500)
    ]
    texts += [
        "<|startoftext|><|endoftext|>",
        "".join(rng.choices("abcdefgh", k=5000)),
        *texts[:50],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    bpe = ChunkedBpe(spark, chunk_bytes=chunk_bytes, broadcast_chunks=200)
    encoded = bpe.encode(make_documents_df(spark, rows))
    assert sort_rows(
        encoded.withColumn("text", bpe.decode(encoded.ids)).collect()
    ) == sort_rows(expected(library, rows))


def test_unicode_encoding_matches_reference_tokenizer(library):
    vocabulary = Vocabulary(
        (TOKENIZER_DIR / DEFAULT_VOCABULARY).read_text(encoding="utf-8")
    )
    texts = [
        f"a{char}b {char}{char}1.{char}"
        for char in map(chr, [*range(0x3100), *range(0xE000, 0x110000, 997)])
    ]
    ids = vocabulary.encode([vocabulary.normalise(text) for text in texts]).to_pylist()
    assert ids == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_repeated_passage_shares_chunks_regardless_of_offset(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 600)
    docs = make_documents_df(
        spark,
        [
            (n, f"{generate_text(rng, n)} {passage} {generate_text(rng, 5)}")
            for n in range(30)
        ],
    )
    chunks = [
        row.chunk
        for row in ChunkedBpe(spark, chunk_bytes=64).shared_chunks(docs).collect()
    ]
    assert len(chunks) == len(set(chunks))
    assert sum(len(chunk) for chunk in chunks if chunk in passage) > 0.75 * len(passage)


@pytest.mark.parametrize("broadcast_chunks", [0, 30])
def test_repeated_chunks_are_encoded_once_regardless_of_broadcast_limit(
    spark, library, at_scale, monkeypatch, broadcast_chunks
):
    rng = random.Random(7)
    passages = [generate_text(rng, 80) for _ in range(40)]
    boilerplate = generate_text(rng, 60)
    rows = [
        (n, f"{generate_text(rng, 20)} {passages[n % 40]} <|endoftext|> {boilerplate}")
        for n in range(100)
    ]
    rows += [rows[0], (None, rows[1][1]), (100, None)]
    vocabulary = Vocabulary(
        (TOKENIZER_DIR / DEFAULT_VOCABULARY).read_text(encoding="utf-8")
    )
    chunks, _ = chunking._split_chunks(
        pa.array([text or "" for _, text in rows]), vocabulary, 32
    )
    chunk_counts = Counter(chunks.cast(pa.string()).to_pylist())
    inline_encode_count = spark.sparkContext.accumulator(0)

    def encode_and_count(*columns, **kwargs):
        with mock.patch.object(
            chunking, "_packed_ids", wraps=chunking._packed_ids
        ) as encode_spy:
            ids = chunking._encode(*columns, **kwargs)
        inline_encode_count.add(
            sum(len(call.args[0]) for call in encode_spy.call_args_list)
        )
        return ids

    monkeypatch.setattr(chunking, "_encode", encode_and_count)
    bpe = ChunkedBpe(spark, chunk_bytes=32, broadcast_chunks=broadcast_chunks)
    docs = make_documents_df(spark, rows)
    assert sort_rows(bpe.encode(docs).collect()) == sort_rows(
        row[:2] for row in expected(library, rows)
    )
    repeated = [(chunk, count) for chunk, count in chunk_counts.items() if count > 1]
    assert sort_rows(
        bpe.shared_chunks(docs).select("chunk", "uses").collect()
    ) == sort_rows(repeated)
    assert len(repeated) > 500 and inline_encode_count.value == len(chunk_counts) - len(
        repeated
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " ")]])
def test_handles_input_without_tokens(spark, rows):
    empty_digest = hashlib.sha256().hexdigest()
    assert encode_and_decode(make_documents_df(spark, rows)).collect() == [
        (1, 0, empty_digest, empty_digest, [])
    ] * len(rows)


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="end-of-word"):
        Vocabulary((TOKENIZER_DIR / "byte_bpe_50k.json").read_text(encoding="utf-8"))


def test_sample_digests_match_reference_tokenizer(spark, library, medium_dir):
    def sha256(data):
        return hashlib.sha256(data).hexdigest()

    digests = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text.encode()),
        )
        for doc_id, ids, text in expected(
            library, read_sample_rows(medium_dir, "documents", "doc_id", "text")
        )
    ]
    assert sort_rows(token_digests(spark, medium_dir).collect()) == sort_rows(digests)
