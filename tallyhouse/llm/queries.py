"""Queries that run each corpus operator on the full tables in a directory, replacing large outputs with digests."""

import hashlib
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from tallyhouse.llm import warc
from tallyhouse.llm.bpe import ChunkedBpe
from tallyhouse.llm.chat import expand_replies, parse_examples
from tallyhouse.llm.collocations import find_collocations
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard import cluster_near_duplicates
from tallyhouse.llm.language_id import LanguageIdentifier
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.quality_classifier import QualityClassifier
from tallyhouse.llm.quality_rules import BASE_RULES, evaluate_quality
from tallyhouse.llm.repeats import find_repeats
from tallyhouse.llm.search import search
from tallyhouse.llm.tasks import to_struct_array
from tallyhouse.llm.toxicity import ToxicityClassifier
from tallyhouse.sources.scratch import Scratch, materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under context-tree weighting and word counts, with a 20% holdout."""
    held_out = _in_fold(1, of=5)
    scores = score_texts(read_table(spark, data_dir, "documents"), training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to whole-file gzip archives, normalise them, and read each record back through the index."""
    return archive_round_trip(read_table(spark, data_dir, "pages"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Return `page_id`, payload size and digest, `record_type` and a revisit's `refers_to` after a WARC round trip."""
    with Scratch(pages.sparkSession) as scratch:
        with Scratch(pages.sparkSession) as staging:
            archives = warc.normalise(
                warc.write_pages(pages, staging.new_path()), scratch.new_path()
            )
        if corrupt_archive := archives.where("error IS NOT NULL").first():
            raise ValueError(f"{corrupt_archive.source}: {corrupt_archive.error}")
        records = warc.read_records(warc.read_index(archives)).selectExpr(
            "bigint(fields['page-id']) AS page_id",
            "if(record_type = 'revisit', bigint(http_fields['content-length']), length(payload)) AS payload_bytes",
            "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
            "record_type",
            "bigint(fields['refers-to-page-id']) AS refers_to",
        )
        return materialize(records)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive (`base_failed`), and its `kept` flag."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        array_join("broken_rules", ",").alias("reasons"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with a decision threshold of 0.5 and a 20% label holdout."""
    return _train_and_score(spark, data_dir, ToxicityClassifier, "toxic", threshold=0.5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class, representative and link count, at 0.8 Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=True
    ).drop("linked_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, with a decision threshold of 0.3 and a 20% label holdout."""
    return _train_and_score(
        spark, data_dir, QualityClassifier, "quality", threshold=0.3
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language and its probability, holding out a third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).drop("ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, the SHA-256 of the ids (little-endian uint32) and of the decoded text, and `ids`."""
    bpe = ChunkedBpe(docs.sparkSession)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
    return bpe.map_ids(
        docs, partial(_digest_round_trip, decode=bpe.decoder()), schema
    ).select("doc_id", "result.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of the remainder."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 phrases, with counts of the phrase (`a`), parts (`l`, `r`) and words (`n`)."""
    count_exprs = (
        "count AS a",
        "first_count AS l",
        "rest_count AS r",
        "lang_words AS n",
    )
    phrases = find_collocations(read_table(spark, data_dir, "documents"))
    return phrases.selectExpr(
        "lang",
        "rank",
        "phrase",
        *count_exprs,
        "score",
        "left_extension",
        "right_extension",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Return sizes and digests of the turns and trainable text parsed back from each conversation's examples."""
    formatted_turns = expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return parse_examples(expand_replies(turns, keep_unanswered=True)).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(formatted_turns, ""), 256).alias("turns_sha256"),
        length("trained_text").cast("long").alias("loss_chars"),
        sha2("trained_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership with a hash split that is reproducible across engines. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    classifier_cls: type,
    label_col: str,
    threshold: float,
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return (
        classifier_cls.fit(docs, labels)
        .score(docs)
        .select("doc_id", held_out.alias("held_out"), "score", predicted)
    )


def _digest_round_trip(ids: pa.ListArray, decode: Callable) -> pa.StructArray:
    return to_struct_array(
        n_tokens=ids.value_lengths().cast(pa.int64()),
        ids_sha256=[
            hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
            for row in ids
        ],
        decoded_sha256=[
            hashlib.sha256(text.as_buffer()).hexdigest() for text in decode(ids)
        ],
        ids=ids,
    )
