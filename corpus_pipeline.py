"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and BPE.

Each stage consumes the output of the previous one. All but the last preserve the input schema, including extra
columns with any name. Texts are never truncated, and empty input produces empty output.
See the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.quality_rules import filter_by_quality
from tallyhouse.llm.queries import encode_and_decode, read_table
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.sources.scratch import Scratch, materialize_with_cleanup


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def repeated_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents, drop documents left empty, and recompute `n_chars` if present."""
    deduped_df = remove_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return encode_and_decode(docs)


PIPELINE_STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_substrings", repeated_substrings),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`.

    Each stage is materialized as Parquet in shared scratch storage, then its input and temporary tables are released.
    """
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        input_df = docs
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), into=scratch
        )
        scratch.release(input_df)
    return docs
