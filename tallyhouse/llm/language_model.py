"""Score texts by their code length under context-tree weighting, with a word unigram model as a baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from tallyhouse.llm.arrays import (
    IS_NON_SPACE_BYTE,
    Texts,
    to_list_array,
    lengths_to_offsets,
)
from tallyhouse.llm.context_tree import compute_code_lengths, extract_ngrams
from tallyhouse.llm.tasks import cast_id, text_of
from tallyhouse.llm.unit_counts import Units, count_units, sum_units
from tallyhouse.sources.scratch import Scratch, materialize


def score_texts(
    docs: DataFrame, training: Column, depth: int = 4, broadcast_keys: int = 250_000
) -> DataFrame:
    """Train on all rows where `training` is true, then score every row's full text with A-Z lower-cased.

    Returns one row per input row: `doc_id`; `n_tokens`, the word count plus an end-of-text token; `n_known`, the
    in-vocabulary token count; `train_tokens`; `base_score`, the log10 probability of the tokens with add-0.5 smoothing;
    `score`, the log10 probability of the bytes and end marker given contexts of up to `depth` bytes; and `bits_per_byte`,
    counting the end marker as a byte. Null texts are treated as empty, and rows are not deduplicated.

    A task holds all n-grams that share their last two context bytes: at most 256 ** (depth - 1), regardless of corpus
    size. `broadcast_keys` limits the words and n-grams broadcast to executors and does not affect results.
    """
    texts_df = docs.select(
        cast_id(),
        text_of().alias("text"),
        coalesce(training, lit(False)).alias("training"),
    )
    tokens = Units("tokens", _tokens, "binary")
    ngrams = Units("grams", partial(_extract_lowercase_ngrams, depth=depth), "long")
    with Scratch(docs.sparkSession) as scratch:
        ngram_counts_df = scratch.materialize(count_units(texts_df, ngrams))
        code_lengths_df = scratch.materialize(
            compute_code_lengths(ngram_counts_df, depth), replacing=ngram_counts_df
        )
        vocab_df = scratch.materialize(count_units(texts_df.where("training"), tokens))
        vocab_size, train_tokens = vocab_df.agg(
            count("*"), coalesce(F.sum("uses"), lit(0))
        ).first()
        # A token's log probability is the out-of-vocabulary log probability plus an adjustment for its count.
        oov_log_prob = math.log10(0.5 / (train_tokens + 0.5 * (vocab_size + 1)))
        adjustments_df = vocab_df.withColumn("value", log10(2 * col("uses") + 1))
        scores_df = sum_units(
            texts_df,
            {tokens: adjustments_df, ngrams: code_lengths_df},
            broadcast_keys,
            scratch,
        ).select(
            "doc_id",
            col("tokens.count").alias("n_tokens"),
            col("tokens.known").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (col("tokens.total") + col("tokens.count") * oov_log_prob).alias(
                "base_score"
            ),
            (col("grams.total") * -math.log10(2)).alias("score"),
            (col("grams.total") / col("grams.count")).alias("bits_per_byte"),
        )
        return materialize(scores_df)


def _tokens(array: pa.Array) -> pa.ListArray:
    """Split each text into lower-cased words and append an empty string as the end-of-text token."""
    texts = Texts.of(pc.ascii_lower(array))
    words = texts.words()
    tokens = Texts(
        texts.data[IS_NON_SPACE_BYTE[texts.data]],
        lengths_to_offsets(np.insert(words.lengths, words.offsets[1:], 0)),
    )
    return to_list_array(
        words.offsets + np.arange(len(words.offsets)), tokens.to_arrow()
    )


def _extract_lowercase_ngrams(array: pa.Array, depth: int) -> pa.ListArray:
    return extract_ngrams(Texts.of(pc.ascii_lower(array)), depth)
