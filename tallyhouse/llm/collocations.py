"""Collocation mining from exact n-gram counts over the whole corpus.

1. Each task splits its texts into shards of bounded size and builds a bidirectional FM-index over each.
2. Interval extension lists the shard's distinct n-grams with their counts, so a hot phrase is emitted once per shard.
3. Counts are hash-partitioned into buckets and summed by the phrase itself. A shard's contribution to a bucket is
   shuffled as one row (a packet). While buckets would exceed task memory, each is split again by the same fan-out:
   with a sort within its task, or with another shuffle if it would also exceed the task's disk.
4. Self-joins on the frequent phrases compute each phrase's parts, score, and left and right extensions.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Texts
from tallyhouse.llm.fm_index import BOUNDARY, BidirectionalIndex, Ngrams
from tallyhouse.llm.tasks import map_batches, iter_shards, text_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_sequential_id
from tallyhouse.sources.scratch import materialize_with_cleanup, materialize

# Phrases never span punctuation or line breaks.
IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
IS_WORD_BYTE = arrays.IS_NON_SPACE_BYTE & ~IS_PHRASE_DELIMITER
# The maximum score, reached when a phrase's parts only occur together.
SCORE_SCALE = 1_000_000
SHARD_BYTES = 4 << 20
FAN_OUT = 1024
# A bucket is aggregated in memory if it covers at most this many shards' worth of text.
SHARDS_PER_BUCKET = 2
# A bucket is split within its task, without a shuffle, if it covers at most this many shards' worth of text.
SHARDS_PER_TASK = 256

# A packet's `text` contains one phrase per line.
_PACKET_SCHEMA = "lang string, bucket long, text binary, counts binary"


def find_collocations(
    docs: DataFrame,
    top: int | None = 2000,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each language's `top` phrases (all if None) of 2 to `max_words` words, as found by `count_phrases`.

    Each two-way split of a phrase scores exactly floor(SCORE_SCALE * count**2 / (first_count * rest_count)). `score`
    comes from the lowest-scoring split, with ties going to the earliest. `left_extension` and `right_extension` are
    the counts of the most frequent phrases with one more word on that side, or 0 if none reaches `min_count` within
    `max_words`. A phrase is dropped as a fragment if either is at least `nested_percent` percent of its own count.

    `rank` starts at 1, ordered by score descending, count descending, then phrase bytes. `lang_words` is the language's
    total word count. See `count_phrases` for nulls, duplicate rows, long texts, empty input and extra columns.
    """

    def rank_phrases() -> DataFrame:
        counts = materialize(count_phrases(docs, max_words, min_count, shard_bytes))
        scored = (
            _score_weakest_splits(counts)
            .join(_extensions(counts), ["lang", "phrase"], "left")
            .fillna(0)
        )
        non_fragments = materialize(
            scored.where(
                f"100 * greatest(left_extension, right_extension) < {nested_percent} * count"
            )
        )
        ranked = with_sequential_id(
            non_fragments,
            "rank",
            [desc("score"), desc("count"), "phrase"],
            within=["lang"],
        )
        totals = counts.where("n_words = 0").selectExpr("lang", "count AS lang_words")
        ranked = lookup_join(
            ranked if top is None else ranked.where(col("rank") <= top), totals, "lang"
        )
        return ranked.select("lang", "rank", *non_fragments.columns[1:], "lang_words")

    return materialize_with_cleanup(docs.sparkSession, rank_phrases)


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 1,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Count all phrases of up to `max_words` words that occur at least `min_count` times.

    Returns `lang`, `phrase`, `n_words` and `count`. Reads only `lang` and `text`, so other columns cannot cause name
    conflicts. A-Z is lower-cased, spaces and tabs separate words, and phrases never span punctuation, line breaks or
    texts. Overlapping occurrences and duplicate rows all count. The empty phrase holds the total word count. A null
    language becomes `und`; null texts, empty texts and empty input produce no rows.

    `shard_bytes` bounds task memory; a longer text gets its own shard. Together with `fan_out` it determines the
    number of shuffles, by default one for up to 1 TB of text and two for up to 1 PB. Neither affects the output.
    """
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit("und"))
    texts = docs.select(lang.alias("lang"), text_of().alias("text"))

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_shards(batches, shard_bytes):
            yield from _Shard(rows).packets(max_words, fan_out)

    packets = map_batches(texts, count_ngrams, _PACKET_SCHEMA).repartition(
        "lang", "bucket"
    )
    bucket_bytes = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / fan_out
    while bucket_bytes > SHARDS_PER_BUCKET * shard_bytes:
        packets = _map_buckets(
            packets,
            partial(_repartition_bucket, shard_bytes=shard_bytes, fan_out=fan_out),
            _PACKET_SCHEMA,
        )
        if bucket_bytes > SHARDS_PER_TASK * shard_bytes:
            packets = packets.repartition("lang", "bucket")
        bucket_bytes /= fan_out
    phrase_counts = _map_buckets(
        packets,
        partial(_aggregate_frequent_phrases, min_count=min_count),
        "lang string, phrase string, count long",
    )
    return phrase_counts.selectExpr(
        "lang",
        "phrase",
        "if(phrase = '', 0, size(split(phrase, ' '))) AS n_words",
        "count",
    )


def _score_weakest_splits(counts: DataFrame) -> DataFrame:
    splits = counts.where("n_words > 1").withColumn(
        "cut", expr("explode(sequence(1, n_words - 1))")
    )
    for name, n_words in (("first_count", "cut"), ("rest_count", "cut - n_words")):
        part_counts = counts.selectExpr("lang", "phrase AS part", f"count AS {name}")
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {n_words})")
        )
        splits = lookup_join(splits, part_counts, ["lang", "part"])
    # Use decimals because the products overflow 64 bits at about three million occurrences.
    score_expr = f"(cast(count AS decimal(38)) * count * {SCORE_SCALE}) DIV (cast(first_count AS decimal(38)) * rest_count)"
    weakest_counts = [
        expr(f"min_by({name}, score * n_words + cut) AS {name}")
        for name in ("first_count", "rest_count")
    ]
    scored = splits.withColumn("score", expr(score_expr))
    return scored.groupBy("lang", "phrase").agg(
        F.max("count").alias("count"), *weakest_counts, F.min("score").alias("score")
    )


def _extensions(counts: DataFrame) -> DataFrame:
    """Return the counts of each phrase's most frequent one-word left and right extensions.

    One word is enough: any longer enclosing phrase contains such an extension and cannot be more frequent.
    """
    extensions = counts.where("n_words > 2").selectExpr(
        "lang",
        """stack(2, substring_index(phrase, ' ', 1 - n_words), count, 0L,
                    substring_index(phrase, ' ', n_words - 1), 0L, count) AS (phrase, on_left, on_right)""",
    )
    max_counts = F.max("on_left").alias("left_extension"), F.max("on_right").alias(
        "right_extension"
    )
    return extensions.groupBy("lang", "phrase").agg(*max_counts)


class _Shard:
    """A batch of texts encoded as one sequence of 1-based ids, with a distinct id per (word, language) pair."""

    def __init__(self, rows: pa.RecordBatch):
        texts = Texts.of(pc.ascii_lower(rows["text"]))
        langs = rows["lang"].dictionary_encode()
        words, codes, spellings = texts.coded_words(IS_WORD_BYTE)
        word_langs = np.repeat(langs.indices.to_numpy(), np.diff(words.offsets))
        ids = pa.array(
            codes.astype(np.int64) * len(langs.dictionary) + word_langs
        ).dictionary_encode()
        is_segment_start = np.zeros(len(codes) + 1, bool)
        is_segment_start[words.offsets] = True
        is_segment_start[
            np.searchsorted(
                words.starts, np.flatnonzero(IS_PHRASE_DELIMITER[texts.data])
            )
        ] = True
        self._text = np.insert(
            ids.indices.to_numpy() + 1, np.flatnonzero(is_segment_start), BOUNDARY
        )

        self._langs = langs.dictionary
        self._lang_words = np.bincount(word_langs, minlength=len(langs.dictionary))
        code_of_id, self._lang_of_id = np.divmod(
            ids.dictionary.to_numpy(), len(self._langs)
        )
        spellings = spellings.take(code_of_id)
        self._hashes = Texts.of(spellings).hashes()
        # Store each word twice: with a trailing space for use inside a phrase, then with a newline to end one.
        terminated = (
            pc.binary_join_element_wise(spellings, suffix, b"")
            for suffix in (b" ", b"\n")
        )
        self._spellings = pa.concat_arrays(
            [words.cast(pa.large_binary()) for words in terminated]
        )

    def packets(self, max_words: int, fan_out: int) -> Iterator[pa.RecordBatch]:
        n_langs = len(self._langs)
        totals = arrays.pack_runs(np.arange(n_langs + 1), self._lang_words)
        yield pa.record_batch(
            dict(
                lang=self._langs,
                bucket=[0] * n_langs,
                text=[b"\n"] * n_langs,
                counts=totals,
            )
        )
        for ngrams in BidirectionalIndex(self._text, max_words).ngrams():
            yield self._dealt(ngrams, fan_out)

    def _dealt(self, ngrams: Ngrams, fan_out: int) -> pa.RecordBatch:
        words, hashes = ngrams.words - 1, np.uint64(0)
        for column in words.T:
            hashes = arrays.mix(hashes + self._hashes[column])
        langs = self._lang_of_id[words[:, 0]]
        buckets = (hashes % fan_out).view(np.int64)
        order = arrays.stable_argsort(buckets)
        order = order[arrays.stable_argsort(langs[order])]
        words = words[order]
        langs = langs[order]
        buckets = buckets[order]
        run_offsets = arrays.run_offsets(
            arrays.run_start_mask(langs) | arrays.run_start_mask(buckets)
        )
        words[:, -1] += len(self._hashes)
        word_texts = Texts.of(self._spellings.take(words.reshape(-1)))
        lines = Texts(word_texts.data, word_texts.offsets[:: words.shape[1]])
        return _build_packets(
            self._langs.take(langs[run_offsets[:-1]]),
            buckets,
            lines,
            ngrams.counts[order],
            run_offsets,
        )


def _build_packets(
    lang: pa.Array,
    bucket: np.ndarray,
    lines: Texts,
    counts: np.ndarray,
    run_offsets: np.ndarray,
) -> pa.RecordBatch:
    """Build one packet per run of lines. `lang` has one value per run; `bucket` and `counts` have one per line."""
    text = Texts(lines.data, lines.offsets[run_offsets]).to_arrow()
    counts = arrays.pack_runs(run_offsets, counts)
    return pa.record_batch(
        {
            "lang": lang,
            "bucket": bucket[run_offsets[:-1]],
            "text": text,
            "counts": counts,
        }
    )


def _unpack_lines(packets: pa.RecordBatch) -> Texts:
    data = Texts.of(packets["text"]).data
    return Texts(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))


def _map_buckets(
    packets: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Call `func` with each language, bucket and its packet stream. A bucket's packets must be in one partition."""

    def iter_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode().indices.to_numpy()
            buckets = batch["bucket"].to_numpy()
            for start, end in pairwise(
                arrays.run_offsets(
                    arrays.run_start_mask(langs) | arrays.run_start_mask(buckets)
                )
            ):
                yield batch[start:end]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, stream in groupby(
            iter_runs(batches), lambda run: (run["lang"][0], run["bucket"][0].as_py())
        ):
            yield from func(*key, stream)

    return map_batches(
        packets.sortWithinPartitions("lang", "bucket"), process_partition, schema
    )


def _repartition_bucket(
    lang: pa.Scalar,
    bucket: int,
    stream: Iterable[pa.RecordBatch],
    shard_bytes: int,
    fan_out: int,
) -> Iterator[pa.RecordBatch]:
    for packets in iter_shards(stream, shard_bytes):
        lines = _unpack_lines(packets)
        sub_buckets = (arrays.mix(lines.hashes() + np.uint64(bucket)) % fan_out).view(
            np.int64
        )
        order = arrays.stable_argsort(sub_buckets)
        buckets = (bucket + 1) * fan_out + sub_buckets[order]
        lines = Texts.of(lines.to_arrow().take(order))
        run_offsets = arrays.run_offsets(arrays.run_start_mask(buckets))
        yield _build_packets(
            pa.repeat(lang, len(run_offsets) - 1),
            buckets,
            lines,
            arrays.unpack_runs(packets["counts"])[order],
            run_offsets,
        )


def _aggregate_frequent_phrases(
    lang: pa.Scalar, _: int, stream: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum phrase counts incrementally, keeping only the bucket's distinct phrases in memory."""
    lines = pa.array([], pa.binary())
    totals = np.zeros(0, np.int64)
    for packets in stream:
        encoded = pa.concat_arrays(
            [lines, _unpack_lines(packets).to_arrow()]
        ).dictionary_encode()
        counts = np.concatenate([totals, arrays.unpack_runs(packets["counts"])])
        lines = encoded.dictionary
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(totals, encoded.indices.to_numpy(), counts)
    frequent = np.flatnonzero(totals >= min_count)
    phrases = pc.ascii_rtrim(lines.take(frequent).cast(pa.string()), "\n")
    yield pa.record_batch(
        {
            "lang": pa.repeat(lang, len(frequent)),
            "phrase": phrases,
            "count": totals[frequent],
        }
    )
