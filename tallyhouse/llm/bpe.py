"""BPE encoding and decoding, reusing the encodings of chunks that are duplicated across documents.

1. Content-defined chunking splits normalised text with a rolling hash, so a passage splits the same way at any offset.
2. Chunk digests are counted over the whole corpus, and each repeated chunk is encoded once. The token ids of the
   most frequent chunks are broadcast, which removes the hot keys from the join that looks up the remaining ones.
3. Chunk boundaries ignore words, so tokens near a boundary may be wrong. The words around each boundary are
   re-encoded in a growing window until the tokens of the outermost words no longer change.
"""

import os
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    Texts,
    run_start_mask,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from tallyhouse.llm.tasks import cast_id, map_batches, map_texts, iter_slices, text_of
from tallyhouse.llm.unit_counts import broadcast_frequent
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import Scratch, materialize

DEFAULT_VOCABULARY = "word_bpe_49k.json"
HASH_WINDOW = 8
DIGEST_BYTES = 16
ENCODING_SLICE_BYTES = 1 << 19
# Chunks larger than this multiple of the mean size are never broadcast, so the row limit also bounds the byte size.
MAX_BROADCAST_CHUNK_FACTOR = 8
BLOOM_FILTER_WORDS = 1 << 18


class ChunkedBpe:
    """BPE tokenizer that exactly matches `tokenizers` for the vocabulary file at `path`, without adding tokens.

    `path` defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`. `chunk_bytes` is the mean chunk size. At most
    `broadcast_chunks` repeated chunks are broadcast and the rest are joined. Neither setting affects the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        chunk_bytes: int = 256,
        broadcast_chunks: int = 8192,
    ):
        folder, filename = os.path.split(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._spark = spark
        self._definition = spark.sparkContext.broadcast(
            Folder(spark, folder or ".").read_text(filename)
        )
        self._chunk_bytes = chunk_bytes
        self._broadcast_chunks = broadcast_chunks

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the token `ids` of the full text for each input row.

        A null text has no tokens. Special tokens in a text keep their ids. Document ids do not affect encoding,
        so null and duplicate ids pass through. Empty input returns no rows, and other columns are not read.
        """
        return self.map_ids(docs, lambda ids: ids, "array<int>").withColumnRenamed(
            "result", "ids"
        )

    def map_ids(
        self,
        docs: DataFrame,
        func: Callable[[pa.ListArray], pa.Array],
        return_type: str,
    ) -> DataFrame:
        """Like `encode`, but apply `func` to the ids in the same Python worker and return its output as `result`."""
        texts = _with_text_key(docs)
        with Scratch(self._spark) as scratch:
            occurrences = scratch.materialize(self._places(texts))
            repeated = scratch.materialize(
                self._encode_repeated(texts, occurrences, scratch).drop("chunk")
            )
            broadcastable = repeated.where(
                col("size") <= MAX_BROADCAST_CHUNK_FACTOR * self._chunk_bytes
            )
            hot = broadcast_frequent(
                broadcastable.selectExpr("digest AS key", "ids AS value", "uses"),
                self._broadcast_chunks,
            )
            hot_digests = self._spark.createDataFrame(hot.value.select(["key"])).toDF(
                "digest"
            )
            matched = lookup_join(
                occurrences,
                repeated.join(broadcast(hot_digests), "digest", "left_anti").drop(
                    "size"
                ),
                "digest",
            )
            entries = collect_set(concat("digest", "ids")).alias("entries")
            entries_by_text = materialize(
                matched.repartition("text_key").groupBy("text_key").agg(entries)
            )
        encode = partial(
            _encode, definition=self._definition, hot=hot, chunk_bytes=self._chunk_bytes
        )
        inputs = col("text"), coalesce("entries", array())
        result = map_texts(
            lambda *columns: func(encode(*columns)),
            return_type,
            *inputs,
            limit=ENCODING_SLICE_BYTES,
        )
        candidates, unmatched = _split_by_bloom_filter(texts, entries_by_text)
        enriched = lookup_join(
            candidates, entries_by_text, "text_key", "left"
        ).unionByName(unmatched, allowMissingColumns=True)
        return enriched.select("doc_id", result.alias("result"))

    def decode(self, ids: Column) -> Column:
        """Decode a column of token ids to text. Null decodes to an empty string; out-of-vocabulary ids raise."""
        return map_texts(self.decoder(), "string", coalesce(ids, array()))

    def decoder(self) -> Callable[[pa.ListArray], pa.Array]:
        """Return the function that `decode` applies to each slice."""
        definition = self._definition
        return lambda ids: _load_vocabulary(definition).decode(ids)

    def shared_chunks(self, docs: DataFrame) -> DataFrame:
        """Return one row per repeated `chunk`, with its `digest`, `size`, `uses`, and `ids` as packed bytes."""
        texts = _with_text_key(docs)
        with Scratch(self._spark) as scratch:
            return materialize(
                self._encode_repeated(texts, self._places(texts), scratch)
            )

    def _places(self, texts: DataFrame) -> DataFrame:
        """Return the `text_key` and `digest` of every chunk occurrence."""
        definition = self._definition
        chunk_bytes = self._chunk_bytes
        column_names = ["text_key", "digest"]

        def compute_digests(batches):
            for batch in batches:
                for rows in iter_slices(batch["text"]):
                    chunks, row_indices = _split_chunks(
                        batch["text"][rows], _load_vocabulary(definition), chunk_bytes
                    )
                    yield pa.record_batch(
                        [
                            batch["text_key"][rows].take(row_indices),
                            _hash_chunks(chunks),
                        ],
                        column_names,
                    )

        return map_batches(
            texts.select("text_key", "text"),
            compute_digests,
            "text_key long, digest binary",
        )

    def _encode_repeated(
        self, texts: DataFrame, occurrences: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Encode each repeated chunk, extracting it from one representative text. Other texts are not re-chunked."""
        definition = self._definition
        chunk_bytes = self._chunk_bytes
        counts = occurrences.groupBy("digest").agg(
            count("*").alias("uses"), F.min("text_key").alias("text_key")
        )
        digests_by_text = (
            counts.where("uses > 1")
            .groupBy("text_key")
            .agg(collect_list(struct("digest", "uses")))
        )
        digests_by_text = scratch.materialize(
            digests_by_text.toDF("text_key", "wanted")
        )
        source_texts = lookup_join(
            _split_by_bloom_filter(texts.drop("doc_id"), digests_by_text)[0],
            digests_by_text,
            "text_key",
        )

        def extract_chunks(batches):
            for batch in batches:
                for rows in iter_slices(batch["text"]):
                    chunks, _ = _split_chunks(
                        batch["text"][rows], _load_vocabulary(definition), chunk_bytes
                    )
                    digests, uses = batch["wanted"][rows].flatten().flatten()
                    matched = chunks.take(
                        pc.index_in(digests, _hash_chunks(chunks))
                    ).cast(pa.string())
                    yield pa.record_batch(
                        {"digest": digests, "uses": uses, "chunk": matched}
                    ).drop_null()

        ids = map_texts(
            lambda chunks: _packed_ids(chunks, _load_vocabulary(definition)),
            "binary",
            col("chunk"),
        )
        # Duplicate rows share a key and all emit the same chunks, so deduplicate the output.
        chunks = map_batches(
            source_texts, extract_chunks, "digest binary, uses long, chunk string"
        ).distinct()
        return chunks.withColumns({"size": octet_length("chunk"), "ids": ids})


def _with_text_key(docs: DataFrame) -> DataFrame:
    """Add `text_key`, salted with the id to avoid skew from duplicate texts. A collision only causes re-encoding."""
    return docs.select(cast_id(), text_of().alias("text")).withColumn(
        "text_key", xxhash64("doc_id", "text")
    )


def _split_by_bloom_filter(
    texts: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split texts into those whose `text_key` may be in `lookup` and those that can safely skip the join.

    The filter is broadcast as at most `BLOOM_FILTER_WORDS` rows. As it saturates, more false positives are joined.
    """
    word_index = expr(f"pmod(shiftright(text_key, 6), {BLOOM_FILTER_WORDS})")
    bit_mask = expr("shiftleft(1L, int(text_key & 63))")
    bloom_filter = lookup.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    probed = texts.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    might_match = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.where(might_match).select(texts.columns), probed.where(
        ~might_match
    ).select(texts.columns)


@lru_cache(maxsize=1)
def _load_vocabulary(definition: Broadcast) -> Vocabulary:
    return Vocabulary(definition.value)


def _split_segments(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[Texts, np.ndarray, list[int]]:
    """Split on special tokens. Return the normalised segments, per-text segment offsets and special token ids."""
    split_texts = [vocabulary.split_special(text) for text in texts.to_pylist()]
    segments = pa.array(
        [
            vocabulary.normalise(segment)
            for parts in split_texts
            for segment in parts[::2]
        ],
        pa.string(),
    )
    special_ids = [
        vocabulary.special[token] for parts in split_texts for token in parts[1::2]
    ]
    return (
        Texts.of(segments),
        lengths_to_offsets([len(parts) // 2 + 1 for parts in split_texts]),
        special_ids,
    )


def _find_chunk_offsets(segments: Texts, chunk_bytes: int) -> np.ndarray:
    """Return chunk offsets: segment boundaries, and character boundaries where the preceding rolling hash is low."""
    is_low_hash = (
        rolling_hashes(segments.data[:-1], HASH_WINDOW) <= (2**64 - 1) // chunk_bytes
    )
    candidates = np.flatnonzero(is_low_hash) + HASH_WINDOW
    return np.union1d(
        candidates[segments.data[candidates] & 0xC0 != 0x80], segments.offsets
    )


def _split_chunks(
    texts: pa.Array, vocabulary: Vocabulary, chunk_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts and the source row index of each chunk."""
    segments, text_offsets, _ = _split_segments(texts, vocabulary)
    chunk_offsets = _find_chunk_offsets(segments, chunk_bytes)
    row_indices = (
        np.searchsorted(segments.offsets[text_offsets], chunk_offsets[:-1], "right") - 1
    )
    return Texts(segments.data, chunk_offsets).to_arrow(), row_indices


def _hash_chunks(chunks: pa.Array) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, chunks.to_pylist()), pa.binary())


def _packed_ids(chunks: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each chunk, packing its ids in the narrowest type that fits the vocabulary to reduce shuffle size."""
    ids = vocabulary.encode(chunks.cast(pa.string()).to_pylist())
    narrow_ids = ids.values.to_numpy().astype(vocabulary.id_type)
    return Texts(
        narrow_ids.view(np.uint8),
        ids.offsets.to_numpy().astype(np.int64) * narrow_ids.itemsize,
    ).to_arrow()


def _encode(
    texts: pa.Array,
    entries: pa.ListArray,
    definition: Broadcast,
    hot: Broadcast,
    chunk_bytes: int,
) -> pa.ListArray:
    """Encode texts. `entries` holds each text's repeated chunks that are not in `hot`, as a digest followed by ids."""
    vocabulary = _load_vocabulary(definition)
    flat_entries = entries.flatten()
    segments, text_offsets, special_ids = _split_segments(texts, vocabulary)
    chunk_offsets = _find_chunk_offsets(segments, chunk_bytes)
    cached_digests = pa.concat_arrays(
        [*hot.value["key"].chunks, pc.binary_slice(flat_entries, 0, DIGEST_BYTES)]
    )
    cached_ids = pa.concat_arrays(
        [
            *hot.value["value"].chunks,
            pc.binary_replace_slice(flat_entries, 0, DIGEST_BYTES, b""),
        ]
    )
    initial_ids = _encode_chunks(
        Texts(segments.data, chunk_offsets).to_arrow(),
        vocabulary,
        cached_digests,
        cached_ids,
    )
    ids, offsets = _repair_chunk_boundaries(
        segments, chunk_offsets, initial_ids, vocabulary
    )
    ids = np.insert(ids, np.delete(offsets, text_offsets), special_ids)
    return to_list_array(
        offsets[text_offsets] + text_offsets - np.arange(len(text_offsets)), ids
    )


def _encode_chunks(
    chunks: pa.Array,
    vocabulary: Vocabulary,
    cached_digests: pa.Array,
    cached_ids: pa.Array,
) -> np.ndarray:
    """Return the concatenated token ids of all chunks, encoding only the cache misses."""
    indices = np.array(pc.index_in(_hash_chunks(chunks), cached_digests).fill_null(-1))
    misses = np.flatnonzero(indices < 0)
    indices[misses] = len(cached_ids) + np.arange(len(misses))
    packed = pa.concat_arrays(
        [cached_ids, _packed_ids(chunks.take(misses), vocabulary)]
    ).take(indices)
    return Texts.of(packed).data.view(vocabulary.id_type)


def _repair_chunk_boundaries(
    segments: Texts,
    chunk_offsets: np.ndarray,
    initial_ids: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray]:
    """Re-encode around chunk boundaries and return the corrected token ids with their per-segment offsets.

    Positions count non-space bytes only, and each token is stored at its last position. Words are matched
    statelessly from left to right, so changes cannot propagate past a word whose tokens are unchanged.
    """
    byte_offsets = np.flatnonzero(segments.data != ord(" "))
    segment_bounds = np.searchsorted(byte_offsets, segments.offsets)
    token_at = _laid_out(initial_ids, vocabulary)
    ends_word = np.append(vocabulary.ends_word, False)
    pending_bounds = np.setdiff1d(
        np.searchsorted(byte_offsets, chunk_offsets), segment_bounds
    )
    radius = 2
    while len(pending_bounds):
        word_bounds = np.append(0, np.flatnonzero(ends_word[token_at]) + 1)
        word_indices = np.searchsorted(word_bounds, pending_bounds)
        segment_indices = np.searchsorted(segment_bounds, pending_bounds)
        starts, ends = merge_spans(
            np.maximum(
                word_bounds.take(word_indices - radius, mode="clip"),
                segment_bounds[segment_indices - 1],
            ),
            np.minimum(
                word_bounds.take(word_indices + radius, mode="clip"),
                segment_bounds[segment_indices],
            ),
            touching=False,
        )
        windows = segments.cut(
            byte_offsets[starts], byte_offsets[ends - 1] + 1 - byte_offsets[starts]
        )
        ids = (
            vocabulary.encode(windows.to_arrow().cast(pa.string()).to_pylist())
            .flatten()
            .to_numpy()
        )
        positions = concat_ranges(starts, ends - starts)
        reencoded = _laid_out(ids, vocabulary)
        changed_words = np.searchsorted(
            word_bounds, positions[token_at[positions] != reencoded], "right"
        )
        changed_words = changed_words[run_start_mask(changed_words)]
        token_at[positions] = reencoded
        unstable_bounds = np.append(
            np.intersect1d(starts, word_bounds[changed_words - 1]),
            np.intersect1d(ends, word_bounds[changed_words]),
        )
        pending_bounds = np.setdiff1d(unstable_bounds, segment_bounds)
        radius = radius * 2
    positions = np.flatnonzero(token_at >= 0)
    return token_at[positions], np.searchsorted(positions, segment_bounds)


def _laid_out(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Expand token ids to one entry per byte: the id at each token's last byte, and -1 elsewhere."""
    offsets = lengths_to_offsets(vocabulary.token_bytes[ids])
    token_at = np.full(offsets[-1], -1, np.int32)
    token_at[offsets[1:] - 1] = ids
    return token_at
