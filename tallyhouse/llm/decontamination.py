"""Detect benchmark questions and answers in a corpus using a single Aho-Corasick automaton.

The corpus and benchmark use the same normalisation: A-Z is lower-cased, and words are runs of ASCII letters, digits and
non-ASCII characters. The automaton's alphabet is the benchmark vocabulary and its patterns are all sliding windows over
the benchmark's words. Each text is scanned once without a shuffle, and matches are mapped back to character offsets in
the original. The automaton is built once and stored in flat, memory-mapped arrays shared by the workers on a machine.
"""

from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    size,
    struct,
)

from tallyhouse.llm.aho_corasick import UNKNOWN_SYMBOL, Automaton
from tallyhouse.llm.arrays import (
    KeyIndex,
    Texts,
    Words,
    merge_spans,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from tallyhouse.llm.mapped import Mapped
from tallyhouse.llm.tasks import cast_id, map_texts, text_of

MAX_BENCHMARK_BYTES = 1 << 28

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_SPAN_FIELDS = ("start", "end", "first_word", "n_words")
_SPANS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
_MATCH_SCHEMA = (
    "struct<n_words: long, item_ids: array<string>, "
    "spans: array<struct<start: long, end: long, first_word: long, n_words: long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, and the matched `item_ids` and `spans` for each input row.

    A window is `window` consecutive words from one of an item's `fields`, or the whole field if it is shorter. A span
    is a maximal run of matched words, with half-open character offsets into the original text. Item ids are sorted,
    deduplicated strings; an item with a null id still matches but is not listed. Null texts have no words, and an
    empty table produces no matches. Document ids do not affect matching, and other columns are not read.

    Building the index takes about 40 bytes of memory per byte of benchmark text in the calling process. A benchmark
    over `max_benchmark_bytes` therefore raises before it is collected; increase the limit only if memory allows.
    """
    matches_df = _with_matches(
        docs.select(cast_id(), "text"), benchmark, fields, window, max_benchmark_bytes
    )
    n_hit = aggregate(
        "found.spans.n_words", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return matches_df.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.item_ids",
        "found.spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` match, unchanged. Extra columns may have any name."""
    matches_df = _with_matches(docs, benchmark, fields, window, max_benchmark_bytes)
    return matches_df.where(size("found.spans") == 0).select("row.*")


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    max_benchmark_bytes: int,
) -> DataFrame:
    """Return each input row as a `row` struct, with its benchmark matches in `found`."""
    if window < 1:
        raise ValueError("window must be at least one word")
    text_col = explode(F.array(*map(text_of, fields))).alias("text")
    items_df = benchmark.select(col("item_id").cast("string"), text_col).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    if (
        n_bytes := items_df.agg(F.sum(item_bytes)).first()[0] or 0
    ) > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {n_bytes} bytes, more than max_benchmark_bytes"
        )
    shared_index = Mapped.send(
        docs.sparkSession, _BenchmarkIndex(items_df.toArrow().combine_chunks(), window)
    )
    matches_col = map_texts(
        partial(_scan_texts, shared=shared_index), _MATCH_SCHEMA, text_of()
    )
    return docs.select(struct("*").alias("row"), matches_col.alias("found"))


def _normalise(array: pa.Array) -> tuple[Texts, Words, pa.Array]:
    """Return the lower-cased texts, their word boundaries and a flat array of their tokens."""
    texts = Texts.of(pc.ascii_lower(array))
    words = texts.words(_IS_WORD_BYTE)
    return (
        texts,
        words,
        Texts(
            texts.data[_IS_WORD_BYTE[texts.data]], lengths_to_offsets(words.lengths)
        ).to_arrow(),
    )


class _BenchmarkIndex:
    """Index of benchmark windows: the vocabulary (`alphabet`), the `automaton` and each window's source item."""

    def __init__(self, items: pa.Table, window: int):
        _, words, tokens = _normalise(items["text"].combine_chunks())
        encoded = tokens.dictionary_encode()
        word_counts = np.diff(words.offsets)
        n_windows = np.maximum(word_counts - window + 1, word_counts > 0)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        item_rows = offsets_to_run_ids(lengths_to_offsets(n_windows))
        self._words = encoded.dictionary
        self.automaton = Automaton(
            encoded.indices.to_numpy(),
            starts,
            np.minimum(word_counts, window)[item_rows],
        )
        order = np.argsort(self.automaton.finals)
        self._finals = self.automaton.finals[order]
        self._owners = item_rows[order]
        self._item_ids = items["item_id"]

    @cached_property
    def alphabet(self) -> KeyIndex:
        return KeyIndex(self._words)

    def item_ids(self, final_states: np.ndarray) -> set[str]:
        """Return the ids of the items that have a window ending in one of `final_states`."""
        starts, ends = (
            np.searchsorted(self._finals, np.unique(final_states), side)
            for side in ("left", "right")
        )
        return set(
            self._item_ids.take(
                np.unique(self._owners[concat_ranges(starts, ends - starts)])
            )
            .drop_null()
            .to_pylist()
        )


def _scan_texts(array: pa.Array, shared: Mapped) -> pa.StructArray:
    index, (texts, words, tokens) = shared.value, _normalise(array)
    # Insert an unknown symbol after each text so that matches cannot cross document boundaries.
    positions, final_states = index.automaton.matches(
        np.insert(index.alphabet.find(tokens), words.offsets[1:], UNKNOWN_SYMBOL)
    )
    word_counts = np.diff(words.offsets)
    match_lengths = index.automaton.depths(final_states)
    text_offsets = lengths_to_offsets(word_counts + 1)
    match_offsets = np.searchsorted(positions, text_offsets)
    results = [
        {"n_words": count, "item_ids": [], "spans": []}
        for count in word_counts.tolist()
    ]
    for row in np.flatnonzero(np.diff(match_offsets)):
        result = results[row]
        match_slice = slice(match_offsets[row], match_offsets[row + 1])
        ends = positions[match_slice] - text_offsets[row] + 1
        result["spans"] = _to_original_spans(
            texts, words, row, *merge_spans(ends - match_lengths[match_slice], ends)
        )
        result["item_ids"] = sorted(index.item_ids(final_states[match_slice]))
    return pa.array(
        results,
        pa.struct(
            {
                "n_words": pa.int64(),
                "item_ids": pa.list_(pa.string()),
                "spans": _SPANS_TYPE,
            }
        ),
    )


def _to_original_spans(
    texts: Texts, words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> list[dict]:
    first_byte = texts.offsets[row]
    first_word = words.offsets[row]
    char_starts = first_byte + np.flatnonzero(
        texts.data[first_byte : texts.offsets[row + 1]] & 0xC0 != 0x80
    )
    char_bounds = np.searchsorted(
        char_starts,
        [words.starts[first_word + starts], words.ends[first_word + ends - 1]],
    )
    return [
        dict(zip(_SPAN_FIELDS, span))
        for span in zip(*char_bounds, starts, ends - starts)
    ]
