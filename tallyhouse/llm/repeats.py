"""Exact substring deduplication across documents using merged Burrows-Wheeler transforms (BWTs).

1. Split the distinct texts into passages so that identical windows share an anchor (see `passages`).
2. Deduplicate the passages, keeping the lowest `doc_id` for each, and shuffle them by anchor.
3. In each task, compute a BWT per shard and merge the results (see `burrows_wheeler`). Rows whose common
   prefix is at least one window long form an interval, and the lowest `doc_id` in it owns that window.
4. Remove the window from every other document that contains it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    length,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm import burrows_wheeler
from tallyhouse.llm.arrays import (
    Texts,
    run_start_mask,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.passages import MAX_WINDOW, find_shared_passages
from tallyhouse.llm.tasks import (
    cast_id,
    map_groups,
    map_texts,
    to_struct_array,
    text_of,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch, materialize

SHARD_SYMBOLS = 8192
PASSAGES_PER_MERGE = 640


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, max_variants: int = 8192
) -> DataFrame:
    """Find and strip substrings of at least `min_bytes` bytes that also occur in a document with a lower `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` as half-open byte
    ranges, and the `kept` bytes. Matches are computed on the original input and never cross document
    boundaries. Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. `max_variants` limits the number of passages a task
    must index together and does not affect the result. Long texts are not truncated, empty input returns
    no rows, and other columns are ignored.
    """
    repeats_df = _with_repeats(docs.select(cast_id(), "text"), min_bytes, max_variants)
    return repeats_df.select(
        "row.doc_id", "repeats.n_bytes", "repeats.spans", "repeats.kept"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, max_variants: int = 8192
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, dropping rows whose text is removed entirely.

    Partially covered characters are removed in full so the text remains valid UTF-8. Rows with null or empty
    input text are retained. All other columns are passed through, regardless of their names.
    """
    repeats_df = _with_repeats(docs, min_bytes, max_variants, whole_characters=True)
    is_unchanged = size("repeats.spans") == 0
    text = when(is_unchanged, col("row.text")).otherwise(
        col("repeats.kept").cast("string")
    )
    retained_df = repeats_df.where(is_unchanged | (length("repeats.kept") > 0))
    return retained_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_repeats(
    docs: DataFrame, window: int, max_variants: int, whole_characters: bool = False
) -> DataFrame:
    """Return each input row as a `row` struct, with its deduplication result in a `repeats` struct."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW}")
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.materialize(_deduplicate_texts(docs, window))
        passages = find_shared_passages(texts, window, max_variants, scratch)
        keys_df = scratch.materialize(
            texts.select("digest", "doc_id", "text_hash"), replacing=texts
        )
        spans_df = _find_duplicate_spans(passages, window, scratch)
        canonical_df = materialize(
            keys_df.join(spans_df, ["doc_id", "text_hash"], "left").select(
                "digest", "doc_id", "lost"
            )
        )
    rows_df = docs.select(
        cast_id().alias("own_id"), _digest(text_of()), struct("*").alias("row")
    )
    text = text_of("row.text")
    full_text_span = F.array(octet_length(text).cast("long"))
    repeats = map_texts(
        partial(_remove_spans, whole_characters=whole_characters),
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        text,
        coalesce(when(expr("own_id > doc_id"), full_text_span), "lost", F.array()),
    )
    return lookup_join(rows_df, canonical_df, "digest", "left").select(
        "row", repeats.alias("repeats")
    )


def _deduplicate_texts(docs: DataFrame, window: int) -> DataFrame:
    """Return each distinct text of at least `window` bytes with its lowest id, since later copies own no windows."""
    return (
        docs.select(cast_id(), text_of().alias("text"))
        .where(f"doc_id IS NOT NULL AND octet_length(text) >= {window}")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(
            "*",
            F.hash("text").alias("text_hash"),
            octet_length("text").alias("n_bytes"),
            _digest("text"),
        )
    )


def _digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _find_duplicate_spans(
    passages: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Collect the spans of each text that another document owns, packed as `(start << 32) + end`."""
    distinct_passages = passages.groupBy("anchor", "passage").agg(
        F.min("doc_id").alias("doc_id")
    )
    owners_df = map_groups(
        distinct_passages.withColumns(_passage_fingerprint()),
        "anchor",
        partial(_find_window_owners, window=window),
        "id_high long, id_low long, skip int, length int, owner long",
        rows=PASSAGES_PER_MERGE,
    )
    occurrences_df = passages.withColumns(_passage_fingerprint()).drop(
        "anchor", "passage"
    )
    duplicates_df = lookup_join(
        occurrences_df, scratch.materialize(owners_df), list(_passage_fingerprint())
    ).where("owner < doc_id")
    key_cols = ("doc_id", "text_hash")
    spans_df = duplicates_df.selectExpr(
        *key_cols, "shiftleft(bigint(start + skip), 32) + start + skip + length AS span"
    )
    # A text's spans are spread across all tasks, so map-side aggregation before the shuffle would not help.
    return (
        spans_df.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(collect_list("span").alias("lost"))
    )


def _passage_fingerprint() -> dict[str, Column]:
    """Return the columns of a 128-bit fingerprint, used as a join key in place of the passage bytes."""
    return {"id_high": xxhash64("passage"), "id_low": xxhash64("anchor", "passage")}


def _find_window_owners(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split each passage into spans of consecutive windows owned by the same document."""
    symbols, offsets = burrows_wheeler.add_terminators(Texts.of(batch["passage"]))
    shard_offsets = offsets[run_offsets(run_start_mask(offsets[:-1] // SHARD_SYMBOLS))]
    transforms, suffix_arrays = zip(
        *(
            burrows_wheeler.transform(symbols[a:b])
            for a, b in zip(shard_offsets, shard_offsets[1:])
        )
    )
    merged = burrows_wheeler.merge(transforms, window)

    passage_ids = offsets_to_run_ids(offsets)
    owner_ids = batch["doc_id"].to_numpy()[passage_ids]
    is_interval_start = merged.common < window
    duplicate_rows = np.flatnonzero(
        ~(is_interval_start & np.append(is_interval_start[1:], True))
    )
    positions = np.concatenate(
        [starts + offset for starts, offset in zip(suffix_arrays, shard_offsets)]
    )[merged.interleave[duplicate_rows]]
    intervals = run_offsets(is_interval_start[duplicate_rows])
    owner_ids[positions] = np.repeat(
        np.minimum.reduceat(owner_ids[positions], intervals[:-1]), np.diff(intervals)
    )

    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - window)
    span_offsets = run_offsets(
        run_start_mask(passage_ids[window_starts])
        | run_start_mask(owner_ids[window_starts])
    )
    starts = window_starts[span_offsets[:-1]]
    rows = passage_ids[starts]
    return pa.record_batch(
        {
            "id_high": batch["id_high"].take(rows),
            "id_low": batch["id_low"].take(rows),
            "skip": (starts - offsets[rows]).astype(np.int32),
            "length": (np.diff(span_offsets) + window - 1).astype(np.int32),
            "owner": owner_ids[starts],
        }
    )


def _remove_spans(
    array: pa.Array, lost: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    texts = Texts.of(array)
    packed_spans = lost.flatten().to_numpy()
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = lengths_to_offsets(texts.lengths + 1)
    base_offsets = padded_offsets[offsets_to_run_ids(lost.offsets.to_numpy())]
    starts, ends = merge_spans(
        base_offsets + (packed_spans >> 32), base_offsets + (packed_spans & 0xFFFFFFFF)
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = offsets_to_run_ids(span_offsets)

    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(starts - rows, ends - starts)] = False
    if whole_characters:
        continuation_positions = np.flatnonzero(texts.data & 0xC0 == 0x80)
        for _ in range(3):
            split_positions = continuation_positions[
                keep_mask[continuation_positions]
                != keep_mask[continuation_positions - 1]
            ]
            keep_mask[split_positions] = keep_mask[split_positions - 1] = False
    output_offsets = texts.offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), texts.offsets
    )
    return to_struct_array(
        n_bytes=texts.lengths,
        spans=to_list_array(
            span_offsets,
            to_struct_array(
                start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
            ),
        ),
        kept=Texts(texts.data[keep_mask], output_offsets).to_arrow(),
    )
