"""Split a corpus into passages that can be indexed independently without missing a duplicate window.

The anchor of a byte window is its substring with the minimum hash (winnowing: Schleimer, Wilkerson
and Aiken, 2003), and a passage is a run of windows with the same anchor. Identical windows have identical
anchors, so partitioning by anchor co-locates them. A passage whose anchor occurs in no other document has
no cross-document duplicate and is never shuffled. Hash collisions only add false-positive candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    sequence,
    sort_array,
    substring,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    Texts,
    run_start_mask,
    doubling_steps,
    mix,
    offsets_to_run_ids,
    concat_ranges,
    rolling_hashes,
    run_offsets,
)
from tallyhouse.llm.tasks import map_batches, map_groups, iter_slices
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch

# Bytes of text whose anchors a task compares at a time, both before and after the shuffle.
BUCKET_TEXT_BYTES = 8 << 20
# Approximate maximum windows per passage when an anchor repeats at every position, as in a long line of dashes.
PERIODIC_WINDOWS = 512
PASSAGES_PER_BATCH = 1 << 14

# A span (the `cut` column) packs a passage's start, relative anchor offset and window count into one integer.
_FIELD_BITS = 16
MAX_WINDOW = (1 << _FIELD_BITS) - 1
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("doc_id", "<i8"), ("cut", "<i8")])


def find_shared_passages(
    texts: DataFrame, window: int, max_variants: int, scratch: Scratch
) -> DataFrame:
    """Return each `passage` that may contain a duplicate, with its `doc_id`, `text_hash`, `start` and `anchor`.

    `texts` must also have `text` and `n_bytes`. Each anchor has at most `max_variants` distinct passages.
    """
    anchor_bytes = max(window * 2 // 5, 1)
    spans = scratch.materialize(_find_shared_spans(texts, window, anchor_bytes))
    extracted = map_batches(
        texts.join(spans, "doc_id"),
        partial(_extract_passages, window=window),
        "doc_id long, text_hash int, start int, anchor_at int, passage binary",
    )
    anchor = xxhash64(substring("passage", col("anchor_at") + 1, anchor_bytes))
    passages = scratch.materialize(
        extracted.withColumn("anchor", anchor).drop("anchor_at"), replacing=spans
    )
    return _split_skewed_anchors(passages, window, max_variants, scratch)


def _find_shared_spans(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return, per document, the spans (`cuts`) of passages whose anchor also occurs in another document."""
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(total_bytes // BUCKET_TEXT_BYTES + 1, num_partitions)

    def emit_occurrences(batches):
        for batch in batches:
            for rows in iter_slices(batch["text"], BUCKET_TEXT_BYTES):
                chunk = batch[rows]
                winnowed = [
                    _winnow(chunk[sub_rows], window, anchor_bytes)
                    for sub_rows in iter_slices(chunk["text"])
                ]
                yield _partition_occurrences(
                    *map(np.concatenate, zip(*winnowed)), num_buckets
                )

    occurrences = map_batches(
        texts.select("doc_id", "text"),
        emit_occurrences,
        "bucket long, sightings binary",
    )
    shared = map_groups(
        occurrences, "bucket", _filter_shared_anchors, "doc_id long, cut long"
    )
    return (
        shared.repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("cut")).alias("cuts"))
    )


def _winnow(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, document id and packed span of every passage."""
    texts = Texts.of(batch["text"])
    hashes = rolling_hashes(texts.data, anchor_bytes)
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(window - anchor_bytes + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    window_starts = concat_ranges(
        texts.offsets[:-1], np.maximum(texts.lengths - window + 1, 0)
    )
    window_anchors = minima.astype(np.uint32)[window_starts]
    runs = run_offsets(run_start_mask(window_anchors))
    starts = window_starts[runs[:-1]]
    anchors = window_anchors[runs[:-1]]
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    hash_runs = run_offsets(run_start_mask(hashes[anchors]) | run_start_mask(rows))
    offset_in_run = starts - np.repeat(starts[hash_runs[:-1]], np.diff(hash_runs))
    is_start = (offset_in_run == 0) | run_start_mask(offset_in_run // PERIODIC_WINDOWS)
    # Don't merge periodic runs if the window count could overflow its field in the packed span.
    is_start |= window + PERIODIC_WINDOWS > MAX_WINDOW
    starts = starts[is_start]
    anchors = anchors[is_start]
    rows = rows[is_start]
    sizes = np.diff(runs[run_offsets(is_start)])
    spans = (
        (starts - texts.offsets[rows]) << _FIELD_BITS | anchors - starts
    ) << _FIELD_BITS | sizes
    return mix(hashes[anchors]), batch["doc_id"].to_numpy()[rows], spans


def _partition_occurrences(
    anchors: np.ndarray, doc_ids: np.ndarray, spans: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition anchor occurrences, returning one packed row per bucket.

    If several of these documents share an anchor, all its occurrences go to a salted bucket, so a passage found
    in every document causes no skew. One also goes to the unsalted bucket, to match occurrences from other chunks.
    """
    shared_idx, first_idx = _find_cross_document_anchors(anchors, doc_ids)
    bucket_keys = anchors >> 32
    salted_keys = bucket_keys.copy()
    salted_keys[shared_idx] += np.uint64(hash(tuple(doc_ids[:1])) % num_buckets)
    bucket_ids = (np.append(salted_keys, bucket_keys[first_idx]) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    rows = np.append(np.arange(len(anchors)), first_idx)[order]
    bucket_ids = bucket_ids[order]
    occurrences = np.rec.fromarrays(
        [anchors[rows].astype(np.uint32), doc_ids[rows], spans[rows]],
        dtype=_OCCURRENCE_DTYPE,
    )
    # Transpose into byte planes so that Spark's shuffle compression removes the many zero bytes.
    planes = (
        np.asarray(occurrences).view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize)
    )
    runs = run_offsets(run_start_mask(bucket_ids))
    packed = [planes[start:end].T.tobytes() for start, end in zip(runs, runs[1:])]
    return pa.record_batch(
        {
            "bucket": bucket_ids[runs[:-1]].astype(np.int64),
            "sightings": pa.array(packed, pa.binary()),
        }
    )


def _filter_shared_anchors(bucket: pa.RecordBatch) -> pa.RecordBatch:
    planes = [
        np.frombuffer(row.as_buffer(), np.uint8).reshape(_OCCURRENCE_DTYPE.itemsize, -1)
        for row in bucket["sightings"]
    ]
    occurrences = (
        np.ascontiguousarray(np.hstack(planes).T).view(_OCCURRENCE_DTYPE).ravel()
    )
    shared_idx, _ = _find_cross_document_anchors(
        occurrences["anchor"].copy(), occurrences["doc_id"]
    )
    return pa.record_batch(
        {
            "doc_id": occurrences["doc_id"][shared_idx],
            "cut": occurrences["cut"][shared_idx],
        }
    )


def _find_cross_document_anchors(
    anchors: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For anchors found in multiple documents, return the indices of all occurrences and of one per anchor."""
    order = np.argsort(anchors)
    runs = run_offsets(run_start_mask(anchors[order]))
    doc_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(doc_ids, runs[:-1]) < np.maximum.reduceat(
        doc_ids, runs[:-1]
    )
    return order[np.repeat(is_shared, np.diff(runs))], order[runs[:-1][is_shared]]


def _extract_passages(batches, window: int):
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            chunk = batch[rows]
            texts = Texts.of(chunk["text"])
            spans = chunk["cuts"].flatten().to_numpy()
            row_ids = offsets_to_run_ids(chunk["cuts"].offsets.to_numpy())
            starts = spans >> 2 * _FIELD_BITS
            lengths = (spans & MAX_WINDOW) + window - 1
            # Texts with duplicate ids also get each other's spans from the join, which is harmless if they are in bounds.
            valid_idx = np.flatnonzero(
                (run_start_mask(spans) | run_start_mask(row_ids))
                & (starts + lengths <= texts.lengths[row_ids])
            )
            for indices in np.array_split(
                valid_idx, 1 + len(valid_idx) // PASSAGES_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(row_ids[indices]),
                        "text_hash": chunk["text_hash"].take(row_ids[indices]),
                        "start": starts[indices].astype(np.int32),
                        "anchor_at": (
                            spans[indices] >> _FIELD_BITS & MAX_WINDOW
                        ).astype(np.int32),
                        "passage": texts.cut(
                            texts.offsets[row_ids[indices]] + starts[indices],
                            lengths[indices],
                        ).to_arrow(),
                    }
                )


def _split_skewed_anchors(
    passages: DataFrame, window: int, max_variants: int, scratch: Scratch
) -> DataFrame:
    """Split the passages of skewed anchors, e.g. at the edge of boilerplate, into windows keyed by their own hash."""
    variant_counts = passages.groupBy("anchor").agg(
        count_distinct(xxhash64("passage")).alias("variants")
    )
    skewed_anchors = scratch.materialize(
        variant_counts.where(col("variants") > max_variants).select("anchor")
    )
    if skewed_anchors.isEmpty():
        return passages
    windows = (
        lookup_join(passages, skewed_anchors, "anchor", "left_semi")
        .withColumn("skip", explode(sequence(lit(0), length("passage") - window)))
        .withColumns(
            {
                "start": expr("start + skip"),
                "passage": substring("passage", col("skip") + 1, window),
            }
        )
        .withColumn("anchor", xxhash64("passage"))
    )
    return lookup_join(passages, skewed_anchors, "anchor", "left_anti").unionByName(
        windows.drop("skip")
    )
