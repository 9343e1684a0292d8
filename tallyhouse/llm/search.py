"""Integer BM25 search using term-at-a-time evaluation with limited accumulators (Moffat and Zobel, 1996).

1. Each task splits its texts into size-bounded shards and builds an inverted index for each. Posting lists are
   per shard, so frequent terms do not become hot keys. Only the posting lists for query terms are retained.
2. The posting lists are aggregated into corpus statistics, which determine the query term weights.
3. Queries are broadcast in size-bounded blocks and run against every shard, rarest term first. Once the remaining
   terms cannot raise a new document to the kth-highest partial score, no more accumulators are created, and
   the candidates that can still reach that threshold are scored exactly.
4. The top-k results from all shards are merged.

Posting lists store no weights, so a full index can be persisted, queried repeatedly and extended with new documents.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Texts
from tallyhouse.llm.tasks import cast_id, map_batches, map_groups, iter_shards, text_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import top_n_per_group, with_running_totals
from tallyhouse.operators.transforms import union_all
from tallyhouse.sources.scratch import materialize_with_cleanup, materialize

# A term is a run of ASCII alphanumerics or non-ASCII characters, defined as a regex and as a UTF-8 byte lookup table.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Shards are batched until they reach this many posting lists, then searched in sequence, carrying top scores forward.
POSTING_LISTS_PER_BATCH = 50_000
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20

# The empty term is a sentinel for all terms: its postings store document lengths, and only its row has `doc_ids`.
_POSTING_LIST_SCHEMA = "shard long, term string, n_docs long, n_uses long, postings binary, doc_ids array<long>"


class Bm25(NamedTuple):
    """Integer BM25, which makes scores and ties independent of summation order. Defaults to k1 = 0.8 and b = 0.9."""

    k1_tenths: int = 8
    b_percent: int = 90

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalisation term for `impacts`. The intermediate product may exceed 64 bits."""
        relative_lengths = lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def impacts(term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency that scales a term's weight for each document, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + damping)


class Postings(NamedTuple):
    """A term's posting list in one shard: ascending row indices, their impacts and the maximum impact."""

    rows: np.ndarray
    impacts: np.ndarray
    highest: int


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top `k` documents with a positive score: `item_id`, 1-based `rank`, `doc_id` and `score`.

    `docs` needs `doc_id` and `text`, and `queries` needs `item_id` and `text`; other columns are ignored and cannot
    cause name collisions. A-Z is lower-cased and query terms are deduplicated. Ties are broken by ascending `doc_id`.

    Null or empty texts have no terms, so they never match and are excluded from corpus statistics. Empty input returns
    no rows. Duplicate rows in `docs` count as separate documents, and rows with a null `doc_id` are dropped. Queries
    that share an id, including null, are merged into one query. `shard_bytes` limits the text indexed at once and
    `block_bytes` limits the queries broadcast at once. Neither limit truncates longer texts or affects the result.
    """
    return search_index(
        build_posting_lists(docs, shard_bytes), queries, k, ranking, block_bytes
    )


def write_index(
    docs: DataFrame, location: str, extend: bool = False, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write the posting lists for all terms to Parquet and return the full index for `search_index`.

    `location` must not exist unless `extend` is set, in which case the documents are appended as new shards without
    rewriting existing posting lists. A document that is already indexed counts as a duplicate row. Concurrent
    writers are not supported. `docs` is handled as in `search`, and empty input adds nothing.
    """
    spark = docs.sparkSession
    lists = build_posting_lists(docs, shard_bytes)
    if extend:
        max_shard_id = (
            spark.read.schema(_POSTING_LIST_SCHEMA)
            .parquet(location)
            .agg(F.max("shard"))
            .first()[0]
            or 0
        )
        lists = lists.withColumn("shard", col("shard") + (max_shard_id + 1))
    lists.write.parquet(location, mode="append" if extend else "error")
    return spark.read.schema(_POSTING_LIST_SCHEMA).parquet(location)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the same results as `search` from a prebuilt `index`, without reading the document texts."""
    if k < 1:
        raise ValueError("k must be at least 1")

    def rank_documents() -> DataFrame:
        terms = _extract_query_terms(queries)
        lists = materialize(_filter_posting_lists(index, terms))
        n_docs, n_terms = (
            lists.where("term = ''").agg(F.sum("n_docs"), F.sum("n_uses")).first()
        )
        weighted_queries = materialize(
            _assign_query_blocks(
                _weight_query_terms(terms, lists, n_docs or 0), block_bytes
            )
        )
        damping = partial(ranking.damping, n_docs=n_docs, n_terms=n_terms)
        blocks = [
            block for (block,) in weighted_queries.select("block").distinct().collect()
        ] or [0]
        hits_df = union_all(
            [
                _search_block(
                    lists, weighted_queries.where(f"block = {block}"), k, damping
                )
                for block in blocks
            ]
        )
        top_k_df = top_n_per_group(
            hits_df, "rank", k, [desc("score"), "doc_id"], ["query"]
        )
        return top_k_df.join(weighted_queries, "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    return materialize_with_cleanup(index.sparkSession, rank_documents)


def build_posting_lists(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Return one row per shard and term, with `postings` holding (row index within the shard, term frequency) pairs.

    Shard assignment depends on row order within each task, so the result must be materialized before any shuffle.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in enumerate(
            iter_shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
        ):
            yield from _invert_shard(shard_id, rows)

    return map_batches(
        docs.select(cast_id(), text_of().alias("text")).where("doc_id IS NOT NULL"),
        index_partition,
        _POSTING_LIST_SCHEMA,
    )


def accumulate_scores(
    terms: Sequence[tuple[int, Postings]], n_rows: int, k: int, floor: int = 1
) -> tuple[np.ndarray, ...]:
    """Return the row indices and exact scores of top-`k` candidates that score at least `floor`.

    `terms` holds (weight, postings) pairs, rarest first. Rows that can only tie are retained for tie-breaking by id.
    """
    scores = np.zeros(n_rows, np.int64)
    max_remaining = sum(weight * postings.highest for weight, postings in terms)
    n_processed = 0
    while max_remaining >= floor:
        weight, postings = terms[n_processed]
        scores[postings.rows] += weight * postings.impacts
        max_remaining = max_remaining - weight * postings.highest
        n_processed = n_processed + 1
        floor = _update_score_threshold(floor, scores, k)
    rows = np.flatnonzero(scores >= floor - max_remaining)
    scores = scores[rows]
    for weight, postings in terms[n_processed:]:
        positions = postings.rows[:-1].searchsorted(rows)
        scores += (
            weight * postings.impacts[positions] * (postings.rows[positions] == rows)
        )
        max_remaining = max_remaining - weight * postings.highest
        floor = _update_score_threshold(floor, scores, k)
        is_candidate = scores >= floor - max_remaining
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    return rows, scores


def _update_score_threshold(floor: int, scores: np.ndarray, k: int) -> int:
    higher_scores = scores[scores > floor]
    return floor if len(higher_scores) < k else int(np.partition(higher_scores, -k)[-k])


def _invert_shard(shard_id: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, term_ids, terms = Texts.of(pc.ascii_lower(rows["text"])).coded_words(
        IS_TERM_BYTE
    )
    lengths = np.diff(words.offsets)
    doc_ids = rows["doc_id"].filter(lengths > 0)
    lengths = lengths[lengths > 0]

    def build_batch(
        terms: pa.Array,
        offsets: np.ndarray,
        doc_rows: np.ndarray,
        term_freqs: np.ndarray,
        ids: pa.Array,
    ):
        keys = {"shard": np.full(len(terms), shard_id), "term": terms}
        stats = {
            "n_docs": np.diff(offsets),
            "n_uses": arrays.sum_runs(term_freqs, offsets),
        }
        postings = arrays.pack_runs(offsets, np.column_stack([doc_rows, term_freqs]))
        return pa.record_batch({**keys, **stats, "postings": postings, "doc_ids": ids})

    if len(lengths):
        all_rows = np.arange(len(lengths))
        sentinel_offsets = np.array([0, len(lengths)])
        yield build_batch(
            pa.array([""]),
            sentinel_offsets,
            all_rows,
            lengths,
            arrays.to_list_array(sentinel_offsets, doc_ids),
        )
        pairs = np.sort(term_ids.astype(np.int64) << 32 | np.repeat(all_rows, lengths))
        pair_offsets = arrays.run_offsets(arrays.run_start_mask(pairs))
        pairs = pairs[pair_offsets[:-1]]
        null_ids = pa.nulls(len(terms), pa.list_(pa.int64()))
        offsets = arrays.run_offsets(arrays.run_start_mask(pairs >> 32))
        yield build_batch(
            terms.cast(pa.string()),
            offsets,
            pairs & 0xFFFFFFFF,
            np.diff(pair_offsets),
            null_ids,
        )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    lowercase_text = translate(
        text_of(), string.ascii_uppercase, string.ascii_lowercase
    )
    return queries.select(
        "item_id",
        explode(regexp_extract_all(lowercase_text, lit(TERM_PATTERN), 0)).alias("term"),
    ).distinct()


def _filter_posting_lists(lists: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter the posting lists to `terms` and the empty sentinel term.

    The terms are materialized so Spark knows their size and can avoid shuffling the lists when there are few terms.
    """
    required_terms = (
        terms.select("term")
        .union(lists.sparkSession.sql("SELECT '' AS term"))
        .distinct()
    )
    return lookup_join(lists, materialize(required_terms), "term", "left_semi")


def _weight_query_terms(terms: DataFrame, lists: DataFrame, n_docs: int) -> DataFrame:
    """Collect each query's terms that have a positive IDF weight, sorted rarest first."""
    weight = F.floor(1000 * log(lit(2 * n_docs + 2) / (2 * F.sum("n_docs") + 1))).alias(
        "weight"
    )
    weighted_terms = lookup_join(
        terms, lists.groupBy("term").agg(weight).where("weight > 0"), "term"
    )
    sorted_terms = sort_array(collect_list(struct("weight", "term")), asc=False)
    return weighted_terms.groupBy("item_id").agg(
        sorted_terms.alias("terms"), expr("sum(octet_length(term) + 16) AS size")
    )


def _assign_query_blocks(queries: DataFrame, block_bytes: int) -> DataFrame:
    numbered_queries = with_running_totals(
        queries, {"query": lit(1), "through": col("size")}, ["item_id"]
    )
    return numbered_queries.selectExpr(
        "item_id", "query", "terms", f"(through - size) DIV {block_bytes} AS block"
    )


def _search_block(
    lists: DataFrame, query_block: DataFrame, k: int, damping: partial
) -> DataFrame:
    queries = lists.sparkSession.sparkContext.broadcast(
        query_block.select("query", "terms").toArrow()
    )
    postings_df = _filter_posting_lists(
        lists, query_block.select(inline("terms"))
    ).select("shard", "term", "postings", "doc_ids")
    evaluate = partial(_search_shards, queries=queries, k=k, damping=damping)
    hits_df = materialize(
        map_groups(
            postings_df,
            "shard",
            evaluate,
            "query long, doc_id long, score long",
            POSTING_LISTS_PER_BATCH,
        )
    )
    queries.destroy()
    return hits_df


def _search_shards(
    lists: pa.RecordBatch, queries: Broadcast, k: int, damping: partial
) -> pa.RecordBatch:
    """Return each query's top `k` documents from a batch of complete shards."""
    query_ids = queries.value["query"].to_numpy()
    query_terms = queries.value["terms"].combine_chunks()
    weights, terms = (
        query_terms.flatten().field(name).to_pylist() for name in ("weight", "term")
    )
    spans = [
        range(*span)
        for span in pairwise(arrays.lengths_to_offsets(query_terms.value_lengths()))
    ]
    top_ids, top_scores = np.zeros((2, len(query_ids), k), np.int64)
    for start, end in pairwise(
        arrays.run_offsets(arrays.run_start_mask(lists["shard"].to_numpy()))
    ):
        doc_ids, postings = _load_shard_postings(lists[start:end], damping)
        for query, span in enumerate(spans):
            matched_terms = [
                (weights[i], postings[terms[i]]) for i in span if terms[i] in postings
            ]
            rows, scores = accumulate_scores(
                matched_terms, len(doc_ids), k, floor=max(int(top_scores[query, -1]), 1)
            )
            ids = np.append(top_ids[query], doc_ids[rows])
            scores = np.append(top_scores[query], scores)
            order = np.lexsort((ids, -scores))[:k]
            top_ids[query], top_scores[query] = ids[order], scores[order]
    hits = pa.record_batch(
        {
            "query": np.repeat(query_ids, k),
            "doc_id": top_ids.ravel(),
            "score": top_scores.ravel(),
        }
    )
    return hits.filter(top_scores.ravel() > 0)


def _load_shard_postings(
    lists: pa.RecordBatch, damping: partial
) -> tuple[np.ndarray, dict[str, Postings]]:
    """Return a shard's document ids and its postings keyed by term."""
    terms = lists["term"].to_pylist()
    offsets = Texts.of(lists["postings"]).offsets // 8
    rows, term_freqs = arrays.unpack_runs(lists["postings"]).reshape(-1, 2).T
    rows, sentinel_index = rows.astype(np.intp), terms.index("")
    impacts = Bm25.impacts(
        term_freqs,
        damping(term_freqs[offsets[sentinel_index] : offsets[sentinel_index + 1]])[
            rows
        ],
    )
    term_entries = zip(
        terms, pairwise(offsets), np.maximum.reduceat(impacts, offsets[:-1]).tolist()
    )
    postings = {
        term: Postings(rows[start:end], impacts[start:end], max_impact)
        for term, (start, end), max_impact in term_entries
    }
    return lists["doc_ids"][sentinel_index].values.to_numpy(), postings
