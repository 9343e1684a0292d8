"""Asking whether an id occurs in another table, without shuffling the rows that ask.

A plain semi join shuffles the whole rows of a large table, often only to learn that the other side was small. Here the
ids are gathered first, as one bit each in words of 64, and counted. Up to a fixed number of words are broadcast, so the
rows stay where they lie and in their order. More are joined by a shuffle. The answer is exact either way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from tallyhouse.sources.scratch import Scratch

# 32 MB of words, which hold from 2 million scattered ids to 128 million consecutive ones.
MAX_BROADCAST_WORDS = 2_000_000


class KeySet:
    """Non-null values of the integer column `key`. The set lasts as long as its `scratch`."""

    def __init__(self, words: DataFrame, key: str, scratch: Scratch):
        words = scratch.materialize(words.where("_bits != 0"))
        self._key, self._n_words = key, words.count()
        self._words = words.hint(
            "broadcast" if self._n_words <= MAX_BROADCAST_WORDS else "merge"
        )

    @classmethod
    def of(cls, rows: DataFrame, key: str, scratch: Scratch) -> "KeySet":
        return cls(
            _bits(rows, key).groupBy("_word").agg(expr("bit_or(_bit) AS _bits")),
            key,
            scratch,
        )

    @classmethod
    def in_both(
        cls, rows: DataFrame, others: DataFrame, key: str, scratch: Scratch
    ) -> "KeySet":
        return cls(
            _align_key_bitmaps(rows, others, key).selectExpr(
                "_word", "own & other AS _bits"
            ),
            key,
            scratch,
        )

    @classmethod
    def only_in(
        cls, rows: DataFrame, others: DataFrame, key: str, scratch: Scratch
    ) -> "KeySet":
        """The keys of `rows` that `others` lack."""
        return cls(
            _align_key_bitmaps(rows, others, key).selectExpr(
                "_word", "own & ~other AS _bits"
            ),
            key,
            scratch,
        )

    @classmethod
    def maybe_repeated(cls, rows: DataFrame, key: str, scratch: Scratch) -> "KeySet":
        """Every key that is on several rows. One that is on more than two brings the others of its word along."""
        even = "bit_or(_bit) ^ bit_xor(_bit)"
        only_pairs = f"count(*) = bit_count(bit_or(_bit)) + bit_count({even})"
        suspects = expr(f"if({only_pairs}, {even}, bit_or(_bit)) AS _bits")
        return cls(_bits(rows, key).groupBy("_word").agg(suspects), key, scratch)

    def keep(self, rows: DataFrame) -> DataFrame:
        """The rows whose key is in the set."""
        return self._join(rows, "left_semi") if self._n_words else rows.limit(0)

    def drop(self, rows: DataFrame) -> DataFrame:
        """The rows whose key is not in the set, or is null."""
        return self._join(rows, "left_anti") if self._n_words else rows

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column that says whether the row's key is in the set."""
        if not self._n_words:
            return rows.withColumn(name, lit(False))
        return (
            self._join(rows, "left")
            .withColumn(name, isnotnull("_bits"))
            .drop("_word", "_bits")
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        found = (_word(self._key) == col("_word")) & (
            _bit(self._key).bitwiseAND(col("_bits")) != 0
        )
        return rows.join(self._words, found, how)


def split_duplicate_candidates(
    rows: DataFrame, key: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """The rows that are surely alone with their key, and the rest, which include those without a key."""
    suspects = KeySet.maybe_repeated(rows, key, scratch)
    keyed = isnotnull(key)
    return suspects.drop(rows.where(keyed)), suspects.keep(rows).union(
        rows.where(~keyed)
    )


def deduplicate(
    rows: DataFrame, key: str, scratch: Scratch | None, whole_rows: bool = False
) -> DataFrame:
    """One row per key, or each of the distinct `whole_rows`. With a `scratch`, only keys that repeat are shuffled."""
    compared = None if whole_rows else [key]
    if scratch is None:
        return rows.dropDuplicates(compared)
    single, rest = split_duplicate_candidates(rows, key, scratch)
    return single.union(rest.dropDuplicates(compared))


def _word(key: str) -> Column:
    return expr(f"shiftright(bigint(`{key}`), 6)")


def _bit(key: str) -> Column:
    return expr(f"shiftleft(1L, int(`{key}` & 63))")


def _bits(rows: DataFrame, key: str, name: str = "_bit") -> DataFrame:
    return rows.where(isnotnull(key)).select(
        _word(key).alias("_word"), _bit(key).alias(name)
    )


def _align_key_bitmaps(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    both = _bits(rows, key, "own").unionByName(
        _bits(others, key, "other"), allowMissingColumns=True
    )
    return both.groupBy("_word").agg(
        *(expr(f"coalesce(bit_or({side}), 0) AS {side}") for side in ("own", "other"))
    )
