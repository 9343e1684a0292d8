"""Heuristic quality rules: a table of thresholds compiled into one projection of built-in functions.

The rules follow those published for the Gopher corpus (Rae et al., 2021). They need no shuffle or UDF,
and evaluating a text of n words takes O(n log n) time.
"""

from collections.abc import Callable, Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.tasks import cast_id, text_of

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())


class Rule(NamedTuple):
    """Bounds on the `count` column, or its ratio to the `per` column, for texts of at least `from_words` words."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def broken(self) -> Column:
        """Return whether the rule is violated. Uses integer arithmetic, so 0/0 and ratios exactly on a bound pass."""
        count = col(self.count)
        total = col(self.per) if self.per else lit(1)
        out_of_bounds = lit(False)
        for bound, sign in ((self.at_least, -1), (self.at_most, 1)):
            if bound is not None:
                ratio = Fraction(bound).limit_denominator()
                out_of_bounds |= (
                    count * ratio.denominator - total * ratio.numerator
                ) * sign > 0
        return out_of_bounds & (col("n_words") >= self.from_words)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_letters", "n_letter_words", per="n_words", at_least=0.6, from_words=25),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, from_words=50),
    Rule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3, from_words=50
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return each input row's `doc_id`, the counts available to rules, the names of its `broken_rules`, and `kept`.

    Words are delimited by ASCII whitespace, and blank lines are not counted. A null text is treated as
    empty, so all its counts are zero. Null and duplicate ids pass through without affecting the result.
    Empty input returns no rows, and other columns are not read.

    The default `stop_words` cover English, German, French and Spanish, so a good text of 50+ words in another language
    fails `few_stop_words`. For such a corpus, add its stop words or omit that rule.
    """
    return _apply_rules(docs, cast_id(), rules, stop_words)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows of `docs` that pass every rule, unchanged. Extra columns may have any name."""
    return (
        _apply_rules(docs, struct("*").alias("row"), rules, stop_words)
        .where("kept")
        .select("row.*")
    )


def _apply_rules(
    docs: DataFrame,
    passthrough: Column,
    rules: Sequence[Rule],
    stop_words: Collection[str],
) -> DataFrame:
    # `inline` computes the counts once; a filter on plain columns would recompute them for each rule.
    stats = docs.select(
        passthrough,
        inline(
            array(_let(text_of(), lambda text: _compute_text_stats(text, stop_words)))
        ),
    )
    violations = array(*(when(rule.broken(), rule.name) for rule in rules)).cast(
        "array<string>"
    )
    return stats.withColumn("broken_rules", array_compact(violations)).withColumn(
        "kept", size("broken_rules") == 0
    )


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_letter_words": regexp_count(text, lit(r"\p{L}\S*")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 1).isin("-", "*", "•")
                )
            ),
            "n_ellipsis_lines": size(
                F.filter(
                    lines, lambda line: rtrim(line).substr(-4, 4).rlike(r"(\.{3}|…)$")
                )
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            _let(_let(sort_array(entries), find_duplicate_starts), count_covered_words)
        )

    ngram_starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    return _let(
        transform(
            ngram_starts,
            lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
        ),
        count_from_ngrams,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]
