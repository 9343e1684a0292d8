"""Small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi nu pe ra si to vu ze an el ir os ut".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12345 !!! ...",
    "nul\x00byte and\x1cseparator\x85next\xa0line",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße e\N{COMBINING ACUTE ACCENT} 漢字かな 🙂🙂 it's we'RE",
    "a" * 3000,
    "la " * 2000,
]
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row found repeats kept lost n_words text_hash class_id ids score label _place a.b".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    words = (
        "the" if rng.random() < 0.2 else "".join(rng.choices(syllables, k=3))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10**12) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a duplicate, an ID with two texts, and null and negative IDs."""
    rng = random.Random(99)
    duplicate_row = (first_id - 1, generate_text(rng, 40))
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 50_000)], first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 2, generate_text(rng, 30)),
        (first_id - 2, generate_text(rng, 60)),
        (None, duplicate_row[1]),
        (None, None),
        (-(2**63), generate_text(rng, 20)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and any `extra_ddl` columns, plus columns that test for name collisions."""
    docs = spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_ddl and ', ' + extra_ddl}"
    )
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
