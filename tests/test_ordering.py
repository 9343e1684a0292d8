"""Check that distributed numbering matches plain window functions across many range partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, row_number

from tallyhouse.operators.ordering import (
    with_sequential_id,
    with_rank,
    with_running_totals,
)
from tallyhouse.operators.sampling import stratified_sample
from tests.compare import rows

ORDER = ("score", "id")


@pytest.fixture
def scored(spark, at_scale):
    """Return a skewed DataFrame with one dominant group, a null group and tied scores."""
    group_expr = "if(id % 10 < 7, 0, nullif(id % 10, 9)) AS g"
    return spark.range(0, 20_000, 1, 5).selectExpr(
        "id", group_expr, "id * 7 % 3001 AS score"
    )


def test_sequential_id_respects_order_start_and_step(scored):
    expected_df = scored.withColumn(
        "n", row_number().over(Window.orderBy(*ORDER)) * 5 + 95
    )
    assert rows(with_sequential_id(scored, "n", ORDER, start=100, step=5)) == rows(
        expected_df
    )


def test_sequential_id_restarts_in_each_group(scored):
    expected_df = scored.withColumn(
        "n", row_number().over(Window.partitionBy("g").orderBy(*ORDER))
    )
    assert rows(with_sequential_id(scored, "n", ORDER, within=["g"])) == rows(
        expected_df
    )


def test_sequential_id_without_ordering_has_no_gaps(scored):
    assert rows(with_sequential_id(scored.where("g = 7"), "n"), "n") == [
        (n,) for n in range(1, 2001)
    ]


def test_running_totals(scored):
    expected_df = scored.withColumn(
        "total", F.sum("score").over(Window.partitionBy("g").orderBy(*ORDER))
    )
    assert rows(
        with_running_totals(scored, {"total": col("score")}, ORDER, ["g"])
    ) == rows(expected_df)


def test_ties_share_a_rank(scored):
    expected_df = scored.withColumn(
        "r", rank().over(Window.partitionBy("g").orderBy(desc("score")))
    )
    assert rows(with_rank(scored, "r", "score", ["g"])) == rows(expected_df)


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(scored):
    sample_df = stratified_sample(scored, "id", ["g"], one_in=30, seed=1)
    sizes = rows(sample_df.groupBy("g", "stratum_size").count())
    assert sizes == [(None, 2000, 67), (0, 14_000, 467), (7, 2000, 67), (8, 2000, 67)]
    assert rows(
        stratified_sample(scored.repartition(3), "id", ["g"], one_in=30, seed=1)
    ) == rows(sample_df)
    assert rows(stratified_sample(scored, "id", ["g"], one_in=30, seed=2)) != rows(
        sample_df
    )
