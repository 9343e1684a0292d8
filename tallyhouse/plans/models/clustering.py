"""K-means clustering with multiple random initialisations."""

from functools import partial
from typing import Any

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.transforms import spread
from tallyhouse.session import run_concurrently


def with_cluster(
    df: DataFrame,
    key: str,
    output_col: str,
    k: int,
    seed: int,
    starts: int,
    **params: Any
) -> DataFrame:
    """Cluster rows on their `features` vector and add the cluster id (0 to `k` - 1) as `output_col`.

    Fits `starts` models and selects the one with the fewest empty clusters, then the lowest training cost.
    Rows are first repartitioned and sorted by their unique `key`, so initialisation does not depend on
    the input's partitioning or row order. `params` are passed to MLlib's KMeans.
    """
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    training_df = spread(df.select(key, "features"), key).sortWithinPartitions(key)

    def fit(run_id: int) -> tuple[int, float, KMeansModel]:
        # The block solver fails when there are fewer distinct points than clusters.
        model = KMeans(
            k=k, solver="row", seed=seed + run_id, predictionCol=output_col, **params
        ).fit(training_df)
        n_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        return n_empty, model.summary.trainingCost, model

    runs = run_concurrently(
        df.sparkSession, *(partial(fit, run_id) for run_id in range(starts))
    )
    *_, best_model = min(runs, key=lambda run: run[:2])
    return best_model.transform(df)
