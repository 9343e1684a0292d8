"""Product recommendations using cluster-based collaborative filtering. The `taste` column holds the cluster id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    log,
    pmod,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import top_n_per_group, with_sequential_id
from tallyhouse.plans.books import open_report_tables
from tallyhouse.plans.settlement.pricing import sold_lines
from tallyhouse.sources.scratch import Scratch, materialize

NUM_CLUSTERS = 12
CLUSTERING_ITERATIONS = 5
# Pseudo-count of average clients used to smooth each cluster's purchase rates towards the global rates.
PRIOR_CLIENTS = 20
_RANKS_PER_ROW = 1024
# Cluster assignments and centroids compress so well that file size is a poor estimate of broadcast memory use.
MAX_BROADCAST_BYTES = 64 << 20
_TASTE_BYTES = 48
_CENTRE_BYTES = 56 + 8 * NUM_CLUSTERS


def cluster_clients(purchases: DataFrame, seed: int) -> DataFrame:
    """Return each client's cluster (`taste`) and `n_bought`, using spherical k-means with one dimension per product.

    Products are IDF-weighted, since those with few buyers are the most informative. Centroids are a table keyed
    by product and client vectors are rows of `purchases`, so neither is collected, regardless of catalogue size.
    """
    initial_cluster = pmod(xxhash64("client_id", lit(seed)), lit(NUM_CLUSTERS)).alias(
        "taste"
    )
    scratch = Scratch(purchases.sparkSession)
    assignments = scratch.materialize(
        purchases.select("client_id", initial_cluster).distinct()
    )
    n_clients = assignments.count()
    for _ in range(CLUSTERING_ITERATIONS):
        centroids = scratch.materialize(
            compute_centroids(purchases, assignments, n_clients)
        )
        assignments = scratch.materialize(
            assign_nearest_cluster(purchases, centroids), replacing=assignments
        )
        scratch.release(centroids)
    return assignments


def compute_centroids(
    purchases: DataFrame, assignments: DataFrame, n_clients: int
) -> DataFrame:
    """Compute each product's IDF weight (`rarity`) and its coordinate in every cluster centroid (`centre`)."""
    idf = log((n_clients + 1) / F.count("*"))
    coordinates = array(
        *(count_if(col("taste") == cluster) * idf for cluster in range(NUM_CLUSTERS))
    )
    by_product = lookup_join(
        purchases,
        _prevent_large_broadcast(assignments, n_clients * _TASTE_BYTES),
        "client_id",
    ).groupBy("product_id")
    return by_product.agg(idf.alias("rarity"), coordinates.alias("centre"))


def assign_nearest_cluster(purchases: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each client's product count (`n_bought`) and nearest cluster (`taste`) by cosine similarity."""
    norm_exprs = (
        f"sqrt(sum(pow(centre[{cluster}], 2)))" for cluster in range(NUM_CLUSTERS)
    )
    n_products, *norms = centroids.selectExpr("count(*)", *norm_exprs).first()
    # Sum scaled integers so that assignments are deterministic regardless of row order.
    scores = (
        f"sum(bigint(rarity * centre[{cluster}] * {1e9 / (norm or 1)}D))"
        for cluster, norm in enumerate(norms)
    )
    return (
        lookup_join(
            purchases,
            _prevent_large_broadcast(centroids, n_products * _CENTRE_BYTES),
            "product_id",
        )
        .groupBy("client_id")
        .agg(
            expr("count(*) AS n_bought"),
            expr(f"array({', '.join(scores)}) AS nearness"),
        )
        .selectExpr(
            "client_id",
            "n_bought",
            "array_position(nearness, array_max(nearness)) - 1 AS taste",
        )
    )


def score_products(purchases: DataFrame, assignments: DataFrame) -> DataFrame:
    """Score every product in `purchases` for each cluster as the smoothed share of its clients who bought it."""
    sizes = dict(assignments.groupBy("taste").count().collect()) or {0: 1}
    buyer_stats = (
        lookup_join(
            purchases,
            _prevent_large_broadcast(assignments, sum(sizes.values()) * _TASTE_BYTES),
            "client_id",
        )
        .groupBy("product_id")
        .agg(
            expr(f"count(*) / {sum(sizes.values())} AS overall"),
            *(
                expr(f"count_if(taste = {cluster}) AS in_{cluster}")
                for cluster in sizes
            ),
        )
    )
    score_exprs = [
        f"{cluster}, (in_{cluster} + {PRIOR_CLIENTS} * overall) / {n + PRIOR_CLIENTS}"
        for cluster, n in sizes.items()
    ]
    return buyer_stats.selectExpr(
        "product_id", f"stack({len(sizes)}, {', '.join(score_exprs)}) AS (taste, score)"
    )


def top_unpurchased_products(
    purchases: DataFrame, assignments: DataFrame, scores: DataFrame, count: int
) -> DataFrame:
    """Return the `count` highest-scoring products that each client has not purchased.

    For a client who bought n products, these are always within the top n + `count` of their cluster's
    ranking, so the result is exact without cross joining clients with the whole catalogue.
    """
    ranking = with_sequential_id(
        scores, "rank", [desc("score"), "product_id"], within=["taste"]
    )
    max_rank = f"n_bought + {count}"
    ranks = assignments.withColumn(
        "first", expr(f"explode(sequence(1, {max_rank}, {_RANKS_PER_ROW}))")
    ).selectExpr(
        "client_id",
        "taste",
        f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, {max_rank}))) AS rank",
    )
    # Spark estimates the size of `ranks` from before the explode, and would otherwise broadcast a row per purchase.
    candidates = lookup_join(ranks, ranking.hint("shuffle_hash"), ["taste", "rank"])
    unpurchased = candidates.join(
        purchases.hint("merge"), ["client_id", "product_id"], "left_anti"
    )
    top_products = top_n_per_group(
        unpurchased, "position", count, ["rank"], ["client_id"]
    )
    return top_products.select("client_id", "position", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2024-07-01",
    count: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Recommend products that each client has not yet bought, based on purchases dated before `as_of`."""
    tables = open_report_tables(spark, data_dir)
    cutoff_date = lit(as_of).cast("date")
    invoices = tables.sales().invoices.where(
        isnotnull("client_id") & (col("invoice_date") < cutoff_date)
    )
    lines = sold_lines(
        tables.lines_with_copies().where("quantity > 0"), invoices, "client_id"
    )
    purchases = materialize(lines.select("client_id", "product_id").distinct())
    assignments = cluster_clients(purchases, seed)
    return top_unpurchased_products(
        purchases, assignments, score_products(purchases, assignments), count
    )


def _prevent_large_broadcast(df: DataFrame, size: int) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast when `size` (in bytes) exceeds `MAX_BROADCAST_BYTES`."""
    return df if size <= MAX_BROADCAST_BYTES else df.hint("merge")
