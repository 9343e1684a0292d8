"""Client models: entity resolution, RFM segmentation and churn prediction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    count,
    datediff,
    exp,
    expr,
    isnotnull,
    lit,
    stddev_pop,
    when,
)

from tallyhouse.functions.money import net_sum
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.matching import link_by_edit_distance, link_by_key
from tallyhouse.operators.transforms import union_all
from tallyhouse.plans.books import open_report_tables
from tallyhouse.plans.models.clustering import with_cluster
from tallyhouse.sources.scratch import materialize

CHURN_MONTHS = 6
# Features cover recency, tenure, purchase frequency and the expected purchases missed since the last invoice.
CHURN_FEATURES = (
    "log1p(recency_days)",
    "log1p(tenure_days)",
    "log(n_invoices / (tenure_days + 90))",
    "log1p(n_last_half_year)",
    "log1p(n_last_year)",
    "log1p(recency_days * n_invoices / (tenure_days - recency_days + 90))",
)


def resolve_client_identities(clients: DataFrame) -> DataFrame:
    """Group matching clients into connected components and return each client with its group's lowest id and size.

    Clients match on name and birth date, on name and postal code, or on birth date and postal code with
    a name edit distance of at most two. Case and repeated spaces are ignored, and empty names never match.
    """
    normalized_name = "regexp_replace(lower(client_name), ' +', ' ') AS name"
    clients = materialize(
        clients.selectExpr("client_id", normalized_name, "birth_date", "postal_code")
    )
    named_clients = clients.where("name != ''")
    edges = [
        link_by_key(named_clients, "client_id", ["name", "birth_date"]),
        link_by_key(named_clients, "client_id", ["name", "postal_code"]),
        link_by_edit_distance(
            named_clients,
            "client_id",
            ["birth_date", "postal_code"],
            "name",
            max_edits=2,
        ),
    ]
    components = connected_components(union_all(edges)).toDF("client_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    groups = clients.join(components, "client_id", "left").withColumn(
        "group_id", coalesce("group_id", "client_id")
    )
    return lookup_join(
        groups.select("client_id", "group_id"), group_sizes, "group_id", "left"
    ).fillna(1, "group_size")


def duplicate_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids in the client table that refer to the same person."""
    return resolve_client_identities(
        open_report_tables(spark, data_dir).table("client")
    )


def client_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster clients on log-transformed, standardised recency, frequency and monetary value (RFM)."""
    client_stats = materialize(
        open_report_tables(spark, data_dir)
        .settled("invoice_date", "client_id")
        .groupBy("client_id")
        .agg(
            F.max("invoice_date").alias("latest"),
            count("*").alias("n_invoices"),
            net_sum("total_amount").alias("net_amount"),
        )
    )
    recency = datediff(client_stats.select(F.max("latest")).scalar(), "latest")
    clients = client_stats.select(
        "client_id", recency.alias("recency_days"), "n_invoices", "net_amount"
    )

    log_features = [
        expr(f"log1p(greatest({name}, 0))")
        for name in ("recency_days", "n_invoices", "net_amount")
    ]
    moments = clients.select(
        *(array(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = clients.withColumn("features", array_to_vector(array(*scaled)))
    return with_cluster(
        features_df,
        "client_id",
        "segment",
        segments,
        seed,
        starts=3,
        maxIter=60,
        initSteps=5,
        tol=5e-3,
    ).drop("features")


def build_churn_dataset(invoices: DataFrame, day: Column) -> DataFrame:
    """Build `features` and the `lapsed` churn label for each client with an invoice before the cutoff `day`.

    Features use only invoices before the cutoff. `lapsed` means no invoice in the `CHURN_MONTHS` months from it.
    """
    days_ago = datediff(day, "invoice_date")
    observed = invoices.where(
        isnotnull("client_id") & (F.col("invoice_date") < add_months(day, CHURN_MONTHS))
    )
    return (
        observed.select("client_id", when(days_ago > 0, days_ago).alias("days_ago"))
        .groupBy("client_id")
        .agg(
            expr("min(days_ago) AS recency_days"),
            expr("max(days_ago) AS tenure_days"),
            expr("count(days_ago) AS n_invoices"),
            expr("count_if(days_ago <= 183) AS n_last_half_year"),
            expr("count_if(days_ago <= 365) AS n_last_year"),
            expr("count(*) = count(days_ago) AS lapsed"),
        )
        .where("n_invoices > 0")
        .selectExpr(
            "client_id",
            "recency_days",
            "lapsed",
            f"array({', '.join(CHURN_FEATURES)}) AS features",
        )
    )


def client_churn_risk(
    spark: SparkSession, data_dir: str, as_of: str = "2024-07-01"
) -> DataFrame:
    """Return each client's probability of making no purchase in the six months from `as_of`, with the actual outcome.

    The logistic regression is trained on a cutoff six months earlier, whose labels are known by `as_of`.
    This prevents data leakage: invoices dated on or after `as_of` never affect a prediction.
    """
    invoices = open_report_tables(spark, data_dir).sales().invoices
    cutoff_date = lit(as_of).cast("date")
    scoring_df = build_churn_dataset(invoices, cutoff_date)
    history_df = build_churn_dataset(invoices, add_months(cutoff_date, -CHURN_MONTHS))
    training_df = materialize(
        history_df.selectExpr("features", "double(lapsed) AS label")
    )

    n_examples, n_churned = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < n_churned < n_examples:
        training_vectors = training_df.withColumn(
            "features", array_to_vector(F.col("features"))
        )
        model = LogisticRegression(regParam=1 / n_examples, maxIter=50, tol=1e-5).fit(
            training_vectors
        )
        # Score with a column expression: the model references the session, which cannot always be serialised to tasks.
        terms = (
            F.col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients.toArray())
        )
        risk = 1 / (1 + exp(-sum(terms, model.intercept)))
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        risk = lit((n_churned + 1) / (n_examples + 2))
    return scoring_df.select(
        "client_id", "recency_days", "lapsed", F.round(risk, 6).alias("risk")
    )
