"""Cluster products by their aspect-level sentiment."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.literals import sql_string
from earshot.sources.scratch import checkpoint

MAX_ATTEMPTS = 20


def cluster_products(
    aspect_df: DataFrame, aspects: Collection[str], num_clusters: int = 5
) -> DataFrame:
    """Cluster product aspect profiles with k-means, returning each product's cluster and distance to its centroid.

    A profile holds the product's mean sentiment for each aspect, or 0 where the aspect is missing. The result has
    ``num_clusters`` non-empty clusters, or one per distinct profile if there are fewer distinct profiles.
    """
    feature_exprs = [
        f"sum(if(aspect = {sql_string(name)}, avg_compound, 0D))"
        for name in sorted(aspects)
    ]
    products = checkpoint(
        aspect_df.groupBy("product_name").agg(
            F.expr("int(count(*)) AS aspect_count"),
            F.expr(
                f"cast(array({', '.join(feature_exprs)}) AS array<double>) AS profile"
            ),
        )
    )
    clustered = _assign_clusters(products, num_clusters)
    mean_profile = F.array(
        *[F.expr(f"avg(profile[{i}])") for i in range(len(aspects))]
    ).cast("array<double>")
    centroids = clustered.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    squared_diffs = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    return clustered.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "product_name",
        "aspect_count",
        "cluster_no",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def _assign_clusters(products: DataFrame, num_clusters: int) -> DataFrame:
    distinct_profiles = checkpoint(
        products.select("profile").distinct().limit(num_clusters + 1)
    )
    if distinct_profiles.count() <= num_clusters:
        cluster_ids = distinct_profiles.selectExpr(
            "profile", "row_number() OVER (ORDER BY profile) - 1 AS cluster_no"
        )
        return products.join(F.broadcast(cluster_ids), "profile")

    features_df = products.withColumn("features", array_to_vector("profile"))
    # K-means can produce an empty cluster, so retry with a different initialisation until none is empty.
    for seed in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            tol=2e-3,
            predictionCol="cluster_no",
        )
        model = kmeans.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"no start of k-means gave {num_clusters} clusters")
