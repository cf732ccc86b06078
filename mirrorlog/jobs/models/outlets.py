"""Cluster outlets by their bill line change patterns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_pop,
    struct,
)

from mirrorlog.functions.envelope import AFTER_UPDATE, has_operation, is_delete
from mirrorlog.jobs.chain import LINES, ChainDataset
from mirrorlog.operators.frames import filter_not_null
from mirrorlog.operators.latest import deduplicate_changes
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.session import map_concurrently

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def compute_change_features(changes: DataFrame) -> DataFrame:
    """Compute each outlet's fraction of updates, fraction of deletes and mean changes per line."""
    change_count = count("*")
    return (
        deduplicate_changes(
            filter_not_null(changes, ["workstation_id"]), "workstation_id", "pr_key"
        )
        .groupBy("workstation_id")
        .agg(
            (count_if(has_operation(AFTER_UPDATE)) / change_count).alias(
                "update_share"
            ),
            (count_if(is_delete()) / change_count).alias("delete_share"),
            (change_count / count_distinct("pr_key")).alias("changes_per_line"),
        )
    )


def _add_scaled_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the standardised features as the array `point`. A constant feature becomes 0."""
    stats = df.agg(*(struct(avg(name), stddev_pop(name)) for name in features)).first()
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return df.withColumn("point", array(*scaled))


def assign_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add a zero-based `cluster_id` using k-means. With too few distinct points, each gets its own cluster."""
    points = _add_scaled_features(ScratchStore(df.sparkSession).save(df), features)
    distinct_points = sorted(
        point for (point,) in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        centroids = lit(distinct_points).cast("array<array<double>>")
        return points.withColumn(
            "cluster_id", array_position(centroids, col("point")).cast("int") - 1
        ).drop("point")

    vectors = points.withColumn("features", array_to_vector(col("point")))
    models = map_concurrently(
        df.sparkSession,
        lambda seed: KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
        ).fit(vectors),
        _SEEDS,
    )
    best_model = min(
        models,
        key=lambda model: (0 in model.summary.clusterSizes, model.summary.trainingCost),
    )
    return best_model.transform(vectors).drop("point", "features")


def outlet_change_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Return each outlet's bill line change features and cluster assignment."""
    outlet_features = compute_change_features(
        ChainDataset(spark, data_dir).changes(LINES)
    )
    return assign_clusters(
        outlet_features,
        ["update_share", "delete_share", "changes_per_line"],
        num_clusters,
    )
