"""Cluster projects into peer groups, so metric changes can be compared across similar projects."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DURATION_COL, PROJECT_COL, REJECTIONS_COL, SUBMISSIONS_COL
from weekbeat.plans.models.rows import filter_plausible_rows
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize, resolve_output_dir

FEATURES = ("log_submissions", "log_minutes", "rejection_rate")


def profile_projects(facts: DataFrame) -> DataFrame:
    """Compute each project's log submission count, log mean duration and rejection rate."""
    by_project = (
        filter_plausible_rows(facts)
        .filter(F.isnotnull(PROJECT_COL))
        .groupBy(PROJECT_COL)
    )
    return by_project.agg(
        F.ln(F.sum(SUBMISSIONS_COL)).alias("log_submissions"),
        F.ln(F.avg(DURATION_COL)).alias("log_minutes"),
        (F.sum(REJECTIONS_COL) / F.sum(SUBMISSIONS_COL)).alias("rejection_rate"),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster`` column, standardizing the features so each has equal weight."""
    profiles = materialize(profiles)
    stats = profiles.agg(
        F.count("*").alias("projects"),
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        ),
    ).first()
    if not stats.projects:
        return profiles.withColumn("cluster", F.lit(0))
    standardized = (
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats[1:])
    )
    vectorized = profiles.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    )
    return kmeans.fit(vectorized).transform(vectorized).drop("features")


def project_peer_clusters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster projects into five peer groups and write the centroids to ``cluster_centres``."""
    projects = cluster_profiles(profile_projects(read_facts(spark, data_dir)))
    centroids = projects.groupBy("cluster").agg(
        F.count("*").alias("projects"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    write_dataset(centroids, resolve_output_dir(spark, output_dir), "cluster_centres")
    return projects
