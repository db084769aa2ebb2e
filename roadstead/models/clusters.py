"""K-means clustering of ports by average dwell, traffic and weather."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.functions.numbers import sample_stddev
from roadstead.functions.risk import z_score
from roadstead.operators.shaping import has_at_most_rows
from roadstead.operators.statistics import attach_global_stats
from roadstead.scratch import checkpoint

_PROFILE_FEATURES = ("mean_dwell", "log_load", "mean_weather")


def port_profiles(features: DataFrame) -> DataFrame:
    """Compute the clustering features for each port with at least one dwell measurement."""
    return (
        features.groupBy("port_id")
        .agg(
            F.avg("avg_dwell").alias("mean_dwell"),
            F.log(F.avg("vessel_count")).alias("log_load"),
            F.avg("weather_score").alias("mean_weather"),
        )
        .filter("mean_dwell IS NOT NULL")
    )


def cluster_ports(
    features: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return port profiles with a `cluster_id`. Features are standardized for equal weighting."""
    profiles = checkpoint(port_profiles(features))
    if has_at_most_rows(profiles.select(*_PROFILE_FEATURES).distinct(), 1):
        return profiles.withColumn("cluster_id", F.lit(0))
    stats = profiles.agg(
        *[F.avg(name).alias(f"{name}_mean") for name in _PROFILE_FEATURES],
        *[sample_stddev(name).alias(f"{name}_deviation") for name in _PROFILE_FEATURES],
    )
    standardized = [
        F.zeroifnull(z_score(c, f"{c}_mean", f"{c}_deviation"))
        for c in _PROFILE_FEATURES
    ]
    vectors = attach_global_stats(profiles, stats).withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    estimator = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_id"
    )
    return (
        estimator.fit(vectors)
        .transform(vectors)
        .select(*profiles.columns, "cluster_id")
    )
