"""Cluster pickup zones by their hourly demand profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, map_from_entries, struct

from curbside.functions.conditions import all_present
from curbside.schemas import PICKUP_KEY, PICKUP_TIME
from curbside.scratch import reliable_checkpoint
from curbside.sources.dataset import read_trips

_HOURS = range(24)
_STARTS, _MOST_STARTS = 3, 30


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return each pickup key's trip count (``trips``) and 24 hourly shares (``profile``)."""
    shares = "transform(sequence(0, 23), hour -> nvl(try_element_at(by_hour, hour), 0) / trips)"
    return (
        trips.filter(all_present(PICKUP_KEY, PICKUP_TIME))
        .groupBy(PICKUP_KEY, F.hour(PICKUP_TIME).alias("hour"))
        .count()
        .groupBy(PICKUP_KEY)
        .agg(
            F.sum("count").alias("trips"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .filter(col("trips") >= min_trips)
        .selectExpr(PICKUP_KEY, "trips", f"{shares} AS profile")
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 30
) -> DataFrame:
    """Run k-means on the hourly profiles. Each cluster's ID is its lowest pickup key."""
    vectorized = build_hourly_profiles(trips, min_trips).withColumn(
        "features", array_to_vector("profile")
    )
    profiles = reliable_checkpoint(vectorized.sortWithinPartitions(PICKUP_KEY))
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters > 1:
        assignments = _fit_best_kmeans(profiles, num_clusters).transform(profiles)
    else:
        assignments = profiles.withColumn("prediction", lit(0))
    cluster_window = "OVER (PARTITION BY prediction)"
    squared_diffs = [
        f"pow(profile[{hour}] - avg(profile[{hour}]) {cluster_window}, 2)"
        for hour in _HOURS
    ]
    return assignments.selectExpr(
        PICKUP_KEY,
        "trips",
        f"min({PICKUP_KEY}) {cluster_window} AS cluster_id",
        f"sqrt({' + '.join(squared_diffs)}) AS centre_distance",
    )


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters.

    Depending on initialization, a run can reach a poor local optimum or leave a cluster empty.
    """
    valid_models = []
    for seed in range(_MOST_STARTS):
        model = KMeans(k=num_clusters, tol=0.0, maxIter=300, seed=seed).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            valid_models.append(model)
        if len(valid_models) == _STARTS:
            break
    if not valid_models:
        raise RuntimeError(f"no start gave {num_clusters} non-empty clusters")
    return min(valid_models, key=lambda model: model.summary.trainingCost)


def zone_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters, such as morning, evening and night zones."""
    return cluster_zones(read_trips(spark, data_dir))
