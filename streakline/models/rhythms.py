"""Cluster zone pairs by their hour-of-day trip distribution."""

import operator

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.functions import clock
from streakline.operators.trips import pair_columns
from streakline.schema import DROPOFF, PAIR_KEYS
from streakline.storage.scratch import materialize

_HOURS = list(range(clock.HOURS_PER_DAY))


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Build an hourly drop-off ``profile`` per non-null zone pair with at least ``min_trips``."""
    dropoff_hours = trips.select(
        *pair_columns(), F.hour(DROPOFF).alias("hour")
    ).dropna()
    counts = dropoff_hours.groupBy(*PAIR_KEYS).pivot("hour", _HOURS).count().fillna(0)
    peak_hour = F.array_position("by_hour", F.array_max("by_hour")) - 1
    return (
        counts.select(*PAIR_KEYS, F.array(*map(str, _HOURS)).alias("by_hour"))
        .withColumn(
            "trip_rows", F.aggregate("by_hour", F.lit(0).cast("bigint"), operator.add)
        )
        .where(F.col("trip_rows") >= min_trips)
        .select(
            *PAIR_KEYS,
            "trip_rows",
            peak_hour.cast("int").alias("peak_hour"),
            F.transform("by_hour", lambda count: count / F.col("trip_rows")).alias(
                "profile"
            ),
        )
    )


def cluster_pairs_by_time_profile(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``cluster_no`` and ``centre_distance`` to each pair with enough trips."""
    profiles = materialize(build_hourly_profiles(trips, min_trips))
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_no", F.lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector(F.col("profile")))
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_no"
        )
        clustered = kmeans.fit(features).transform(features)

    # K-means stops just short of convergence, so recompute centroids from the final assignments.
    centroid = F.array(*(F.avg(F.get("profile", hour)) for hour in _HOURS))
    centroids = clustered.groupBy("cluster_no").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda fraction, mean: (fraction - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), operator.add))
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        *PAIR_KEYS,
        "trip_rows",
        "peak_hour",
        "cluster_no",
        distance.alias("centre_distance"),
    )
