"""Clustering of zones by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.models.features import repartition_deterministically
from flagfall.operators.totals import count_trips
from flagfall.sources.workspace import materialize


def demand_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return `trip_count` and a `profile` of 24 hourly shares for each location with at least `min_trips` pickups."""
    hourly = count_trips(
        trips.filter("pu_location_id IS NOT NULL"),
        "pu_location_id",
        F.hour("pickup_ts").alias("hour"),
    )
    return (
        hourly.groupBy("pu_location_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(hour, trip_count))) AS by_hour"
            ),
            F.sum("trip_count").alias("trip_count"),
        )
        .filter(F.col("trip_count") >= min_trips)
        .selectExpr(
            "pu_location_id",
            "trip_count",
            "transform(sequence(0, 23), hour -> coalesce(by_hour[hour] / trip_count, 0D)) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, restarts: int = 3) -> DataFrame:
    """Group `demand_profiles` into `k` clusters with k-means, keeping the lowest-cost of `restarts` seeded runs.

    Each cluster is identified by its smallest location id. `k` is capped at the number of distinct profiles.
    """
    materialized = materialize(profiles)
    row_count, distinct_count = materialized.selectExpr(
        "count(*)", "count(DISTINCT profile)"
    ).first()
    profiles = repartition_deterministically(materialized, row_count).withColumn(
        "features", array_to_vector("profile")
    )
    k = min(k, distinct_count)
    if k < 2:
        cluster_id = (
            profiles.selectExpr("min(pu_location_id)").scalar().alias("cluster_id")
        )
        return profiles.select(
            "pu_location_id",
            "trip_count",
            cluster_id,
            F.lit(0.0).alias("centre_distance"),
        )
    kmeans = KMeans(k=k, predictionCol="cluster", initSteps=k, tol=0.0, maxIter=1000)
    candidates = (kmeans.fit(profiles, {kmeans.seed: seed}) for seed in range(restarts))
    model = min(
        candidates, key=lambda candidate: round(candidate.summary.trainingCost, 9)
    )

    centres = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centre.tolist())})"
        for centre in model.clusterCenters()
    )
    squares = f"zip_with(profile, array({centres})[cluster], (a, b) -> pow(a - b, 2))"
    predictions = model.transform(profiles)
    cluster_ids = predictions.groupBy("cluster").agg(
        F.min("pu_location_id").alias("cluster_id")
    )
    return predictions.join(cluster_ids, "cluster").selectExpr(
        "pu_location_id",
        "trip_count",
        "cluster_id",
        f"sqrt(reduce({squares}, 0D, (a, b) -> a + b)) AS centre_distance",
    )
