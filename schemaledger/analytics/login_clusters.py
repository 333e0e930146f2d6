"""Cluster logins by DDL activity to distinguish human users from deployment and ETL accounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    hour,
    isnotnull,
)

from schemaledger.distributed.scratch import materialize, materialize_counted
from schemaledger.functions.names import login_key
from schemaledger.model import TABLE

_DAYTIME_HOURS = (7, 18)
_MAX_RESTARTS = 20


def cluster_logins(
    events: DataFrame, clusters: int = 4, min_events: int = 5
) -> DataFrame:
    """Cluster logins by their shares of create, drop, table and nighttime events."""
    features = {
        "create_share": col("operation") == "CREATE",
        "drop_share": col("operation") == "DROP",
        "table_share": col("object_type") == TABLE,
        "night_share": ~hour("change_time").between(*_DAYTIME_HOURS),
    }
    logins = materialize(
        events.filter(isnotnull("login_name"))
        .groupBy(login_key())
        .agg(
            count("*").alias("event_count"),
            *(
                (count_if(condition) / count("*")).alias(name)
                for name, condition in features.items()
            ),
        )
        .filter(col("event_count") >= min_events)
    )
    points = logins.groupBy(array(*features).alias("point")).agg(
        count("*").alias("weight")
    )
    return logins.withColumn(
        "cluster_no",
        _nearest_centroid(_fit_centroids(points, clusters), list(features)),
    )


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the sorted centroids of up to `num_clusters` non-empty clusters of distinct, weighted points."""
    points, point_count = materialize_counted(points)
    if point_count <= num_clusters:
        return sorted(row["point"] for row in points.collect())
    vectors = points.withColumn("features", array_to_vector("point"))
    for seed in range(_MAX_RESTARTS):
        # k-means|| can initialize too few centroids on small inputs; random initialization cannot.
        init_mode = "random" if seed else "k-means||"
        k_means = KMeans(
            k=num_clusters,
            weightCol="weight",
            initMode=init_mode,
            seed=seed,
            maxIter=1000,
        )
        model = k_means.fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_RESTARTS} starts"
    )


def _nearest_centroid(
    centroids: list[list[float]], feature_columns: list[str]
) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - value) ** 2 for name, value in zip(feature_columns, centroid)
        )

    distances = array(*map(squared_distance, centroids)).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
