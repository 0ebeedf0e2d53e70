"""Cluster users by their session, search, hotel view and booking counts."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import count_events_of_type
from staylens.schema import BOOKING, HOTEL_VIEW, SEARCH
from staylens.sources import tables
from staylens.workspace import materialize

_FEATURE_COLUMNS = ("sessions", "searches", "hotel_views", "bookings")
_MAX_ITERATIONS = 300
_MAX_INITIALIZATIONS = 20


def segment_users(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's activity counts and ``segment``, numbered from least to most active.

    K-means runs on log-scaled counts so that a shared account cannot dominate. Users with identical counts are
    aggregated into one weighted point, which keeps iterations cheap regardless of the number of users.
    """
    users = materialize(
        events.where(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            count_events_of_type(SEARCH).alias("searches"),
            count_events_of_type(HOTEL_VIEW).alias("hotel_views"),
            count_events_of_type(BOOKING).alias("bookings"),
        )
    )
    features = array_to_vector(F.array(*(F.log1p(name) for name in _FEATURE_COLUMNS)))
    points = materialize(users.groupBy(*_FEATURE_COLUMNS).count()).withColumn(
        "features", features
    )
    num_points = points.count()
    if num_points < 2:
        return users.withColumn("segment", F.lit(0))

    model = _fit(points, min(num_segments, num_points))
    segment_by_cluster = np.argsort(
        np.argsort([centroid.sum() for centroid in model.clusterCenters()])
    ).tolist()
    predictions = model.transform(users.withColumn("features", features))
    return predictions.select(
        *users.columns, F.lit(segment_by_cluster)[F.col("prediction")].alias("segment")
    )


def _fit(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with random initialisation in the rare case of an empty cluster."""
    for seed in range(_MAX_INITIALIZATIONS):
        init_mode = "random" if seed else "k-means||"
        estimator = KMeans(
            k=num_clusters,
            weightCol="count",
            initMode=init_mode,
            tol=0,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
        )
        model = estimator.fit(points)
        if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
            break
    return model


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to four segments by their session, search, hotel view and booking counts."""
    return segment_users(tables.raw_events(spark, data_dir))
