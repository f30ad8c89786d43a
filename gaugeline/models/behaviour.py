"""Cluster device-days by the mean and variability of readings relative to their normal range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    hypot,
    lit,
    stddev_pop,
    struct,
)

from gaugeline.functions.measures import clamp
from gaugeline.functions.times import utc_date
from gaugeline.operators.cleaning import filter_finite_readings
from gaugeline.operators.partitioning import join_lookup
from gaugeline.schemas import SERIES_KEY
from gaugeline.sources.folders import materialize

# Clamp positions to this magnitude so that a single outlier cannot dominate a day.
MAX_POSITION = 3.0

_CLUSTER_FEATURES = ("mean_position", "spread")


def with_range_position(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``position``, the reading scaled so that its normal range maps to [-1, 1].

    Non-finite readings and readings without a valid range are dropped.
    """
    low = col("low_bound").cast("double")
    high = col("high_bound").cast("double")
    position = 2 * (col("measure") - low) / (high - low) - 1
    joined = join_lookup(
        filter_finite_readings(readings), ranges.filter(low < high), SERIES_KEY
    )
    return joined.withColumn("position", clamp(position, -MAX_POSITION, MAX_POSITION))


def aggregate_device_days(positions: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute ``mean_position`` and ``spread`` for device-days with at least ``min_readings``."""
    return (
        positions.groupBy("device_name", utc_date("timestamp_rx").alias("receive_date"))
        .agg(
            count("*").alias("readings"),
            avg("position").alias("mean_position"),
            stddev_pop("position").alias("spread"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_days(
    device_days: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add each device-day's k-means ``cluster_id`` and that cluster's centre.

    Cluster ids are assigned in ascending order of centre position.
    """
    device_days = materialize(device_days)
    centres = [(0.0, 0.0)]
    if not device_days.isEmpty():
        vectors = VectorAssembler(
            inputCols=_CLUSTER_FEATURES, outputCol="features"
        ).transform(device_days)
        kmeans = KMeans(
            k=num_clusters, initSteps=num_clusters, tol=1e-4, maxIter=300, seed=seed
        )
        centres = sorted(
            centre.tolist() for centre in kmeans.fit(vectors).clusterCenters()
        )
    candidates = [
        struct(
            hypot(col("mean_position") - position, col("spread") - spread).alias(
                "distance"
            ),
            lit(cluster_id).alias("cluster_id"),
            lit(position).alias("centre_position"),
            lit(spread).alias("centre_spread"),
        )
        for cluster_id, (position, spread) in enumerate(centres)
    ]
    nearest = device_days.withColumn("nearest", array_min(array(*candidates)))
    return nearest.select(*device_days.columns, "nearest.*").drop("distance")
