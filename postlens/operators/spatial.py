"""Spatial clustering of map points with MLlib k-means (k-means|| initialisation)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def cluster_points(points: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Points (longitude, latitude, ...) with a ``cluster`` id from k-means on degrees.

    The two-column feature vectors are persisted for the iterations; they are
    a small fraction of the posts' size.
    """
    features = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features")
    vectors = features.transform(points).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                    predictionCol="cluster").fit(vectors)
    return fitted.transform(vectors).drop("features")


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """(cluster, n, longitude, latitude, west, south, east, north) per cluster."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude"),
        F.min("longitude").alias("west"), F.min("latitude").alias("south"),
        F.max("longitude").alias("east"), F.max("latitude").alias("north"))
