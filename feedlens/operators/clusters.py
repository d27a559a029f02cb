"""Headline themes: clusters of hashed TF-IDF vectors, and placing later headlines in them.

Many headlines share a vector, so the clustering works on distinct vectors with the number of
headlines that have each. Spark's k-means finds the first centres. They are then moved to the
means of their clusters until hardly any headline is closer to another cluster's mean, and a
cluster that lost all its headlines restarts at the vectors farthest from their centres.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.features import IdfModel, fit_on_titles, hashed_tf, title_vectors


def _distances(features: Column, centres: list[list[float]]) -> Column:
    """Squared distances from a vector to each centre."""
    def one(centre: list[float]) -> Column:
        gaps = [F.pow(features[i] - F.lit(x), F.lit(2.0)) for i, x in enumerate(centre)]
        return sum(gaps[1:], gaps[0])

    return F.array(*map(one, centres)).cast("array<double>")


def nearest(features: Column, centres: list[list[float]]) -> Column:
    """Number of the closest centre, the first of equally close ones."""
    distances = _distances(features, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_centres(vectors: DataFrame, k: int, seed: int = 1, slack: float = 0.001) -> list[list[float]]:
    """``k`` centres for arrays of numbers in ``features``; fewer if there are fewer distinct ones.

    The summed squared distance of all rows to the mean of their own cluster ends at most
    ``slack`` above that to the nearest mean. Each step is one aggregation to ``k`` rows.
    """
    points = vectors.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    few = [r.features for r in points.select("features").limit(k + 1).collect()]
    if len(few) <= k:
        return few
    found = KMeans(k=k, seed=seed, weightCol="weight", featuresCol="vector").fit(points.withColumn("vector", array_to_vector("features")))
    centres = [c.tolist() for c in found.clusterCenters()]
    width, weight = len(few[0]), F.col("weight")
    while True:
        placed = points.withColumn("cluster", nearest(F.col("features"), centres))
        sums = [(F.sum(F.col("features")[i] * weight) / F.sum(weight)).alias(str(i)) for i in range(width)]
        means = {r.cluster: [r[str(i)] for i in range(width)] for r in placed.groupBy("cluster").agg(*sums).collect()}
        empty = [c for c in range(k) if c not in means]
        if empty:
            far = placed.orderBy(F.array_min(_distances(F.col("features"), centres)).desc(), "features").limit(len(empty))
            means |= dict(zip(empty, (r.features for r in far.collect()), strict=True))
        moved = [means[c] for c in range(k)]
        distances = _distances(F.col("features"), moved)
        own, least = placed.agg(F.sum(weight * distances[F.col("cluster")]), F.sum(weight * F.array_min(distances))).first()
        if not empty and own <= (1 + slack) * least:
            return centres
        centres = moved


@dataclass
class HeadlineClusters:
    """Fitted bucket weights and the centres of the clusters."""

    idf: IdfModel
    centres: list[list[float]]

    def place(self, titles: DataFrame) -> DataFrame:
        """``title, cluster`` for distinct titles, seen before or not."""
        vectors = title_vectors(titles, hashed_tf(titles, self.idf.num_features), self.idf)
        return vectors.select("title", nearest(F.col("features"), self.centres).alias("cluster"))

    def save(self, folder: str) -> None:
        spark = self.idf.buckets.sparkSession
        self.idf.save(os.path.join(folder, "idf"))
        rows = list(enumerate(self.centres))
        spark.createDataFrame(rows, "cluster INT, centre ARRAY<DOUBLE>").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "centres"))

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "HeadlineClusters":
        centres = spark.read.parquet(os.path.join(folder, "centres")).orderBy("cluster").collect()
        return HeadlineClusters(IdfModel.load(spark, os.path.join(folder, "idf")), [r.centre for r in centres])


def fit_clusters(titles: DataFrame, k: int = 10) -> HeadlineClusters:
    """Cluster distinct titles; pass stored ones, as they are read several times."""
    tf, idf = fit_on_titles(titles)
    return HeadlineClusters(idf, fit_centres(title_vectors(titles, tf, idf), k))
