"""Connected components of links between rows, without gathering them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import run_folder


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node to its smallest one."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    side = both.where("b > a") if larger else both.where("b < a")
    least = (both if larger else side).groupBy("a").agg(F.min("b").alias("m"))
    tied = side.join(least, "a").select(F.col("b").alias("x"), F.least("m", "a").alias("m"), "a")
    rows = tied.select("x", "m")
    if not larger:
        rows = rows.union(least.select(F.col("a"), "m"))
    return rows.where("x <> m").select(F.col("x").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``label``, the smallest node that links reach, for every linked node.

    Alternates two star steps until each component is one star. Every round is a few joins
    of the links with their minima and is written to the shared folder, so lineage stays
    short. Nodes that only link to themselves, and null nodes, have no row.
    """
    spark = links.sparkSession
    store = run_folder(spark, "components")
    links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct().write.parquet(f"{store}/0")
    edges, before, step = spark.read.parquet(f"{store}/0"), None, 0
    while True:
        step += 1
        _stars(_stars(edges, larger=True), larger=False).write.parquet(f"{store}/{step}")
        edges = spark.read.parquet(f"{store}/{step}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            labels = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
            return labels.union(edges.select("b", "b").distinct())
        before = state
