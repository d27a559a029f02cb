"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` as a DataFrame; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: str | StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``folder/name.parquet`` as a stream, whether it is one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream refuses the path of a single file, but takes a pattern that matches it.
    return reader.parquet(os.path.join(folder, f"{name}.parque[t]"))


def with_row_order(df: DataFrame, col: str = "row_order") -> DataFrame:
    """Add the position of each row in table order: (file, row index within the file).

    Read from Parquet file metadata, so it is stable across reruns and needs no shuffle.
    """
    from pyspark.sql import functions as F

    return df.withColumn(col, F.struct(F.col("_metadata.file_path").alias("file"),
                                       F.col("_metadata.row_index").alias("row")))


def shuffle_tasks(table: DataFrame, per_split: int = 4, rows: int = 125_000) -> int:
    """Partitions for shuffling what comes from a stored table, so that a task's memory stays the same as it grows.

    There are ``per_split`` for each split that the table is read in, and at least one for each ``rows``
    rows: on a few cores splits grow with the table until they reach their largest size.
    """
    return max(per_split * table.rdd.getNumPartitions(), -(-table.count() // rows))


def spread(df: DataFrame, target: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``target`` partitions when its scan yields fewer.

    A small table stored as one row group is read by one task; spreading it lets the
    per-row work (JSON parsing, tokenizing) use every core. A large table already has
    at least as many splits as the cluster has cores and is returned unchanged.
    """
    target = target or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
