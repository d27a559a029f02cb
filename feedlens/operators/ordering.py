"""Order-dependent numbering and running counts that scale out.

A global ``row_number()`` without ``partitionBy`` moves every row into one task. Here
rows are range-partitioned on a unique ordering key instead (range bounds split even a
hot timestamp), numbered within each block, and shifted by the sizes of the earlier
blocks. Only the block-size table, one row per block, is broadcast; its size is the
partition count chosen here, not the data size.

Running counts per key (for example, how many earlier items contain a term) use the same
blocks as a second level, so a term present in a third of all items is still spread over
every block instead of one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import shuffle_partitions, state_root

BLOCK = "seq_block"


def number_in_order(df: DataFrame, order_by: Sequence[str | Column], seq_col: str = "seq",
                    blocks: int | None = None) -> DataFrame:
    """Add ``seq`` = 1, 2, ... in ascending ``order_by`` (which must be unique per row).

    Also adds ``seq_block``: rows of one block hold a contiguous ``seq`` range, and blocks
    rise with ``seq``. The numbered rows are checkpointed into the shared state folder, so
    the block sizes and the numbers come from the very same materialized rows even when
    executors are lost and tasks rerun.
    """
    spark = df.sparkSession
    state_root(spark)
    n_blocks = blocks or shuffle_partitions(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (
        df.repartitionByRange(n_blocks, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(BLOCK, F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id"))
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        tagged.join(F.broadcast(starts.select(BLOCK, "_start", "_first_id")), BLOCK)
        .withColumn(seq_col, (F.col("_start") + F.col("_row_id") - F.col("_first_id") + 1).cast("bigint"))
        .drop("_start", "_first_id", "_row_id")
    )


def running_count(df: DataFrame, key: Sequence[str], order_col: str = "seq", block_col: str = BLOCK,
                  out_col: str = "running") -> DataFrame:
    """Per ``key``, the number of rows with ``order_col`` at or before this row's.

    ``order_col`` must be unique within a key, and ``block_col`` must rise with it. The
    count is the rows of earlier blocks of the key (a small per-(key, block) table) plus
    the row's rank within its (key, block).
    """
    key = list(key)
    per_block = df.groupBy(*key, block_col).agg(F.count(F.lit(1)).alias("_in_block"))
    before = Window.partitionBy(*key).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("_before", F.coalesce(F.sum("_in_block").over(before), F.lit(0))).drop("_in_block")
    within = Window.partitionBy(*key, block_col).orderBy(order_col)
    return (
        df.withColumn("_rank", F.row_number().over(within))
        .join(per_block, [*key, block_col])
        .withColumn(out_col, (F.col("_before") + F.col("_rank")).cast("bigint"))
        .drop("_before", "_rank")
    )


def prefix_sum(numbered: DataFrame, value_col: str, out_col: str, order_col: str = "seq",
               block_col: str = BLOCK) -> DataFrame:
    """Running sum of ``value_col`` in ``order_col`` order, inclusive, over all rows.

    Block totals are summed over earlier blocks (one row per block, broadcast) and a
    window within each block adds the rest, so no task holds more than one block.
    """
    totals = numbered.groupBy(block_col).agg(F.sum(value_col).alias("_block_sum"))
    earlier = Window.orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.withColumn("_prior", F.coalesce(F.sum("_block_sum").over(earlier), F.lit(0))).drop("_block_sum")
    within = Window.partitionBy(block_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        numbered.withColumn("_within", F.sum(value_col).over(within))
        .join(F.broadcast(prior), block_col)
        .withColumn(out_col, (F.col("_prior") + F.col("_within")).cast("bigint"))
        .drop("_prior", "_within")
    )
