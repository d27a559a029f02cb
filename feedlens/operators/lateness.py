"""Which records a watermark drops: the side output of a windowed stream.

Records are taken in table (arrival) order. The watermark a record meets is the largest
timestamp among earlier records minus the delay; a record is late when the end of its
window is at or before that watermark. The running maximum is a prefix scan: rows are
range-partitioned on their arrival position into blocks, each block's maximum is combined
over earlier blocks (a table with one row per block), and a window within each block
supplies the rest, so no task sees more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ordering import BLOCK, number_in_order


def first_arrivals(messages_with_order: DataFrame) -> DataFrame:
    """One row per (partition, offset) at the place of its first copy in the table."""
    return messages_with_order.groupBy("partition", "offset").agg(
        F.min("row_order").alias("row_order"), F.first("timestamp").alias("timestamp")
    )


def watermark_met(recs: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Add ``watermark``: the largest earlier timestamp minus ``delay_seconds``."""
    numbered = number_in_order(recs, ["row_order"], "seq")
    per_block = numbered.groupBy(BLOCK).agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.withColumn("_prior_max", F.max("_block_max").over(earlier_blocks)).drop("_block_max")
    earlier_rows = Window.partitionBy(BLOCK).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.withColumn("_row_max", F.max("timestamp").over(earlier_rows))
        .join(F.broadcast(prior), BLOCK)
        .withColumn(
            "watermark",
            F.greatest("_prior_max", "_row_max") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds)),
        )
        .drop("_prior_max", "_row_max")
    )


def late_records(recs: DataFrame, size: str = "5 seconds", delay_seconds: int = 5) -> DataFrame:
    """``partition, offset, timestamp, watermark`` of records whose window had closed."""
    marked = watermark_met(recs, delay_seconds)
    return marked.where(F.window("timestamp", size).end <= F.col("watermark")).select(
        "partition", "offset", "timestamp", "watermark"
    )
