"""Adding columns to rows with Arrow functions, naming them without clashes, and finding rows by key in place."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import ship_package

#: Bits of a key filter for each key, and 4 KB bitmaps that one has at most (16 MB in all).
_KEY_BITS, _BITMAPS = 16, 1 << 12


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def append_columns(df: DataFrame, fields: list[T.StructField],
                   function: Callable[[pa.RecordBatch], Iterable[pa.Array]]) -> DataFrame:
    """``df`` with the columns that ``function`` computes for each Arrow batch of its rows.

    ``function`` runs inside tasks, is called once per batch and returns one array per field.
    No row is added, lost or moved. Column names must be free (see ``free_name``).
    """
    ship_package(df.sparkSession)
    names = [*df.columns, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *function(batch)], names=names)
            del batch
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *fields]))


def split_by_keys(df: DataFrame, key: list[Column], keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that may have one of ``keys``, and those that certainly have none.

    ``key`` gives a row's key, with the types of the columns of ``keys``. A bitmap of the keys'
    hashes goes to every task. So a join with few of many long texts only needs to shuffle the
    first part, in which about one of ``_KEY_BITS`` other rows remains. With more keys than the
    largest bitmap suits, more of them remain. ``keys`` is read twice and should be stored.
    """
    bitmaps = min(max(1, -(-keys.count() * _KEY_BITS >> 15)), _BITMAPS)

    def slot(columns: list[Column]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(bitmaps << 15))

    at, number, bits = (free_name(df, name) for name in ("slot", "bitmap", "bits"))
    held = (keys.select(slot([F.col(c) for c in keys.columns]).alias(at))
            .select(F.shiftright(at, 15).alias(number), F.col(at).bitwiseAND(F.lit((1 << 15) - 1)).alias(at))
            .repartition(number).groupBy(number).agg(F.bitmap_construct_agg(at).alias(bits)))
    place = F.col(at).bitwiseAND(F.lit((1 << 15) - 1))
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    marked = df.withColumn(at, slot(key)).join(F.broadcast(held), F.shiftright(at, 15) == F.col(number), "left")
    return marked.where(found).select(df.columns), marked.where(~found).select(df.columns)
