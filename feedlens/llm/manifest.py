"""Merkle manifest of a dataset: one digest for all rows, one per source, and proofs per row.

The rows of each source, in the order of their ids, are the leaves of a tree in which three
neighbours make a parent; the roots of the sources are in turn the leaves of one tree on top.

Trees are stored as aligned subtrees of up to 729 leaves, each an array of digests in van Emde
Boas order: a subtree is split at half its height, the top part is stored first, then the
parts below it one after the other, and each part is split the same way. Where a node lies is
computed from its depth and number alone, so a leaf and its relatives are close together
whatever the size of a cache or disk page. The roots of the subtrees are the leaves of the next
stage; eleven billion rows take four stages.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.rows import append_columns, free_name
from feedlens.operators.ordering import number_in_order
from feedlens.session import run_folder, ship_package

FANOUT = 3
#: Levels of a stored subtree below its root: room for 729 leaves.
HEIGHT = 6
_DIGEST = 32


def tree_size(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def addresses(levels: int, depth: int, number: np.ndarray) -> np.ndarray:
    """Where the nodes ``number`` of a depth lie in the array of a tree with ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(number)
    top = levels // 2
    if depth < top:
        return addresses(top, depth, number)
    bottom, below = levels - top, FANOUT ** (depth - top)
    return tree_size(top) + number // below * tree_size(bottom) + addresses(bottom, depth - top, number % below)


def _levels(total: int, height: int) -> int:
    """Levels of the stored subtrees of a tree with ``total`` leaves."""
    return next((h + 1 for h in range(height) if FANOUT ** h >= total), height + 1)


def build_subtree(digests: bytes, levels: int) -> np.ndarray:
    """All nodes above and including the leaves, an array row each; missing ones are zero."""
    nodes = np.zeros((tree_size(levels), _DIGEST), np.uint8)
    for depth in range(levels - 1, -1, -1):
        row = np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST)
        nodes[addresses(levels, depth, np.arange(len(row)))] = row
        text, run = digests.hex().encode(), 2 * _DIGEST * FANOUT
        digests = b"".join(sha256(text[a:a + run]).digest() for a in range(0, len(text), run))
    return nodes


def leaf_proofs(nodes: np.ndarray, levels: int, count: int, siblings: bytes, shape: bytes) -> list[tuple[bytes, bytes]]:
    """Of each leaf, the digests beside its way to the root and how many stand before and after.

    ``siblings`` and ``shape`` continue the way above the subtree's own root.
    """
    found = [(siblings, shape)]
    for depth in range(1, levels):
        held = -(-count // FANOUT ** (levels - 1 - depth))
        row, above, found = nodes[addresses(levels, depth, np.arange(held))].tobytes(), found, []
        for i in range(held):
            a, b = i - i % FANOUT, min(i - i % FANOUT + FANOUT, held)
            beside = row[_DIGEST * a:_DIGEST * i] + row[_DIGEST * (i + 1):_DIGEST * b]
            found.append((beside + above[i // FANOUT][0], bytes((i - a, b - i - 1)) + above[i // FANOUT][1]))
    return found


def fold(digest: bytes, siblings: bytes, shape: bytes) -> bytes:
    """The root that a leaf's digest leads to beside its siblings."""
    at = 0
    for before, after in zip(shape[::2], shape[1::2], strict=True):
        middle = at + _DIGEST * before
        end = middle + _DIGEST * after
        digest = sha256((siblings[at:middle] + digest + siblings[middle:end]).hex().encode()).digest()
        at = end
    return digest


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields: ``-`` for null, else the length in bytes, a colon and the value."""
    values = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                                     for v in values)), 256))


_NODES = "tree string, total long, block long, first long, levels int, count int, nodes binary, root binary, last boolean"


def _with_field(ddl: str, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*T.StructType.fromDDL(ddl).fields, T.StructField(name, kind)])


def _store_trees(leaves: DataFrame, folder: str, height: int) -> None:
    """Write the subtrees of trees given by tree, total (leaves), place, digest and row (kept beside the leaf)."""
    spark, held, room = leaves.sparkSession, leaves.schema["row"].dataType, FANOUT ** height

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        total, first, rows = table["total"][0].as_py(), table["place"][0].as_py(), table["row"].combine_chunks()
        levels = _levels(total, height)
        nodes = build_subtree(b"".join(table["digest"].to_pylist()), levels)
        return pa.table({"tree": table["tree"][:1], "total": [total], "block": [first // room], "first": [first],
                         "levels": pa.array([levels], pa.int32()), "count": pa.array([len(table)], pa.int32()),
                         "nodes": [nodes.tobytes()], "root": [nodes[0].tobytes()], "last": [total <= room],
                         "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)})

    schema, stage = _with_field(_NODES, "rows", T.ArrayType(held)), 0
    most = leaves.agg(F.coalesce(F.max("total"), F.lit(0))).first()[0]
    while True:
        leaves.groupBy("tree", F.floor(F.col("place") / room)).applyInArrow(
            lambda table: build(table), schema).write.parquet(f"{folder}/stage={stage}")
        if most <= room:
            return
        leaves = spark.read.parquet(f"{folder}/stage={stage}").where("not last").select(
            "tree", F.ceil(F.col("total") / room).alias("total"), F.col("block").alias("place"), F.col("root").alias("digest"),
            F.lit(None).cast(held).alias("row"))
        most, stage = -(-most // room), stage + 1


def _retrieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proofs of all leaves of each subtree."""
    for batch in batches:
        for i, b in enumerate(batch.drop_columns(["rows"]).to_pylist()):
            nodes = np.frombuffer(b["nodes"], np.uint8).reshape(-1, _DIGEST)
            found, first = leaf_proofs(nodes, b["levels"], b["count"], b["siblings"], b["shape"]), b["first"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b["tree"]] * len(found), pa.string()), pa.array(range(first, first + len(found)), pa.int64()),
                 pa.array([b["top"]] * len(found), pa.binary()), pa.array([f[0] for f in found], pa.binary()),
                 pa.array([f[1] for f in found], pa.binary()), batch.column("rows")[i].values],
                names=["tree", "place", "top", "siblings", "shape", "row"])


def _proofs(trees: DataFrame, above: DataFrame) -> DataFrame:
    """``row``, tree, top (its root), siblings and shape of every leaf, given tree, siblings and shape above the roots."""
    schema = _with_field("tree string, place long, top binary, siblings binary, shape binary", "row", trees.schema["rows"].dataType.elementType)
    roots = trees.where("last").select(F.col("tree").alias("at_tree"), F.col("root").alias("top"), "stage")
    ends = roots.join(above, F.col("tree").eqNullSafe(F.col("at_tree")))
    found = None
    for stage in range(trees.agg(F.max("stage")).first()[0] or 0, -1, -1):
        # Some trees end at this stage; of the others, the stage above has the way to each subtree.
        start = ends.where(F.col("stage") == stage).select("at_tree", F.lit(0).cast("long").alias("at_block"), "top", "siblings", "shape")
        if found is not None:
            start = start.union(found.select("tree", "place", "top", "siblings", "shape"))
        same = F.col("tree").eqNullSafe(F.col("at_tree")) & (F.col("block") == F.col("at_block"))
        found = (trees.where(F.col("stage") == stage).join(start, same)
                 .select("tree", "first", "levels", "count", "nodes", "rows", "top", "siblings", "shape").mapInArrow(_retrieve, schema))
    return found


def write_manifest(docs: DataFrame, folder: str, fields: list[str], id_col: str = "doc_id", group_col: str = "source",
                   claims: Column | None = None, height: int = HEIGHT) -> None:
    """Store the manifest of ``docs`` in ``folder``, a new folder that all executors can reach.

    A row's digest covers ``fields``. Rows of one group stand in the order of id and digest, so
    repeated rows and null ids (first) have a fixed place; a null group is a group of its own.
    ``claims`` may give a digest to check against each row's proof (default: the row's own).
    Only digests, ids and groups are shuffled, never texts. ``height`` is that of the stored subtrees.
    """
    spark = docs.sparkSession
    ship_package(spark)
    digest = row_digest([F.col(f) for f in fields])
    rows = docs.select(F.col(group_col).cast("string").alias("tree"), F.col(id_col).alias("id"), digest.alias("digest"),
                       (digest if claims is None else claims).alias("claim"))
    rows.write.parquet(f"{folder}/rows")
    numbered = number_in_order(spark.read.parquet(f"{folder}/rows"), ["tree", "id", "digest"])
    groups = numbered.groupBy(F.col("tree").alias("t")).agg(F.min("seq").alias("first"), F.count("*").alias("total"))
    leaves = numbered.join(groups, F.col("tree").eqNullSafe(F.col("t"))).select(
        "tree", "total", (F.col("seq") - F.col("first")).alias("place"), "digest", F.struct("id", "digest", "claim").alias("row"))
    _store_trees(leaves, f"{folder}/groups", height)
    tops = number_in_order(spark.read.parquet(f"{folder}/groups").where("last"), ["tree"]).select(
        F.lit("").alias("tree"), (F.col("seq") - 1).alias("place"), F.col("root").alias("digest"), F.struct(F.col("tree").alias("group")).alias("row"))
    held = tops.count()
    _store_trees(tops.withColumn("total", F.lit(held).cast("long")), f"{folder}/top", height)


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A row per row of the manifest: group, id, digest, claim, subroot (of the group), root, siblings and shape.

    ``siblings`` are the digests beside the way from the row to the root, and ``shape`` says how
    many of each level stand before and after it (a byte each).
    """
    trees, nothing = spark.read.parquet(f"{folder}/top"), F.lit(b"").cast("binary")
    top = _proofs(trees, spark.range(1).select(F.lit("").alias("tree"), nothing.alias("siblings"), nothing.alias("shape")))
    root = trees.where("last").select("root").first()
    above = top.select(F.col("row.group").alias("tree"), "siblings", "shape")
    return _proofs(spark.read.parquet(f"{folder}/groups"), above).select(
        F.col("tree").alias("group"), "row.*", F.col("top").alias("subroot"),
        F.lit(bytes(root[0]) if root else None).cast("binary").alias("root"), "siblings", "shape")


def fold_proofs(proofs: DataFrame, digest_col: str = "claim", into: str = "folded") -> DataFrame:
    """``proofs`` with the root that the digest of each row leads to; it equals the root only for an unchanged row."""
    at = [proofs.columns.index(c) for c in (digest_col, "siblings", "shape")]

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(map(fold, *(batch.column(i).to_pylist() for i in at)), pa.binary())]

    return append_columns(proofs, [T.StructField(free_name(proofs, into), T.BinaryType())], run)


def check_rows(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "source",
               claims: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Build a manifest of ``docs`` in the shared folder and fold every row's claim into a root."""
    folder = run_folder(docs.sparkSession, "manifest")
    write_manifest(docs, folder, fields, id_col, group_col, claims, height)
    return fold_proofs(read_proofs(docs.sparkSession, folder))
