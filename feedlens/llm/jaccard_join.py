"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

Texts with equal shingle sets are one set from the start. A set can only have a partner if
enough of its shingles occur in other sets at all. One half of all possible shingles is
counted for that: a set that lacks more of them elsewhere than two similar sets can differ in
has no partner. This leaves few candidates. Then:

1. Candidates that share a rare shingle are compared with one of them, the hub, and linked
   sets become groups of similar sets. Other sets are grouped by hub.
2. Each group keeps a token-group matrix: its members against the union of their shingles.
3. A set queries the groups it shares a rare shingle with. Its overlap with the union bounds
   its similarity to every member; only if the bound reaches the threshold is the group
   opened and each member's overlap read from the matrix.

Rare means among the first shingles in order of frequency, as many as two sets of the given
similarity cannot all differ in. What two sets share lies at or after the first shingle they
have in common, so its places in both bound their overlap; sets that only share a template are
told apart by this before any comparison. No similar pair is missed, and no pairs inside a group
of linked sets are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedlens.llm.components import components
from feedlens.llm.rows import free_name, split_by_keys
from feedlens.llm.units import Sequence, Slice, byte_table, mix, slices, words
from feedlens.session import run_folder, ship_package

SHINGLE = 5
_TABLE = byte_table(lower=True)
#: Shingles that a task gathers before it passes them on, and that one group may hold.
_BLOCK = 1 << 20
#: Bits of a set's number that travel with shingles; all ones mark several holders.
_SHORT = (1 << 40) - 1
_GROUP_SETS, _GROUP_SHINGLES = 256, 1 << 16


def shingle_sets(part: Slice) -> list[np.ndarray]:
    """Sorted hashes of each row's distinct shingles; a shorter text is one shingle."""
    found = words(part, _TABLE)
    runs = Sequence(found.hash)
    grams, out = runs.grams(SHINGLE), []
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            out.append(np.unique(grams[a:b - SHINGLE + 1]))
        elif b > a:
            out.append(mix(runs.runs(np.array([a]), np.array([b])) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _counted(held: np.ndarray) -> np.ndarray:
    """The sorted shingles of the half that is counted to find candidates."""
    return held[:np.searchsorted(held, np.uint64(1 << 63))]


def _signature(held: np.ndarray) -> int:
    """One number for a set of shingles."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(held).sum() + np.uint64(len(held))], np.uint64)).view(np.int64)[0])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for part in slices(batch.column(1)) for s in shingle_sets(part)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                                          pa.array([len(_counted(s)) for s in sets], pa.int64()),
                                          pa.array([_signature(s) if len(s) else None for s in sets], pa.int64())],
                                         names=["id", "text_hash", "n", "counted", "set"])


def _short(name: np.ndarray) -> np.ndarray:
    """The part of a set's number that travels with each of its shingles."""
    return name.view(np.uint64) & np.uint64(_SHORT)


def _by_part(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """The columns as binary values, a row for each part that has entries."""
    order = np.argsort(part, kind="stable")
    held, heads = np.unique(part[order], return_index=True)
    ends = [*heads[1:].tolist(), len(part)][:len(heads)]
    packed = [pa.array([c[a:b].tobytes() for a, b in zip(heads.tolist(), ends, strict=True)], pa.binary())
              for c in (column[order] for column in columns)]
    return pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), *packed], names=["part", *"abcd"[:len(columns)]])


def _shingle_blocks(parts: int):
    """Pass on each counted shingle of a block once: with its set, or marked as held by several.

    How many shingles of a set its block knows to be shared travels as flagged entries, with
    the count in place of a shingle.
    """

    def pack(sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        names = _short(np.fromiter(sets, np.int64, len(sets)))
        flat = np.concatenate(list(sets.values()))
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets.values()])
        order = np.argsort(flat)
        flat, owner = flat[order], owner[order]
        heads = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
        count = np.diff(np.r_[heads, len(flat)])
        known = np.bincount(owner[np.repeat(count > 1, count)], minlength=len(sets)).astype(np.uint32)
        flat, name = flat[heads], np.where(count > 1, np.uint64(_SHORT), names[owner[heads]])
        part = (flat >> np.uint64(31)) * np.uint64(parts) >> np.uint64(32)
        yield _by_part(part, flat.astype(np.uint32), name.astype(np.uint32), (name >> np.uint64(32)).astype(np.uint8),
                       np.zeros(len(flat), bool))
        some = known > 0
        names = names[some]
        yield _by_part(names % np.uint64(parts), known[some], names.astype(np.uint32),
                       (names >> np.uint64(32)).astype(np.uint8), np.ones(len(names), bool))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for part in slices(batch.column(0)):
                for s in shingle_sets(part):
                    counted = _counted(s)
                    if len(counted) and (name := _signature(s)) not in held:
                        held[name] = counted
                        size += len(counted)
                if size >= _BLOCK:
                    yield from pack(held)
                    held, size = {}, 0
        if held:
            yield from pack(held)

    return run


def _entries(batches: Iterator[pa.RecordBatch], *kinds: type) -> list[np.ndarray]:
    """All entries of the packed rows of a task, a column for each kind."""
    held = [b for b in batches if b.num_rows]
    return [np.frombuffer(b"".join(v for b in held for v in b.column(i + 1).to_pylist()), kind) for i, kind in enumerate(kinds)]


def _count_shared(parts: int):
    """Of each set, the shingles of this part that other sets hold too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, low, high, known = _entries(batches, np.uint32, np.uint32, np.uint8, bool)
        name = low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)
        held, own = name[known], shingle[known]
        shingle, name = shingle[~known], name[~known]
        order = np.lexsort((name, shingle))
        shingle, name = shingle[order], name[order]
        if len(name):
            # Copies of a set in other blocks are one holder.
            once = np.r_[True, (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1])]
            shingle, name = shingle[once], name[once]
            heads = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
            count = np.diff(np.r_[heads, len(shingle)])
            marked = name[np.r_[heads[1:], len(name)] - 1] == _SHORT
            shared = np.repeat((count > 1) | marked, count) & (name != _SHORT)
            found, number = np.unique(name[shared], return_counts=True)
            yield _by_part(found % np.uint64(parts), found, number.astype(np.uint32), np.zeros(len(found), bool))
        if len(held):
            yield _by_part(held % np.uint64(parts), held, own, np.ones(len(held), bool))

    return run


def _sum_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts; of the counts known within blocks, the largest stands for all copies."""
    name, number, known = _entries(batches, np.uint64, np.uint32, bool)
    names, place = np.unique(name, return_inverse=True)
    most = np.zeros(len(names), np.int64)
    np.maximum.at(most, place[known], number[known])
    total = most + np.bincount(place[~known], number[~known], len(names)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(total)], names=["short", "shared"])


def _needed(n: Column, percent: int) -> Column:
    """Least overlap of a set of ``n`` shingles with any similar one."""
    return F.ceil(n * percent / 100)


def _candidate_sets(docs: DataFrame, rows: DataFrame, store: str, percent: int) -> DataFrame:
    """Sets with enough shared shingles to have a partner, each with its shingles."""
    spark = docs.sparkSession
    total = rows.agg(F.coalesce(F.sum("counted"), F.lit(0))).first()[0]
    parts = max(1, -(-total // _BLOCK))
    packed = "part int, a binary, b binary, c binary"
    shared = (docs.select("text").mapInArrow(_shingle_blocks(parts), packed + ", d binary").repartition(parts, "part")
              .mapInArrow(_count_shared(parts), packed).repartition(parts, "part")
              .mapInArrow(_sum_shared, "short long, shared long"))
    first = rows.where("n > 0").groupBy("set").agg(F.first("n").alias("n"), F.first("counted").alias("counted"), F.min("id").alias("id"))
    short = F.col("set").bitwiseAND(F.lit(_SHORT)).alias("short")
    # Of the counted shingles, a similar set lacks at most as many as of all.
    lacking = F.col("counted") - F.coalesce("shared", F.lit(0))
    chosen = (first.select("*", short).join(shared, "short", "left")
              .where(lacking <= F.col("n") - _needed(F.col("n"), percent)).select("set", "id"))
    chosen.write.parquet(f"{store}/chosen")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                sets = shingle_sets(part)
                keep = [i for i, s in enumerate(sets) if len(s) and _signature(s) == names[part.first + i]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[[part.first + i for i in keep]], pa.int64()), pa.array([len(sets[i]) for i in keep], pa.int64()),
                     pa.array([sets[i].view(np.int64) for i in keep], pa.list_(pa.int64()))], names=["set", "n", "shingles"])

    chosen = spark.read.parquet(f"{store}/chosen")
    texts, _ = split_by_keys(docs, [F.col("doc")], chosen.select("id"))
    found = chosen.join(texts, F.col("id").eqNullSafe(F.col("doc")))
    found.select("set", "text").mapInArrow(load, "set long, n long, shingles array<long>").dropDuplicates(["set"]).write.parquet(f"{store}/sets")
    return spark.read.parquet(f"{store}/sets")


def _rare_shingles(sets: DataFrame, store: str, percent: int) -> DataFrame:
    """The first shingles of each set by frequency at which a similar set may begin to agree.

    ``reach`` is the size of the largest set that is similar if all shared shingles come from
    this one on. A row stays if sizes and reaches of the shingle's other sets allow a link.
    """
    flat = sets.select("set", "n", F.explode("shingles").alias("shingle"))
    common = flat.groupBy("shingle").count().where("count > 1")
    order = W.partitionBy("set").orderBy("count", "shingle")
    ranked = flat.join(common, "shingle").withColumn("place", F.row_number().over(order)).withColumn(
        "held", F.count("*").over(W.partitionBy("set")))
    rest = F.col("held") - F.col("place") + 1
    reach = F.floor((100 + percent) * rest / percent - F.col("n"))
    ranked.where(rest >= _needed(F.col("n"), percent)).select("shingle", "set", "n", reach.alias("reach")).write.parquet(f"{store}/rare")
    rare = sets.sparkSession.read.parquet(f"{store}/rare")
    rare.join(_bounds(rare, "shingle"), "shingle").where(_MAY_LINK).select(rare.columns).write.parquet(f"{store}/near")
    return sets.sparkSession.read.parquet(f"{store}/near")


#: Whether a set may link with any of those that ``least`` and ``far`` were taken from.
_MAY_LINK = "least <= reach and n <= far"


def _bounds(rare: DataFrame, *key: str) -> DataFrame:
    """Smallest size and largest reach of the sets of each key."""
    return rare.groupBy(*key).agg(F.min("n").alias("least"), F.max("reach").alias("far"))


def _open_groups(percent: int):
    """Compare the sets that query a group with its members."""

    def run(members: pa.Table, queries: pa.Table) -> pa.Table:
        none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        if not len(members) or not len(queries):
            return none
        names, sizes = members["set"].to_numpy(), members["n"].to_numpy()
        lists = members["shingles"].combine_chunks()
        union, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        matrix = np.zeros((len(names), len(union)), np.uint8)
        matrix[np.repeat(np.arange(len(names)), sizes), column] = 1
        joined = bool(members["joined"][0].as_py())
        found = []
        for name, n, own in zip(queries["set"].to_pylist(), queries["n"].to_pylist(), queries["shingles"], strict=True):
            own = own.values.to_numpy()
            at = np.minimum(np.searchsorted(union, own), len(union) - 1)
            at = at[union[at] == own]
            if 100 * len(at) < percent * max(n, int(sizes.min())):
                continue
            overlap = matrix[:, at].sum(axis=1, dtype=np.int64)
            linked = np.flatnonzero((100 * overlap >= percent * (n + sizes - overlap)) & (names != name))
            found += [(name, names[i]) for i in (linked[:1] if joined else linked)]
        if not found:
            return none
        a, b = zip(*found, strict=True)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links(sets: DataFrame, store: str, percent: int) -> DataFrame:
    """Links between sets that join every group of similar ones."""
    spark = sets.sparkSession
    rare = _rare_shingles(sets, store, percent)
    hubs = rare.groupBy("shingle").agg(F.min("set").alias("hub"), F.max("set").alias("other")).where("hub <> other").drop("other")
    near = rare.drop("n", "reach").join(hubs, "shingle")
    pairs = near.where("set <> hub").select("hub", "set").distinct()
    a = sets.select(F.col("set").alias("hub"), F.col("n").alias("m"), F.col("shingles").alias("others"))
    overlap = F.size(F.array_intersect("shingles", "others"))
    linked = pairs.join(sets, "set").join(a, "hub").where(100 * overlap >= percent * (F.col("n") + F.col("m") - overlap))
    linked.select(F.col("set").alias("a"), F.col("hub").alias("b")).write.parquet(f"{store}/hub_links")
    first = spark.read.parquet(f"{store}/hub_links")

    label = components(first, "a", "b").withColumnRenamed("node", "set")
    homes = (near.groupBy("set").agg(F.min("hub").alias("home")).join(label, "set", "left")
             .select("set", F.col("label").isNotNull().alias("joined"), F.coalesce("label", "home").alias("home"))
             .join(sets.select("set", "n"), "set"))
    parts = homes.groupBy("joined", "home").agg(F.greatest(
        F.ceil(F.count("*") / _GROUP_SETS), F.ceil(F.sum("n") / _GROUP_SHINGLES)).alias("parts"))
    part = F.pmod(F.xxhash64("set"), F.col("parts"))
    homes.join(parts, ["joined", "home"]).select("set", F.struct("joined", "home", part.alias("part")).alias("group")).write.parquet(f"{store}/groups")
    groups = spark.read.parquet(f"{store}/groups")

    placed = rare.join(groups, "set")
    columns = _bounds(placed.withColumnRenamed("group", "target"), "shingle", "target")
    same = (F.col("group.joined") & F.col("target.joined") & (F.col("group.home") == F.col("target.home")))
    asked = placed.join(columns, "shingle").where((F.col("group") < F.col("target")) & ~same).where(_MAY_LINK).select("set", "target").distinct()
    inside = groups.where(~F.col("group.joined")).select("set", F.col("group").alias("target"))
    asked.union(inside).write.parquet(f"{store}/asked")
    asked = spark.read.parquet(f"{store}/asked")
    # Many queries to one group are dealt over copies of the group.
    copies = asked.groupBy("target").agg(F.ceil(F.count("*") / 2000).cast("int").alias("copies"))
    members = (groups.withColumnRenamed("group", "target").join(copies, "target").join(sets, "set")
               .select("target", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), "set", "n", "shingles",
                       F.col("target.joined").alias("joined")))
    asking = spark.read.parquet(f"{store}/sets")  # apart from the members' own columns
    queries = (asked.join(copies, "target").join(asking, "set")
               .select("target", F.pmod(F.hash("set"), F.col("copies")).alias("copy"), "set", "n", "shingles"))
    key = [F.xxhash64("target", "copy").alias("key")]
    opened = (members.select(*key, "set", "n", "shingles", "joined").groupBy("key")
              .cogroup(queries.select(*key, "set", "n", "shingles").groupBy("key"))
              .applyInArrow(_open_groups(percent), "a long, b long"))
    return first.union(opened)


def _grouped(docs: DataFrame, id_col: str, text_col: str, percent: int) -> tuple[DataFrame, DataFrame]:
    """Rows with id, text_hash, n and set, and the group that each set with shingles is in."""
    spark = docs.sparkSession
    ship_package(spark)
    store = run_folder(spark, "jaccard")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    hashed = texts.select("*", F.xxhash64("text").alias("text_hash"))
    hashed.mapInArrow(_signatures, "id long, text_hash long, n long, counted long, set long").write.parquet(f"{store}/rows")
    rows = spark.read.parquet(f"{store}/rows")
    links = _links(_candidate_sets(texts, rows, store, percent), store, percent)
    label = components(links, "a", "b").withColumnRenamed("node", "set")
    first = rows.where("n > 0").groupBy("set").agg(F.min("id").alias("first")).join(label, "set", "left")
    return rows, first


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """A row per row of ``docs``: its id, n_shingles and component_id.

    Texts link when their distinct shingles overlap in at least ``percent`` of the union; the
    component is the smallest id that links reach. Null, empty and blank texts have no
    shingles and are components of their own. Repeated rows belong together.
    """
    rows, first = _grouped(docs, id_col, text_col, percent)
    joined = first.where("label is not null")
    least = joined.groupBy("label").agg(F.min("first").alias("component"))
    found = first.where("label is null").select("set", F.col("first").alias("component")).union(
        joined.join(least, "label").select("set", "component"))
    out = rows.where("n > 0").join(found, "set").select("id", "n", "component").union(
        rows.where("n = 0").select("id", "n", F.col("id").alias("component")))
    return out.toDF(id_col, "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: one with the smallest id.

    A row without an id stays only where no row of its component has one. Rows are told apart
    by id and text, so other texts under the id of a removed one stay; of rows that share
    both, one stays. Texts without shingles all stay.
    """
    rows, first = _grouped(docs, id_col, text_col, percent)
    keys = rows.where("n > 0").groupBy("id", "text_hash").agg(F.first("set").alias("set"), F.count("*").alias("copies"))
    keys = keys.join(first.select("set", F.coalesce("label", "set").alias("group")), "set")
    rank = F.struct(F.col("id").isNull().alias("last"), "id", "text_hash")
    best = keys.groupBy("group").agg(F.min(rank).alias("best"), F.sum("copies").alias("held")).where("held > 1")
    kept = F.col("id").eqNullSafe(F.col("best.id")) & (F.col("text_hash") == F.col("best.text_hash"))
    key_id, key_hash = free_name(docs, "key_id"), free_name(docs, "key_hash")
    marked = (keys.join(best, "group").select(F.col("id").alias(key_id), F.col("text_hash").alias(key_hash), "copies", kept.alias("stays"))
              .where("not stays or copies > 1").select(key_id, key_hash, "stays"))
    # Stored apart, each part has a known size, and a small one is sent to the texts. Texts that are not marked stay where they are.
    store = run_folder(docs.sparkSession, "kept")
    marked.write.partitionBy("stays").parquet(f"{store}/marked")
    marked = docs.sparkSession.read.schema(marked.schema).parquet(f"{store}/marked")
    row_id, row_hash = F.col(id_col).cast("long"), F.xxhash64(F.col(text_col).cast("string"))
    same = row_id.eqNullSafe(F.col(key_id)) & (row_hash == F.col(key_hash))
    likely, unmarked = split_by_keys(docs, [row_id, row_hash], marked.select(key_id, key_hash))
    others = likely.join(marked.select(key_id, key_hash), same, "left_anti")
    repeated = likely.join(marked.where("stays").select(key_id, key_hash), same, "left_semi")
    return unmarked.union(others).union(repeated.dropDuplicates([id_col, text_col]))
