"""The manifest against a plain tree in Python. All rows are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import manifest
from feedlens.llm.manifest import addresses, check_rows, tree_size


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and of each leaf the siblings on its way there, joined."""
    ways, held = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        above, kept = [], []
        for a in range(0, len(leaves), 3):
            run = leaves[a:a + 3]
            for k, members in enumerate(held[a:a + 3]):
                for i in members:
                    ways[i] += "".join(run[:k] + run[k + 1:])
            above.append(digest("".join(run)))
            kept.append([i for members in held[a:a + 3] for i in members])
        leaves, held = above, kept
    return leaves[0], ways


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("levels", [1, 2, 3, 5, 7])
def test_every_node_has_its_own_place(levels):
    places = np.concatenate([addresses(levels, d, np.arange(3 ** d)) for d in range(levels)])
    assert sorted(places.tolist()) == list(range(tree_size(levels)))


def test_parts_of_half_the_height_are_contiguous():
    """With four levels, the top two come first, then each tree of two levels below them."""
    assert addresses(4, 1, np.arange(3)).tolist() == [1, 2, 3]
    assert addresses(4, 2, np.arange(9)).tolist() == list(range(4, 40, 4))
    assert addresses(4, 3, np.arange(4)).tolist() == [5, 6, 7, 9]


@pytest.mark.parametrize("height", [2, 6])
def test_roots_and_proofs_equal_a_plain_tree(spark, height):
    """Small subtrees make many stages. One source holds most rows; ids and sources repeat or are null."""
    rows = [(i, "hot", f"text {i}\nélan") for i in range(40)] + [(i, f"s{i % 4}", None) for i in range(50, 61)]
    rows += [(None, "hot", "no id"), (70, None, ""), (71, None, "x"), (71, None, "x"), (72, "alone", "y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, digest int")
    claim = manifest.row_digest([F.col("doc_id"), F.col("source"), F.replace("text", F.lit("\n"), F.lit(""))])
    got = check_rows(docs, ["doc_id", "source", "text"], claims=claim, height=height).collect()

    def key(value):
        return (value is not None, value if value is not None else 0)

    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (key(r[0]), leaf(r))) for s in groups}
    built = {s: plain_tree([leaf(r) for r in held]) for s, held in trees.items()}
    root, ways = plain_tree([built[s][0] for s in groups])
    expected = sorted((str(r[0]), leaf(r), built[s][0], root, way + above, r[2] is None or "\n" not in r[2])
                      for s, above in zip(groups, ways, strict=True) for r, way in zip(trees[s], built[s][1], strict=True))
    assert sorted((str(r.id), r.digest.hex(), r.subroot.hex(), r.root.hex(), r.siblings.hex(), r.folded == r.root) for r in got) == expected


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert check_rows(docs, ["doc_id", "text"]).count() == 0
