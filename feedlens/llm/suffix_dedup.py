"""Removing byte passages that occur at more than one place in a corpus.

The windows that may be repeated are ordered like the suffixes they begin, by a
most-significant-digit radix sort that stops at the window's length. A pass sorts each open
group by the next digit, a block of bytes, and drops the windows that are left alone. The
groups after the last pass are exactly the repeated windows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.repeats import Surroundings, Windows, apply_spans, covered_units, repeated_spans
from feedlens.llm.rows import free_name
from feedlens.llm.units import Sequence


def radix_repeats(held: Surroundings, kind: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Repeated windows of each surroundings, by digits of 8, then 8 times as many bytes."""
    owner, start, lead = held.windows(kind.size)
    runs = Sequence(held.units)
    _, anchor = np.unique(held.anchor, return_inverse=True)
    # Equal windows have equal anchors at equal places: the first digit is known already.
    group = anchor[owner] * (kind.size + 1) + lead
    depth, width, left = 0, 8, np.arange(len(owner))
    while True:
        digit = runs.runs(start[left] + depth, start[left] + min(depth + width, kind.size))
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])][:len(left)]
        group = np.cumsum(new) - 1
        shared = np.bincount(group)[group] > 1 if len(left) else np.zeros(0, bool)
        left, group = left[shared], group[shared]
        depth, width = depth + width, width * 8
        if depth >= kind.size or not len(left):
            break
    most = np.full(len(held.anchor), -1)
    least = np.full(len(held.anchor), kind.size)
    np.maximum.at(most, owner[left], lead[left])
    np.minimum.at(least, owner[left], lead[left])
    return most, np.where(most < 0, -1, least)


def _cut(raw: bytes, spans: pa.StructArray | None, kind: Windows) -> tuple[bytes, int, int]:
    """The bytes kept, the number removed and the number of removed runs."""
    if spans is None:
        return raw, 0, 0
    gone = covered_units(spans, len(raw), kind)
    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    return kept, len(raw) - len(kept), int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))


def _windows(threshold: int) -> Windows:
    return Windows(threshold, threshold // 2, of_words=False, earlier_only=False)


def digest_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: int = 200) -> DataFrame:
    """Per row: its id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes kept.

    Removed is every byte inside a run of ``threshold`` bytes that also starts anywhere else
    in the table. Null and empty texts, and texts below the threshold, lose nothing; a row
    that is there twice loses all of a long text in both.
    """
    kind = _windows(threshold)
    rows = docs.select(id_col, text_col)

    def digest(raw: bytes, spans: pa.StructArray | None) -> tuple:
        kept, removed, runs = _cut(raw, spans, kind)
        return len(raw), removed, runs, hashlib.sha256(kept).hexdigest()

    fields = [*(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
              T.StructField("kept_sha256", T.StringType())]
    spans = repeated_spans(rows, kind, radix_repeats, id_col, text_col)
    return apply_spans(rows, spans, id_col, text_col, fields, digest).drop(text_col)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; emptied texts go.

    Characters that a cut would split are removed whole. Untouched texts stay as they are.
    """
    kind = _windows(threshold)

    def keep(raw: bytes, spans: pa.StructArray | None) -> tuple:
        return (_cut(raw, spans, kind)[0].decode(errors="ignore") if spans is not None else None,)

    name = free_name(docs, "text_left")
    spans = repeated_spans(docs, kind, radix_repeats, id_col, text_col)
    done = apply_spans(docs, spans, id_col, text_col, [T.StructField(name, T.StringType())], keep)
    done = done.where(F.col(name).isNull() | F.col(name).rlike(r"[^ \t-\r]"))
    return done.select(*(F.coalesce(name, c).alias(c) if c == text_col else F.col(c) for c in docs.columns))
