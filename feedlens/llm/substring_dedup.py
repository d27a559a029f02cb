"""Removing word passages that an earlier document of the corpus holds already.

The surroundings that may hold such a passage are dealt over shards by their anchor. Each
shard builds a compressed FM-index and streams its texts through it: backward search over
wavelet matrices tells how far a text matches an earlier document, and the outermost matches
that reach the threshold bound the interval to remove.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedlens.llm.fm_index import FmIndex
from feedlens.llm.repeats import Surroundings, Windows, apply_spans, covered_units, repeated_spans


def index_matches(held: Surroundings, kind: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each surroundings that a smaller document holds too."""
    lengths = np.diff(held.bounds)
    _, document = np.unique(held.first, return_inverse=True)
    _, anchor = np.unique(held.anchor, return_inverse=True)
    smallest = np.full(anchor.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, anchor, document)
    asked = np.flatnonzero(document > smallest[anchor])
    most, least = np.full(len(lengths), -1), np.full(len(lengths), -1)
    index = FmIndex(held.units, held.bounds, document, kind.size)
    end = index.last_match(asked, lengths[asked], document[asked], kind.size)
    asked, end = asked[end >= 0], end[end >= 0]
    if not len(asked):
        return most, least
    least[asked] = held.before[asked] - (end - kind.size)
    # The first match is the last one of the texts read backwards.
    n = len(held.units)
    index = FmIndex(held.units[::-1], n - held.bounds[::-1], document[::-1], kind.size)
    end = index.last_match(len(lengths) - 1 - asked, lengths[asked], document[asked], kind.size)
    most[asked] = held.before[asked] - (lengths[asked] - end)
    return most, least


def digest_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: int = 50) -> DataFrame:
    """Per row: its id, n_words, n_removed and the SHA-256 of the kept words, blank-joined.

    Removed is every word inside a run of ``threshold`` words that also starts in a row with
    a smaller id. Null and empty texts have no words; rows that share an id keep what only
    they repeat; rows with a null id count as the last ones.
    """
    kind = Windows(threshold, threshold * 18 // 25, of_words=True, earlier_only=True)
    rows = docs.select(id_col, text_col)

    def digest(raw: bytes, spans: pa.StructArray | None) -> tuple:
        listed = raw.split()
        kept = listed
        if spans is not None:
            gone = covered_units(spans, len(listed), kind).tolist()
            kept = [w for w, g in zip(listed, gone, strict=True) if not g]
        return len(listed), len(listed) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
              T.StructField("kept_sha256", T.StringType())]
    spans = repeated_spans(rows, kind, index_matches, id_col, text_col, task_rows=10_000)
    return apply_spans(rows, spans, id_col, text_col, fields, digest).drop(text_col)
