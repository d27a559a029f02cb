"""Encoding texts into the pieces of a SentencePiece BPE model, with seeded merge-dropout.

The model's merges are applied best first from an agenda, inside each run of blanks and the
word after it (no piece reaches further). Each time a word occurs, every merge that comes up
is skipped when a hash keyed by seed, text, place in the text and place in the word falls
under the dropout rate. One seed always gives the same pieces, and the same word is cut
differently from one occurrence to the next. The usual pieces of a word are remembered, and
the word is cut anew only where a skipped merge would change them.

Decoding restores every text exactly: characters without a piece, and the model's own blank
sign where a text contains it, are written as byte pieces.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedlens.llm.rows import append_columns, free_name
from feedlens.llm.units import mix

BLANK = "▁"
#: Blanks with the word after them; line ends stand alone, as no piece holds one.
_RUN = re.compile(r" *[^ \n]+| +|\n+")
#: Words that are cut in one step; few enough that its arrays fit a processor's cache.
_DRAWN = 8_000


def _mixed(x: int) -> int:
    """``mix`` of one number."""
    return int(mix(np.array([x & (1 << 64) - 1], np.uint64))[0])


def _places(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indices ``start[i] .. start[i] + sizes[i] - 1``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + sizes, sizes)


class Lists:
    """Number lists of different sizes behind each other in one array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.start = np.cumsum(sizes) - sizes

    def take(self, which: np.ndarray) -> Lists:
        sizes = self.sizes[which]
        return Lists(self.values[_places(self.start[which], sizes)], sizes)

    def __add__(self, other: Lists) -> Lists:
        return Lists(np.concatenate([self.values, other.values]), np.concatenate([self.sizes, other.sizes]))


class PieceCoder:
    """Encodes and decodes with the pieces of a ``.model`` file that has byte pieces."""

    def __init__(self, path: str, dropout: float = 0.1, seed: int = 0, memory: int = 300_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.order: dict[str, float] = {}
        self.bytes = [0] * 256
        self.spelled: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.spelled.append(b"")
            else:
                self.ids[piece] = i
                self.order[piece] = -model.get_score(i)
                self.spelled.append(piece.replace(BLANK, " ").encode())
        self._tabulate()
        self.width = np.uint16 if len(self.spelled) <= 1 << 16 else np.uint32
        self.limit = int(dropout * (1 << 32))
        self.seed, self.memory = seed, memory
        self._forget()

    def _tabulate(self) -> None:
        """Piece of each character, and all pairs of pieces that merge, as sorted arrays."""
        self.char_piece = np.full(0x110000, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1 and piece != BLANK:
                self.char_piece[ord(piece)] = i
        self.char_piece[ord(" ")] = self.ids.get(BLANK, -1)
        ranked = {p: r for r, p in enumerate(sorted(self.order, key=self.order.get))}
        pairs = sorted((self.ids[p[:k]] << 32 | self.ids[p[k:]], ranked[p], i) for p, i in self.ids.items()
                       for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        self.pair, self.pair_rank, self.pair_piece = (np.array(x, np.int64) for x in zip(*pairs, strict=True))

    def _forget(self) -> None:
        #: Number of each run met, and by number its pieces without dropout and the merges that were made.
        self.known: dict[str, int] = {}
        self.usual = Lists(np.zeros(0, self.width), np.zeros(0, np.int64))
        self.merges = Lists(np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def _learn(self, runs: list[str]) -> None:
        """Remember the pieces without dropout, and the merges (``start << 8 | size``) that lead to them."""
        for first in range(0, len(runs), _DRAWN):
            part, made = runs[first:first + _DRAWN], []
            self.usual += self._cut_all(part, None, made)
            owner, merges = (np.concatenate(x) for x in zip(*made, strict=True))
            order = np.argsort(owner, kind="stable")
            self.merges += Lists(merges[order].astype(np.uint64), np.bincount(owner, minlength=len(part)))
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))

    def _cut_all(self, runs: list[str], draws: np.ndarray | None, made: list | None = None) -> Lists:
        """Pieces of many runs. Each step merges the best pair of every run.

        With ``draws``, a random number for each run, merges are skipped by their hash. ``made``
        collects the runs' numbers and the merges.
        """
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        pieces = self.char_piece[np.frombuffer("".join(runs).encode("utf-32-le"), np.uint32)].astype(np.int64)
        owner = np.repeat(np.arange(len(runs)), sizes)
        plain = sizes <= 40
        plain[owner[pieces < 0]] = False
        made = [] if made is None else made
        made.append((owner[:0], owner[:0]))
        done = [(owner[:0], np.zeros(0, self.width))]
        for i in np.flatnonzero(~plain).tolist():
            raw, merges = self._cut(runs[i], None if draws is None else int(draws[i]))
            ids = np.frombuffer(raw, self.width)
            done.append((np.full(len(ids), i), ids))
            made.append((np.full(len(merges), i), np.array(merges, np.int64)))
        start = _places(np.zeros(len(runs), np.int64), sizes)
        keep = plain[owner]
        done += self._merged(pieces[keep], owner[keep], start[keep], draws, made)
        owner, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        return Lists(ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(runs)))

    def _merged(self, piece, owner, start, draws, made):
        """Yield numbers of finished runs with their final piece ids; ``made`` is added to."""
        none, size = np.int64(1 << 40), np.ones(len(piece), np.int64)
        rank, target = np.full(len(piece), none), np.zeros(len(piece), np.int64)
        fresh = np.arange(len(piece))
        while len(piece):
            fresh = fresh[fresh < len(piece) - 1]
            fresh = fresh[owner[fresh] == owner[fresh + 1]]
            pair = piece[fresh] << 32 | piece[fresh + 1]
            at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
            found = self.pair[at] == pair
            fresh, at = fresh[found], at[found]
            if draws is not None:
                merge = start[fresh] << 8 | size[fresh] + size[fresh + 1]
                taken = mix(draws[owner[fresh]] + merge.view(np.uint64)) >> np.uint64(32) >= np.uint64(self.limit)
                fresh, at = fresh[taken], at[taken]
            rank[fresh], target[fresh] = self.pair_rank[at], self.pair_piece[at]
            heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            marks = rank << 8 | start
            best = np.minimum.reduceat(marks, heads)
            lengths = np.diff(np.r_[heads, len(piece)])
            open_run = best >> 8 < none
            if not open_run.all():
                stays = np.repeat(open_run, lengths)
                yield owner[~stays], piece[~stays].astype(self.width)
                piece, owner, start, size, rank, target, marks = (x[stays] for x in (piece, owner, start, size, rank, target, marks))
                if not len(piece):
                    break
                best, lengths = best[open_run], lengths[open_run]
            left = np.flatnonzero(marks == np.repeat(best, lengths))
            piece[left] = target[left]
            size[left] += size[left + 1]
            if draws is None:
                made.append((owner[left], start[left] << 8 | size[left]))
            rank[left] = none
            before = left[(left > 0)] - 1
            before = before[owner[before] == owner[before + 1]]
            rank[before] = none
            keep = np.ones(len(piece), bool)
            keep[left + 1] = False
            moved = np.cumsum(keep) - 1
            renewed = np.zeros(moved[-1] + 1, bool)
            renewed[moved[left]] = renewed[moved[before]] = True
            fresh = np.flatnonzero(renewed)
            piece, owner, start, size, rank, target = (x[keep] for x in (piece, owner, start, size, rank, target))

    def _cut(self, run: str, draw: int | None) -> tuple[bytes, list[int]]:
        """Piece ids of blanks and one word, merged from an agenda of neighbours, and the merges."""
        # A blank sign in the text itself must not pass for a blank: it stays a lone symbol.
        parts = [BLANK if c == " " else "\0" + c if c == BLANK else c for c in run]
        order, n = self.order, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda, made = [], []
        for i in range(n - 1):
            rank = order.get(parts[i] + parts[i + 1])
            if rank is not None:
                agenda.append((rank, i, len(parts[i]) + len(parts[i + 1])))
        heapq.heapify(agenda)
        while agenda:
            _, i, size = heapq.heappop(agenda)
            j = after[i]
            if j >= n or not parts[i] or len(parts[i]) + len(parts[j]) != size:
                continue
            if draw is not None and _mixed(draw + (i << 8 | size)) >> 32 < self.limit:
                continue
            made.append(i << 8 | size)
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = order.get(parts[i] + parts[k])
                if rank is not None:
                    heapq.heappush(agenda, (rank, i, len(parts[i]) + len(parts[k])))
            h = before[i]
            if h >= 0:
                rank = order.get(parts[h] + parts[i])
                if rank is not None:
                    heapq.heappush(agenda, (rank, h, len(parts[h]) + len(parts[i])))
        out = []
        for part in parts:
            if part:
                known = self.ids.get(part)
                if known is None:
                    out += [self.bytes[b] for b in part.removeprefix("\0" if len(part) > 1 else "").encode()]
                else:
                    out.append(known)
        return np.array(out, self.width).tobytes(), made

    def _draw(self, runs: list[str], draws: np.ndarray, limits: np.ndarray | None = None) -> list[bytes]:
        """Pieces of each occurrence of a run, given a random number for each.

        With ``limits``, the pieces of all runs between one limit and the next are put together.
        """
        parts = [self._drawn(runs[a:a + _DRAWN], draws[a:a + _DRAWN]) for a in range(0, len(runs), _DRAWN)]
        return self._joined(parts, np.arange(len(runs) + 1) if limits is None else limits)

    def _joined(self, parts: list[Lists], limits: np.ndarray) -> list[bytes]:
        raw = b"".join(p.values.tobytes() for p in parts)
        ends = np.cumsum(np.concatenate([[0], *(p.sizes for p in parts)]), dtype=np.int64) * np.dtype(self.width).itemsize
        at = ends[limits].tolist()
        return [raw[a:b] for a, b in zip(at, at[1:])]

    def _numbers(self, runs: list[str]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))

    def _drawn(self, runs: list[str], draws: np.ndarray) -> Lists:
        """Pieces of some runs, as ``_draw``.

        A run is cut anew only where one of the merges behind its usual pieces is skipped;
        skipping any other merge changes nothing.
        """
        number = self._numbers(runs)
        made = self.merges.take(number)
        skipped = mix(np.repeat(draws, made.sizes) + made.values) >> np.uint64(32) < np.uint64(self.limit)
        hit = np.zeros(len(runs), bool)
        hit[np.repeat(np.arange(len(runs)), made.sizes)[skipped]] = True
        changed = np.flatnonzero(hit)
        anew = self._cut_all([runs[i] for i in changed.tolist()], draws[changed])
        same = np.flatnonzero(~hit)
        place = np.empty(len(runs), np.int64)
        place[same], place[changed] = np.arange(len(same)), len(same) + np.arange(len(changed))
        return (self.usual.take(number[same]) + anew).take(place)

    def encode(self, texts: list[str | None], names: list | None = None) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty or null one.

        Equal texts are cut differently if their ``names`` differ.
        """
        cut = [_RUN.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > self.memory // 2:
            self._forget()
        runs = list(chain.from_iterable(cut))
        self._learn(list(set(runs).difference(self.known)))
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        limits = np.cumsum(np.r_[0, sizes])
        if self.limit:
            keys = [int.from_bytes(hashlib.blake2b(f"{self.seed}:{name}:{text}".encode(), digest_size=8).digest(), "little")
                    for name, text in zip(names or [None] * len(texts), texts, strict=True)]
            place = _places(np.zeros(len(cut), np.int64), sizes)
            draws = mix(np.repeat(np.array(keys, np.uint64), sizes) + place.astype(np.uint64))
            ids = self._draw(runs, draws, limits)
        else:
            ids = self._joined([self.usual.take(self._numbers(runs))], limits)
        return [np.frombuffer(raw, self.width).astype(np.int32) for raw in ids]

    def decode(self, ids: np.ndarray) -> str:
        """The text whose pieces ``ids`` are."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=4)
def _coder(path: str, dropout: float, seed: int) -> PieceCoder:
    return PieceCoder(path, dropout, seed)


def encode_pieces(df: DataFrame, model_path: str, text_col: str = "text", into: str = "piece_ids",
                  dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """``df`` with the piece ids of each text (an empty list for null and empty texts).

    ``model_path`` must be readable on every executor. With ``dropout=0`` the pieces are
    those of the SentencePiece library. Equal texts are cut differently if they differ in
    ``id_col``, where ``df`` has it. A column that already has the name ``into`` stays, and the
    new one gets an underscore before it.
    """
    at = df.columns.index(text_col)
    named = df.columns.index(id_col) if id_col in df.columns else None

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        coder = _coder(model_path, dropout, seed)
        rows = []
        for first in range(0, batch.num_rows, 500):
            names = None if named is None else batch.column(named).slice(first, 500).to_pylist()
            rows += coder.encode(batch.column(at).slice(first, 500).to_pylist(), names)
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))]

    return append_columns(df, [T.StructField(free_name(df, into), T.ArrayType(T.IntegerType()))], encode)


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the texts restored from piece ids; null ids decode to an empty text."""
    at = df.columns.index(ids_col)

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        coder = _coder(model_path, 0.0, 0)
        column = batch.column(at)
        flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        return [pa.array([coder.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())]

    return append_columns(df, [T.StructField(free_name(df, into), T.StringType())], decode)
