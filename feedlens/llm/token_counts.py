"""Token counts of whole texts as a byte-level BPE tokenizer file gives them.

Some blanks always separate tokens: one that has no white space right before it, or none
right after it. Ordinary texts are cut there and the count of each distinct cut piece is
kept, so a common word is encoded once per worker.

A huge text is encoded in overlapping chunks with token offsets. In the overlap both
encodings must have a token boundary at one and the same such blank; the chunks are spliced
there. Where no such place exists the overlap is widened, at worst to the whole text, so the
sum always equals the count of the text encoded in one go.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedlens.llm.rows import append_columns, free_name

#: A blank with white space before it and white space or the end after it may join a token.
_UNSURE = re.compile(r"\s (?!\S)")
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts the tokens of texts; ``memory`` is the number of distinct pieces remembered."""

    def __init__(self, path: str, chunk_chars: int = 65_536, overlap_chars: int = 512, memory: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap, self.memory = chunk_chars, overlap_chars, memory
        #: Tokens of a blank followed by the piece.
        self.spaced: dict[str, int] = {}

    def _encoded_sizes(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text, 0 for null and empty ones."""
        out, cut, whole = [0] * len(texts), {}, {}
        for i, text in enumerate(texts):
            if text and len(text) > self.chunk:
                out[i] = self.spliced(text)
            elif text and _UNSURE.search(text):
                whole[i] = text
            elif text:
                first, *rest = text.split(" ")
                whole[i], cut[i] = first, rest
        for i, size in zip(whole, self._encoded_sizes(list(whole.values())), strict=True):
            out[i] = size
        if len(self.spaced) > self.memory:
            self.spaced.clear()
        fresh = list(set().union(*cut.values()) - self.spaced.keys()) if cut else []
        self.spaced.update(zip(fresh, self._encoded_sizes([" " + w for w in fresh]), strict=True))
        for i, rest in cut.items():
            out[i] += sum(map(self.spaced.__getitem__, rest))
        return out

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of ``text[begin:end]`` start in ``text``."""
        encoded = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return [begin + a for a, _ in encoded.offsets]

    def spliced(self, text: str) -> int:
        """Tokens of a huge text, from overlapping chunks."""
        total, begin, end = 0, 0, min(self.chunk, len(text))
        starts = self._starts(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                after = end - overlap
                if after <= begin:
                    end = min(len(text), end + max(self.chunk, end - begin))
                    starts = self._starts(text, begin, end)
                    break
                upto = min(len(text), after + self.chunk)
                if upto <= end:
                    upto = min(len(text), end + self.chunk)
                following = self._starts(text, after, upto)
                common = set(starts).intersection(following)
                places = [m.start() for m in _BOUNDARY.finditer(text, after + 1, end - 1) if m.start() in common]
                if places:
                    at = places[len(places) // 2]
                    total += sum(a < at for a in starts)
                    starts = [a for a in following if a >= at]
                    begin, end = at, upto
                    break
                overlap *= 2
        return total + len(starts)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(df: DataFrame, tokenizer_path: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of each text, without special tokens added.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library that every executor
    can read. Null and empty texts have 0 tokens.
    """
    at = df.columns.index(text_col)

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        counter, sizes = _counter(tokenizer_path), []
        for first in range(0, batch.num_rows, 500):
            sizes += counter.counts(batch.column(at).slice(first, 500).to_pylist())
        return [pa.array(sizes, pa.int64())]

    return append_columns(df, [T.StructField(free_name(df, into), T.LongType())], count)
