"""Text cleaning and the three tokenizers, as built-in Column expressions.

The tokenizers serve different jobs and must stay separate:

- ``clean_tokens``: description and title, tags removed, lower-cased, ASCII letter and
  digit runs of at least ``min_length``, stop words and link fragments dropped. Feeds
  keyword routing and arrival-time TF-IDF.
- ``raw_words``: the description split at runs of ASCII whitespace, nothing cleaned.
  Feeds the windowed word count.
- ``title_words``: the headline lower-cased and split at every single whitespace
  character, trailing empty strings dropped. Feeds hashed headline features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag span: '<', then any characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]*>"
# A literal backslash followed by t, n or r (escape sequences left in scraped text).
LITERAL_ESCAPE_PATTERN = r"\\[tnr]"
# Anything that is not a lower-case ASCII letter or digit.
NON_WORD_PATTERN = r"[^a-z0-9]"
# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def item_text(description: Column, title: Column, absent: str = " ") -> Column:
    """Description, one space, then title; an absent part is replaced by ``absent``."""
    return F.concat(F.coalesce(description, F.lit(absent)), F.lit(" "), F.coalesce(title, F.lit(absent)))


def strip_tags(text: Column) -> Column:
    """Replace each ``<...>`` span with one space."""
    return F.regexp_replace(text, TAG_PATTERN, " ")


def normalize_text(text: Column) -> Column:
    """Tags to spaces, lower-case, literal escapes to spaces, then all but a-z0-9 to spaces."""
    lowered = F.lower(strip_tags(text))
    unescaped = F.regexp_replace(lowered, LITERAL_ESCAPE_PATTERN, " ")
    return F.regexp_replace(unescaped, NON_WORD_PATTERN, " ")


def word_runs(text: Column, min_length: int = 4) -> Column:
    """Maximal runs of a-z0-9 of at least ``min_length`` characters, in order.

    Works on the lower-cased, tag- and escape-free text; a greedy leftmost match of the
    class is exactly a maximal run, so the blanking step of ``normalize_text`` is implied.
    """
    lowered = F.lower(strip_tags(text))
    unescaped = F.regexp_replace(lowered, LITERAL_ESCAPE_PATTERN, " ")
    return F.regexp_extract_all(unescaped, F.lit(f"[a-z0-9]{{{int(min_length)},}}"), 0)


def drop_stopwords_and_links(tokens: Column, stopwords: Sequence[str] | None) -> Column:
    """Drop tokens equal to a stop word, or containing ``http``, keeping order and repeats."""
    words = sorted(set(stopwords or ()))
    if words:
        return F.filter(tokens, lambda t: ~t.isin(words) & ~t.contains("http"))
    return F.filter(tokens, lambda t: ~t.contains("http"))


def clean_tokens(text: Column, stopwords: Sequence[str] | None, min_length: int = 4) -> Column:
    """The cleaned token list of an item text (an empty array for no tokens)."""
    return drop_stopwords_and_links(word_runs(F.coalesce(text, F.lit("")), min_length), stopwords)


def raw_words(text: Column) -> Column:
    """Split at each maximal run of ASCII whitespace; leading or trailing runs give ''."""
    return F.split(text, ASCII_SPACE_CLASS + "+", -1)


def title_words(title: Column) -> Column:
    """Lower-case (full Unicode), split at every whitespace character, drop trailing ''.

    Leading and inner empty strings stay; '' gives [''] and ' ' gives [].
    """
    parts = F.split(F.lower(title), ASCII_SPACE_CLASS, -1)
    # Index of the last non-empty part; trailing empties after it are dropped.
    last = F.aggregate(
        F.sequence(F.lit(1), F.size(parts)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(parts, i) != F.lit(""), i).otherwise(acc),
    )
    return F.when(F.size(parts) == 1, parts).otherwise(F.slice(parts, 1, last))
