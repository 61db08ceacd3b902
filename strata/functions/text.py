"""Tokenising expressions: delimited lists, keyword tags and tagged words."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_nonempty(c, sep: str) -> Column:
    """Pieces of ``c`` split on the literal ``sep``, empty pieces dropped; null gives an empty list."""
    pieces = F.split(F.coalesce(_col(c), F.lit("")), re.escape(sep))
    return F.filter(pieces, lambda x: x != "")


def keyword_tags(c) -> Column:
    """Tags of a ``word:score`` list.

    The value is split on single spaces, empty items are dropped, each item
    keeps the text before its first colon (the whole item without one), empty
    results are dropped and repeats are kept once, in first-seen order.
    Null gives an empty list.
    """
    items = split_nonempty(c, " ")
    heads = F.transform(items, lambda x: F.substring_index(x, ":", 1))
    return F.array_distinct(F.filter(heads, lambda x: x != ""))


def tagged_words(c) -> Column:
    """Verbs and noun-like words of a space-separated ``word/tag`` text.

    Each non-empty item splits at its last ``/``; items without one are
    skipped.  A word is kept when it is longer than one character and its tag
    is exactly ``v`` or contains ``n``.  Original order is kept.
    """
    items = F.filter(split_nonempty(c, " "), lambda x: F.instr(x, "/") > 0)
    pairs = F.transform(
        items,
        lambda x: F.struct(
            F.regexp_extract(x, r"^(.*)/[^/]*$", 1).alias("word"),
            F.substring_index(x, "/", -1).alias("tag"),
        ),
    )
    kept = F.filter(
        pairs,
        lambda p: (F.char_length(p["word"]) > 1) & ((p["tag"] == "v") | (F.instr(p["tag"], "n") > 0)),
    )
    return F.transform(kept, lambda p: p["word"])


def trimmed(value: Column | str) -> Column:
    """The text without white space at its ends: spaces, tabs and line breaks of any kind.

    Almost all values have none, and white space sorts before ``!``, so two
    comparisons spare them the search through a list of characters.
    """
    text = _col(value)
    padded = (text < "!") | (F.substring(text, -1, 1) < "!")
    return F.when(padded, F.btrim(text, F.lit(" \t\n\x0b\f\r"))).otherwise(text)
