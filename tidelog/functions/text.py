"""Tokenising text lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: ASCII letters, digits and underscore. Everything else separates words,
# accented and non-Latin letters included.
WORD_CHAR = "[A-Za-z0-9_]"
SEPARATOR_RUN = "[^A-Za-z0-9_]+"


def word_tokens(text: Column) -> Column:
    """The ordered words of a line, as ``array<string>``.

    The line is lower-cased (Unicode, locale-independent) and split at runs of
    non-word characters. Non-empty pieces are kept. An empty line is one empty word,
    and a line that starts with a separator and holds a word character gets an empty
    word first; a line of separators only has no words. A null line gives null.
    """
    low = F.lower(text)
    keep_leading = (low == F.lit("")) | low.rlike(WORD_CHAR)
    return F.filter(F.split(low, SEPARATOR_RUN, -1),
                    lambda word, i: (word != F.lit("")) | ((i == 0) & keep_leading))


def word_runs(text: Column) -> Column:
    """The lower-case words of a line as ``array<array<string>>``: words of one inner array have nothing
    but spaces, tabs and line breaks between them."""
    stretches = F.split(F.lower(text), r"[^a-z0-9_ \t\n\r]+", -1)
    return F.transform(stretches, lambda part: F.filter(F.split(part, r"[ \t\n\r]+", -1), lambda word: word != ""))
