"""Tokenizer expressions. Both run inside whole-stage codegen; no Python UDF.

Two splitting rules are in use:

* white-space tokens: maximal runs of characters other than space, tab, LF,
  CR and form feed. Vertical tab and Unicode spaces are token characters.
* single-space pieces: the line split at every U+0020 with trailing empty
  pieces dropped, so the empty line gives one empty piece and a line of spaces
  gives none. Leading and inner empty pieces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five ASCII characters that separate white-space tokens.
WHITESPACE_CLASS = "[^ \\t\\n\\r\\f]+"
LETTER_RUN = "[\\p{L}\\p{M}\\p{N}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_token_array(line: str | Column) -> Column:
    """Array of the white-space tokens of ``line``; empty for blank lines."""
    return F.regexp_extract_all(_col(line), F.lit(WHITESPACE_CLASS), 0)


def unicode_word_array(line: str | Column) -> Column:
    """Runs of Unicode letters, marks and numbers, each in lower case; punctuation separates words."""
    return F.transform(F.regexp_extract_all(_col(line), F.lit(LETTER_RUN), 0), F.lower)


def space_piece_array(line: str | Column) -> Column:
    """Array of single-space pieces with trailing empty pieces removed.

    ``rtrim`` removes only U+0020, so tabs and other white space stay inside
    the pieces.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (F.when(c == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))
