"""Strict text-to-number checks.

Spark's casts trim white space and accept forms such as ``NaN`` or ``1e3``;
the raw inputs here need exact shapes, so every cast is guarded by a full
regular-expression match (``\\z`` anchors at the very end of the text, unlike
``$``, which also matches before a final line break).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id: optional minus sign and 1 to 18 digits (always fits a signed 64-bit).
ID_PATTERN = "-?[0-9]{1,18}"
# A decimal number: optional sign, digits with an optional fraction, or a
# fraction alone (4, 4.0, 4., .5). No exponent, NaN or Infinity.
DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)"
# A signed or unsigned decimal integer of any length (range checked by cast).
INTEGER_PATTERN = "[+-]?[0-9]+"


def full_match(c: Column, pattern: str) -> Column:
    return c.rlike(f"^(?:{pattern})\\z")


def is_id(c: Column) -> Column:
    return F.coalesce(full_match(c, ID_PATTERN), F.lit(False))


def parse_id(c: Column) -> Column:
    """BIGINT of a well-formed id, else NULL."""
    return F.when(is_id(c), c.try_cast("bigint"))


def is_decimal(c: Column) -> Column:
    return F.coalesce(full_match(c, DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """DOUBLE of a well-formed decimal number, else NULL."""
    return F.when(is_decimal(c), c.try_cast("double"))


def is_int32(c: Column) -> Column:
    """True when ``c`` is a decimal integer that fits in 32 bits."""
    return F.coalesce(full_match(c, INTEGER_PATTERN) & c.try_cast("int").isNotNull(),
                      F.lit(False))
