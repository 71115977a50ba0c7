"""Column rules for combined-format access-log lines.

A line is split at every single space and trailing empty tokens are dropped
(the same single-space rule as ``space_piece_array``). Counting from 0, a
complete line has at least 12 tokens::

    addr ident user [dd/Mon/yyyy:HH:mm:ss +zone] "METHOD path PROTO" status bytes "referer" "agent..."
     0     1    2    3                    4       5      6    7      8      9      10        11 (12)

Only the fields the reports need are taken; the user agent keeps its first two
tokens, and referer and agent keep their quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weblytics.functions.numbers import is_int32
from weblytics.functions.text import space_piece_array

MIN_TOKENS = 12

# English month abbreviations, in calendar order (matched in any letter case).
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]

# dd/Mon/yyyy:HH:mm:ss, nothing before or after.
LOG_TIME_PATTERN = "^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\\z"


def tokens(line: str | Column) -> Column:
    return space_piece_array(line)


def token(toks: Column, i: int) -> Column:
    """Token ``i`` of a complete line, NULL for short lines."""
    return F.when(F.size(toks) >= MIN_TOKENS, F.get(toks, i))


def time_local(toks: Column) -> Column:
    """Token 3 without its first character ('['); NULL when empty or short."""
    t3 = token(toks, 3)
    return F.when(t3 != "", F.substring(t3, 2, 1 << 30))


def user_agent(toks: Column) -> Column:
    """Token 11, plus a space and token 12 when the line has one."""
    return F.when(F.size(toks) >= MIN_TOKENS,
                  F.when(F.size(toks) > MIN_TOKENS,
                         F.concat(F.get(toks, 11), F.lit(" "), F.get(toks, 12)))
                   .otherwise(F.get(toks, 11)))


def valid_flag(toks: Column) -> Column:
    """Complete line, non-empty time token, 32-bit integer status below 400."""
    status = token(toks, 8)
    ok = ((F.size(toks) >= MIN_TOKENS) & (token(toks, 3) != "")
          & is_int32(status) & (status.try_cast("int") < 400))
    return F.coalesce(ok, F.lit(False))


def malformed_reason(toks: Column) -> Column:
    """First reason a line cannot be parsed, NULL for parseable lines.

    'short' (under 12 tokens), 'no_time' (empty token 3), 'bad_status'
    (token 8 not a 32-bit decimal integer). A well-formed status of 400 or
    more is an error response, not a malformed line.
    """
    return (F.when(F.size(toks) < MIN_TOKENS, F.lit("short"))
             .when(F.get(toks, 3) == "", F.lit("no_time"))
             .when(~is_int32(F.get(toks, 8)), F.lit("bad_status")))


def event_time(time_text: str | Column) -> Column:
    """Logged wall-clock time of ``dd/Mon/yyyy:HH:mm:ss`` as TIMESTAMP_NTZ.

    The zone token is never read, so times are not shifted. Anything that is
    not exactly a real date-time (31 Sep, one-digit day, ISO text, trailing
    text, second 60) gives NULL.
    """
    c = F.col(time_text) if isinstance(time_text, str) else time_text
    matched = F.coalesce(c.rlike(LOG_TIME_PATTERN), F.lit(False))
    # Once the shape is checked, the six fields are the pieces between / and :.
    parts = F.split(c, "[/:]", -1)

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.get(parts, 1)))
    return F.when(matched & (month > 0) & (part(5) < 60),
                  F.try_make_timestamp_ntz(part(2), month.cast("int"), part(0), part(3),
                                           part(4), part(5)))


def time_label(ts: Column) -> Column:
    """``yyyy.MM.dd:HH:mm:ss`` of a zone-free time.

    Made from its text: date_format would convert it through the session's
    time zone and shift hours that a clock change skips there.
    """
    return F.translate(ts.cast("string"), "- ", ".:")


def hour_bucket(ts: Column) -> Column:
    """``yyyyMMddHH`` of a zone-free time, whatever the session's time zone."""
    return F.translate(F.substring(ts.cast("string"), 1, 13), "- ", "")


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds of a zone-free time since 1970, whatever the session's time zone."""
    return (F.unix_date(ts.cast("date")).cast("bigint") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.second(ts))


def referer_domain(referer: str | Column) -> Column:
    """Referring site by plain text rules (not URL parsing).

    Under 8 characters: unchanged. Otherwise remove every double quote, then
    every 'http://', then every 'https://', and cut before the first '/'
    unless it is the first character. '"-"' stays '"-"' and 'ftp://h/x'
    gives 'ftp:'.
    """
    r = F.col(referer) if isinstance(referer, str) else referer
    stripped = F.replace(F.replace(F.replace(r, F.lit('"'), F.lit("")),
                                   F.lit("http://"), F.lit("")),
                         F.lit("https://"), F.lit(""))
    cut = F.when(F.instr(stripped, "/") > 1, F.substring_index(stripped, "/", 1)).otherwise(stripped)
    return F.when(F.length(r) < 8, r).otherwise(cut)
