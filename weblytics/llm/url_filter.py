"""Block listed URLs: a blocked Bloom filter in front of an exact join.

The list may hold far more URLs than a task can, so it is never broadcast. A
filter is: every listed URL sets a few bits of one 64-bit block. It grows with
the list up to a fixed size, beyond which more URLs go on to the join.
Only URLs whose bits are all set, listed ones and a few false positives, take
part in the exact join. Everything is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BLOCKS = 1 << 21  # a broadcast of some 25 MB
_LISTED_PER_BLOCK = 4
_BITS = 4
_TRACKING = r"(?:^|&)(?:utm_[^=&]*|ref|fbclid|gclid)(?:=[^&]*)?"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page; null for null.

    The scheme, ``www.``, the fragment, tracking parameters and a trailing
    slash go; the host is lower-cased, the rest keeps its case. An address
    without ``://`` stays as it is.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), _TRACKING, "")
    query = F.regexp_replace(query, "^&", "")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(url.contains("://"), F.concat(page, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))).otherwise(url)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    bits = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")
    return reduce(Column.bitwiseOR, [
        F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
        for k in range(_BITS)])


def listed_urls(urls: DataFrame, listed: DataFrame, key: str, max_blocks: int = MAX_FILTER_BLOCKS) -> DataFrame:
    """Distinct values of ``key`` in ``urls`` that ``listed`` holds, by filter and exact join.

    The broadcast filter has at most ``max_blocks`` rows of a number and 64
    bits, however long the list; a longer list lets more URLs through to the
    join, which decides. Null keys are in no list.
    """
    listed = listed.filter(F.col(key).isNotNull())
    blocks = min(max(listed.count() // _LISTED_PER_BLOCK, 1), max_blocks)
    bloom = listed.groupBy(_block(F.col(key), blocks).alias("_block")).agg(
        F.bit_or(_mask(F.col(key))).alias("_bits"))
    mask = _mask(F.col(key))
    possible = (urls.select(key).filter(F.col(key).isNotNull())
                .join(F.broadcast(bloom), _block(F.col(key), blocks) == F.col("_block"))
                .filter(F.col("_bits").bitwiseAND(mask) == mask).select(key).distinct())
    return possible.join(listed.select(key), key, "left_semi")


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest of ``rules`` that fits, else null.

    A rule (host, path, verdict) fits its host and all subdomains if the path
    starts with the rule's. Equally long rules go in their order.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in reversed(longest_first):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]],
               url_col: str = "url") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides; where none fits, URLs whose canonical
    form is in ``listed`` (column ``canonical``) are blocked and all others,
    null ones too, allowed. Existing columns of the new names are replaced.
    """
    new = ["host", "path", "rule", "verdict"]
    rest = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c not in new))
    url = F.col("url")
    judged = (pages.select(rest.alias("row"), F.col(url_col).alias("url"))
              .select("row", canonical_url(url).alias("canonical"), url_host(url).alias("host"), url_path(url).alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    # Only urls that no rule decides can hit; the others get a key of their own and spread evenly.
    open_urls = judged.filter(F.col("found").isNull()).select("canonical")
    hits = listed_urls(open_urls, listed, "canonical").select(F.col("canonical").alias("hit"))
    key = F.when(F.col("found").isNull(), F.col("canonical"))
    return (judged.withColumn("key", F.coalesce(key, F.concat(F.lit("\u0000"), F.uuid(F.lit(1)))))
            .join(hits, F.col("key") == F.col("hit"), "left")
            .select("row.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
                F.col("found.verdict"), F.when(F.col("hit").isNotNull(), "block").otherwise("allow")).alias("verdict")))
