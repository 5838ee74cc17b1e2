"""Verdicts on URLs from path rules and a list of blocked URLs.

The list is first turned into a blocked Bloom filter: one 64-bit block for a
few listed URLs, four bits of it for each.  URLs that miss a bit are certainly
not listed and never shuffled by URL; the few possible hits go through an exact
join with the list, which removes the false ones.  Everything is built of
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URLS_PER_BLOCK = 5


class Rule(NamedTuple):
    """A verdict for every URL of a host and its subdomains below a path."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between a URL's host and its query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Spellings of one address in one form.

    Scheme, leading ``www.``, fragment, tracking parameters and a closing
    slash make no difference.  NULL or no host: NULL.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)", ""), "^&", "")
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    text = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", text)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; NULL if none fits."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bits(url: Column) -> Column:
    code = F.xxhash64(F.lit("bits"), url)
    bits = F.lit(0).cast("bigint")
    for shift in (0, 6, 12, 18):
        place = F.shiftrightunsigned(code, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def is_listed(rows: DataFrame, url: str, listed: DataFrame, listed_url: str, into: str) -> DataFrame:
    """``rows`` with a boolean column ``into``: its ``url`` is in the list.

    Both columns are compared as they are; a NULL is never listed.  The list
    may repeat URLs and may be empty.
    """
    urls = listed.select(F.col(listed_url).alias("listed_url")).where("listed_url is not null").distinct()
    blocks = urls.count() // URLS_PER_BLOCK + 1
    bloom = urls.groupBy(_block(F.col("listed_url"), blocks).alias("block")).agg(
        F.bit_or(_bits(F.col("listed_url"))).alias("bits"))
    packed = rows.select(F.struct("*").alias("row"), F.col(url).alias("url"))
    tested = (packed.withColumn("block", _block(F.col("url"), blocks)).join(bloom, "block", "left")
              .withColumn("possible", F.coalesce(F.col("bits").bitwiseAND(_bits(F.col("url"))) == _bits(F.col("url")),
                                                 F.lit(False)) & F.col("url").isNotNull()))
    hits = tested.where("possible").join(urls, F.col("url") == F.col("listed_url"), "left")
    flagged = (tested.where("not possible").select("row", F.lit(False).alias("found"))
               .unionByName(hits.select("row", F.col("listed_url").isNotNull().alias("found"))))
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c != into]
    return flagged.select(*kept, F.col("found").alias(into))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], url: str = "url",
               listed_url: str = "url") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    The longest fitting rule decides; where none fits, URLs on the list are
    blocked and all others allowed.  A NULL URL, or one without ``://``, has an
    empty host and path and is allowed.  Columns of those four names are
    replaced; repeated rows are judged alike.
    """
    canonical = "canonical url of the row"
    found = is_listed(pages.withColumn(canonical, canonical_url(F.col(url))), canonical,
                      listed.select(canonical_url(F.col(listed_url)).alias("url")), "url", "url is listed")
    rule = matching_rule(url_host(F.col(url)), url_path(F.col(url)), rules)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return found.select(
        *kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(F.col("url is listed"), "block").otherwise("allow")).alias("verdict"))
