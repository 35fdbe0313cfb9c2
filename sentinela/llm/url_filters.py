"""Allowing and blocking web pages by address rules and by their aliases.

A rule decides for the addresses it fits. An address without one takes the
decision of its aliases: pages that redirect to each other, name each other as
canonical, or differ only in what a server ignores. Aliases are the connected
components over those links, so a block follows a page to all its addresses,
while an alias that a rule allows keeps the others allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.operators.components import connected_components
from sentinela.sources.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?`` or ``#``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """An address without scheme, ``www.``, fragment and tracking parameters."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|ref|fbclid|gclid)=")), "&")
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def _decoded(text: Column) -> Column:
    """Text of an HTML attribute with its character references resolved."""

    def piece(p: Column) -> Column:
        digits = F.regexp_extract(p, r"^&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});", 1)
        code = F.when(F.lower(F.left(digits, F.lit(1))) == "x", F.conv(F.substring(digits, 2, 6), 16, 10)).otherwise(F.when(digits != "", digits)).cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        rest = F.regexp_replace(p, r"^&[^;]*;", "")
        out = F.when(valid, F.concat(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"), rest))
        for name, sign in (("amp", "&"), ("quot", '"'), ("apos", "'"), ("lt", "<"), ("gt", ">")):
            out = out.when(F.startswith(p, F.lit(f"&{name};")), F.concat(F.lit(sign), rest))
        return out.otherwise(p)

    return F.array_join(F.transform(F.split(text, "(?=&)"), piece), "")


def resolve(url: Column, target: Column) -> Column:
    """The absolute address of a link on the page ``url``; empty for links
    that lead to no address, such as ``mailto:``."""
    site = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    place = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    folder = F.when(place == "", "/").otherwise(F.regexp_extract(place, r"^.*/", 0))
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.rlike(r"^[^:]+://"), target).otherwise(""))
        .when(site == "", "")
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(url, r"^[^:]+:", 0), target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, target))
        .when(target.rlike(r"^[?#]"), F.concat(site, place, target))
        .otherwise(F.concat(site, folder, target))
    )
    path = F.regexp_extract(full, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, s: F.when(s == ".", done).when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(s))))
    around = lambda group: F.regexp_extract(full, r"^([^:/?#]+://[^/?#]*)[^?#]*(.*)$", group)
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(around(1), F.array_join(kept, "/"), around(2))).otherwise(full)


def page_links(html: Column) -> Column:
    """What a page redirects to or names as canonical, as written there."""
    tags = F.filter(F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0)), lambda t: t.rlike(r"""(?i)rel\s*=\s*["']?canonical|http-equiv\s*=\s*["']?refresh"""))
    targets = F.transform(tags, lambda t: F.regexp_extract(t, r"""(?i)(?<![\w-])(?:href|url)\s*=\s*["']?\s*([^"'\s>]+)""", 1))
    return F.when(html.isNotNull(), F.filter(targets, lambda t: t != ""))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html) with ``host``, ``path``,
    the ``rule`` that fits best (null if none) and ``verdict``, ``allow`` or
    ``block``.

    A rule (host, path, verdict) fits its host and all subdomains when the
    address's path starts with the rule's; the longest wins, and of equally
    long ones an allowing one. Without a rule, an address is blocked if some
    alias is blocked by a rule and none is allowed by one, whether or not the
    alias is a row of ``pages`` itself. Null addresses, and
    those without ``://``, have empty host and path, fit no rule, have no
    aliases and are allowed.
    """
    named = pages.where("url is not null").select("url", F.explode(page_links(F.col("html"))).alias("to"))
    named = stored(named.select("url", resolve(F.col("url"), _decoded(F.col("to"))).alias("to")).where("to <> ''").distinct(), "page-links")
    known = pages.where("url is not null").select("url").unionByName(named.select(F.col("to").alias("url"))).distinct()
    parts = stored(known.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), "addresses")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), F.concat("host", "path").alias("rule"), "verdict")
    fits = parts.select("url", "path", F.explode(suffixes).alias("suffix")).join(rule, "suffix").where(F.startswith("path", "start"))
    order = F.struct(F.length("rule"), (F.col("verdict") == "allow").cast("int"), "rule")
    ruled = stored(fits.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), order).alias("by")).select("url", "by.*"), "ruled")

    links = parts.where("host <> ''").select(F.xxhash64("url").alias("a"), F.xxhash64(plain_address(F.col("url"))).alias("b")).unionByName(
        named.select(F.xxhash64(plain_address(F.col("url"))).alias("a"), F.xxhash64(plain_address(F.col("to"))).alias("b"))
    )
    aliases = connected_components(links)
    votes = ruled.select(F.xxhash64("url").alias("id"), "verdict").join(aliases, "id").groupBy("component").agg(
        (F.max((F.col("verdict") == "block").cast("int")) > F.max((F.col("verdict") == "allow").cast("int"))).alias("blocked")
    )
    shared = aliases.join(votes.where("blocked"), "component").select("id", "blocked")
    verdict = F.coalesce("verdict", F.when(F.col("blocked"), "block"), F.lit("allow"))
    judged = parts.join(ruled, "url", "left").withColumn("id", F.xxhash64("url")).join(shared, "id", "left").select("url", "host", "path", "rule", verdict.alias("verdict"))
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )
