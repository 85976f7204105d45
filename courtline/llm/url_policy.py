"""URL filtering by host rules, carried over redirects and canonical links.

A URL with a rule of its own follows it.  Redirects and canonical links tie
the addresses of one page together; an address without a rule shares the fate
of its group: allowed if any address in it is explicitly allowed, otherwise
blocked if any is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.frames import stored


@dataclass(frozen=True)
class Rule:
    """``address`` is a host, which stands for its subdomains too, and the start of a path."""

    address: str
    verdict: str


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """(host, path): host with A-Z in lower case; both empty for a null URL or one without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: F.Column, path: F.Column, rules: list[Rule]) -> F.Column:
    """(rule, verdict) of the longest rule that fits; null if none does.

    Of rules of equal length an allowing one goes first.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.address), r.verdict == "allow")):
        name, slash, start = rule.address.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule.address).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: F.Column) -> F.Column:
    """A URL as a node: without its fragment, scheme and host in lower case."""
    head = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    rest = F.regexp_extract(url, r"(?s)^[^:/?#]+://[^/?#]*([^#]*)", 1)
    return F.when(head != "", F.concat(F.lower(head), rest))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target): redirects and canonical links stated in the pages' own markup."""
    tags = F.regexp_extract_all(F.col(f"`{html}`"), F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tag = F.explode(F.filter(tags, lambda t: t.rlike(r"(?i)canonical|refresh")))
    found = pages.select(F.col(f"`{url}`").alias("url"), tag.alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"""(?i)^<link\b.*\brel\s*=\s*["']?canonical\b"""),
                       F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1))
    refresh = F.when(F.col("tag").rlike(r"""(?i)^<meta\b.*\bhttp-equiv\s*=\s*["']?refresh\b"""),
                     F.regexp_extract("tag", r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    target = F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract("url", r"^[^:/?#]+:", 0)
    root = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.concat(root, F.coalesce(F.nullif(F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*(/(?:[^?#]*/)?)", 1), F.lit("")), F.lit("/")))
    absolute = (F.when(target.rlike(r"^[^:/?#]+://"), target).when(target.startswith("//"), F.concat(scheme, target))
                .when(target.startswith("/"), F.concat(root, target)).when(target != "", F.concat(folder, target)))
    return found.select(_address(F.col("url")).alias("source"), _address(absolute).alias("target")).filter(
        "source IS NOT NULL AND target IS NOT NULL AND source <> target")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule], keep: list[str], url: str = "url") -> DataFrame:
    """Allow or block every page by its URL.

    ``links`` (source, target) holds redirects and canonical links.  Returns the
    ``keep`` columns and ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.  A null or malformed URL has an empty host and path and is
    allowed, as is every URL that neither a rule nor an alias decides.
    """
    groups = stored(connected_components(links.select("source", "target")), "aliases")
    host, path = url_parts(F.col("node"))
    parts = groups.select("component", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("verdict", matching_rule(F.col("host"), F.col("path"), rules)["verdict"])
    fates = ruled.groupBy("component").agg(
        F.when(F.max(F.col("verdict") == "allow"), "allow").when(F.max(F.col("verdict") == "block"), "block").alias("fate"))
    fates = groups.join(fates.filter("fate IS NOT NULL"), "component").select(F.col("node").alias("address"), "fate")
    host, path = url_parts(F.col(f"`{url}`"))
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("page"), _address(F.col(f"`{url}`")).alias("address"),
                          host.alias("host"), path.alias("path"))
    judged = judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)).join(fates, "address", "left")
    return judged.select("page.*", "host", "path", F.col("own.rule").alias("rule"),
                         F.coalesce("own.verdict", "fate", F.lit("allow")).alias("verdict"))
