"""Blocking pages by url, including the addresses that lead to them.

A blocked site stays reachable through redirects and copies that name it as
their canonical address.  Urls that such links connect count as one resource,
and a block reaches all of it, unless a rule allows one of its urls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.components import components
from airlake.llm.tables import read_table
from airlake.session import materialized

#: (host, path, verdict): holds for the host and its subdomains, below the path.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path`` to rows with a
    ``url``.  Both are empty for a null url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return urls.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def longest_rule(rules: list[tuple[str, str, str]]) -> Column:
    """A struct ``rule`` (host and path) and ``verdict`` of the longest rule
    that fits ``host`` and ``path``; null if none does."""
    found = []
    for host, path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        value = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        found.append(F.when(fits & F.startswith("path", F.lit(path)), value))
    return F.coalesce(*found)


def resolved(target: Column, url: Column) -> Column:
    """The absolute address that ``target`` means on the page ``url``; null
    where it has a scheme without ``//``, or is relative and the page has no
    absolute url."""
    base = F.when(url.rlike(r"^[A-Za-z][\w+.-]*://"), url)
    site = F.regexp_extract(base, r"^[^:]+://[^/?#]*", 0)
    path = F.regexp_extract(base, r"^[^:]+://[^/?#]*([^?#]*)", 1)
    own = F.regexp_extract(target, r"^[^?#]*", 0)
    rest = F.regexp_extract(target, r"^[^?#]*(.*)$", 1)
    whole = F.when(F.startswith(own, F.lit("/")), own).otherwise(F.concat(F.lit("/"), F.regexp_extract(path, r"^/?(.*/)?", 1), own))
    parts = F.split(F.regexp_replace(whole, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
    step = lambda done, part: F.when(part == "..", up(done)).when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    parts = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), step)
    return (
        F.when(target.rlike(r"^[A-Za-z][\w+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][\w+.-]*:"), F.lit(None))
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, r"^[^:]+:", 0), target))
        .when(own == "", F.concat(site, path, F.when(F.startswith(rest, F.lit("?")), rest).otherwise(F.regexp_extract(base, r"\?[^#]*", 0))))
        .otherwise(F.concat(site, F.lit("/"), F.array_join(parts, "/"), rest))
    )


def address(url: Column) -> Column:
    """What a url names: its host in lower case, and no fragment."""
    site = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0)
    rest = F.substring(url, F.length(site) + 1, F.length(url))
    return F.concat(F.translate(site, UPPER, LOWER), F.regexp_extract(rest, r"^[^#]*", 0))


def canonical_links(pages: DataFrame) -> DataFrame:
    """Edges ``source``, ``target`` from pages (``url``, ``html``) to the
    address that they name as canonical or refresh to."""
    tag = r"""(?is)<(?:link\b[^>]*\brel=["']?canonical\b|meta\b[^>]*\bhttp-equiv=["']?refresh\b)[^>]*>"""
    links = F.regexp_extract_all("html", F.lit(tag), F.lit(0))
    target = F.regexp_extract(F.col("tag"), r"""(?i)\b(?:href|url)=["']?([^"'\s>]+)""", 1)
    return (
        pages.where(F.col("html").rlike(tag))
        .select(F.col("url").alias("source"), F.explode(links).alias("tag"))
        .select("source", target.alias("target"))
        .where(F.col("target") != "")
        .select("source", resolved(F.col("target"), F.col("source")).alias("target"))
        .where(F.col("target").isNotNull())
    )


def judge(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block every page (``page_id``, ``url``).

    ``links`` has edges ``source`` and ``target`` between urls, such as a
    crawl's redirects and :func:`canonical_links`.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` and ``aliases`` (``block`` or ``allow`` where the decision
    came through links, else null).

    A page's own rule always decides.  Without one, the page is blocked if a
    url linked with it, over any number of steps, is blocked by a rule and
    none is allowed by one; everything else is allowed.  Pages without a url
    are linked with nothing.  Urls that differ only in the case of their host
    or in their fragment are one.  Repeated rows get equal verdicts.
    """
    groups = components(links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")))
    groups = materialized(groups)
    members = host_and_path(groups.withColumnRenamed("node", "url")).withColumn("fit", longest_rule(rules))
    decided = (
        members.groupBy("component")
        .agg(F.min("fit.verdict").alias("aliases"))  # "allow" comes before "block"
        .where(F.col("aliases").isNotNull())
    )
    aliases = groups.join(decided, "component").select(F.col("node").alias("_url"), "aliases")
    judged = host_and_path(pages.select("page_id", "url")).withColumn("fit", longest_rule(rules))
    return judged.join(aliases, address(F.col("url")) == F.col("_url"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "aliases", F.lit("allow")).alias("verdict"),
        F.when(F.col("fit").isNull(), F.col("aliases")).alias("aliases"),
    )


def query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's verdict under the standing rules and the links that the
    pages hold."""
    pages = read_table(spark, source_dir, "pages")
    return judge(pages, canonical_links(pages))
