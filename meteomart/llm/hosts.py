"""Allow or block pages by their address, by rules first and by the links between hosts where no rule fits."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.common import join_unique, written

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
#: Share of its score that a host passes on along its links.
DAMPING = 0.85
CLOSE_ENOUGH = 1e-3
MOST_ROUNDS = 40
#: A host is blocked from this distrust on, if it exceeds its trust.
LEAST_DISTRUST = 0.5


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = [
    UrlRule("net", "/", False),
    UrlRule("example.net", "/en/", True),
    UrlRule("example.com", "/de/", False),
    UrlRule("org", "/fr/", True),
]


def _after_scheme(url: Column, part: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    return F.translate(_after_scheme(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return _after_scheme(url, 2)


def longest_rule(host: Column, path: Column, rules: list[UrlRule], value: str) -> Column:
    """``value`` (``name`` or ``allow``) of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: -len(r.name))
    return F.coalesce(*[F.when(r.fits(host, path), F.lit(getattr(r, value))) for r in ordered], F.lit(None))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target`` and ``share``: how a host's links to other hosts divide among them."""
    found = pages.select(url_host(F.col(url)).alias("source"), F.explode(F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1))).alias("link"))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    counted = found.select("source", url_host(absolute).alias("target")).where("target <> '' and source <> '' and source <> target").groupBy("source", "target").count()
    return counted.join(counted.groupBy("source").agg(F.sum("count").alias("all")), "source").select("source", "target", (F.col("count") / F.col("all")).alias("share"))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Score of each ``host``: its ``seed``, and ``DAMPING`` of what ``links`` bring it from source to target.

    Links count only for the ``open`` share of a host, that of its pages
    which no rule decides; so seeds stay as they are, whatever links reach
    them. Only grouped sums are gathered for a host.
    """
    seeds = written(seeds, "seeds")
    scores = seeds.select("host", F.col("seed").alias("score"))
    for _ in range(MOST_ROUNDS):
        sent = links.join(scores, links["source"] == scores["host"]).groupBy("target").agg(F.sum(F.col("share") * F.col("score")).alias("sent"))
        fresh = seeds.join(sent, seeds["host"] == sent["target"], "left").select(
            "host", (F.col("seed") + F.col("open") * DAMPING * F.coalesce("sent", F.lit(0.0))).alias("score")
        )
        fresh = written(fresh, "scores")
        change = fresh.join(scores.withColumnRenamed("score", "before"), "host").agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = fresh
        if change is None or change < CLOSE_ENOUGH:
            break
    return scores


def judge_hosts(pages: DataFrame, rules: list[UrlRule], url: str = "url", html: str = "html") -> DataFrame:
    """``host``, ``trust``, ``distrust`` and ``blocked`` of each host that has pages or is linked to.

    Trust starts at the hosts whose pages rules allow, by the share of those
    pages, and is divided among the hosts they link to. Distrust is how
    likely a walk along a host's links comes to a blocked page; so it does
    not depend on how many others link there too.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    allowed = longest_rule(host, path, rules, "allow")
    share = lambda side: F.avg(F.when(F.col("allowed") == side, 1.0).otherwise(0.0))
    own = pages.select(host.alias("host"), allowed.cast("boolean").alias("allowed")).groupBy("host").agg(share(True).alias("good"), share(False).alias("bad"))
    links = written(host_links(pages, url, html), "links")
    everyone = own.join(links.select(F.col("target").alias("host")).distinct(), "host", "full")
    seeds = written(everyone.fillna(0.0, ["good", "bad"]).withColumn("open", 1 - F.col("good") - F.col("bad")), "hosts")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    trust = propagate(seeds.select("host", F.col("good").alias("seed"), "open"), links).withColumnRenamed("score", "trust")
    distrust = propagate(seeds.select("host", F.col("bad").alias("seed"), "open"), back).withColumnRenamed("score", "distrust")
    blocked = (F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust"))
    return trust.join(distrust, "host").withColumn("blocked", blocked)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    hosts = written(judge_hosts(pages, RULES).select("host", "blocked"), "verdicts")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), longest_rule(host, path, RULES, "name").cast("string").alias("rule"), longest_rule(host, path, RULES, "allow").cast("boolean").alias("allowed"))
    judged = join_unique(written(urls, "urls"), hosts, "host")
    allow = F.coalesce("allowed", ~F.col("blocked"), F.lit(True))
    return judged.select("page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"))
