"""Filtering web pages by URL rules and by the reputation of their hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import staged
from ledgerspark.sources.tables import read_table

#: (host, path, verdict): holds for the host and its subdomains, and paths that start so.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Suffixes of two labels under which sites are registered.
LONG_SUFFIXES = [f"{kind}.{country}" for country, kinds in {
    "uk": "ac co gov ltd me net org plc sch", "au": "com edu gov id net org", "nz": "ac co govt net org school",
    "za": "ac co gov net org", "jp": "ac co go ne or", "kr": "ac co go ne or", "in": "ac co gov net org", "il": "ac co gov org",
    "br": "com edu gov net org", "ar": "com edu gob net org", "mx": "com edu gob net org", "co": "com edu gov net org",
    "pe": "com edu gob net org", "cn": "com edu gov net org", "tw": "com edu gov net org", "hk": "com edu gov net org",
    "sg": "com edu gov net org", "my": "com edu gov net org", "tr": "com edu gov net org", "ng": "com edu gov net org",
    "ke": "ac co go ne or", "id": "ac co go or web", "th": "ac co go in or", "ua": "com edu gov net org",
}.items() for kind in kinds.split()]
#: A host is blocked when its share of bad pages is above this, surely enough.
MAX_BAD_SHARE = 0.5
#: Standard deviations below the mean of the posterior that count as surely enough.
SURENESS = 1.645

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host``, with A-Z lower-cased, and ``path``; both empty without a ``://``."""
    url = F.coalesce("url", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn("host", F.translate(F.regexp_extract(url, _PARTS, 1), upper, upper.lower())) \
        .withColumn("path", F.regexp_extract(url, _PARTS, 2))


def matching_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a page's host and path, and its verdict; null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _shrunk(prior: Column, strength: float) -> Column:
    return (F.col("bad") + strength * prior) / (F.col("seen") + strength)


def _prior_strength(groups: DataFrame, mean: float) -> float:
    """How many pages a prior counts for, from how much the groups' shares differ (moments)."""
    share = F.col("bad") / F.col("seen")
    spread, noise = groups.where("seen > 0").agg(F.avg((share - mean) ** 2), F.avg(mean * (1 - mean) / F.col("seen"))).first()
    between = max((spread or 0) - (noise or 0), 1e-6)
    return min(1000.0, max(2.0, mean * (1 - mean) / between - 1))


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The posterior share of bad pages of each host: (host, bad_share, at_least).

    ``pages`` has page_id and host, ``outcomes`` page_id and bad (0 or 1) for some of them.
    A suffix is judged in the light of all pages, a registered domain in that of its suffix
    and a host in that of its domain: each is a beta-binomial whose prior is the level
    above. ``at_least`` is the lower bound of the share, so little-known hosts pass.
    """
    labels = F.split("host", r"\.")

    def last(count: Column) -> Column:
        count = F.least(F.size(labels), count)
        return F.array_join(F.slice(labels, -count, count), ".")

    long = last(F.lit(2)).isin(LONG_SUFFIXES).cast("int")
    hosts = staged(pages.join(outcomes, "page_id", "left").groupBy("host")
                   .agg(F.count("bad").alias("seen"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                   .withColumn("domain", last(2 + long)).withColumn("suffix", last(1 + long)), "hosts")
    bad, seen = hosts.agg(F.sum("bad"), F.sum("seen")).first()
    mean = ((bad or 0) + 1) / ((seen or 0) + 10)
    above, prior = hosts, F.lit(mean)
    for level in ("suffix", "domain"):
        keys = ["suffix"] if level == "suffix" else ["suffix", "domain"]
        groups = hosts.groupBy(keys).agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
        strength = _prior_strength(groups, mean)
        if level == "domain":
            groups = groups.join(above, "suffix")
        above = groups.select(*keys, _shrunk(prior, strength).alias(f"{level}_share"))
        prior = F.col(f"{level}_share")
    strength = _prior_strength(hosts, mean)
    judged = hosts.join(above, ["suffix", "domain"]).withColumn("bad_share", _shrunk(prior, strength))
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("seen") + strength + 1))
    return judged.select("host", "bad_share", (F.col("bad_share") - SURENESS * deviation).alias("at_least"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to pages (page_id, url).

    A rule decides where one fits, else the host's reputation. Pages without a host share
    the reputation of the empty host.
    """
    parts = with_url_parts(pages)
    bad_hosts = staged(host_reputation(parts.select("page_id", "host"), outcomes)
                       .where(F.col("at_least") > MAX_BAD_SHARE).select("host", F.lit("block").alias("_reputation")), "bad-hosts")
    rule, verdict = matching_rule(rules)
    return parts.join(bad_hosts, "host", "left").withColumn("rule", rule) \
        .withColumn("verdict", F.coalesce(verdict, "_reputation", F.lit("allow"))).drop("_reputation")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict. A page counts as bad when the document that its address numbers
    was labelled as of low quality or toxic."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(F.col("path"), r"/([0-9]{1,18})(?:[./]|$)", 1)
    named = with_url_parts(pages).select("page_id", number.try_cast("bigint").alias("doc_id"))
    outcomes = named.join(read_table(spark, tables_dir, "labels"), "doc_id").select(
        "page_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    return filter_urls(pages, outcomes).select("page_id", "host", "path", "rule", "verdict")
