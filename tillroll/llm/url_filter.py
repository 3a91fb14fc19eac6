"""Allow and block rules for page URLs, carried over to redirect and canonical aliases.

A rule names a host and a path prefix and fits the host with all its
subdomains; of several that fit, the longest decides. Blocked pages often
return under another address, so pages that redirect to each other or name the
same canonical address form one group, found as connected components. A page
without a rule of its own is blocked if its group holds a blocked page and no
explicitly allowed one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.session import materialize

#: (verdict, host, path prefix) of the rules in force.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that name the way a visitor came, not the page.
_TRACKING = r"(?<=[?&])(utm_[^&]*|ref=[^&]*|fbclid=[^&]*|gclid=[^&]*)(&|$)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty for null or without ``://``."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(parts(1), _UPPER, _LOWER), parts(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (length, rule, verdict); null if none fits."""
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
               F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for v, h, p in rules
    ]
    return F.array_max(F.array(*fits))


def canonical_address(url: Column) -> Column:
    """The address without scheme, ``www.`` or ``m.``, fragment and tracking parameters.

    A site called ``m.com`` keeps its name.
    """
    host, path = host_and_path(url)
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    return F.when(host != "", F.concat(
        F.regexp_replace(host, r"^(www|m)\.(?=[^.]+\.)", ""), path, F.regexp_replace(query, r"[?&]$", "")))


def declared_address(url: Column, html: Column) -> Column:
    """The address that a page names as canonical or redirects to; null if it names none.

    A target that starts with a slash is taken on the page's own host.
    """
    link = F.regexp_extract(html, r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    moved = F.regexp_extract(html, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""", 1)
    target = F.when(link != "", link).when(moved != "", moved)
    own = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    return F.when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(
        target.startswith("/"), F.concat(own, target)).otherwise(target)


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url, html).

    Pages without an address (null or malformed url) are alone in their group.
    Repeated rows each get a row. Without any rule in a group, its pages are
    allowed.
    """
    host, path = host_and_path(F.col("url"))
    address = F.xxhash64(canonical_address(F.col("url")))
    to = canonical_address(declared_address(F.col("url"), F.col("html")))
    judged = materialize(
        pages.select("page_id", host.alias("host"), path.alias("path"),
                     F.when(host != "", address).alias("address"), F.when(to.isNotNull(), F.xxhash64(to)).alias("target"))
        .withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)), "judged_pages")
    groups = connected_components(judged, "address", "target")
    # One row per address first: however many pages share it, they meet as counts.
    per_address = judged.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.max(F.coalesce(F.col("own.verdict") == "block", F.lit(False))).alias("blocked"),
        F.max(F.coalesce(F.col("own.verdict") == "allow", F.lit(False))).alias("allowed"))
    placed = per_address.join(groups, F.col("address") == F.col("node"), "left").select(
        "address", F.coalesce("component", "address").alias("component"), "blocked", "allowed")
    bad = placed.groupBy("component").agg(F.max("blocked").alias("blocked"), F.max("allowed").alias("allowed")).where(
        "blocked and not allowed")
    blocked = materialize(placed.join(bad, "component", "left_semi").select(F.col("address").alias("bad")), "blocked_pages")
    return judged.join(blocked, F.col("address") == F.col("bad"), "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("bad").isNotNull(), "block").otherwise("allow")).alias("verdict"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every page of the crawl by the site rules and its aliases."""
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES)
