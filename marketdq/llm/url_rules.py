"""Allow and block rules for web addresses, carried over to redirects and canonical addresses.

Everything is made of DataFrame operations, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdq.llm.components import connected_components
from marketdq.operators.sizing import materialize

# (host, path, verdict): a rule covers the host and its subdomains, below the path.
DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Query parameters that name a referrer or a campaign and leave the page the same.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"
LINK_TAG = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_TAG = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)"
               r"[^>]*\bcontent\s*=\s*[\"'][^\"'>]*?url\s*=\s*([^\"'\s>]+)")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next slash, ? or #, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")


def match_rules(addresses: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """The longest rule that fits each row of `addresses` (columns `key`, host, path).

    Returns `key`, rule and rule_verdict for rows with a rule. Each address meets only the rules of
    its own host and parent domains, by an equi-join, so the rule table may be large. Of equally
    long rules the one with the longer host wins, then allow. Parent domains go up to as many labels
    as the longest rule has, so hosts of very many labels cost no more than others.
    """
    labels = F.split("host", r"\.")
    most = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    ending = F.slice(F.reverse(labels), 1, most)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(ending)),
                           lambda n: F.array_join(F.reverse(F.slice(ending, 1, n)), "."))
    fits = (addresses.select(key, "path", F.explode(suffixes).alias("rule_host"))
            .join(rules, "rule_host").where(F.startswith(F.col("path"), F.col("rule_path"))))
    length = F.length("rule_host") + F.length("rule_path")
    best = F.max(F.struct(length.alias("n"), F.length("rule_host").alias("h"),
                          (F.col("rule_verdict") == "allow").alias("a"),
                          F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict"))
    return fits.groupBy(key).agg(best.alias("b")).select(key, "b.rule", "b.rule_verdict")


def normalised(url: Column) -> Column:
    """The address that variants of a page redirect to.

    Scheme, fragment, tracking parameters, a www. or m. label, a final .html and a final slash go.
    """
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(?:\.html?|/)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, rf"(^|&){TRACKING}=[^&]*", "$1"), r"^&+|&+$|(?<=&)&+", "")
    return F.concat(F.lit("://"), host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def completed(target: Column, url: Column) -> Column:
    """The address a page links to, completed by the page's own; NULL for an empty target or one that is no web address."""
    scheme = F.substring_index(url, "://", 1)
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url_path(url), r"(?s)^(.*/)", 1)
    return (F.when(target.contains("://"), target).when((target == "") | target.startswith("#") | target.rlike(r"^[A-Za-z][\w+.-]*:"), F.lit(None))
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(site, F.when(folder == "", F.lit("/")).otherwise(folder), target)))


def page_links(pages: DataFrame) -> DataFrame:
    """Pairs (a, b) of addresses of the same page: redirects, declared canonical links and variants."""
    declared = F.array(F.regexp_extract("html", LINK_TAG, 1), F.regexp_extract("html", REFRESH_TAG, 1))
    absolute = F.filter(F.transform(declared, lambda u: completed(u, F.col("url"))), lambda u: u.isNotNull())
    known = pages.where(F.col("url").contains("://"))
    return known.select(F.col("url").alias("a"),
                        F.explode(F.concat(F.array(normalised(F.col("url"))),
                                           F.coalesce(absolute, F.array().cast("array<string>")))).alias("b"))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every page by its own rule, or by the rules of the addresses it is an alias of.

    `pages` has page_id, url and html. An address with a rule keeps that rule's verdict. Any other
    takes the verdict of its class, the addresses reached over redirects and canonical links in
    either direction: allow if one of them is expressly allowed, else block if one is blocked, else
    allow. NULL addresses and those without :// have an empty host and path and no class.

    Returns page_id, host, path, rule, verdict and alias_of, the smallest address of the class. Each
    distinct address is matched once, so a much-repeated address costs one row per task.
    """
    links = page_links(pages).distinct()
    classes = connected_components(links)
    addresses = (pages.select("url").unionAll(classes.select("node")).where("url is not null").distinct()
                 .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}))
    ruled = materialize(match_rules(addresses, rules, "url")).withColumnRenamed("url", "ruled_url")
    inherited = (classes.join(ruled, F.col("node") == F.col("ruled_url"))
                 .groupBy("component").agg(F.min("rule_verdict").alias("class_verdict")))
    aliases = classes.join(inherited, "component", "left").select(
        F.col("node"), F.col("component").alias("alias_of"), "class_verdict")
    return (pages.select("page_id", "url")
            .join(ruled, F.col("url") == F.col("ruled_url"), "left")
            .join(aliases, F.col("url") == F.col("node"), "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                    F.coalesce("rule_verdict", "class_verdict", F.lit("allow")).alias("verdict"), "alias_of"))
