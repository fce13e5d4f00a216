"""Block and allow decisions for URLs that also hold for their redirects and canonical links.

A rule names a host and a path prefix. URLs that redirect to each other or name each other
as canonical are one resource: they form connected components, and a block found for one
address holds for its aliases. An explicit allow always wins: an address with an allow
rule is allowed, and so are aliases without a rule of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nerforge.llm.components import connected_components
from nerforge.session import stage

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=\s*[\"'][^\"'>]*?url\s*=\s*[\"']?([^\"'\s>]+)"
_BASE = r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next / ? or #, A-Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address that servers redirect variants to: no scheme, fragment, campaign parameters or final slash."""
    bare = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"(?i)(?<=[?&])(utm_\w+|ref|fbclid|gclid)=[^&]*&?", "")
    return F.concat(F.lit("//"), url_host(url), F.regexp_replace(F.regexp_replace(bare, r"(?s)^.*?://[^/?#]*", ""), r"/?[?&]?$", ""))


def resolve_url(base: Column, target: Column) -> Column:
    """The absolute address of a link target on the page ``base``; null for other schemes such as mailto."""
    path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    site, own = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), url_path(base)
    folder = F.concat(F.lit("/"), F.regexp_extract(own, r"(?s)^/(.*/)?", 1))
    steps = F.split(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path)), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.array_append(done, step))))
    ends = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
            .when(path == "", F.concat(site, own, rest))
            .otherwise(F.concat(site, F.array_join(walked, "/"), ends, rest)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (url, alias) from all canonical links and refresh redirects and the plain form of each URL.

    Relative targets are resolved against the page's base address or else its URL.
    """
    found = F.concat(F.regexp_extract_all(html, F.lit(_CANONICAL), F.lit(1)), F.regexp_extract_all(html, F.lit(_REFRESH), F.lit(1)))
    named = F.regexp_extract(html, _BASE, 1)
    base = F.coalesce(F.when(named != "", resolve_url(F.col(url), named)), F.col(url))
    absolute = F.filter(F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda u: resolve_url(base, u)), lambda u: u.isNotNull())
    linked = (pages.filter(F.col(url).contains("://")).select(F.col(url).alias("_page"), absolute.alias("_found"))
              .select(F.col("_page").alias("url"), F.explode(F.array_append("_found", F.lit(None).cast("string"))).alias("alias")))
    targets = linked.filter("alias IS NOT NULL").select(F.col("alias").alias("url"), plain_address(F.col("alias")).alias("alias"))
    return (linked.withColumn("alias", F.coalesce("alias", plain_address(F.col("url")))).unionByName(targets)
            .filter("url <> alias").distinct())


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows (host, path, rule, verdict) for the distinct addresses that a rule fits; the longest rule wins.

    ``rules`` has host, path and verdict. Every address looks up its host and the domains
    above it, so the rule list may be as large as a public block list.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = addresses.select("host", "path").distinct().withColumn("_domain", F.explode(domains))
    named = rules.select(F.col("host").alias("_domain"), F.col("path").alias("_prefix"), "verdict")
    text = F.concat("_domain", "_prefix")
    best = F.max(F.struct(F.length(text).alias("n"), F.when(F.col("verdict") == "allow", 1).otherwise(0).alias("a"),
                          text.alias("rule"), "verdict"))
    return (asked.join(named, "_domain").filter(F.startswith("path", "_prefix"))
            .groupBy("host", "path").agg(best.alias("_best")).select("host", "path", "_best.rule", "_best.verdict"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict ('allow' or 'block') and component to every row.

    ``links`` has (url, alias) edges; aliases need not be among the rows. A row with a rule
    has its verdict. Others are blocked if an address of their component is blocked by a
    rule and none is allowed by one; else they are allowed. A null URL or one without ://
    has empty host and path and no rule. Repeated URLs get equal verdicts. Columns already
    named like a new one are replaced.
    """
    new = ["host", "path", "rule", "verdict", "component"]
    urls = urls.drop(*new)
    # Written once, so that no later step looks for links in the pages again.
    edges = stage(links.select(F.col("url").alias("_a"), F.col("alias").alias("_b")), "page-links")
    smaller = connected_components(edges, "_a", "_b")
    known = edges.select(F.explode(F.array("_a", "_b")).alias("node")).filter("node IS NOT NULL").distinct()
    grouped = known.join(smaller, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = lambda rows, c: rows.withColumn("host", url_host(F.col(c))).withColumn("path", url_path(F.col(c)))
    members = parts(grouped, "node")
    judged = parts(urls, url)
    # Aggregates are written before they are joined, so that joins can split frequent addresses and large components.
    fitting = stage(match_rules(members.select("host", "path").unionByName(judged.select("host", "path")), rules), "url-rules")
    told = stage(members.join(fitting, ["host", "path"]).groupBy("component").agg(
        F.max(F.col("verdict") == "block").alias("_blocked"), F.max(F.col("verdict") == "allow").alias("_allowed")), "url-verdicts")
    aliases = grouped.join(told, "component", "left").withColumnRenamed("node", url)
    return (judged.join(fitting, ["host", "path"], "left").join(aliases, url, "left")
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col("_blocked") & ~F.col("_allowed"), "block").otherwise("allow")))
            .select(*[F.col(f"`{c}`") for c in urls.columns], *new))
