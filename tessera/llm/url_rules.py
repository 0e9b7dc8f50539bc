"""URL filtering with rules, and with the decisions that aliases of a page have.

A rule such as ``example.org/en/`` fits its host, all subdomains, and paths that start with its
path; the longest fitting rule decides. Pages that no rule fits take part in the decisions of
their aliases: canonical links and page redirects join addresses into connected components, and
a block reaches every address of its component unless a rule explicitly allows one of them.
Addresses that differ only in scheme, ``www.`` or ``m.``, default port, fragment, tracking
parameters or a final slash are one address.

Only built-in functions run here. Defined cases: a null url, or one without ``://``, has an
empty host and path and is allowed; repeated pages are judged alike; null pages have no links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import ascii_lower, connected_components, save

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_TRACKING = r"(?i)(?<=[?&])(utm_\w*|ref|gclid|fbclid)=[^&]*&?"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, group), F.lit(""))


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(_part(url, 1))


def path_of(url: Column) -> Column:
    return _part(url, 2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """struct(rule, verdict) of the longest rule that fits; null without one. Allow wins ties."""
    best = None
    for verdict, name, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == ALLOW)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        rule = F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        best = F.when(fits, rule) if best is None else F.when(fits, rule).otherwise(best)
    return best


def address(url: Column) -> Column:
    """One spelling for all forms of an address; null if the url has no host."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^(www|m)\.", ""), r":(80|443)$", "")
    query = F.regexp_replace(F.regexp_replace(_part(url, 3), _TRACKING, ""), r"[?&]$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"/$", ""), query))


def link_targets(url: Column, html: Column) -> Column:
    """Array of absolute urls that a page names as its canonical form or redirects to."""
    canonical = F.regexp_extract(html, r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    named = F.array(
        F.regexp_extract(canonical, r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]+)""", 1),
    )
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), _part(url, 1))
    folder = F.regexp_replace(path_of(url), r"[^/]*$", "")

    def absolute(link: Column) -> Column:
        link = F.replace(link, F.lit("&amp;"), F.lit("&"))
        return (
            F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
        )

    return F.transform(F.filter(named, lambda link: link != ""), absolute)


def judge_pages(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, address) of every row of ``pages(page_id, url, html)``."""
    parts = pages.select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        address(F.col("url")).alias("address"),
        link_targets(F.col("url"), F.col("html")).alias("targets"),
    )
    judged = save(parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)), "judged-pages")
    links = judged.select("address", F.explode("targets").alias("target"))
    links = links.select(F.col("address").alias("u"), address(F.col("target")).alias("v"))
    groups = connected_components(links).withColumnRenamed("node", "address")

    # One row per address first, so a page that is repeated very often weighs nothing below.
    decided = F.col("fit.verdict")
    votes = judged.filter("address is not null").groupBy("address").agg(
        F.coalesce(F.bool_or(decided == BLOCK), F.lit(False)).alias("blocked"),
        F.coalesce(F.bool_or(decided == ALLOW), F.lit(False)).alias("allowed"),
    )
    # Addresses that are only linked to have no page, but rules hold for them too.
    linked = links.select(F.col("v").alias("address")).filter("address is not null").distinct()
    fit = fitting_rule(F.regexp_extract("address", r"^[^/?]*", 0), F.regexp_extract("address", r"^[^/?]*([^?]*)", 1), rules)
    linked = linked.select("address", fit["verdict"].alias("verdict")).filter("verdict is not null")
    votes = votes.unionByName(
        linked.select("address", (F.col("verdict") == BLOCK).alias("blocked"), (F.col("verdict") == ALLOW).alias("allowed"))
    )
    grouped = votes.join(groups, "address", "left").withColumn("component", F.coalesce("component", "address"))
    barred = (
        grouped.groupBy("component")
        .agg(F.bool_or("blocked").alias("blocked"), F.bool_or("allowed").alias("allowed"))
        .filter("blocked and not allowed")
    )
    members = grouped.join(barred.select("component"), "component", "left_semi").select("address").distinct()
    members = save(members, "blocked-addresses").withColumn("by_alias", F.lit(BLOCK))
    return judged.join(members, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "by_alias", F.lit(ALLOW)).alias("verdict"),
        "address",
    )
