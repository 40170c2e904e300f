"""Allow and block URLs by host and path rules, also where a page is reached under other addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.llm.tables import connected_components, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _without_dots(path: Column) -> Column:
    """Apply the ``.`` and ``..`` segments of a path that begins with ``/``."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(
        F.slice(parts, 2, F.size(parts)),
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done)
        .otherwise(F.concat(done, F.array(part))),
    )
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def resolved_url(page: Column, target: Column) -> Column:
    """The absolute URL that a link on a page means; null for an empty one and where the page's URL has no host."""
    site = F.regexp_extract(page, r"^[^/?#]*://[^/?#]*", 0)
    path = F.regexp_extract(page, _PARTS, 2)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)?", 1))
    own = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.regexp_extract(target, r"(?s)[?#].*$", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when((site == "") | (target == ""), F.lit(None))
        .when(target.startswith("//"), F.concat(F.regexp_extract(site, r"^[^:]*:", 0), target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(page, r"(?s)^[^#]*", 0), target))
        .when(own == "", F.concat(site, path, rest))
        .otherwise(F.concat(site, _without_dots(F.when(own.startswith("/"), own).otherwise(F.concat(folder, own))), rest))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """Canonical links and refresh redirects that the pages' HTML declares: ``from_url, to_url``.

    Relative targets are resolved against the page's URL; pages without a target give no row.
    """
    canonical = F.regexp_extract("html", r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    targets = F.array(
        F.regexp_extract(canonical, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    rows = pages.select(F.col("url").alias("from_url"), F.explode(targets).alias("to"))
    return rows.select("from_url", resolved_url(F.col("from_url"), F.col("to")).alias("to_url")).where("from_url IS NOT NULL AND to_url LIKE '%://%'")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``: ``url, host, path, rule, action`` (null where none fits).

    A rule ``(host, path, action)`` fits its host and all subdomains where the URL's path starts with its path.
    Rules are found by joining on the host and its parent domains, so their number does not matter.
    """
    urls = urls.select("url").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels) - i + 1), ".")
    )
    rules = rules.select(F.col("host").alias("domain"), F.col("path").alias("prefix"), "action")
    fits = urls.select("url", "path", F.explode(parents).alias("domain")).join(rules, "domain")
    fits = fits.where(F.col("path").startswith(F.col("prefix")))
    name = F.concat("domain", "prefix")
    best = fits.groupBy("url").agg(F.max(F.struct(F.char_length(name).alias("length"), name.alias("rule"), "action")).alias("best"))
    return urls.join(best, "url", "left").select("url", "host", "path", "best.rule", "best.action")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Judge the URL of every page: ``page_id, host, path, rule, verdict``.

    ``links`` holds redirects and canonical links as ``from_url, to_url``. URLs that links connect, over any
    number of steps, name the same page. A URL's own rule decides. Without one, an allow rule on any of its
    other names lets it in, else a block rule on any of them keeps it out, else it is allowed.

    A null URL, or one without ``://``, has an empty host and path; no rule fits it and it is allowed. Repeated
    pages are judged each. Extra columns are ignored.
    """
    links = links.where("from_url IS NOT NULL AND to_url IS NOT NULL").select(F.col("from_url").alias("a"), F.col("to_url").alias("b"))
    names = connected_components(links, "url-names")
    urls = pages.select("url").where("url IS NOT NULL").union(names.select("node"))
    matched = written(match_rules(urls, rules), "url-rules")
    groups = names.join(matched.where("rule IS NOT NULL"), names["node"] == matched["url"]).groupBy("component")
    groups = groups.agg(F.min("action").alias("other_names"))  # 'allow' comes before 'block'
    aliases = names.join(groups, "component").select(F.col("node").alias("url"), "other_names")
    judged = matched.join(aliases, "url", "left")
    judged = judged.select("url", "rule", F.coalesce("action", "other_names", F.lit("allow")).alias("verdict"))
    url = F.col("url")
    return pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path")).join(judged, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )
