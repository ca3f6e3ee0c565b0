"""Repository discovery from curated list pages.

Every page's anchors are extracted in document order, filtered to links that look like
``<prefix>/<owner>/<name>``, checked against recorded HTTP probe results, and the first
``n`` live ones per page become the page's repository list.  All tests on link text are
plain, case-sensitive string tests: duplicates, fragments, query strings and look-alike
hosts that pass them stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclens.functions.expressions import slug, strip_slash
from synclens.functions.html import anchor_hrefs, clean_href
from synclens.operators.relational import ordered_join

PREFIX = "https://codehost.example"
FIRST_N = 10
LINK_PARTS = 5


def host_of(prefix: str) -> str:
    """The bare host of a prefix such as ``https://host``."""
    return prefix.split("://", 1)[-1].split("/", 1)[0]


def page_anchors(pages: DataFrame) -> DataFrame:
    """One row per anchor href of every page with the page's own URL beside it, so that
    later rules on the URL need no join back to the pages."""
    exploded = pages.select("page_id", "url",
                            F.posexplode(anchor_hrefs(F.col("html"))).alias("pos", "raw"))
    return exploded.select("page_id", "url", F.col("pos").cast("int").alias("pos"),
                           clean_href(F.col("raw")).alias("href"))


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor href of every page: ``page_id``, 0-based ``pos``, decoded ``href``."""
    return page_anchors(pages).select("page_id", "pos", "href")


def filter_links(links: DataFrame, prefix: str = PREFIX, self_url: str = "url",
                 parts: int = LINK_PARTS) -> DataFrame:
    """Links that start with ``prefix``, do not start with the page's own URL and do not end
    with the bare host; one trailing slash removed; exactly ``parts`` '/'-separated parts."""
    host = host_of(prefix)
    href = F.col("href")
    kept = links.where(href.startswith(prefix) & ~href.startswith(F.col(self_url))
                       & ~href.endswith(host))
    stripped = kept.withColumn("link", strip_slash(href))
    return stripped.where(F.size(F.split("link", "/")) == parts)


def link_candidates(pages: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Per page, the links that look like repository addresses, before the liveness check."""
    return filter_links(page_anchors(pages), prefix).select("page_id", "pos", "link")


def live_links(pages: DataFrame, link_status: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Candidate links whose exact text answered HTTP 200 at least once, with the
    repository name (``owner/name``).  Order and duplicates are kept."""
    live = link_status.where(F.col("status") == 200).select(F.col("url").alias("link"))
    return link_candidates(pages, prefix).join(live, "link", "left_semi").select(
        "page_id", "pos", "link", slug(F.col("link"), prefix + "/").alias("repository"))


def discover_repositories(pages: DataFrame, link_status: DataFrame, prefix: str = PREFIX,
                          n: int = FIRST_N) -> DataFrame:
    """Per page, the first ``n`` live repository names joined by single spaces; the empty
    string when none survives.  One row per page."""
    lists = ordered_join(live_links(pages, link_status, prefix), ["page_id"], "repository", "pos",
                         " ", limit=n, name="repositories")
    return pages.select("page_id").join(lists, "page_id", "left").select(
        "page_id", F.coalesce("repositories", F.lit("")).alias("repositories"))


def discovered_names(discovered: DataFrame) -> DataFrame:
    """Distinct non-empty repository names of ``discover_repositories`` rows, with the number
    of pages whose list contains each."""
    names = discovered.select("page_id", F.explode(F.split("repositories", " ")).alias("repository"))
    return names.where(F.col("repository") != "").groupBy("repository").agg(
        F.count_distinct("page_id").alias("pages"))


def repository_link_counts(pages: DataFrame, link_status: DataFrame,
                           prefix: str = PREFIX) -> DataFrame:
    """Per live repository (no first-n limit): pages linking to it, links, smallest position."""
    return live_links(pages, link_status, prefix).groupBy("repository").agg(
        F.count_distinct("page_id").alias("pages"), F.count(F.lit(1)).alias("links"),
        F.min("pos").alias("first_pos"))


def discovered_repository_stars(pages: DataFrame, link_status: DataFrame, stars: DataFrame,
                                prefix: str = PREFIX, n: int = FIRST_N) -> DataFrame:
    """Star totals of the repositories discovered on list pages; 0 and NULL without stars."""
    names = discovered_names(discover_repositories(pages, link_status, prefix, n))
    totals = stars.join(names.select("repository"), "repository", "left_semi").groupBy(
        "repository").agg(F.count(F.lit(1)).alias("stars"),
                          F.count_distinct("user_id").alias("stargazers"),
                          F.max("starred_at").alias("last_star_at"))
    return names.join(totals, "repository", "left").select(
        "repository", "pages", F.coalesce("stars", F.lit(0)).cast("bigint").alias("stars"),
        F.coalesce("stargazers", F.lit(0)).cast("bigint").alias("stargazers"), "last_star_at")
