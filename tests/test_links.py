"""Anchor extraction and repository-link rules on a small hand-written page."""

from __future__ import annotations

from synclens.plans import links

PAGE = """<html><body>
<!-- <a href="https://codehost.example/hidden/comment">x</a> -->
<script>var s = '<a href="https://codehost.example/hidden/script">';</script>
<A HREF="https://codehost.example/own/one">1</A>
<a class="c" title="1 > 0" href='https://codehost.example/own/two/'>2</a>
<a name="no-href">3</a>
<a href="https://codehost.example/own/three?tab=a&amp;b=1">4</a>
<a href="https://codehost.example/own">owner only</a>
<a href="https://codehost.example/list/page/sub">page itself</a>
<a href="https://codehost.example">bare host</a>
<a href=https://codehost.example/own/one>dup unquoted</a>
<a href="/relative/path">rel</a>
<style>a { content: '<a href="https://codehost.example/hidden/style">' }</style>
<a href="https://codehost.example.evil/own/x">look-alike</a>
"""


def _pages(spark):
    return spark.createDataFrame([(1, "https://codehost.example/list/page", PAGE, None)],
                                 "page_id bigint, url string, html string, fetched_at timestamp_ntz")


def test_extract_links_order_and_hidden_markup(spark):
    got = [(r.pos, r.href) for r in links.extract_links(_pages(spark)).orderBy("pos").collect()]
    assert got == [
        (0, "https://codehost.example/own/one"), (1, "https://codehost.example/own/two/"),
        (2, "https://codehost.example/own/three?tab=a&b=1"), (3, "https://codehost.example/own"),
        (4, "https://codehost.example/list/page/sub"), (5, "https://codehost.example"),
        (6, "https://codehost.example/own/one"), (7, "/relative/path"),
        (8, "https://codehost.example.evil/own/x")]


def test_candidates_live_and_discover(spark):
    pages = _pages(spark)
    cands = [(r.pos, r.link) for r in links.link_candidates(pages).orderBy("pos").collect()]
    assert cands == [(0, "https://codehost.example/own/one"),
                     (1, "https://codehost.example/own/two"),
                     (2, "https://codehost.example/own/three?tab=a&b=1"),
                     (6, "https://codehost.example/own/one"),
                     (8, "https://codehost.example.evil/own/x")]
    status = spark.createDataFrame(
        [("https://codehost.example/own/one", 200, None),
         ("https://codehost.example/own/two", 404, None),
         ("https://codehost.example/own/two", None, None),
         ("https://codehost.example/own/three?tab=a&b=1", 200, None)],
        "url string, status int, checked_at timestamp_ntz")
    found = links.discover_repositories(pages, status, n=2).collect()
    assert [(r.page_id, r.repositories) for r in found] == [(1, "own/one own/three?tab=a&b=1")]
    empty = links.discover_repositories(pages, status.where("status = 500")).collect()
    assert [r.repositories for r in empty] == [""]
