"""Extract the main text of web pages with site style trees.

The pages of a host are merged into one tree, whose nodes are the containers they use: divisions,
lists, tables and the like, with their tag path.  For each node the entropy of its presentation (the
tags below it) and of its content (its text) over the host's different pages tells how much it
varies.  Text that sits in a branch of low importance, the same on page after page, is boilerplate.
A heading or paragraph is judged with its container, so that one which recurs in different stories
stays, and a container with nearly all of a page's text is never taken from it.  Article markup weighs in
favour of a branch.  Markup for navigation, adverts or comments rules a branch out, unless the page's article
is in it: a layout class or a form may well wrap the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from synclens.llm.text import materialise

# Elements that hold no text of the page, that stand beside its main text, that have no end, and
# that start a new block.
HIDDEN = frozenset("script style template noscript head title svg math iframe object select button "
                   "textarea".split())
ASIDE = frozenset("nav footer header aside menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset "
                   "figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html li main ol p pre section summary "
                   "table tbody td tfoot th thead tr ul form".split()) | HIDDEN | ASIDE
# Blocks that belong to the container around them.
LEAVES = frozenset("address blockquote caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup li p pre summary "
                   "tbody td tfoot th thead tr".split())
# A start tag ends an open element of these kinds, up to the nearest container.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
        "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Words in class, id or role that mark boilerplate.
BOILERPLATE = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment "
                        "comments cookie cookies consent disqus footer header masthead menu modal nav "
                        "navbar navigation newsletter notice popup promo related respond share sharing "
                        "sidebar social sponsor sponsored subscribe toolbar widget".split())
WORDS = re.compile(r"[a-z]+")
# Importance below which a branch is boilerplate, and the part of it that content makes up.
THRESHOLD = 0.3
CONTENT = 0.9
# Article markup counts like so many further pages on which the branch is different.
ARTICLE_PAGES = 3
# A container with more of a page's text than this is never boilerplate there.
MAIN_SHARE = 0.75
# On a page without an article, a marked branch with so many times the unmarked text wraps the page.
WRAPPER = 9

PARSED = ("digest long, main long, nodes array<struct<path:long,style:long,content:long,article:boolean>>, "
          "blocks array<struct<path:long,text:string>>")


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little",
                          signed=True)


class _Page(HTMLParser):
    """Collects text blocks with their tag path, and the tags below each path."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: tag, path, whether hidden, and the innermost marked element and article
        # around their text, 0 if none.
        self.open: list[tuple[str, str, bool, int, int]] = [("", "", False, 0, 0)]
        # The marked element around each marked element, and whether its tag alone marks it.
        self.around = [0]
        self.aside = [True]
        # The innermost marked element at each article.
        self.articles = [0]
        self.blocks: list[tuple[str, int, list[tuple[int, str]]]] = []
        self.tags: dict[str, list[str]] = {}
        # How many containers without a class or id each path has so far.
        self.plain: Counter[str] = Counter()
        self.words: list[tuple[int, str]] = []

    def flush(self) -> None:
        if self.words:
            _, path, _, _, article = self.open[-1]
            self.blocks.append((path, article, self.words))
            self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            above = self.open[k][0]
            if tag in ENDS.get(above, ()):
                self._close(k)
            elif above in BLOCKS:
                break
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.words.append((self.open[-1][3], " "))
        _, path, hidden, mark, article = self.open[-1]
        self.tags.setdefault(path, []).append(tag)
        if tag in VOID:
            return
        marks = {w for name, value in attrs if name in ("class", "id", "role") and value
                 for w in WORDS.findall(value.lower())}
        hidden = hidden or tag in HIDDEN
        marked = tag in ASIDE or tag == "form" or (tag != "body" and not BOILERPLATE.isdisjoint(marks))
        if marked:
            self.around.append(mark)
            self.aside.append(tag in ASIDE)
            mark = len(self.around) - 1
        starts = tag in ("article", "main") or "main" in marks
        if starts:
            self.articles.append(mark)
            article = len(self.articles) - 1
        if tag in BLOCKS and tag not in LEAVES or marked or starts:
            path = f"{path}/{tag}.{'.'.join(sorted(marks))}"
            if not marks:
                self.plain[path] += 1
                path += str(self.plain[path])
        self.open.append((tag, path, hidden, mark, article))

    def _close(self, k: int) -> None:
        if any(tag in BLOCKS for tag, *_ in self.open[k:]):
            self.flush()
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                return self._close(k)

    def handle_data(self, data: str) -> None:
        _, _, hidden, mark, _ = self.open[-1]
        if not hidden:
            self.words.append((mark, data))

    def _wrappers(self) -> set[int]:
        """Marked elements that wrap the page's article, with 0 for no element.

        The article is the one with most text of its own.
        """
        in_article, own = [0] * len(self.articles), [0] * len(self.around)
        for _, article, words in self.blocks:
            for mark, text in words:
                size = len(text.strip())
                own[mark] += size
                in_article[article] += size if article else 0
        found = {0}
        if any(in_article):
            mark = self.articles[in_article.index(max(in_article))]
            while mark:
                found.add(mark)
                mark = self.around[mark]
            return found
        size, inside = own.copy(), {}
        for mark in range(len(own) - 1, 0, -1):
            if not self.aside[mark]:
                size[self.around[mark]] += size[mark]
                inside.setdefault(self.around[mark], []).append(mark)
        mark, free = 0, own[0]
        while mark in inside:
            mark = max(inside[mark], key=size.__getitem__)
            if size[mark] <= WRAPPER * free:
                break
            found.add(mark)
            free += own[mark]
        return found

    def texts(self) -> list[tuple[str, bool, str]]:
        """Path, whether in an article, and text of each block that no mark rules out."""
        wrappers = self._wrappers()
        kept = [True]
        for mark in range(1, len(self.around)):
            kept.append(mark in wrappers and kept[self.around[mark]])
        blocks = [(path, article > 0, " ".join("".join(w for mark, w in words if kept[mark]).split()))
                  for path, article, words in self.blocks]
        return [block for block in blocks if block[2]]


def _parse(html: str) -> dict:
    page = _Page()
    page.feed(html)
    page.close()
    page.flush()
    blocks = page.texts()
    texts: dict[tuple[str, bool], list[str]] = {}
    for path, article, text in blocks:
        texts.setdefault((path, article), []).append(text)
    nodes = [{"path": _digest(path), "style": _digest(" ".join(page.tags.get(path, []))),
              "content": _digest("\n".join(found)), "article": article}
             for (path, article), found in texts.items()]
    size = Counter()
    for path, _, text in blocks:
        size[path] += len(text)
    main = next((path for path, n in size.items() if n > MAIN_SHARE * size.total()), None)
    return {"digest": _digest("\n".join(f"{path}\t{text}" for path, _, text in blocks)),
            "main": None if main is None else _digest(main), "nodes": nodes,
            "blocks": [{"path": _digest(path), "text": text} for path, _, text in blocks]}


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node = pa.struct([("path", pa.int64()), ("style", pa.int64()), ("content", pa.int64()),
                      ("article", pa.bool_())])
    block = pa.struct([("path", pa.int64()), ("text", pa.string())])
    schema = pa.schema([("digest", pa.int64()), ("main", pa.int64()), ("nodes", pa.list_(node)),
                        ("blocks", pa.list_(block))])
    for batch in batches:
        parsed = pa.RecordBatch.from_pylist([_parse(h.as_py() or "") for h in batch["html"]], schema)
        yield pa.RecordBatch.from_arrays([batch["page"], *parsed.columns],
                                         ["page", *schema.names])


def branch_importance(nodes: DataFrame) -> DataFrame:
    """Importance of each node of each host's tree, from 0 (always the same) to 1.

    ``nodes`` has ``host, path, style, content, article``, a row for each different page and node.
    A node that only one page has is fully important.
    """
    def entropy(feature: str) -> DataFrame:
        seen = nodes.groupBy("host", "path", feature).agg(
            F.count("*").alias("n"), F.max("article").alias("article"))
        pages, bits = F.sum("n"), F.sum(F.col("n") * F.log("n"))
        value = F.when(pages > 1, 1 - bits / (pages * F.log(pages))).otherwise(1.0)
        return seen.groupBy("host", "path").agg(
            value.alias(f"{feature}_entropy"), pages.alias("pages"), F.max("article").alias("article"))

    varied = F.col("content_entropy") * CONTENT + F.col("style_entropy") * (1 - CONTENT)
    markup = F.when(F.col("article"), ARTICLE_PAGES).otherwise(0)
    return entropy("style").drop("pages", "article").join(entropy("content"), ["host", "path"]).select(
        "host", "path", ((varied * F.col("pages") + markup) / (F.col("pages") + markup)).alias("importance"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id, url, html``.  Returns ``page_id, url, text, n_chars``.  White space
    inside a block becomes one space, and blocks are joined by an empty line.  A page without
    main text, or without html, has an empty text.  Pages without a url share no host.
    """
    rows = pages.select(F.struct("page_id", "url", F.monotonically_increasing_id().alias("row"))
                        .alias("page"), "html")
    schema = StructType(rows.select("page").schema.fields + StructType.fromDDL(PARSED).fields)
    parsed = materialise(rows.mapInArrow(_parse_pages, schema), "parsed-pages")
    host = F.lower(F.regexp_extract("page.url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    host = F.when(host != "", host).otherwise(F.col("page.row").cast("string"))
    trees = parsed.select("page.row", host.alias("host"), "digest", "main", "nodes")
    # Copies of a page say nothing of what its host repeats.
    different = trees.groupBy("host", "digest").agg(F.min("nodes").alias("nodes"))
    nodes = different.select("host", F.explode("nodes").alias("n")).select("host", "n.*")
    low = branch_importance(nodes).filter(F.col("importance") < THRESHOLD).select("host", "path")

    # Written first, so that the texts need not move when few pages have boilerplate left.
    paths = trees.select("row", "host", F.explode(F.array_remove(
        "nodes.path", F.coalesce("main", F.lit(0)))).alias("path"))
    boilerplate = materialise(paths.join(low, ["host", "path"]).groupBy("row").agg(
        F.collect_set("path").alias("low")), "boilerplate")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("low", b["path"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")
    return parsed.join(boilerplate, F.col("page.row") == F.col("row"), "left").select(
        "page.page_id", "page.url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
