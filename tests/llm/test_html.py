"""Main text of small made-up web pages."""

from __future__ import annotations

import pytest

from synclens.llm import html_text


@pytest.fixture(scope="module")
def main_texts(spark):
    def run(*pages):
        df = spark.createDataFrame([(i, "http://a.example/", p) for i, p in enumerate(pages)],
                                   "page_id long, url string, html string")
        return [r.text for r in html_text.main_text(df).orderBy("page_id").collect()]
    return run


def test_copies_of_a_page_are_not_boilerplate(main_texts):
    copy = "<body><div><p>The same story</p></div></body>"
    assert main_texts(copy, copy) == ["The same story"] * 2
    others = [f"<body><div><p>Story {k}</p></div></body>" for k in range(5)]
    assert main_texts(*[copy] * 45, *others) == ["The same story"] * 45 + [f"Story {k}" for k in range(5)]


def test_the_tree_decides_on_pages_with_articles(main_texts):
    pages = [f"<body><div><p>Body {k}</p></div><article>Teaser {k}</article></body>" for k in range(3)]
    assert main_texts(*pages) == [f"Body {k}\n\nTeaser {k}" for k in range(3)]
    pages = [f"<article><p>Story {k}</p><div>Read more every day</div></article>" for k in range(12)]
    assert main_texts(*pages) == [f"Story {k}" for k in range(12)]
    # Two pages are too few to call a part of an article boilerplate.
    pages = [f"<p>View {k}</p><article>One story</article>" for k in range(2)]
    assert main_texts(*pages) == [f"View {k}\n\nOne story" for k in range(2)]


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'><article>A long story</article><div class='sidebar'>Links</div></div>",
    "<form><nav>Home</nav><main><div class='social-page'><article>A long story</article></div></main></form>",
    "<article class='post category-social'>A long story<p class='share'>Share</p></article>",
    "<article>A long story</article><div class='comments'><article class='comment'>Nice</article></div>",
    "<form><div class='has-sidebar'><p>A long story</p><div class='sidebar'>Links</div></div></form>",
    "<p>A long <span class='ad'>Buy</span>story</p><footer>Imprint</footer>",
])
def test_marks_do_not_rule_out_the_article(main_texts, page):
    assert main_texts(page) == ["A long story"]


def test_stories_and_their_headings_stay(main_texts):
    """What recurs inside stories is part of them, and a shared story is not boilerplate."""
    pages = [f"<body><div><p>One long story that two pages share</p></div><div>Views {k}</div></body>" for k in range(2)]
    assert main_texts(*pages) == [f"One long story that two pages share\n\nViews {k}" for k in range(2)]
    pages = [f"<body><div><h2>Summary</h2><p>Story {k}</p><h2>Details</h2><p>More of {k}</p></div></body>" for k in range(6)]
    assert main_texts(*pages) == [f"Summary\n\nStory {k}\n\nDetails\n\nMore of {k}" for k in range(6)]


def test_only_the_tree_finds_unmarked_boilerplate(main_texts, monkeypatch):
    """Menus and notes without any telling tag or class, around stories of one host."""
    story = "<div class='b7'><h1>Title {k}</h1><p>Story {k}, told at length</p><ul><li>Fact {k}</li></ul></div>"
    page = ("<body><div><a href='/'>Start</a> <a href='/all'>All stories</a></div>" + story
            + "<div class='x1'><p>Sign up today</p></div><table><tr><td>Since 1999</td></tr></table></body>")
    want = [f"Title {k}\n\nStory {k}, told at length\n\nFact {k}" for k in range(9)]
    pages = [page.replace("{k}", str(k)) for k in range(9)]
    assert main_texts(*pages) == want
    monkeypatch.setattr(html_text, "THRESHOLD", -1)
    assert main_texts(*pages) == [f"Start All stories\n\n{w}\n\nSign up today\n\nSince 1999" for w in want]


def test_importance_equals_a_plain_tree(spark):
    import math
    import random
    from collections import Counter, defaultdict
    rng = random.Random(1)
    nodes = [(rng.choice("ab"), rng.randrange(4), rng.randrange(3), rng.randrange(5), False) for _ in range(300)]
    nodes += [("c", 1, 1, 1, False), ("d", 1, 1, 1, True), ("d", 1, 1, 1, True)]
    groups = defaultdict(list)
    for host, path, *rest in nodes:
        groups[host, path].append(rest)

    def entropy(values):
        n = len(values)
        return 1.0 if n == 1 else -sum(c / n * math.log(c / n, n) for c in Counter(values).values())

    want = {}
    for key, seen in groups.items():
        varied = 0.9 * entropy([c for _, c, _ in seen]) + 0.1 * entropy([s for s, _, _ in seen])
        extra = 3 if seen[0][2] else 0
        want[key] = (varied * len(seen) + extra) / (len(seen) + extra)
    df = spark.createDataFrame(nodes, "host string, path long, style long, content long, article boolean")
    got = {(r.host, r.path): r.importance for r in html_text.branch_importance(df).collect()}
    assert got == pytest.approx(want)


def test_empty_pages(spark, main_texts):
    assert main_texts(None, "", "<p> </p>") == [""] * 3
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
