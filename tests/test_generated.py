"""Generated inputs checked against plain-Python computations."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from synclens.plans import reports
from synclens.sources.schemas import RAW_SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

times = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60)


def _iso(t: dt.datetime, minutes: int, style: int) -> str:
    base = t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "")
    if style == 0:
        return base + "Z"
    if style == 1:
        return base
    sign = "-" if minutes < 0 else "+"
    h, m = divmod(abs(minutes), 60)
    return f"{base}{sign}{h:02d}:{m:02d}"


statuses = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30 * 24),
                              st.sampled_from(["failed", "succeeded", "running"])),
                    min_size=1, max_size=60)


@SETTINGS
@given(statuses)
def test_failure_streaks_match_python(spark, jobs):
    conns = [f"{i}0000000-0000-0000-0000-000000000000" for i in range(3)]
    rows = [(i, conns[c], s, "sync", None, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h),
             dt.datetime(2024, 2, 1)) for i, (c, h, s) in enumerate(jobs)]
    got = {r.connection_id: (r.jobs, r.longest_failed_streak, r.current_failed_streak,
                             r.last_status)
           for r in reports.failure_streaks(
               spark.createDataFrame(rows, RAW_SCHEMAS["jobs"])).collect()}
    expect = {}
    for conn in conns:
        seq = [s for _, t, i, s in sorted((c, r[5], r[0], r[2]) for r in rows
                                          for c in [r[1]] if c == conn)
               if s in ("failed", "succeeded")]
        if not seq:
            continue
        best = run = 0
        for s in seq:
            run = run + 1 if s == "failed" else 0
            best = max(best, run)
        expect[conn] = (len(seq), best, run, seq[-1])
    assert got == expect


class _Anchors:
    """Anchor hrefs in document order by the standard library's HTML parser."""

    def __init__(self, page: str):
        from html.parser import HTMLParser

        found = []

        class Parser(HTMLParser):
            def handle_starttag(self, tag, attrs):
                if tag == "a":
                    for name, value in attrs:
                        if name == "href" and value is not None:
                            found.append(value)
                            break

        Parser(convert_charrefs=True).feed(page)
        self.hrefs = found


words = st.text(alphabet="abcxyz/:.-#?=", min_size=1, max_size=12)
entities = st.sampled_from(["", "&amp;", "&lt;", "&gt;", "&quot;", "&#39;"])


@st.composite
def anchors(draw):
    value = draw(words) + draw(entities) + draw(words)
    quote = draw(st.sampled_from(['"', "'"]))
    extra = draw(st.sampled_from(["", ' class="c"', ' title="1 > 0"', " data-href='no'"]))
    tag = draw(st.sampled_from(["a", "A"]))
    attr = draw(st.sampled_from(["href", "HREF"]))
    before = draw(st.booleans())
    pair = f"{attr}={quote}{value}{quote}"
    attrs = f"{extra} {pair}" if before else f" {pair}{extra}"
    return f"<{tag}{attrs}>t</{tag}>"


noise = st.sampled_from(["<p>text</p>", "<!-- <a href='hidden'>x</a> -->",
                         "<script>var a = '<a href=\"hidden\">';</script>", "<a name='n'>x</a>",
                         "<style>a{}</style>", "<div class='x'>y</div>"])


@SETTINGS
@given(st.lists(st.lists(st.one_of(anchors(), noise), max_size=8), min_size=1, max_size=5))
def test_extract_links_matches_html_parser(spark, pages):
    from synclens.plans import links
    texts = ["<html><body>" + "".join(parts) + "</body></html>" for parts in pages]
    df = spark.createDataFrame([(i, "https://h.example/p", t, None) for i, t in enumerate(texts)],
                               RAW_SCHEMAS["web_pages"])
    got = {}
    for r in links.extract_links(df).orderBy("page_id", "pos").collect():
        got.setdefault(r.page_id, []).append(r.href)
    for i, t in enumerate(texts):
        assert got.get(i, []) == _Anchors(t).hrefs
