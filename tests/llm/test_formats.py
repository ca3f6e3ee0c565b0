"""Token files, page text and spans.  Texts, pages and credentials are made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from synclens.llm import html_text, personal_data, secrets, token_files


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("limit", [2, 300, 50_000, 2**32, 2**60])
def test_packed_ids_come_back(count, limit):
    ids = np.random.default_rng(count).integers(0, limit, count, dtype=np.uint64)
    words, blocks = token_files.pack(ids)
    assert (token_files.unpack(words, blocks, count) == ids).all()


def test_token_files_hold_the_ids_of_whole_texts(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, "  a  b\n\nc ", "it's  the 'sun' <|endoftext|> x", "a\x1cb c", "été²5 x½ 12a ñ_",
             "tab\t x  ", "日本語 テキスト。 ok", "a b c d", "word, word. word " * 3000]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_files.write_token_files(docs, path, str(tmp_path / "tokens"))
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()}
    tokenizer, want, start = Tokenizer.from_file(path), {}, 0
    for i, text in enumerate(reversed(texts)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def test_article_text(spark):
    page = """<html><head><title>T</title><script>a("<p>x</p>")</script></head><body><nav><a href=x>Menu</a></nav>
        <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p><b>One<br>two<p>Three
        <i>four</i></p><aside>Aside</aside><div class="ad">Buy</div><ul><li>x<li>y</ul>
        <section id="comments"><p>Nice!</p></section></article><footer>F</footer></body></html>"""
    # The second host has no telling markup: what all its pages share is boilerplate.
    plain = [(i, f"http://h/{i}", f"<div class=a>Site links</div><div class=b><p>Text {i}<p>More {i}</div><div>All rights")
             for i in range(2, 9)]
    pages = spark.createDataFrame([(0, "http://g/", page), (1, None, None), *plain],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.main_text(pages).collect()}
    text = "A & B\n\nOne two\n\nThree four\n\nx\n\ny"
    assert got.pop(0) == (text, len(text))
    assert got.pop(1) == ("", 0)
    assert got == {i: (f"Text {i}\n\nMore {i}", 14) for i in range(2, 9)}


def spans(df, texts):
    return [[f"{k}:{texts[r.doc_id][int(a):int(b)]}" for k, a, b in
             (s.split(":") for s in r.spans.split(",") if s)] for r in sorted(df.collect())]


def test_secrets(spark):
    key = "q7Zp2LxV9sKd4RtY8wBn3MfH6"
    texts = ["é API_key = 'abcdefghijkl' and token: secret='abcdefghijklmnop'", "AKIAABCDEFGHIJKLMN AKIASHORT",
             "0123456789abcdef0 12ab", f"use {key} here, not version_2_final_release_notes_10", "", None]
    got = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [tuple(r)[1:4] for r in sorted(got.collect())] == [
        (1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert spans(got, texts) == [["assign:API_key = 'abcdefghijkl"], ["access:AKIAABCDEFGHIJKLMN"],
                                 ["hex:0123456789abcdef0"], [f"entropy:{key}"], [], []]


def test_personal_data(spark):
    texts = ["é a.b@c.example.org_x@y.org, not a@b", "10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
             "4111 1111 1111 1111 and 4111 1111 1111 1112", "+1 (555) 010-9999, +12", "", None]
    # Local phone numbers next to other personal data, and plain figures.
    texts += [f"call 555-010-{1000 + i}, mail u{i}@example.org" for i in range(40)]
    texts += [f"order 1000-{i:02}-11 of 2024" for i in range(10, 50)]
    got = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = spans(got, texts)
    assert found[:6] == [["email:a.b@c.example.org", "email:_x@y.org"],
                         ["ip:10.0.0.255", "ip:1.2.3.4", "ip:5.6.7.8"], ["card:4111 1111 1111 1111"],
                         ["phone:+1 (555) 010-9999"], [], []]
    assert found[6:46] == [[f"email:u{i}@example.org", f"number:555-010-{1000 + i}"] for i in range(40)]
    assert found[46:] == [[]] * 40


def test_unbroken_numbers_reach_the_labelers(spark):
    """Made-up numbers: those after a telling word are personal, those of orders are not."""
    texts = [f"Ask Ann. Tel {5550000000 + 7919 * k} or come by." for k in range(40)]
    texts += [f"See order {30000000 + 7919 * k} of the list" for k in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.personal_spans(df).collect()}
    assert found == {k: "number:13:23" if k < 40 else "" for k in range(100)}


def test_estimated_reliabilities_change_a_decision(monkeypatch):
    """Two labelers call every number personal, so in the end their votes count for little."""
    plain, grouped, spaced = ("10", "1", ""), ("10", "3", "-"), ("10", "2", " ")
    counts = [((1, 1, 1, 1), plain, 100), ((0, 0, 1, 1), grouped, 300), ((-1, 0, 1, 1), spaced, 50)]
    assert personal_data.learn(counts) == {plain}
    monkeypatch.setattr(personal_data, "ROUNDS", 1)
    assert personal_data.learn(counts) == {plain, spaced}
