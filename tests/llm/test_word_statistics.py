"""Resampling, toxicity and collocations against plain versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from synclens.llm import collocations, resampling, toxicity

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
VOCABULARY = "the of and river stone green bridge old town ÉTÉ été Straße 42 x1 naïve über".split()


def phrases(rng, n, mark=". "):
    """Made-up sentences over a small vocabulary, so that word pairs repeat."""
    return mark.join(" ".join(rng.choices(VOCABULARY, k=rng.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [phrases(rng, n, mark) for n, mark in ((1, " "), (5, ". "), (9, "\n"), (30, ", "), (200, "! "), (9, "\t"))]
    return [None, "", " \n\t", "?!", "stone " * 9000, "the Old\vtown;the old  town", *made, *made[1:4], made[4] + " tail"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def runs(text, longest):
    own = words(text)
    return [" ".join(own[i:i + k]).encode() for k in range(1, longest + 1) for i in range(len(own) - k + 1)]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_importance_draw(spark, texts, monkeypatch, longest):
    monkeypatch.setattr(resampling, "HEAD", 6)  # so that both frequent and other words occur
    buckets, target = 50, ["old stone bridge", None, "The bridge of the OLD town"]
    docs = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "green river " * 20, 7)]
    s, t = (Counter(crc32(f) % buckets for x in xs for f in runs(x, longest))
            for xs in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    want = []
    for i, text, _ in docs:
        found = [gain[crc32(f) % buckets] for f in runs(text, longest)]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"9:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((w for w, d in zip(want, docs) if len(words(d[1])) >= 4), key=lambda w: -w[3])
    drawn = {w: k + 1 for k, w in enumerate(able[:len(able) * 40 // 100])}
    got = resampling.importance_draw(
        spark.createDataFrame(docs, "doc_id long, text string, rank int"),
        spark.createDataFrame([(x,) for x in target], "text string"), longest, buckets, 40, 4, 9).collect()
    assert Counter(tuple(r) for r in got) == Counter((*w, drawn.get(w)) for w in want)


def test_words_across_pieces(monkeypatch):
    import pyarrow as pa
    from synclens.llm import text as helpers
    monkeypatch.setattr(helpers, "SLICE", 10)
    own = "one two three four five six seven eight"
    for carry in (0, 2):
        found = list(helpers.word_lists(pa.array([own, None]), " ", carry))
        assert [w for _, ws, kept in found for w in ws[kept:]] == own.encode().split()
        assert len(found) > 2 and all(kept == min(carry, len(before)) for (_, before, _), (_, _, kept) in zip(found, found[1:]))


def test_equal_scores_rank_by_id(spark):
    rows = [(i, 5, True) for i in (4, 2, None, 9, 2)] + [(1, 9, False), (8, 7, True)]
    got = resampling.with_ranks(spark.createDataFrame(rows, "doc_id long, score long, eligible boolean"), 70)
    assert sorted((r["rank"], r.doc_id) for r in got.collect() if r["rank"]) == [(1, 8), (2, 2), (3, 2), (4, 4)]


def plain_collocations(docs, least, covered, most, longest):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i:i + k]) for k in range(1, longest + 1)
                                         for i in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:i + k] for p, a in held.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                if 100 * a >= covered * f[p[i:i + k]]}
        best = []
        for p, a in held.items():
            if p not in gone:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:most])]
    return sorted(out)


@pytest.mark.parametrize("longest, chunk", [(3, 4096), (4, 7), (2, 1)])
def test_collocations(spark, texts, monkeypatch, longest, chunk):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(collocations, "TRIGGER", 5)
    docs = [(t, (None, "a", "b", "b")[i % 4], 1, 2) for i, t in enumerate(texts * 2)]
    got = collocations.collocations(
        spark.createDataFrame(docs, "text string, lang string, n int, size int"), longest, 4, 50, 40)
    want = plain_collocations([d[:2] for d in docs], 4, 50, 40, longest)
    assert len(want) > 40 and sorted(tuple(r) for r in got.collect()) == want


def test_equal_passages_share_chunks(spark):
    passage = phrases(random.Random(5), 300)
    docs = spark.createDataFrame([(f"start {i} {passage} end", "a") for i in range(20)], "text string, lang string")
    chunks = collocations.parse(docs, 3)
    assert chunks.count() < 3 * chunks.filter("n = 20").count()


def test_toxic_sentences(spark):
    """Labels of made-up documents teach which of their sentences are meant."""
    rng = random.Random(8)
    clean = [phrases(rng, rng.randint(1, 12)) for _ in range(160)]
    insults = ["you blorfing snark", "such a blorfer"]  # invented words, in the place of real insults
    docs = [(i, f"{t}. {insults[i % 2]}. {t}" if i % 4 == 0 else t) for i, t in enumerate(clean)]
    labels = [(i, int(i % 4 == 0), 1) for i in range(120)] + [(None, 1, 1), (5, None, 1), (9999, 1, 1)]
    odd = [(1000, None), (1001, ""), (None, "Blorfed!"), (1002, "a" * 100_000)]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string")
    model = toxicity.train(table, spark.createDataFrame(labels, "doc_id long, toxic int, text int"))
    found = {r.doc_id: r for r in toxicity.toxicity(table, model).collect()}
    assert len(found) == len(docs + odd)
    for i, text in docs:
        assert (found[i].score >= 0.5) == (i % 4 == 0)
        assert [text[s.start:s.end].strip() for s in found[i].sentences] == [insults[i % 2]] * (i % 4 == 0)
    assert [found[i].score for i in (1000, 1001, 1002)] == [0, 0, 0] and found[None].score >= 0.5


def test_noisy_or_of_two_sentences():
    import numpy as np
    bags = [[[0], [1]], [[0]], [[1]], [[0], [1]], [[2]]] * 4
    weight, shared = toxicity.fit(bags, np.array([1, 0, 1, 1, 0] * 4), 3)
    assert weight[1] + shared > 0 > max(weight[0], weight[2]) + shared


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert resampling.importance_draw(docs, docs).count() == 0
    assert collocations.collocations(docs).count() == 0
    assert toxicity.train(docs, labels)[0] == {}
    assert toxicity.toxicity(docs, toxicity.train(docs, labels)).count() == 0
