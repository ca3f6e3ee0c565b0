"""Corpus jobs against plain versions of the same rules, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from synclens.llm import decontamination, exact_dedup, language, mixing, near_dedup, repeats

SCHEMA = "doc_id long, text string, source string, extra string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def sentence(rng, n):
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Plain, copied, edited, embedded, empty and missing texts."""
    rng = random.Random(1)
    base = [sentence(rng, n) for n in (1, 2, 3, 40, 120, 300, 300, 2000)]
    shared = sentence(rng, 90)
    edited = [" ".join(w if k % 90 else "Changed" for k, w in enumerate(base[5].split())) for _ in range(2)]
    return [None, "", " \n", "Ünï cödé ÄÖ", "!!! 123", "aa " * 400, *base, base[3], base[3], *edited,
            f"{base[4]} {shared}", f"{shared}\n{base[6]}", base[5].upper(), base[5] + " tail"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(
        [(i, t, (None, "a", "b", "b")[i % 4], "x") for i, t in enumerate(texts)], SCHEMA)


def rows(df):
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def test_exact_duplicates(spark, texts, docs):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), sha(t or ""))
            for i, t in enumerate(texts)}
    assert rows(exact_dedup.exact_duplicates(docs)) == want
    repeated = exact_dedup.exact_duplicates(docs.unionByName(docs)).filter("kept")
    assert repeated.count() == len(groups)


def test_near_duplicates(texts, docs):
    sets = []
    for t in texts:
        words = WORD.findall(lower(t))
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    want = {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert rows(near_dedup.near_duplicates(docs)) == want


@pytest.mark.parametrize("limit", ["BLOCK", "BLOCK_SHINGLES"])
def test_large_groups_are_compared_in_blocks(spark, monkeypatch, limit):
    """Copies of one text drift apart, so that some are linked only through others."""
    rng = random.Random(3)
    base = sentence(rng, 300).split()
    near = [base[:k] + [f"new{k}"] + base[k + 1:] for k in range(60)]
    for step in range(40):
        near.append([f"x{k}" if k % 40 == step else w for k, w in enumerate(near[-1])])
    sets = [{tuple(t[k:k + 3]) for k in range(len(t) - 2)} for t in near]
    want = list(range(len(near)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(near)], "doc_id long, text string")
    monkeypatch.setattr(near_dedup, limit, {"BLOCK": 5, "BLOCK_SHINGLES": 1500}[limit])
    found = rows(near_dedup.near_duplicates(df))
    assert [found[i][1] for i in range(len(near))] == want


def test_pipeline_drops_longer_copies_and_keeps_edited_texts(spark):
    rng = random.Random(4)
    base, other = sentence(rng, 1000), sentence(rng, 1000).split()
    edited = " ".join(f"new{k}" if k % 37 == 5 else w for k, w in enumerate(other))
    found = [base, f"{base} {sentence(rng, 210)}", " ".join(other), edited]
    df = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    assert sorted(rows(corpus_pipeline.one_of_each(spark, df, ""))) == [0, 2, 3]


@pytest.mark.parametrize("group", [repeats.GROUP, 1])
def test_repeated_passages(texts, docs, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[k:k + 400] for b in data for k in range(len(b) - 399))
    want = {}
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[i] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept))
    assert sum(w[2] for w in want.values()) > 5
    assert rows(repeats.repeated_passages(docs)) == want


def test_rows_of_a_common_passage_are_dealt_over_tasks(spark, docs, monkeypatch):
    want = rows(repeats.repeated_passages(docs))
    monkeypatch.setattr(repeats, "SHARE", 2)
    monkeypatch.setattr(repeats, "GROUP", 1)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "20"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert rows(repeats.repeated_passages(docs)) == want
        cells = spark.createDataFrame([(k, max(0, k - 900)) for k in range(1000)], "start long, key long")
        keys = cells.groupBy("key").count().filter("key < 50")
        found = repeats._having(cells, keys, ["key"], "count").select("start", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(start for start, _ in found) == list(range(950))
    assert max(Counter(task for _, task in found).values()) < 200


def test_contamination(spark, texts, docs):
    items = {"long": " ".join(texts[11].split()[20:40]), "short": "AA aa", "none": "?!", "other": "not there"}
    benchmark = spark.createDataFrame([*items.items(), (None, None), ("long", items["long"])],
                                      "item_id string, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for i, t in enumerate(texts):
        words, found = word.findall(lower(t)), set()
        hit = [0] * len(words)
        for name, item in items.items():
            item = word.findall(lower(item))
            n = min(13, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit[k:k + n] = [1] * n
                    found.add(name)
        want[i] = (len(words), sum(hit), len(found), sha(",".join(sorted(found))),
                   sum(hit) > 0 and 20 * sum(hit) >= len(words))
    assert sum(w[4] for w in want.values()) > 1
    got = decontamination.contamination(docs, benchmark).select(
        "row.doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows(got) == want
    assert rows(decontamination.contamination(docs, benchmark.limit(0)).select("row.doc_id", "n_hit"))[7] == (0,)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    sizes = [(i, " ".join("w" * rng.randint(1, 200)), rng.choice(["a", "c", None] + ["b"] * 9))
             for i in range(3000)]
    df = spark.createDataFrame(sizes, "doc_id long, text string, source string")
    got = mixing.mix_report(df).collect()
    total, taken, target = Counter(), Counter(), {}
    for r in got:
        total[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    weights, capped = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        rest = sum(total.values()) - sum(3 * total[s] for s in capped)
        level = rest / sum(w for s, w in weights.items() if s not in capped)
        above = {s for s, w in weights.items() if s not in capped and level * w > 3 * total[s]}
        if not above:
            break
        capped |= above
    assert capped
    for s, w in weights.items():
        assert target[s] == pytest.approx(3 * total[s] if s in capped else level * w)
        assert taken[s] == pytest.approx(target[s], rel=0.02)
    mixed = mixing.mix(df)
    assert mixed.columns == df.columns and mixed.count() == sum(r.copies for r in got)
    assert sorted(got) == sorted(mixing.mix_report(df.repartition(7)).collect())


def test_languages(spark):
    rng = random.Random(2)
    sounds = {"one": ["ka", "to", "mi"], "two": ["sch", "ung", "ei"], "three": ["ção", "lha", "é"]}
    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(8))
    learned = [(text(k), k) for k in sounds for _ in range(30)] + [(None, "one"), ("x", None)]
    model = language.train(spark.createDataFrame(learned, "text string, lang string"))
    asked = [(text(k), k) for k in sounds for _ in range(20)] + [(None, "und"), ("", "und"), ("12 ?!", "und")]
    found = language.identify(spark.createDataFrame(asked, "text string, truth string"), model).collect()
    assert all(r.lang_pred == r.row.truth and 0 <= r.score <= 1 for r in found)
    unknown = language.identify(spark.createDataFrame([("abc",)], "text string"), ())
    assert [(r.lang_pred, r.score) for r in unknown.collect()] == [("und", 0.0)]


def test_pipeline_decides_on_rows_that_share_an_id(spark):
    rng = random.Random(6)
    one, two, three = (sentence(rng, 50) for _ in range(3))
    df = spark.createDataFrame([(5, one), (5, one), (3, one), (5, two), (None, three), (None, three),
                                (None, two)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, df, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, one), (5, two), (None, three)], key=str)


def test_pipeline_keeps_texts_when_no_language_is_labelled(spark):
    df = spark.createDataFrame([(0, "some words", None), (1, "12 ?!", None), (2, None, None)],
                               "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, df, "")
    assert kept.columns == df.columns and list(rows(kept)) == [0]


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (exact_dedup.exact_duplicates, near_dedup.near_duplicates, repeats.repeated_passages,
                mixing.mix_report, mixing.mix):
        assert job(none).count() == 0


def test_pipeline_keeps_every_column(spark, tmp_path):
    """All stages run on one small corpus whose columns have the names that stages use themselves."""
    rng = random.Random(12)
    rows = [(i // 2 if i < 40 else None if i == 40 else i, sentence(rng, rng.randint(30, 90)), "en", "ab"[i % 2], i, i, f"d{i}")
            for i in range(60)]
    item = sentence(rng, 40)
    rows += [(900, rows[0][1], "en", "a", 60, 60, "copy"), (901, item, "en", "a", 61, 61, "item"), (902, "?", "en", "a", 62, 62, "")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, at int, row_number int, "
                                "doc string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    want = {r[4]: r for r in rows}
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        found = docs.collect()
        assert all(tuple(r) == want[r["at"]] for r in found) and found[0].asDict().keys() == dict.fromkeys(
            ["doc_id", "text", "lang", "source", "at", "row_number", "doc"]).keys()
        kept.append({r["at"] for r in found})
    everything = set(range(63))
    assert kept[0] == everything - {62}
    assert len(kept[0] - kept[1]) == 1 and kept[0] - kept[1] < {0, 60}
    assert kept[1] - kept[2] == {61} and kept[3] <= kept[2] and len(kept[3]) > 40
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 40


def test_suffix_order(monkeypatch):
    import numpy as np
    monkeypatch.setattr(repeats, "LENGTH", 30)
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.integers(97, 99, 300), np.full(90, 97), rng.integers(97, 99, 90)] * 2).astype(np.uint8)
    place, text = np.arange(len(data)), data.tobytes() + bytes(100)
    part = rng.integers(0, 5, len(data))
    suffixes = repeats._Suffixes(np.append(data, np.zeros(100, np.uint8)))
    order = repeats.suffix_order(suffixes, place, part)
    assert [(part[i], text[i:i + 30]) for i in order] == sorted((part[i], text[i:i + 30]) for i in place)


def test_repeats_when_hashes_collide(spark, monkeypatch):
    """With a hash that only counts letters, equal strings are still found by their bytes."""
    import numpy as np
    import pyarrow as pa
    monkeypatch.setattr(repeats, "_BASE", 1)
    rng = random.Random(9)
    shared = sentence(rng, 150).encode()[:450]
    swapped = shared[:200] + shared[201:202] + shared[200:201] + shared[202:]
    cells = pa.table({"doc": [0, 1, 2], "start": pa.array([5, 6, 7], pa.int32()), "near": pa.array([60] * 3, pa.int32()),
                      "single": [True] * 3, "bytes": [shared, swapped, shared]})
    found = repeats._sort_strings(cells).to_pylist()
    seen = Counter(b[k:k + 400] for b in (shared, swapped, shared) for k in range(51))
    want = {(d, at + k) for d, at, b in ((0, 5, shared), (1, 6, swapped), (2, 7, shared)) for k in range(51)
            if seen[b[k:k + 400]] > 1}
    assert {(r["doc"], k) for r in found for k in range(r["start"], r["last"] + 1)} == want


def test_a_phrase_of_many_benchmark_items(spark):
    """Items that share a question's opening: only documents that hold thirteen of its words are hit."""
    rng = random.Random(10)
    opening = sentence(rng, 15).split()
    items = [(f"i{k:04}", " ".join([*opening, sentence(rng, 20)])) for k in range(1000)]
    docs = [(k, " ".join([sentence(rng, 30), *opening[:5 + k % 11], f"x{k}x", sentence(rng, 30)])) for k in range(220)]
    docs.append((220, "So: " + items[7][1]))
    got = rows(decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string")).select("row.doc_id", "n_hit", "n_items"))
    want = {k: (5 + k % 11, 1000) if k % 11 >= 8 else (0, 0) for k in range(220)}
    assert got == {**want, 220: (len(items[7][1].split()), 1000)}
