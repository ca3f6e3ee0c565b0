"""Column expressions and relational building blocks on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from synclens.functions import json as J
from synclens.functions.expressions import as_uuid, route_label, slug, strip_slash
from synclens.operators import relational as R


def test_json_text_and_values(spark):
    df = spark.createDataFrame([('{"a":{"b":"x","n":"12","l":[1,2]},"z":null}',),
                                ('{"a":{"n":"1.5"}}',), ("not json",), (None,)], "j string")
    got = df.select(J.json_text("j", "a", "b"), J.json_value("j", ["a", "n"], "bigint",
                                                             strict=False),
                    J.json_subtree("j", "a", "l"), J.json_text("j", "z")).collect()
    assert [tuple(r) for r in got] == [("x", 12, "[1,2]", None), (None, None, None, None),
                                       (None, None, None, None), (None, None, None, None)]
    with pytest.raises(Exception):
        df.select(J.json_value("j", ["a", "n"], "bigint")).collect()


def test_uuid_route_and_link_text(spark):
    df = spark.createDataFrame([("ABCDEF01-2345-6789-abcd-ef0123456789", "s", None)],
                               "u string, a string, b string")
    r = df.select(as_uuid("u"), route_label("a", "a"), route_label("a", "b")).first()
    assert tuple(r) == ("abcdef01-2345-6789-abcd-ef0123456789", "s->s", None)
    bad = spark.createDataFrame([(" abcdef01-2345-6789-abcd-ef0123456789",)], "u string")
    with pytest.raises(Exception):
        bad.select(as_uuid("u")).collect()
    assert bad.select(as_uuid("u", strict=False)).first()[0] is None
    links = spark.createDataFrame([("https://h.example/a/b//",)], "l string")
    assert links.select(strip_slash("l"), slug("l", "https://h.example/")).first()[:] == (
        "https://h.example/a/b/", "a/b//")


def test_latest_by_and_first_n(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (1, None, "c"), (2, None, "d")],
                               "k int, t int, v string")
    got = R.latest_by(df, ["k"], [("t", R.DESC_NULLS_LAST)], tie_break=["v"]).collect()
    assert sorted(tuple(r) for r in got) == [(1, 5, "a"), (2, None, "d")]
    got = R.latest_by(df, ["k"], [("t", R.DESC_NULLS_FIRST)], tie_break=["v"]).collect()
    assert sorted(tuple(r) for r in got) == [(1, None, "c"), (2, None, "d")]
    top = R.first_n(df, ["v"], 2, per=["k"]).collect()
    assert sorted(r.v for r in top) == ["a", "b", "d"]
    assert [r.v for r in R.first_n(df, ["v"], 2).collect()] == ["a", "b"]


def test_running_total_and_ordered_join(spark):
    df = spark.createDataFrame([("r", "2024-02", 2), ("r", None, 1), ("r", "2024-01", 3)],
                               "repository string, m string, n bigint")
    got = R.running_total(df, ["repository"], "m", "n", "c").orderBy(
        F.asc_nulls_last("m")).collect()
    assert [(r.m, r.c) for r in got] == [("2024-01", 3), ("2024-02", 5), (None, 6)]
    items = spark.createDataFrame([(1, 2, "b"), (1, 0, "a"), (1, 1, "a"), (2, 0, "z")],
                                  "p int, pos int, v string")
    joined = {r.p: r.j for r in R.ordered_join(items, ["p"], "v", "pos", " ", 2, "j").collect()}
    assert joined == {1: "a a", 2: "z"}


def test_normalize_nested(spark):
    df = spark.createDataFrame([("k1", "r", ("u", 1)), ("k2", "r", None)],
                               "id string, repo string, user struct<login:string,id:int>")
    parts = R.normalize_nested(df, "id", ["user"])
    assert parts["parent"].columns == ["id", "repo"]
    assert [tuple(r) for r in parts["user"].collect()] == [("k1", "u", 1)]


def test_latest_by_matches_brute_force_on_random_ties(spark):
    import random
    rng = random.Random(11)
    rows = [(rng.randrange(6), rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"]),
             rng.choice([None, 10, 20])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, t int, s string, x int")
    got = {r.k: tuple(r) for r in R.latest_by(
        df, ["k"], [("t", R.DESC_NULLS_FIRST), ("x", R.ASC_NULLS_LAST)],
        tie_break=["s"]).collect()}

    def rank(row):
        _, t, s, x = row
        return ((0 if t is None else 1, -(t or 0)), (1 if x is None else 0, x or 0),
                (1 if s is None else 0, s or ""))

    expect = {}
    for row in rows:
        if row[0] not in expect or rank(row) < rank(expect[row[0]]):
            expect[row[0]] = row
    assert {k: (v[0], v[1], v[2], v[3]) for k, v in got.items()} == expect


def test_conform_and_outcome_flags(spark):
    from synclens.functions.expressions import conform
    from synclens.plans.monitoring import with_outcome_flags
    df = spark.createDataFrame([("7", "succeeded", 0, None), (None, None, 1, "2024-01-01")],
                               "id string, status string, attempt_id int, ended_at string")
    typed = conform(df, {"id": "bigint", "ended_at": "timestamp_ntz"})
    assert [f.dataType.simpleString() for f in typed.schema.fields] == [
        "bigint", "string", "int", "timestamp_ntz"]
    flags = with_outcome_flags(typed).select(
        "attempt_ended", "attempt_running", "attempt_failed",
        "attempt_succeeded_first_attempt", "attempt_succeeded").collect()
    assert [tuple(r) for r in flags] == [(False, False, False, True, True),
                                         (True, None, None, False, None)]
