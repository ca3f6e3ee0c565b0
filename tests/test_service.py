"""Freshness, outages, hanging attempts and coordinated stars: hand-worked rows and plain versions.  All
rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median
from synclens.plans import service
from synclens.sources.schemas import RAW_SCHEMAS
from synclens.streaming import stuck

START = dt.datetime(2024, 1, 30)


def at(days=0.0, **more):
    return START + dt.timedelta(days=days, **more)


def table(spark, name, rows):
    """Rows from dicts; a column that is left out is NULL."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def runs(spark, rows):
    """Attempts and jobs from tuples of connection, status, end and, if given, start."""
    attempts = [{"id": i, "job_id": i, "status": s, "ended_at": e, "created_at": b[0] if b else e, "updated_at": e}
                for i, (_, s, e, *b) in enumerate(rows)]
    jobs = [{"id": i, "scope": c, "updated_at": at()} for i, (c, *_) in enumerate(rows)]
    return table(spark, "attempts", attempts), table(spark, "jobs", jobs)


def test_freshness(spark):
    daily = '{"timeUnit":"days","units":1}'
    connections = table(spark, "connections", [{"id": "a", "schedule": daily}, {"id": "b"}, {"id": "c", "schedule": daily}])
    a, j = runs(spark, [
        ("A", "succeeded", at(0)), ("a", "succeeded", at(0.5)), ("a", "failed", at(1)), ("a", "succeeded", at(4)),
        ("a", "succeeded", at(4)), ("b", "succeeded", at(0)), (None, "succeeded", at(0)), ("c", "succeeded", at(40)),
        ("a", "running", at(40))])
    found = {(r.connection_id, r.month): (r.observed_seconds / 86400, r.stale_seconds / 86400)
             for r in service.data_freshness_monthly(a, j, connections).collect()}
    # Stale from day 2.5 to 4 and from day 6 on; February starts on day 2 and March on day 31.
    assert found == {("a", "2024-01"): (2, 0), ("a", "2024-02"): (29, 26.5), ("a", "2024-03"): (9, 9)}
    assert service.data_freshness_monthly(a.limit(0), j, connections).count() == 0


def test_outages(spark):
    connections = table(spark, "connections", [
        {"id": c, "source_id": "s", "destination_id": "t" if c == "a" else None} for c in "abcd"])
    actors = table(spark, "actors", [{"id": x, "actor_definition_id": "one"} for x in "st"])
    hour = lambda h: at(hours=h)
    a, j = runs(spark, [
        ("a", "failed", hour(1)), ("b", "failed", hour(2)), ("b", "succeeded", hour(3)),
        ("a", "failed", hour(20)), ("a", "failed", hour(30)), ("B", "failed", hour(30)), ("c", "failed", hour(80)),
        ("d", "running", hour(81)), ("x", "succeeded", hour(31)), ("d", "succeeded", hour(90)), ("d", "succeeded", hour(91)),
        ("a", "failed", hour(92)), ("b", "failed", hour(92)), ("d", "failed", hour(92)), ("d", "failed", None)])
    found = sorted(tuple(r)[1:] for r in service.connector_outages(a, j, connections, actors).collect())
    assert found == [(3, hour(20), hour(80), hour(90), 4, 3), (11, hour(92), hour(92), None, 3, 3)]
    assert service.connector_outages(a.limit(0), j, connections, actors).count() == 0


def plain_stuck(attempts, scopes):
    """Every attempt against all others, as ``id -> (running, usual)`` in seconds."""
    newest = {}
    for a in sorted(attempts, key=lambda a: a["updated_at"]):
        newest[a["id"]] = a
    now, found = max(a["updated_at"] for a in attempts), {}
    for x in newest.values():
        before = sorted((a["ended_at"], a["id"], (a["ended_at"] - a["created_at"]).total_seconds()) for a in newest.values()
                        if a["id"] != x["id"] and scopes[a["job_id"]] == scopes[x["job_id"]] and a["status"] == "succeeded"
                        and a["created_at"] <= a["ended_at"] <= x["created_at"])[-20:]
        running = ((x["ended_at"] or now) - x["created_at"]).total_seconds()
        if scopes[x["job_id"]] and len(before) >= 5 and running > 3 * median(b[2] for b in before):
            found[x["id"]] = running, median(b[2] for b in before)
    return found


def test_stuck_attempts_in_any_order_with_a_restart(spark, tmp_path):
    rng = random.Random(5)
    scopes = {1: "a", 2: "b", 3: None}
    attempts = []
    for i in range(150):
        job, begin = rng.choice((1, 1, 1, 2, 2, 3)), at(rng.choice((0, 0, 1, 5, 6, 30)), minutes=rng.randrange(0, 1400, 20))
        end = begin + dt.timedelta(minutes=rng.choice((0, 10, 20, 30, 40, 300)))
        status = rng.choice(("succeeded", "succeeded", "succeeded", "failed"))
        attempts.append({"id": i, "job_id": job, "status": "running", "created_at": begin, "updated_at": begin})
        if rng.random() < 0.9:
            # Some attempts move to another job.
            attempts.append({"id": i, "job_id": rng.choice((job, job, job, 1, 2, 3)), "status": status, "created_at": begin,
                             "ended_at": end, "updated_at": end + dt.timedelta(seconds=1)})
    expect = plain_stuck([{"ended_at": None, **a} for a in attempts], scopes)
    assert len(expect) > 10
    rng.shuffle(attempts)
    jobs = table(spark, "jobs", [{"id": i, "scope": s and s.upper(), "updated_at": at()} for i, s in scopes.items()])
    landing, target = str(tmp_path / "landing"), str(tmp_path / "stuck")
    assert stuck.stuck_attempts(spark, target).count() == 0
    for part in (attempts[:200], attempts[200:]):
        table(spark, "attempts", part).coalesce(1).write.mode("append").parquet(landing)
        stuck.stuck_attempts_stream(spark, landing, jobs, target)
    found = stuck.stuck_attempts(spark, target).collect()
    assert {r.id: (r.running_seconds, r.usual_seconds) for r in found} == expect
    assert {r.still_running for r in found} == {True, False}


def test_attempts_of_a_part_are_logged_together(spark, tmp_path):
    names = RAW_SCHEMAS["attempts"].names
    rows = [{"id": i, "job_id": i % 5, "status": "succeeded", "updated_at": at(1)} for i in range(200)]
    landing, target = str(tmp_path / "landing"), tmp_path / "stuck"
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS["attempts"]).write.parquet(landing)
    names = RAW_SCHEMAS["jobs"].names
    jobs = [tuple({"id": i, "scope": f"c{i}", "updated_at": at(1)}.get(n) for n in names) for i in range(5)]
    stuck.stuck_attempts_stream(spark, landing, spark.createDataFrame(jobs, RAW_SCHEMAS["jobs"]), str(target))
    parts = list(target.glob("attempts/batch_id=0/part=*"))
    assert parts and all(len(list(p.glob("*.parquet"))) == 1 for p in parts)


def plain_groups(edges):
    group = {n: n for e in edges for n in e}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    return group
