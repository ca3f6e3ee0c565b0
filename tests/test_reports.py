"""Reports checked against brute-force computations and error bounds."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from synclens import queries
from synclens.plans import reports, stars
from synclens.sources.schemas import RAW_SCHEMAS


def _brute_streaks(rows):
    out = {}
    for conn in {r[0] for r in rows}:
        seq = [s for _, _, _, s in sorted((c, t, i, s) for c, t, i, s in rows if c == conn)]
        best = run = 0
        for s in seq:
            run = run + 1 if s == "failed" else 0
            best = max(best, run)
        out[conn] = (len(seq), best, run, seq[-1])
    return out


def test_failure_streaks_match_brute_force(spark):
    rng = random.Random(3)
    conns = ["11111111-1111-1111-1111-111111111111", "22222222-2222-2222-2222-222222222222"]
    rows, jobs = [], []
    for i in range(400):
        conn = conns[0] if i % 5 else conns[1]
        created = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 20))
        status = rng.choice(["failed", "failed", "succeeded", "running"])
        scope = conn.upper() if i % 7 == 0 else conn
        jobs.append((i, scope, status, "sync", None, created, created))
        if status in ("failed", "succeeded"):
            rows.append((conn, created, i, status))
    df = spark.createDataFrame(jobs, RAW_SCHEMAS["jobs"])
    got = {r.connection_id: (r.jobs, r.longest_failed_streak, r.current_failed_streak,
                             r.last_status) for r in reports.failure_streaks(df).collect()}
    assert got == _brute_streaks(rows)


def test_latest_versions_tie_rules(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 9, 0, "running", None, None, None, None, t, None, t),
            (1, 9, 0, "failed", None, None, None, None, t, t, t),
            (1, 9, 0, "failed", None, None, None, None, t, t, t),
            (2, 9, 0, "succeeded", None, None, None, None, t, t, None),
            (2, 9, 0, "failed", None, None, None, None, t, t, t)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["attempts"])
    got = {r.id: r.status for r in reports.latest_attempt_versions(df).collect()}
    assert got == {1: "running", 2: "failed"}


def test_percentiles_within_one_percent_rank(spark, small_dir):
    rows = queries.sync_status(spark, small_dir).where(F.col("attempt_duration").isNotNull())
    exact = {}
    for r in rows.select("source2destination_name", "attempt_duration").collect():
        exact.setdefault(r[0], []).append(r[1])
    for r in queries.route_duration_percentiles(spark, small_dir).collect():
        values = sorted(exact[r.source2destination_name])
        n = len(values)
        assert r.attempts_with_duration == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_estimates_within_five_percent(spark, small_dir):
    exact = {r[0]: r[1] for r in queries.repository_star_summary(spark, small_dir)
             .select("repository", "stargazers").collect()}
    for r in queries.repo_distinct_stargazers_approx(spark, small_dir).collect():
        assert abs(r.approx_stargazers - exact[r.repository]) <= 0.05 * exact[r.repository]
    attempts = spark.read.parquet(f"{small_dir}/attempts.parquet")
    jobs = spark.read.parquet(f"{small_dir}/jobs.parquet")
    joined = attempts.join(jobs.select(F.col("id").alias("job_id"), "scope"), "job_id")
    truth = {r[0]: r[1] for r in joined.groupBy(F.to_date("created_at")).agg(
        F.count_distinct(F.lower("scope"))).collect()}
    for r in queries.daily_active_connections_approx(spark, small_dir).collect():
        assert abs(r.active_connections - truth[r.day]) <= 0.05 * truth[r.day]


def test_star_growth_law(spark, small_dir):
    growth = queries.star_growth(spark, small_dir)
    detail = queries.star_detail(spark, small_dir).groupBy("repository").count()
    top = growth.groupBy("repository").agg(F.max("cumulative_stargazers").alias("m"))
    assert top.join(detail, "repository").where("m != count").count() == 0
    assert stars.GROWTH_COLUMNS == tuple(growth.columns)


def test_attempt_json_quarantine_edge_documents(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up documents: repeated keys are still JSON; NaN, single quotes, truncation and
    # non-integer volumes are not readable as declared.
    docs = {
        1: ('{"sync":{"standardSyncSummary":{"recordsSynced":1,"recordsSynced":2}}}', None),
        2: ('{"sync":{"standardSyncSummary":{"bytesSynced":NaN}}}', None),
        3: ("{'sync':{}}", None),
        4: ('{"sync":{"standardSyncSummary":{"recordsSynced":', '{"failures":['),
        5: ('{"sync":{"standardSyncSummary":{"recordsSynced":"12","bytesSynced":1.5}}}', None),
        6: ('{"sync":{"standardSyncSummary":{"recordsSynced":"7","bytesSynced":null}}}', "{}"),
    }
    rows = [(i, 1, 0, "failed", o, f, None, None, t, t, t) for i, (o, f) in docs.items()]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["attempts"])
    got = sorted((r.id, r.bad_column, r.reason)
                 for r in reports.attempt_json_quarantine(df).collect())
    assert got == [(2, "output", "unparseable"), (3, "output", "unparseable"),
                   (4, "failure_summary", "unparseable"), (4, "output", "unparseable"),
                   (5, "output", "bad_volume")]


def test_newest_versions_read_only_what_is_asked_for(spark, small_dir):
    plan = queries.retry_profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and not any("output" in s or "failure_summary" in s for s in scans)


def test_daily_volumes_leave_other_columns_unread(spark, small_dir):
    plan = queries.sync_volume_by_connection_daily(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and not any(c in s for s in scans for c in ("failure_summary", "log_path", "temporal_workflow_id"))


def test_daily_volumes_of_tied_versions(spark):
    """Made-up versions of one attempt: of equal times, the one smallest in its other columns counts."""
    t = dt.datetime(2024, 1, 1)
    output = lambda n: f'{{"sync":{{"standardSyncSummary":{{"recordsSynced":{n},"bytesSynced":1048576}}}}}}'
    rows = [(1, 1, 0, "succeeded", output(n), f, f, None, t, t, t) for n, f in ((7, "a"), (5, "z"), (5, None), (5, "z"))]
    rows += [(2, 1, 1, "succeeded", None, None, None, None, None, None, None), (3, 9, 0, "succeeded", output(1), *[None] * 6)]
    jobs = spark.createDataFrame([(1, None, "succeeded", "sync", None, t, t)], RAW_SCHEMAS["jobs"])
    found = reports.sync_volume_by_connection_daily(jobs, spark.createDataFrame(rows, RAW_SCHEMAS["attempts"]))
    assert {tuple(r) for r in found.collect()} == {(None, t.date(), 1, 5, 1.0), (None, None, 1, 0, 0.0)}
