"""Small cases with values worked out by hand: monitoring marts, versions, stars, links."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from synclens.plans import links, monitoring, stars
from synclens.sources.schemas import RAW_SCHEMAS

C1, C2 = "c1000000-0000-0000-0000-000000000001", "c2000000-0000-0000-0000-000000000002"
PG, S3 = "a1000000-0000-0000-0000-00000000000a", "a2000000-0000-0000-0000-00000000000b"


def day(n, seconds=0.0):
    return dt.datetime(2024, 1, n) + dt.timedelta(seconds=seconds)


def _summary(records, size):
    return ('{"sync":{"standardSyncSummary":{"recordsSynced":%d,"bytesSynced":%d}}}'
            % (records, size))


def _tables(spark, extra_attempts=()):
    actors = spark.createDataFrame([(PG, "pg", False, "source", None, None, None),
                                    (S3, "s3", False, "destination", None, None, None)],
                                   RAW_SCHEMAS["actors"])
    connections = spark.createDataFrame(
        [(C1, "one", False, None, "active", None, None, PG, S3, None, None, None),
         (C2, "two", False, None, "active", None, None, PG, "a9999999-0000-0000-0000-000000000000",
          None, None, None)], RAW_SCHEMAS["connections"])
    jobs = spark.createDataFrame([
        (1, C1, "succeeded", "sync", None, day(10), day(10)),
        (2, C1, "succeeded", "sync", None, day(10), day(11)),
        (3, C1, "pending", "sync", None, day(11), day(11)),
        (4, C1, "succeeded", "sync", None, day(1), day(1)),
        (5, C2, "running", "sync", None, day(11), day(11)),
    ], RAW_SCHEMAS["jobs"])
    rows = [
        (11, 1, 0, "failed", None, None, None, "w11", day(10), day(10, 30), day(10)),
        (12, 1, 1, "succeeded", _summary(100, 1048576), None, None, "w12", day(10),
         day(10, 60.5), day(10)),
        (21, 2, 0, "succeeded", _summary(50, 524288), None, None, "w21", day(10), day(10, 120),
         day(10)),
        (41, 4, 0, "failed", _summary(1, 0), None, None, "w41", day(5), day(5, 10), day(5)),
        (42, 4, 1, "succeeded", _summary(7, 2097152), None, None, "w42", day(6), day(6, 20),
         day(6)),
        (51, 5, 0, "running", None, None, None, "w51", day(11), None, day(11)),
        (91, 9, 0, "succeeded", _summary(9, 9), None, None, "w91", day(11), day(11, 5), day(11)),
        *extra_attempts,
    ]
    attempts = spark.createDataFrame(rows, RAW_SCHEMAS["attempts"])
    return jobs, attempts, connections, actors


def test_monitoring_marts(spark):
    jobs, attempts, connections, actors = _tables(spark)
    facts = monitoring.attempt_facts(attempts, jobs)
    assert sorted(r.sync_unique_key for r in facts.collect()) == ["11", "12", "21", "41", "51"]
    status = monitoring.sync_status(jobs, attempts, connections, actors)
    assert status.count() == 7
    got = {r.source2destination_name: tuple(r)[1:] for r in
           monitoring.sync_success(jobs, attempts, connections, actors).collect()}
    assert got["pg->s3"][:4] == (6, 2, 2, 1)
    assert got["pg->s3"][4] == pytest.approx(200 / 6) and got["pg->s3"][5] == pytest.approx(100 / 6)
    assert got["pg->s3"][6:] == (0, pytest.approx(220.5), 158, pytest.approx(3.5))
    assert got[None] == (1, 0, 0, 0, 0.0, 0.0, 1, None, 0, 0.0)
    daily = {(r.source2destination_name, r.sync_updated.day): (
        r.total_attempts, r.attempt_succeeded, r.attempt_failed,
        r.attempt_succeeded_first_attempt, r.success_rate, r.attempt_running,
        r.sum_attempt_duration, r.sum_volume_rows, r.sum_volume_mb)
        for r in monitoring.sync_success_daily(jobs, attempts, connections, actors).collect()}
    assert daily == {
        ("pg->s3", 1): (2, 0, 1, 0, 0.0, 0, 10.0, 8, 2.0),
        ("pg->s3", 10): (2, 1, 1, 0, 50.0, 0, 90.5, 100, 1.0),
        ("pg->s3", 11): (2, 1, 0, 1, 50.0, 0, 120.0, 50, 0.5),
        (None, 11): (1, 0, 0, 0, 0.0, 1, None, 0, 0.0),
    }


def test_versions_of_one_attempt(spark):
    failure = '{"failures":[{"failureType":"system_error"}]}'
    extra = [
        (11, 1, 0, "failed", None, failure, None, "w11", day(10), day(10, 30), day(10)),
        (11, 1, 0, "failed", None, failure, None, "w11", day(10), day(10, 30), day(10)),
        (11, 1, 0, "failed", None, failure, None, "w11", day(10), day(10, 30), day(11)),
    ]
    jobs, attempts, connections, actors = _tables(spark, extra)
    attempts = attempts.where(~((F.col("id") == 11) & F.col("failure_summary").isNull()))
    staged = monitoring.stage_attempts(attempts).where(F.col("id") == 11)
    assert monitoring.distinct_attempts(staged).count() == 2
    assert monitoring.latest_failure_per_attempt(staged).count() == 1
    facts = monitoring.attempt_facts(attempts, jobs).where(F.col("sync_unique_key") == "11")
    assert sorted((r.dt.day, r.failure_reasons is None) for r in facts.collect()) == [
        (10, True), (11, False)]
    status = monitoring.sync_status(jobs, attempts, connections, actors)
    assert status.where(F.col("sync_unique_key") == "11").count() == 6


def test_unfinished_version_wins_a_tie(spark):
    rows = [(7, 1, 0, "running", None, None, None, "w", day(3), None, day(4)),
            (7, 1, 0, "failed", None, None, None, "w", day(3), day(4), day(4))]
    staged = monitoring.stage_attempts(spark.createDataFrame(rows, RAW_SCHEMAS["attempts"]))
    latest = monitoring.latest_failure_per_attempt(staged.withColumn(
        "failure_reasons", F.when(F.col("status") == "running", "picked")))
    assert [r.failure_reasons for r in latest.collect()] == ["picked"]


def test_link_rules(spark):
    hrefs = ["https://code.example/a/b/", "/a/c", "https://code.example",
             "https://code.example/me/list-two", "https://code.example/a",
             "https://code.example/a/b/issues", "https://code.example/a/gone",
             "https://code.example/c/d#top", "https://code.example/a/b"]
    html = "".join(f'<a href="{h}">x</a>' for h in hrefs) + "<a>no href</a>"
    pages = spark.createDataFrame([(1, "https://code.example/me/list", html, None)],
                                  RAW_SCHEMAS["web_pages"])
    live = ["https://code.example/a/b", "https://code.example/c/d#top",
            "https://code.example/a", "https://code.example/a/b/issues"]
    status = spark.createDataFrame([(u, 200, None) for u in live] +
                                   [("https://code.example/a/gone", 404, None)],
                                   RAW_SCHEMAS["link_status"])
    found = links.discover_repositories(pages, status, prefix="https://code.example").collect()
    assert [r.repositories for r in found] == ["a/b c/d#top a/b"]
