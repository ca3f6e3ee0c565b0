"""Streaming jobs: restart from the checkpoint, replayed files, equality with batch jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import diff, spark_rows
from synclens.plans import stars
from synclens.sources.schemas import RAW_SCHEMAS
from synclens.streaming import stars as stream_stars


def _payload(repo, user, ts):
    return f'{{"repository":"{repo}","user_id":{user},"starred_at":"{ts}"}}'


def test_star_growth_stream_late_month(spark, tmp_path):
    users = spark.createDataFrame([(1, "u", "User", False), (1, "u", "User", False)],
                                  RAW_SCHEMAS["stargazer_users"])
    schema = RAW_SCHEMAS["stargazers"]
    rows = [("a/x", 1, dt.datetime(2024, 3, 1)), ("a/x", 2, dt.datetime(2024, 5, 1)),
            ("a/x", 3, None), ("a/x", 4, dt.datetime(2024, 1, 1))]
    landing, target = str(tmp_path / "landing"), str(tmp_path / "growth")
    spark.createDataFrame(rows[:3], schema).write.mode("append").parquet(landing)
    stream_stars.star_growth_stream(spark, landing, users, target)
    spark.createDataFrame(rows[3:], schema).write.mode("append").parquet(landing)
    path = stream_stars.star_growth_stream(spark, landing, users, target)
    expect = stars.star_growth(spark.createDataFrame(rows, schema), users)
    assert diff(spark_rows(spark.read.parquet(path)), spark_rows(expect)) is None


def test_star_growth_stream_joins_repeated_users_only(spark, tmp_path):
    users = spark.createDataFrame([(n, "u", "User", False) for n in (1, 1, 2, 3)], RAW_SCHEMAS["stargazer_users"])
    landing, target = str(tmp_path / "landing"), str(tmp_path / "growth")
    spark.createDataFrame([("a/x", n, dt.datetime(2024, 3, 1)) for n in (1, 2, 9)], RAW_SCHEMAS["stargazers"]).write.parquet(landing)
    path = stream_stars.star_growth_stream(spark, landing, users, target)
    assert [r.sum_stars for r in spark.read.parquet(path).collect()] == [4]
    assert [tuple(r) for r in spark.read.parquet(f"{target}/user_multiplicity").collect()] == [(1, 2)]


def test_newest_snapshot_may_be_empty(spark, tmp_path):
    from synclens.streaming.common import newest_snapshot

    root = str(tmp_path / "snapshots")
    assert newest_snapshot(spark, root) is None
    for batch_id, rows in ((-1, 0), (9, 1), (10, 0)):
        spark.range(rows).write.parquet(f"{root}/batch_id={batch_id}")
    assert newest_snapshot(spark, root) == f"{root}/batch_id=10"
    assert newest_snapshot(spark, root, before=9) == f"{root}/batch_id=-1"
    assert newest_snapshot(spark, root, before=-1) is None


def test_daily_success_stream_restart_equals_batch(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from synclens.plans import monitoring
    from synclens.sources.tables import read_source
    from synclens.streaming import monitoring as stream_monitoring

    jobs = read_source(spark, small_dir, "jobs")
    attempts = read_source(spark, small_dir, "attempts")
    connections = read_source(spark, small_dir, "connections")
    actors = read_source(spark, small_dir, "actors")
    cut = F.lit("2024-06-01 00:00:00").cast("timestamp_ntz")
    jl, al, target = str(tmp_path / "jobs"), str(tmp_path / "attempts"), str(tmp_path / "mart")
    early = F.coalesce(F.col("updated_at") < cut, F.lit(True))
    jobs.where(early).write.parquet(jl)
    attempts.where(early).write.parquet(al)
    stream_monitoring.daily_success_stream(spark, jl, al, connections, actors, target)
    # The stream stops; later rows arrive, among them versions of jobs already counted.
    jobs.where(~early).write.mode("append").parquet(jl)
    attempts.where(~early).write.mode("append").parquet(al)
    path = stream_monitoring.daily_success_stream(spark, jl, al, connections, actors, target)
    got = stream_monitoring.read_daily_mart(spark, path)
    expect = monitoring.sync_success_daily(jobs, attempts, connections, actors)
    assert diff(spark_rows(got), spark_rows(expect)) is None


def test_daily_success_stream_shared_attempt_id(spark, tmp_path):
    from synclens.plans import monitoring
    from synclens.streaming import monitoring as stream_monitoring

    def day(n):
        return dt.datetime(2024, 1, n)

    conn = "c1000000-0000-0000-0000-000000000001"
    actors = spark.createDataFrame([("a1", "src", False, "source", None, None, None),
                                    ("a2", "dst", False, "destination", None, None, None)],
                                   RAW_SCHEMAS["actors"])
    connections = spark.createDataFrame(
        [(conn, "c", False, None, "active", None, None, "a1", "a2", None, None, None)],
        RAW_SCHEMAS["connections"])
    jobs = [(1, conn, "succeeded", "sync", None, day(10), day(10)),
            (2, conn, "succeeded", "sync", None, day(12), day(12))]
    # Made-up attempt rows: one attempt id recorded under two different jobs.
    attempts = [(100, 1, 0, "succeeded", None, None, None, "w", day(10), day(10), day(10)),
                (100, 2, 0, "succeeded", None, None, None, "w", day(12), day(12), day(12))]
    jl, al = str(tmp_path / "jobs"), str(tmp_path / "attempts")
    target = str(tmp_path / "mart")
    for i in range(2):
        spark.createDataFrame([jobs[i]], RAW_SCHEMAS["jobs"]).write.mode("append").parquet(jl)
        spark.createDataFrame([attempts[i]], RAW_SCHEMAS["attempts"]).write.mode("append") \
            .parquet(al)
        path = stream_monitoring.daily_success_stream(spark, jl, al, connections, actors, target)
    expect = monitoring.sync_success_daily(
        spark.createDataFrame(jobs, RAW_SCHEMAS["jobs"]),
        spark.createDataFrame(attempts, RAW_SCHEMAS["attempts"]), connections, actors)
    got = stream_monitoring.read_daily_mart(spark, path)
    assert diff(spark_rows(got), spark_rows(expect)) is None


def test_shared_attempts_are_found_in_one_scan(spark, tmp_path):
    from synclens.streaming.monitoring import _shared_attempts

    rows = [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("b", 2), ("b", None), (None, 1), (None, 2), ("c", None), ("c", 3)]
    spark.createDataFrame(rows, "sync_unique_key string, job_id long").write.parquet(str(tmp_path / "attempts"))
    found = _shared_attempts(spark.read.parquet(str(tmp_path / "attempts")))
    assert sorted(map(tuple, found.collect()), key=str) == [("b", 1), ("b", 2), ("b", None)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_daily_success_stream_keeps_no_documents(spark, tmp_path):
    import random
    from pathlib import Path

    from synclens.plans import monitoring
    from synclens.streaming import monitoring as stream_monitoring

    # Made-up documents that do not compress.
    text = random.Random(3)
    document = [f'{{"sync":{{"state":"{text.randbytes(100_000).hex()}"}}}}' for _ in range(4)]
    conn = "c1000000-0000-0000-0000-000000000001"
    actors = spark.createDataFrame([("a1", "src", False, "source", None, None, None)], RAW_SCHEMAS["actors"])
    connections = spark.createDataFrame(
        [(conn, "c", False, None, "active", None, None, "a1", "a1", None, None, None)], RAW_SCHEMAS["connections"])
    t = [dt.datetime(2024, 1, n) for n in (10, 11, 12)]
    jobs = [[(1, conn, "succeeded", "sync", document[0], t[0], t[0]), (2, conn, "failed", "sync", None, t[0], t[0])],
            # The same version but for its document, and a job of the same day as one from before.
            [(1, conn, "succeeded", "sync", document[1], t[0], t[0]), (3, conn, "failed", "sync", None, t[0], t[0])]]
    attempts = [[(10, 1, 0, "succeeded", document[2], None, "log", "w", t[0], t[1], t[1]),
                 (20, 2, 0, "failed", None, None, "log", "w", t[0], t[1], t[1])],
                [(10, 1, 0, "succeeded", document[3], None, "log", "w", t[0], t[1], t[1]),
                 (10, 1, 0, "succeeded", document[3], None, "moved", "w", t[0], t[1], t[1])]]
    jl, al, target = (str(tmp_path / name) for name in ("jobs", "attempts", "mart"))
    for new_jobs, new_attempts in zip(jobs, attempts):
        spark.createDataFrame(new_jobs, RAW_SCHEMAS["jobs"]).write.mode("append").parquet(jl)
        spark.createDataFrame(new_attempts, RAW_SCHEMAS["attempts"]).write.mode("append").parquet(al)
        path = stream_monitoring.daily_success_stream(spark, jl, al, connections, actors, target)
    expect = monitoring.sync_success_daily(
        spark.createDataFrame(sum(jobs, []), RAW_SCHEMAS["jobs"]),
        spark.createDataFrame(sum(attempts, []), RAW_SCHEMAS["attempts"]), connections, actors)
    assert diff(spark_rows(stream_monitoring.read_daily_mart(spark, path)), spark_rows(expect)) is None
    assert max(f.stat().st_size for f in Path(target).rglob("*.parquet") if f.is_file()) < 50_000
    # The second batch leaves the job alone that it does not touch.
    again = spark.read.parquet(f"{target}/status").where("batch_id = 1").select("owner").distinct().collect()
    assert {r.owner for r in again} == {1, 3}
