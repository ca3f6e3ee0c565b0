"""Expected rows, worked out by hand, for input of unexpected shape.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from synclens.functions import html
from synclens.plans import monitoring, reports, staging
from synclens.sources.schemas import RAW_SCHEMAS

T = dt.datetime(2024, 6, 1)
SOURCE, TARGET, LINK = (f"{c}0000000-0000-0000-0000-000000000000" for c in "abc")


def records(spark, *payloads):
    return spark.createDataFrame([(str(i), T, p) for i, p in enumerate(payloads)],
                                 "record_id string, emitted_at timestamp_ntz, payload string")


def attempt(i, job, status, output):
    return i, job, 0, status, output, None, None, None, T, T, T


def test_volumes_survive_odd_statistics(spark):
    output = '{"sync":{"standardSyncSummary":{"recordsSynced":5,"totalStats":"none"}}}'
    attempts = spark.createDataFrame([attempt(1, 1, "succeeded", output)], RAW_SCHEMAS["attempts"])
    assert [r.volume_rows for r in staging.stage_attempts(attempts).collect()] == [5]


def test_attempt_documents_of_odd_shape(spark):
    summary = '{"sync":{"standardSyncSummary":{"recordsSynced":%s,"totalStats":1}}}'
    documents = ['{"sync":"text"}', "{} more", summary % '"-5"', summary % "1.5", summary % "-5"]
    attempts = spark.createDataFrame(
        [attempt(i, 1, "failed", d) for i, d in enumerate(documents)], RAW_SCHEMAS["attempts"])
    got = sorted((r.id, r.reason) for r in reports.attempt_json_quarantine(attempts).collect())
    assert got == [(1, "unparseable"), (2, "bad_volume"), (3, "bad_volume")]


def test_anchors_with_long_and_joined_attributes(spark):
    pages = spark.createDataFrame([(f'<a data-x={"y" * 1_000_000} href="/long">',),
                                   ('<a class="c"href="/joined">',),
                                   ("<a data-href='/no' title='>' href = /bare><b href='/b'>",)], "html string")
    got = pages.select(F.transform(html.anchor_hrefs(F.col("html")), html.clean_href).alias("h")).collect()
    assert [r.h for r in got] == [["/long"], ["/joined"], ["/bare"]]


def test_workspace_days(spark):
    actors = spark.createDataFrame([(SOURCE, "w1")], "id string, workspace_id string")
    connections = spark.createDataFrame([(LINK, SOURCE), (TARGET, TARGET)], "id string, source_id string")
    jobs = spark.createDataFrame([
        (1, LINK.upper(), "succeeded", "sync", None, dt.datetime(2024, 5, 1), T),
        (2, LINK, "failed", "reset", None, T, T),
        (3, TARGET, "succeeded", "sync", None, T, T),
        (4, None, "succeeded", "sync", None, T, T)], RAW_SCHEMAS["jobs"])
    moved = '{"sync":{"standardSyncSummary":{"recordsSynced":%d}}}'
    attempts = spark.createDataFrame([
        attempt(1, 1, "succeeded", moved % 10), attempt(2, 1, "failed", moved % 3),
        attempt(3, 4, "succeeded", moved % 9)], RAW_SCHEMAS["attempts"])
    got = reports.workspace_sync_daily(jobs, attempts, connections, actors)
    assert got.columns == ["workspace_id", "day", "jobs", "succeeded_jobs", "volume_rows"]
    assert [tuple(r) for r in got.collect()] == [("w1", T.date(), 2, 1, 10)]


def test_malformed_scope_keeps_its_facts(spark):
    jobs = spark.createDataFrame([(1, "Not-A-Uuid", "succeeded", "sync", None, T, T)], RAW_SCHEMAS["jobs"])
    attempts = spark.createDataFrame([attempt(1, 1, "succeeded", None)], RAW_SCHEMAS["attempts"])
    assert [r.connection_id for r in monitoring.attempt_facts(attempts, jobs).collect()] == ["not-a-uuid"]
