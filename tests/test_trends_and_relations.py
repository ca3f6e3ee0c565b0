"""Volume periods, related repositories, authority and arrival checks: laws, plain versions and
hand-worked rows that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random

import numpy as np
import pytest

from synclens.plans import quality, trends
from synclens.sources.schemas import RAW_SCHEMAS

DAY = dt.datetime(2024, 3, 1)


def attempts(spark, rows):
    """Attempts from dicts; a column that is left out is NULL."""
    names = RAW_SCHEMAS["attempts"].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS["attempts"])


def jobs(spark, rows):
    names = RAW_SCHEMAS["jobs"].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS["jobs"])


def test_concurrency_hours(spark):
    at = lambda h, m=0: DAY + dt.timedelta(hours=h, minutes=m)
    rows = [(at(1, 30), at(1, 45)), (at(1, 45), at(2)), (at(1, 50), at(5, 10)), (at(9), None), (None, at(9)),
            (at(9, 5), at(9, 5)), (at(9, 6), at(9, 5)), (at(5, 5), at(5, 6))]
    found = trends.sync_concurrency_hourly(attempts(spark, [
        {"id": i, "job_id": 1, "created_at": a, "ended_at": b} for i, (a, b) in enumerate(rows)])).collect()
    assert sorted(tuple(r) for r in found) == [
        (at(1), 3, 2, 2400.0), (at(2), 1, 1, 3600.0), (at(3), 1, 1, 3600.0), (at(4), 1, 1, 3600.0), (at(5), 2, 2, 660.0)]


def plain_split(y, least=7):
    """The cheapest split among all of them, with exact ties to fewer periods and earlier starts."""
    n = len(y)
    if n < 2 * least:
        return [0]
    penalty = math.log(n) * sum((b - a) ** 2 for a, b in itertools.pairwise(y)) / (n - 1)
    best = None
    for count in range(n // least):
        for starts in itertools.combinations(range(least, n - least + 1), count):
            cuts = [0, *starts, n]
            if all(b - a >= least for a, b in itertools.pairwise(cuts)):
                cost = sum(np.var(y[a:b]) * (b - a) + penalty for a, b in itertools.pairwise(cuts))
                if best is None or cost < best[0] - 1e-9:
                    best = cost, cuts[:-1]
    return best[1]


def test_steady_periods():
    rng = random.Random(4)
    for n in (1, 13, 14, 20, 28, 33):
        for levels in ((5,), (5, 9), (9, 5, 7)):
            y = np.array([levels[i * len(levels) // n] + rng.random() * rng.choice((0, 1, 3)) for i in range(n)])
            assert trends.steady_periods(y) == plain_split(list(y))
    assert trends.steady_periods(np.full(700, math.log(12346))) == [0]


def test_volume_change_points(spark):
    rows = [("c", DAY.date() + dt.timedelta(days=2 * i), 99 if i < 10 else 999, 0) for i in range(20)]
    rows += [("d", DAY.date(), -5, 0), (None, DAY.date(), 5, 0), ("c", None, 5, 0)]
    v = spark.createDataFrame(rows, "connection_id string, day date, volume_rows long, days int")
    found = sorted(trends.volume_change_points(v).collect())
    assert [(r.connection_id, r.from_day, r.to_day, r.days) for r in found] == [
        ("c", rows[0][1], rows[9][1], 10), ("c", rows[10][1], rows[19][1], 10), ("d", DAY.date(), DAY.date(), 1)]
    assert found[0].typical_rows == pytest.approx(99) and found[1].change == pytest.approx(999 / 99)
    assert found[0].change is None and found[2].typical_rows == 0


def test_change_points_of_odd_histories(spark):
    """No volume counts as 0 rows, a period after an empty one has no change, and no table has no periods."""
    day = lambda i: DAY.date() + dt.timedelta(days=i)
    rows = [("", day(i), None if i % 2 else -3) for i in range(10)] + [("", day(i), 500) for i in range(10, 20)]
    v = spark.createDataFrame(random.Random(1).sample(rows, len(rows)) + [("one", day(3), None)],
                              "connection_id string, day date, volume_rows long")
    found = trends.volume_change_points(v)
    assert sorted((r[0], r[1], r[2], r[3], round(r[4], 6), r[5]) for r in found.collect()) == [
        ("", day(0), day(9), 10, 0.0, None), ("", day(10), day(19), 10, 500.0, None), ("one", day(3), day(3), 1, 0.0, None)]
    assert trends.volume_change_points(v.where("false")).collect() == []
    # A pandas frame for each connection costs more than all else.
    assert "InPandas" not in found._jdf.queryExecution().executedPlan().toString()


def test_baseline_reads_only_days_before(spark):
    days = [(0, 10), (1, 20), (3, 60), (28, 5), (29, 0), (60, 7)]
    v = spark.createDataFrame([("c", DAY.date() + dt.timedelta(days=d), n) for d, n in days],
                              "connection_id string, day date, volume_rows long")
    found = sorted(trends.sync_volume_baseline(v).collect(), key=lambda r: r.day)
    assert [(r.baseline_days, r.baseline_rows, r.ratio) for r in found] == [
        (0, None, None), (1, 10.0, 2.0), (2, 15.0, 4.0), (3, 20.0, 0.25), (3, 20.0, 0.0), (0, None, None)]


def test_stream_delivery(spark):
    config = lambda *s: json.dumps({"sync": {"configuredCatalog": {"streams": [{"stream": {"name": n}} for n in s]}}})
    output = lambda *s: json.dumps({"sync": {"output_catalog": {"streams": [{"name": n} for n in s]}}})
    j = jobs(spark, [{"id": i, "scope": s, "config": c} for i, s, c in [
        (1, "C", config("a", "b", "a", None, 7)), (2, "c", config("a")), (3, "c", config("lost")),
        (4, "c", '{"sync": {}}'), (5, None, config()), (6, "c", config("b"))]])
    a = attempts(spark, [{"id": i, "job_id": k, "status": s, "output": o, "ended_at": DAY + dt.timedelta(days=i)}
                         for i, k, s, o in [
        (1, 1, "succeeded", output("a", "a")), (2, 1, "failed", output("b")), (3, 2, "succeeded", output()),
        (4, 3, "succeeded", output("lost")[:-4]), (5, 4, "succeeded", output("x")), (6, 5, "succeeded", output("x", 5)),
        (7, 6, "succeeded", output("a"))]])
    got = {tuple(r) for r in quality.stream_delivery(j, a).collect()}
    day = lambda i: DAY + dt.timedelta(days=i)
    assert got == {("c", "a", 2, 2, 1, day(7)), ("c", "b", 2, 0, 2, None), (None, "x", 0, 1, 0, day(6))}


def test_failure_signatures(spark):
    failures = lambda *m: json.dumps({"failures": [{"internalMessage": x} for x in m]})
    rows = ["{", None, "5", "[]", '{"failures": 3}', '{"failures": null}', failures(), '{"failures": ["text", {}]}',
            failures("read  12 of\t345 rows\nat line 9", " read 7 of 8 rows "), failures(5, None),
            '{"internalMessage": "Read 1"}', '{"internalMessage": "read 1 of 2 rows\\r\\nmore"}']
    a = attempts(spark, [{"id": i, "job_id": 1, "status": "failed", "failure_summary": s, "created_at": DAY + dt.timedelta(days=i)}
                         for i, s in enumerate(rows)] + [{"id": 99, "status": "succeeded", "job_id": 1, "failure_summary": rows[8]}])
    day = lambda i: DAY + dt.timedelta(days=i)
    assert {tuple(r) for r in quality.failure_signatures(a).collect()} == {
        (None, 3, 2, day(7), day(9)), ("read # of # rows", 3, 2, day(8), day(11)), ("Read #", 1, 1, day(10), day(10))}


def test_failing_rows_are_written(spark, odd_dir, tmp_path):
    from synclens.sources.schemas import MONITORING_TABLES
    from synclens.sources.tables import read_source
    tables = {n: read_source(spark, odd_dir, n) for n in MONITORING_TABLES}
    report = quality.source_table_checks(tables, str(tmp_path)).collect()
    assert len(report) == 18 and sum(r.failed_rows for r in report) > 0
    for name, df in tables.items():
        written = spark.read.parquet(f"{tmp_path}/{name}")
        assert written.drop("column_name", "check_name").columns == df.columns
        counts = {(r.column_name, r.check_name): r["count"] for r in written.groupBy("column_name", "check_name").count().collect()}
        assert counts == {(r.column_name, r.check_name): r.failed_rows for r in report if r.table_name == name and r.failed_rows}


def test_sync_status_by_day_and_connection(spark, small_dir):
    from synclens import queries
    written = queries.partitioned_sync_status(spark, small_dir)
    plain = queries.sync_status(spark, small_dir)
    assert written.drop("connection_id", "dt").exceptAll(plain).isEmpty() and written.count() == plain.count()
    assert written.where("not dt <=> cast(sync_updated as date)").isEmpty()


def test_connector_releases(spark):
    image = lambda s, d=None: json.dumps({"sync": {"sourceDockerImage": s, "destinationDockerImage": d}})
    rows = [("failed", "r:5000/a:1.10"), ("succeeded", "r:5000/a:1.10"), ("succeeded", "r:5000/a:1.9.0"),
            ("succeeded", "r:5000/a:1.9"), ("failed", "r:5000/a:dev"), ("failed", "r:5000/a"), ("running", "r:5000/a:2")]
    df = jobs(spark, [{"id": i, "status": s, "config": image(n, n if i else 5)} for i, (s, n) in enumerate(rows)]
              + [{"id": 90, "status": "failed", "config": "{"}, {"id": 91, "status": "failed", "config": image("", None)}])
    found = {(r.image, r.version): tuple(r)[2:] for r in quality.connector_release_regressions(df).collect()}
    assert found == {
        ("r:5000/a", "1.9"): (1, 0, 0.0, None, None, None), ("r:5000/a", "1.9.0"): (1, 0, 0.0, "1.9", 0.0, None),
        ("r:5000/a", "1.10"): (2, 1, 0.5, "1.9.0", 0.5, pytest.approx(0.5 / math.sqrt(1 / 3 * 2 / 3 * 1.5))),
        ("r:5000/a", "dev"): (1, 1, 1.0, None, None, None), ("r:5000/a", None): (1, 1, 1.0, None, None, None)}
