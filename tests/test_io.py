"""Replacing, guarded appends, CSV snapshots, partitioned layout and late-data refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from synclens.sources import io
from synclens.sources.schemas import RAW_SCHEMAS


def test_replace_table_none_and_refusal(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a")], "id bigint, login string")
    io.replace_table(df, target)
    io.replace_table(None, target)
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(ValueError):
        io.replace_table([(1, "a")], target)
    io.replace_table(spark.createDataFrame([(2.5,)], "x double"), target)
    assert spark.read.parquet(target).columns == ["x"]


def test_append_checked_refuses_drift_without_writing(spark, tmp_path):
    target = str(tmp_path / "jobs")
    base = spark.createDataFrame([(1, "a")], "id bigint, scope string")
    io.replace_table(base, target)
    with pytest.raises(io.SchemaDriftError):
        io.append_checked(spark, base.withColumn("extra", F.lit(1)), target)
    with pytest.raises(io.SchemaDriftError):
        io.append_checked(spark, base.select("scope", "id"), target)
    assert spark.read.parquet(target).count() == 1
    io.append_checked(spark, base, target)
    assert spark.read.parquet(target).count() == 2
    io.append_checked(spark, base.withColumn("extra", F.lit(1)), target, full_refresh=True)
    assert spark.read.parquet(target).columns == ["id", "scope", "extra"]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up attempt rows with the awkward text a snapshot must keep.
    rows = [
        (1, 2, 0, "", " both ends ", 'say "hi", then\nnew line\r\nand more', "\\N",
         "ünïcødé ✓", dt.datetime(2024, 1, 2, 3, 4, 5, 678901), None, None),
        (1, 2, 0, "", " both ends ", 'say "hi", then\nnew line\r\nand more', "\\N",
         "ünïcødé ✓", dt.datetime(2024, 1, 2, 3, 4, 5, 678901), None, None),
        (3, None, None, None, None, None, None, None, None, None, None),
        (4, 5, 1, "\\N_", "\\N__", "\\N", None, "", None, None, None),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["attempts"])
    path = str(tmp_path / "csv")
    io.export_csv(df, path)
    back = io.import_csv(spark, path, RAW_SCHEMAS["attempts"])
    assert diff(spark_rows(df), spark_rows(back)) is None


def test_partitioned_layout_and_refresh(spark, tmp_path):
    def d(n):
        return dt.date(2025, 1, n)
    old = spark.createDataFrame([(1, d(1)), (2, d(8)), (3, d(9)), (4, None)],
                                "job_id bigint, dt date")
    path = str(tmp_path / "before")
    io.write_partitioned(old, path, "dt", ("job_id",))
    current = spark.read.schema(old.schema).parquet(path).select(*old.columns)
    assert diff(spark_rows(old), spark_rows(current)) is None
    assert [r.job_id for r in current.where(F.col("dt") == d(8)).collect()] == [2]
    fresh = spark.createDataFrame([(5, d(8)), (6, d(12)), (7, d(2))], "job_id bigint, dt date")
    after = str(tmp_path / "after")
    io.refresh_recent(spark, fresh, current, after, "dt", 4, ("job_id",))
    got = spark.read.schema(old.schema).parquet(after).select(*old.columns)
    # Window starts at 2025-01-08: day 9 is emptied, day 8 replaced, older days kept.
    # The row without a day is in no refreshed partition.
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, d(1)), (4, None), (5, d(8)), (6, d(12))]
    io.refresh_recent(spark, fresh.where("false"), current, str(tmp_path / "same"), "dt", 4)
    same = spark.read.schema(old.schema).parquet(str(tmp_path / "same")).select(*old.columns)
    assert diff(spark_rows(old), spark_rows(same)) is None
    # Replacing a table leaves no folder of its old days.
    io.write_partitioned(fresh, path, "dt")
    again = spark.read.schema(old.schema).parquet(path).select(*old.columns)
    assert diff(spark_rows(fresh), spark_rows(again)) is None


def test_replicate_copies_rows_and_schema(spark, small_dir, tmp_path):
    from synclens.sources.tables import read_source
    tables = {n: read_source(spark, small_dir, n) for n in ("jobs", "workspaces")}
    report = io.replicate(spark, tables, str(tmp_path / "dest"), prefix="raw_")
    counts = {r.source_table: (r.target_table, r.row_count) for r in report.collect()}
    for name, df in tables.items():
        copy = spark.read.parquet(str(tmp_path / "dest" / f"raw_{name}"))
        assert copy.schema == df.schema
        assert diff(spark_rows(df), spark_rows(copy)) is None
        assert counts[name] == (f"raw_{name}", df.count())


def test_catalog_tables_by_name(spark):
    first = spark.createDataFrame([(1, "a")], "id bigint, scope string")
    io.replace_table(first, "jobs_by_name")
    io.append_checked(spark, first, "jobs_by_name")
    assert io.read_table(spark, "jobs_by_name").count() == 2
    with pytest.raises(io.SchemaDriftError):
        io.append_checked(spark, first.withColumn("x", F.lit(1)), "jobs_by_name")
    io.replace_table(spark.createDataFrame([(3,)], "other int"), "jobs_by_name")
    assert [tuple(r) for r in io.read_table(spark, "jobs_by_name").collect()] == [(3,)]


def test_overwrite_recent_partitions_in_place(spark, tmp_path):
    def d(n):
        return dt.date(2025, 1, n)

    schema = "job_id bigint, dt date"
    path = str(tmp_path / "facts")
    io.write_partitioned(spark.createDataFrame([(1, d(1)), (2, d(8)), (3, d(9))], schema),
                         path, "dt", ("job_id",))
    fresh = spark.createDataFrame([(5, d(8)), (6, d(12)), (7, d(2))], schema)
    emptied = io.overwrite_recent_partitions(spark, fresh, path, "dt", 4, ("job_id",))
    assert emptied == [d(9)]
    got = spark.read.schema(schema).parquet(path).select("job_id", "dt")
    assert sorted(tuple(r) for r in got.collect()) == [(1, d(1)), (3, d(9)), (5, d(8)),
                                                       (6, d(12))]
