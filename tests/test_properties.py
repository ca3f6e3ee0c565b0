"""Laws that hold over the real tables, independence from partitioning, and plan checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from synclens import queries

COUNTS = ["total_attempts", "attempt_succeeded", "attempt_failed",
          "attempt_succeeded_first_attempt", "attempt_running", "sum_volume_rows"]

HEADLINE = ["attempt_facts", "sync_status", "sync_success", "sync_success_daily",
            "star_detail", "star_growth", "discover_repositories"]


def test_daily_mart_adds_up_to_route_mart(spark, small_dir):
    daily = queries.sync_success_daily(spark, small_dir).groupBy("source2destination_name") \
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
    route = queries.sync_success(spark, small_dir).select("source2destination_name", *COUNTS)
    assert diff(spark_rows(daily), spark_rows(route)) is None


def test_connection_mart_adds_up_to_route_mart(spark, small_dir):
    per_conn = queries.sync_success_by_connection(spark, small_dir).groupBy(
        "source2destination_name").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
    route = queries.sync_success(spark, small_dir).select("source2destination_name", *COUNTS)
    assert diff(spark_rows(per_conn), spark_rows(route)) is None


@pytest.mark.parametrize("name", ["sync_success_daily", "star_growth", "failure_streaks",
                                  "discover_repositories"])
def test_results_do_not_depend_on_partitioning(spark, small_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(getattr(queries, name)(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff(results[0], results[1]) is None


@pytest.mark.parametrize("name", HEADLINE)
def test_plans_stay_in_the_jvm_without_cartesian_joins(spark, small_dir, name, capsys):
    getattr(queries, name)(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                "CartesianProduct", "PythonUDF"):
        assert bad not in plan, bad
