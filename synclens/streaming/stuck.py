"""Attempts that run far longer than usual, kept current while attempt rows arrive.

The stream's state holds the newest version of every attempt, so each micro-batch hands over just the
attempts that changed, however late or out of order their rows came.  These are added to a log that is
laid out by connection.  Only the connections in the batch are worked out again, from their part of the
log, and replace their rows in the small table of suspects: attempts that are stuck or still running.

How long an unfinished attempt has run depends on the newest update of all, so it is settled when the
suspects are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclens.functions.expressions import epoch_micros
from synclens.operators.relational import latest_by
from synclens.plans.reports import ATTEMPT_ORDER, latest_job_versions
from synclens.plans.service import TOO_LONG, usual_durations
from synclens.session import new_location
from synclens.sources.io import write_partitioned, written
from synclens.sources.schemas import RAW_SCHEMAS
from synclens.streaming.common import file_stream, newest_snapshot, run_available

# Folders that the connections of one batch's log are spread over.
PARTS = 32
VERSION = ("id", "job_id", "status", "created_at", "ended_at", "updated_at")


def stuck_attempts_stream(spark: SparkSession, landing: str, jobs: DataFrame, target: str,
                          files_per_batch: int | None = None) -> None:
    """Take in the attempt files that have landed; ``stuck_attempts`` reads the result from ``target``.

    A restart goes on where the last run stopped.  ``jobs`` names the connection of each attempt and
    must not change between runs.
    """
    root = target.rstrip("/")
    connections = written(latest_job_versions(jobs, "id", "scope").select(
        F.col("id").alias("seen_job"), F.lower("scope").alias("connection_id")), "job-connections")

    def refresh(changed: DataFrame, batch_id: int) -> None:
        # A stream with state runs without adaptive execution, and each of its tasks would write a file
        # for every part.  Read back in the caller's session, the rows of a part come together.
        path = new_location(spark, "changed-attempts")
        changed.write.parquet(path)
        changed = spark.read.schema(changed.schema).parquet(path)
        # An attempt whose versions name several jobs leaves the connections of the earlier ones.
        rows = changed.withColumn("seen_job", F.explode("jobs")).join(connections, "seen_job", "left").select(
            "connection_id", (F.col("seen_job") == F.col("job_id")).alias("current"), *VERSION,
            F.pmod(F.xxhash64("connection_id"), F.lit(PARTS)).cast("int").alias("part"))
        log = f"{root}/attempts"
        write_partitioned(rows, f"{log}/batch_id={batch_id}", "part", ("connection_id", "id"))
        history = spark.read.parquet(log).where(F.col("batch_id") <= batch_id)
        touched = written(history.where((F.col("batch_id") == batch_id) & F.col("connection_id").isNotNull()).select(
            "connection_id", "part").distinct(), "touched")
        parts = [r.part for r in touched.select("part").distinct().collect()]
        newest = history.where(F.col("part").isin(parts)).join(
            touched.select("connection_id"), "connection_id", "left_semi").groupBy("connection_id", "id").agg(
            F.max(F.struct("batch_id", "current", "status", "created_at", "ended_at")).alias("v"))
        newest = newest.select("connection_id", "id", "v.*").where("current and created_at is not null").drop(
            "batch_id", "current")
        took = epoch_micros("ended_at") - epoch_micros("created_at")
        suspects = usual_durations(newest).where("usual_micros is not null").where(
            F.col("ended_at").isNull() | (took > TOO_LONG * F.col("usual_micros"))).drop("status")
        before = newest_snapshot(spark, f"{root}/suspects", before=batch_id)
        if before is not None:
            suspects = suspects.unionByName(spark.read.schema(suspects.schema).parquet(before).join(
                touched.select("connection_id"), "connection_id", "left_anti"))
        suspects.write.mode("overwrite").parquet(f"{root}/suspects/batch_id={batch_id}")

    stream = file_stream(spark, landing, RAW_SCHEMAS["attempts"], files_per_batch)
    versions = latest_by(stream, ["id"], ATTEMPT_ORDER, tie_break=["job_id", "attempt_number", "status"],
                         output=VERSION, also=[F.collect_set("job_id").alias("jobs")])
    run_available(versions, refresh, f"{root}/checkpoint", mode="update")


def stuck_attempts(spark: SparkSession, target: str) -> DataFrame:
    """Attempts that took, or have been running for, over ``TOO_LONG`` times their usual duration.

    Nothing has been worked out before the first attempts land, so the result is then empty.
    """
    root = target.rstrip("/")
    path = newest_snapshot(spark, f"{root}/suspects")
    if path is None:
        return spark.createDataFrame([], "id bigint, connection_id string, created_at timestamp_ntz, "
                                         "running_seconds double, usual_seconds double, still_running boolean")
    suspects = spark.read.parquet(path)
    now = spark.read.parquet(f"{root}/attempts").select(F.max(epoch_micros("updated_at"))).scalar()
    running = F.coalesce(epoch_micros("ended_at"), now) - epoch_micros("created_at")
    return suspects.withColumn("running", running).where(F.col("running") > TOO_LONG * F.col("usual_micros")).select(
        "id", "connection_id", "created_at", (F.col("running") / 1e6).alias("running_seconds"),
        (F.col("usual_micros") / 1e6).alias("usual_seconds"), F.col("ended_at").isNull().alias("still_running"))
