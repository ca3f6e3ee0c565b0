"""Daily route reliability kept current while job and attempt rows arrive as streams.

Both streams are read into one query (rows wrapped as typed structs and unioned), so
each micro-batch sees the job and attempt rows that arrived together and batches run one
after another.  A batch first stages its rows and adds them to the history, which holds what
the measures read and a digest of everything else, so no document is parsed, moved or kept
again.  Then it works out the status rows of the jobs it touches: those in the batch, and those
that share an attempt id with one of them (attempt facts join on the attempt id alone).  All
other jobs keep the status rows of the last batch that touched them.  The days on which the
touched jobs have a version are summed up again and written with dynamic partition overwrite;
every other day keeps its rows.

Everything a batch adds is a folder named by its id and written with overwrite, so that a re-run
batch replaces itself.
A late attempt version therefore rewrites the days of its job instead of being dropped.
Job rows are never removed, so an affected day never becomes empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from synclens.functions.expressions import null_if_placeholder
from synclens.operators.relational import row_digest
from synclens.plans import monitoring
from synclens.plans.staging import (stage_attempts, stage_connections, stage_connectors,
                                    stage_jobs)
from synclens.sources.io import written
from synclens.sources.schemas import RAW_SCHEMAS
from synclens.streaming.common import file_stream, run_available

MART_COLUMNS = ("source2destination_name", "sync_updated", *monitoring.MEASURE_COLUMNS)

# Staged columns that the measures depend on.  The others only tell versions apart.
JOB_COLUMNS = ("job_id", "connection_id", "updated_at", "dt")
ATTEMPT_COLUMNS = ("sync_unique_key", "job_id", "attempt_id", "temporal_workflow_id", "status",
                   "volume_rows", "volume_mb", "created_at", "ended_at", "dt")
# Columns of a status row that are summed up per route and day.
STATUS_COLUMNS = ("source2destination_name", "sync_updated", "attempt_succeeded", "attempt_failed",
                  "attempt_succeeded_first_attempt", "attempt_running", "event_at", "ended_at",
                  "volume_rows", "volume_mb")

_KINDS = {"job": "jobs", "attempt": "attempts"}


def _envelope(rows: DataFrame, kind: str) -> DataFrame:
    """Wrap rows of one kind as a typed struct beside a NULL struct of the other kind, so
    that both streams share one schema and can be unioned without re-encoding values."""
    slots = {k: (F.struct(*rows.columns) if k == kind else F.lit(None).cast(RAW_SCHEMAS[t]))
             for k, t in _KINDS.items()}
    return rows.select(F.lit(kind).alias("kind"), *[c.alias(k) for k, c in slots.items()])


def _unwrap(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(f"{kind}.*")


def _narrow(staged: DataFrame, keep: tuple[str, ...], ignore: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns and a digest of all others but ``ignore``."""
    return staged.select(*keep, row_digest(*[c for c in staged.columns if c not in (*keep, *ignore)])
                         .alias("others"))


def _as_staged(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Narrow rows under the staged ``schema``, with NULL for what was not kept."""
    return rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema
                              if f.name not in rows.columns])


def _shared_attempts(attempts: DataFrame) -> DataFrame:
    """Attempt ids that stand under more than one job, with these jobs."""
    pairs = attempts.where("sync_unique_key is not null").select("sync_unique_key", "job_id").repartition(
        "sync_unique_key").distinct()
    # The history is read and shuffled once; a join with the ids found would take both twice.
    same = Window.partitionBy("sync_unique_key")
    several = F.min("job_id").over(same) < F.max("job_id").over(same)
    return pairs.withColumn("several", several).where("several").drop("several")


def _with_sharing(jobs: DataFrame, shared: DataFrame) -> DataFrame:
    """The job ids and those of every job that shares an attempt id with one of them."""
    keys = shared.join(jobs, "job_id", "left_semi").select("sync_unique_key")
    return shared.join(keys, "sync_unique_key", "left_semi").select("job_id").unionByName(jobs).distinct()


def daily_success_stream(spark: SparkSession, jobs_landing: str, attempts_landing: str,
                         connections: DataFrame, actors: DataFrame, target: str,
                         files_per_batch: int | None = None) -> str:
    """Keep ``sync_success_daily`` current over landed job and attempt files; returns the
    path of the mart, laid out by ``sync_updated``."""
    root = target.rstrip("/")
    mart_path = f"{root}/sync_success_daily"

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        def add(rows: DataFrame, table: str) -> DataFrame:
            """Add the batch's rows to a table and return the whole of it."""
            rows.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")
            return spark.read.schema(rows.schema).parquet(f"{root}/{table}")

        sj, sa = stage_jobs(_unwrap(batch, "job"), strict=False), stage_attempts(_unwrap(batch, "attempt"))
        requests = {c: null_if_placeholder(c) for c in ("cpu_request", "memory_request")}
        jobs = add(_narrow(sj.withColumns(requests), JOB_COLUMNS), "jobs")
        attempts = add(_narrow(sa, ATTEMPT_COLUMNS, monitoring.ATTEMPT_IGNORED_COLUMNS), "attempts")

        new = F.col("batch_id") == batch_id
        shared = written(_shared_attempts(attempts), "shared-attempts")
        in_batch = jobs.where(new).select("job_id").unionByName(attempts.where(new).select("job_id")).distinct()
        touches = add(_with_sharing(in_batch, shared), "touched")
        touched = touches.where(new).select("job_id")
        # The facts of an attempt id need every job that it stands under.
        needed = written(_with_sharing(touched, shared), "needed-jobs")
        j = _as_staged(written(jobs.drop("batch_id").join(needed, "job_id", "left_semi"), "jobs"), sj.schema)
        a = _as_staged(written(attempts.drop("batch_id").join(needed, "job_id", "left_semi"), "attempts"), sa.schema)
        status = monitoring.status_rows(
            j.join(touched, "job_id", "left_semi"), a, monitoring.attempt_facts_from_staged(a, j),
            stage_connections(connections), stage_connectors(actors))
        status = add(status.select(F.col("_j_job_id").alias("owner"), *STATUS_COLUMNS), "status")

        day = F.to_date("sync_updated")
        days = status.where(new).select(day.alias("day")).distinct()
        newest = touches.groupBy(F.col("job_id").alias("owner")).agg(F.max("batch_id").alias("batch_id"))
        current = status.join(F.broadcast(days), day.eqNullSafe(F.col("day")), "left_semi").join(
            newest, ["owner", "batch_id"], "left_semi")
        mart = monitoring.sync_success_daily_from_status(current)
        (mart.hint("rebalance", "sync_updated").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("sync_updated").parquet(mart_path))

    jobs_stream = _envelope(file_stream(spark, jobs_landing, RAW_SCHEMAS["jobs"],
                                        files_per_batch), "job")
    attempts_stream = _envelope(file_stream(spark, attempts_landing, RAW_SCHEMAS["attempts"],
                                            files_per_batch), "attempt")
    run_available(jobs_stream.unionByName(attempts_stream), refresh_batch,
                  f"{root}/checkpoint")
    return mart_path


def read_daily_mart(spark: SparkSession, path: str) -> DataFrame:
    """The streamed mart with its columns in mart order."""
    return spark.read.parquet(path).select(*MART_COLUMNS)
