"""Monitoring reports beyond the marts: newest versions, data-quality checks, schedules,
retries, checkpoints, durations, activity, staleness, volumes and failure streaks.

Reports that must not be inflated by replicated copies or stale versions run over
``latest_job_versions`` and ``latest_attempt_versions``; the route of a job is resolved
through the same connection dimension as ``sync_status``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclens.functions import json as J
from synclens.functions.expressions import UUID_PATTERN, day_of
from synclens.operators.relational import DESC_NULLS_FIRST, DESC_NULLS_LAST, latest_by
from synclens.plans.monitoring import (reliability_measures, route_names,
                                       sync_status_with_connection)
from synclens.plans.staging import stage_attempts, stage_connections
from synclens.sources.schemas import ATTEMPT_OUTPUT, FAILURE_SUMMARY, SYNC_SUMMARY

# Of an attempt's versions, the first in this order is the newest.
ATTEMPT_ORDER = (("updated_at", DESC_NULLS_LAST), ("ended_at", DESC_NULLS_FIRST),
                 ("created_at", DESC_NULLS_LAST))
STALE_DAYS = 7
LATE_DAYS = 4


def _connection(scope: Column | str = "scope") -> Column:
    """The connection id of a job: its scope lower-cased (no validation)."""
    return F.lower(F.col(scope) if isinstance(scope, str) else scope)


# --- newest versions ---------------------------------------------------------------------

def _newest(df: DataFrame, order: Sequence[tuple[str, str]], columns: Sequence[str]) -> DataFrame:
    """The newest row per id under ``order``; ties go to the row smallest in its other columns
    in table order.  Rows equal up to the last of ``columns`` agree in all of them, so later
    columns are not compared."""
    timed = [c for c, _ in order]
    rest = [c for c in df.columns if c != "id" and c not in timed]
    columns = columns or df.columns
    compared = max((rest.index(c) + 1 for c in columns if c in rest), default=0)
    return latest_by(df, ["id"], order, tie_break=rest[:compared], output=columns)


def latest_attempt_versions(attempts: DataFrame, *columns: str) -> DataFrame:
    """One row per attempt id: greatest ``updated_at`` (NULL last), then an unfinished
    version, then greatest ``ended_at`` and ``created_at``; remaining ties go to the row
    smallest in its other columns in table order.  Returns ``columns``, or all."""
    return _newest(attempts, ATTEMPT_ORDER, columns)


def latest_job_versions(jobs: DataFrame, *columns: str) -> DataFrame:
    """One row per job id: greatest ``updated_at`` (NULL last); remaining ties go to the
    row smallest in its other columns in table order.  Returns ``columns``, or all."""
    return _newest(jobs, [("updated_at", DESC_NULLS_LAST)], columns)


# --- marts over newest versions and per connection ----------------------------------------

def sync_success_latest(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                        actors: DataFrame) -> DataFrame:
    """``sync_success`` with every job and attempt reduced to its newest version first."""
    rows = sync_status_with_connection(latest_job_versions(jobs),
                                       latest_attempt_versions(attempts), connections, actors)
    return rows.groupBy("source2destination_name").agg(*reliability_measures())


def sync_success_by_connection(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                               actors: DataFrame) -> DataFrame:
    """The ten reliability measures per connection id (NULL scopes one group)."""
    rows = sync_status_with_connection(jobs, attempts, connections, actors)
    return rows.groupBy("connection_id").agg(
        F.max("source2destination_name").alias("source2destination_name"),
        *reliability_measures())


def checkpoint_stats_by_route(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                              actors: DataFrame) -> DataFrame:
    """Sums and maxima of the state-message statistics of ``sync_status`` rows per route."""
    rows = sync_status_with_connection(jobs, attempts, connections, actors)
    return rows.groupBy("source2destination_name").agg(
        F.count("count_state_messages_from_source").alias("attempts_with_stats"),
        F.sum("count_state_messages_from_source").cast("bigint")
        .alias("sum_source_state_messages"),
        F.sum("count_state_messages_from_destination").cast("bigint")
        .alias("sum_destination_state_messages"),
        F.max("max_seconds_before_source_state_message_emitted")
        .alias("max_seconds_before_source_state"),
        F.max("max_seconds_between_state_message_emit_and_commit")
        .alias("max_seconds_emit_to_commit"))


def route_duration_percentiles(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                               actors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile attempt duration per route.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a hot route is
    summarised in every task before the shuffle; its rank error is 1/``accuracy``.
    """
    rows = sync_status_with_connection(jobs, attempts, connections, actors) \
        .where(F.col("attempt_duration").isNotNull())
    q = F.percentile_approx("attempt_duration", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("source2destination_name").agg(
        F.count(F.lit(1)).alias("attempts_with_duration"), q.alias("_q")).select(
        "source2destination_name", "attempts_with_duration",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def retry_profile(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                  actors: DataFrame) -> DataFrame:
    """Jobs per route and number of (newest) attempts they needed."""
    per_job = latest_attempt_versions(attempts, "job_id").groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_n"))
    j = latest_job_versions(jobs, "id", "status", "scope").select(
        F.col("id").alias("job_id"), "status", _connection().alias("connection_id"))
    routes = route_names(connections, actors).select("connection_id", "source2destination_name")
    rows = (j.join(per_job, "job_id", "left").join(routes, "connection_id", "left")
            .withColumn("attempts_per_job", F.coalesce("_n", F.lit(0)).cast("int")))
    return rows.groupBy("source2destination_name", "attempts_per_job").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("status") == "succeeded").alias("succeeded_jobs"))


def failure_breakdown(attempts: DataFrame, jobs: DataFrame, connections: DataFrame,
                      actors: DataFrame) -> DataFrame:
    """Failed newest attempts per route, failure origin and failure type.

    The failure is the first element of ``failures``, or the summary itself when it is a
    bare failure object.
    """
    failed = latest_attempt_versions(attempts, "job_id", "status", "failure_summary").where(
        F.col("status") == "failed")
    # The summary is parsed once; the first failure is then read from the list's own text.
    failed = failed.select("job_id", J.parse("failure_summary", FAILURE_SUMMARY).alias("_fs"))
    doc = F.col("_fs")
    failures = J.field(doc, "failures")

    def pick(key: str) -> Column:
        return F.when(failures.isNotNull(), J.json_text(failures, 0, key)).otherwise(
            J.field(doc, key))

    f = failed.select("job_id", pick("failureOrigin").alias("failure_origin"),
                      pick("failureType").alias("failure_type"))
    j = latest_job_versions(jobs, "id", "scope").select(
        F.col("id").alias("job_id"), _connection().alias("connection_id"))
    routes = route_names(connections, actors).select("connection_id", "source2destination_name")
    rows = f.join(j, "job_id", "left").join(routes, "connection_id", "left")
    return rows.groupBy("source2destination_name", "failure_origin", "failure_type").agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.count_distinct("job_id").alias("jobs"))


# --- catalogue use -----------------------------------------------------------------------

def connector_usage(definitions: DataFrame, actors: DataFrame, connections: DataFrame) -> DataFrame:
    """Per catalogue connector, including unused ones: configured actors, live actors, and
    connections whose source or destination is one of those actors.

    Connections are resolved to a definition through the actor table (one row per actor
    id, so the join is many-to-one) and counted per definition before joining the catalogue.
    """
    a = actors.select(F.col("id").alias("actor_id"), "actor_definition_id", "tombstone")
    per_def = a.groupBy("actor_definition_id").agg(
        F.count(F.lit(1)).alias("actors"),
        F.count_if(~F.coalesce(F.col("tombstone"), F.lit(False))).alias("live_actors"))

    def endpoint_counts(column: str, name: str) -> DataFrame:
        ends = connections.select(F.col(column).alias("actor_id")).join(a, "actor_id")
        return ends.groupBy("actor_definition_id").agg(F.count(F.lit(1)).alias(name))

    d = definitions.select(F.col("id").alias("actor_definition_id"),
                           F.col("name").alias("connector_name"))
    out = (d.join(per_def, "actor_definition_id", "left")
           .join(endpoint_counts("source_id", "source_connections"), "actor_definition_id", "left")
           .join(endpoint_counts("destination_id", "destination_connections"),
                 "actor_definition_id", "left"))
    counts = ["actors", "live_actors", "source_connections", "destination_connections"]
    return out.select(F.col("actor_definition_id").alias("connector_definition_id"),
                      "connector_name",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def connector_reliability(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                          actors: DataFrame, definitions: DataFrame) -> DataFrame:
    """Attempt outcomes and volumes per catalogue connector and role (source or
    destination), over newest versions: each attempt counts once under its connection's
    source connector and once under its destination connector.

    The connector of each connection end is resolved in a small dimension (one row per
    connection and role) before the attempts join it, so the attempt side is joined
    many-to-one and aggregated map-side per connector.
    """
    a = stage_attempts(latest_attempt_versions(attempts)).select(
        "job_id", "status", "volume_rows", "volume_mb")
    j = latest_job_versions(jobs, "id", "scope").select(
        F.col("id").alias("job_id"), _connection().alias("connection_id"))
    acts = actors.select(F.col("id").alias("actor_id"), "actor_definition_id")
    ends = connections.select(F.col("id").alias("connection_id"), F.explode(F.array(
        F.struct(F.lit("source").alias("role"), F.col("source_id").alias("actor_id")),
        F.struct(F.lit("destination").alias("role"),
                 F.col("destination_id").alias("actor_id")))).alias("e")).select(
        "connection_id", "e.role", "e.actor_id").join(acts, "actor_id").join(
        definitions.select(F.col("id").alias("actor_definition_id"),
                           F.col("name").alias("connector_name")), "actor_definition_id")
    rows = a.join(j, "job_id").join(ends, "connection_id")
    ok = F.count_if(F.col("status") == "succeeded")
    return rows.groupBy(F.col("actor_definition_id").alias("connector_definition_id"),
                        "connector_name", "role").agg(
        F.count_distinct("job_id").alias("jobs"), F.count(F.lit(1)).alias("attempts"),
        ok.alias("attempt_succeeded"),
        F.count_if(F.col("status") == "failed").alias("attempt_failed"),
        (ok * F.lit(100.0) / F.count(F.lit(1))).alias("success_rate"),
        F.sum("volume_rows").cast("bigint").alias("volume_rows"),
        F.sum("volume_mb").alias("volume_mb"))


# --- schedules and activity --------------------------------------------------------------

# Runs per day of one schedule unit, by time unit.
RUNS_PER_DAY = {"minutes": 1440.0, "hours": 24.0, "days": 1.0, "weeks": 1.0 / 7.0}


def runs_per_day(time_unit: Column, units: Column) -> Column:
    per_unit = F.lit(None).cast("double")
    for unit, runs in reversed(RUNS_PER_DAY.items()):
        per_unit = F.when(time_unit == unit, F.lit(runs)).otherwise(per_unit)
    return F.when(units > 0, per_unit / units.cast("double"))


def connection_schedules(connections: DataFrame) -> DataFrame:
    """Each connection's schedule unit, unit count and expected runs per day."""
    c = stage_connections(connections)
    return c.select("connection_id", "manual", "time_unit", "units",
                    runs_per_day(F.col("time_unit"), F.col("units")).alias("runs_per_day"))


def schedule_adherence_daily(jobs: DataFrame, connections: DataFrame) -> DataFrame:
    """Sync jobs created per connection and day against the runs its schedule expects."""
    j = latest_job_versions(jobs, "scope", "config_type", "created_at", "status").where(
        (F.col("config_type") == "sync")
        & F.col("scope").isNotNull())
    daily = j.groupBy(_connection().alias("connection_id"), day_of("created_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("actual_jobs"),
             F.count_if(F.col("status") == "succeeded").alias("succeeded_jobs"))
    sched = connection_schedules(connections).select(
        "connection_id", F.col("runs_per_day").alias("expected_runs"))
    return daily.join(sched, "connection_id", "left").select(
        "connection_id", "day", "actual_jobs", "succeeded_jobs", "expected_runs")


def daily_active_connections_approx(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per day of attempt creation: distinct attempts, and distinct connections among them.

    Only attempts whose job exists count.  A day has few connections, so they are counted
    exactly: each measure is reduced to distinct pairs map-side, and the two meet by day.
    """
    a = attempts.select("id", "job_id", day_of("created_at").alias("day")).distinct()
    j = jobs.select(F.col("id").alias("job_id"), _connection().alias("connection")).distinct()
    rows = a.join(j, "job_id")
    per_day = rows.select("day", "id").distinct().groupBy("day").agg(F.count("*").alias("attempts"))
    active = rows.select("day", "connection").distinct().groupBy("day").agg(
        F.count("connection").alias("active_connections"))
    same = per_day["day"].eqNullSafe(active["day"])
    return per_day.join(active, same).select(per_day["day"], "attempts", "active_connections")


def workspace_sync_daily(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                         actors: DataFrame) -> DataFrame:
    """Newest jobs per workspace and day of their last update, with the rows that their
    newest succeeded attempts moved.

    A job belongs to the workspace of its connection's source; jobs without one are left out.
    """
    moved = stage_attempts(latest_attempt_versions(attempts).where(F.col("status") == "succeeded"))
    moved = moved.groupBy("job_id").agg(F.sum("volume_rows").alias("rows"))
    workspaces = connections.select(F.col("id").alias("connection_id"), "source_id").join(
        actors.select(F.col("id").alias("source_id"), "workspace_id"), "source_id")
    j = latest_job_versions(jobs, "id", "status", "scope", "updated_at").select(
        F.col("id").alias("job_id"), "status", _connection().alias("connection_id"),
        day_of("updated_at").alias("day"))
    rows = j.join(workspaces.where("workspace_id is not null"), "connection_id").join(
        moved, "job_id", "left")
    return rows.groupBy("workspace_id", "day").agg(
        F.count("*").alias("jobs"), F.count_if(F.col("status") == "succeeded").alias("succeeded_jobs"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("volume_rows"))


def stale_connections(connections: DataFrame, jobs: DataFrame, attempts: DataFrame,
                      days: int = STALE_DAYS) -> DataFrame:
    """Active connections whose newest successful attempt ended before the latest attempt
    update minus ``days``, or that never succeeded.

    The as-of time is a scalar subquery over ``attempts``, planned with the query.
    """
    as_of = attempts.select(F.max("updated_at")).scalar()
    ok = latest_attempt_versions(attempts, "job_id", "status", "ended_at").where(
        F.col("status") == "succeeded").select("job_id", "ended_at")
    j = latest_job_versions(jobs, "id", "scope").select(
        F.col("id").alias("job_id"), _connection().alias("connection_id"))
    last = ok.join(j, "job_id").groupBy("connection_id").agg(
        F.max("ended_at").alias("last_success_at"))
    active = connections.where(F.col("status") == "active").select(
        F.col("id").alias("connection_id"), "name")
    out = active.join(last, "connection_id", "left")
    return out.where(F.col("last_success_at").isNull()
                     | (F.col("last_success_at") < as_of - F.make_interval(days=F.lit(days))))


def sync_volume_by_connection_daily(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Rows and MiB moved per connection and day of attempt end by successful newest
    attempts of existing newest jobs."""
    needed = ("id", "job_id", "status", "output", "ended_at")
    a = latest_attempt_versions(attempts, *needed).where(F.col("status") == "succeeded")
    # Staging asks for the other columns too.  Volumes do not depend on them, so they are not shuffled.
    a = stage_attempts(a.withColumns({
        f.name: F.lit(None).cast(f.dataType) for f in attempts.schema if f.name not in needed}))
    j = latest_job_versions(jobs, "id", "scope").select(
        F.col("id").alias("job_id"), _connection().alias("connection_id"))
    rows = a.join(j, "job_id")
    return rows.groupBy("connection_id", day_of("ended_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("volume_rows").cast("bigint")
        .alias("volume_rows"), F.sum("volume_mb").alias("volume_mb"))


def failure_streaks(jobs: DataFrame) -> DataFrame:
    """Longest and still-open runs of consecutive failed jobs per connection.

    Jobs are ordered by creation time then id within each connection.  The sequence is
    cut into days: each (connection, day) segment is summarised by its length, whether it
    is all failures, the failed run it starts and ends with, and its longest inner run;
    the segments of a connection are then folded in day order.  A connection holding a
    large share of the jobs is spread over its days, and the fold per connection handles
    one small summary per day.
    """
    j = latest_job_versions(jobs, "id", "scope", "status", "created_at").where(
        F.col("status").isin("succeeded", "failed")
        & F.col("scope").isNotNull())
    j = j.select(_connection().alias("connection_id"), "id", "created_at",
                 (F.col("status") == "failed").alias("failed"), "status",
                 day_of("created_at").alias("_day"))
    seg = ["connection_id", "_day"]
    in_order = Window.partitionBy(*seg).orderBy(F.asc_nulls_first("created_at"), "id")
    j = j.withColumn("_ok_before", F.sum((~F.col("failed")).cast("int")).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = j.where("failed").groupBy(*seg, "_ok_before").agg(F.count(F.lit(1)).alias("_run"))
    position = F.struct(F.col("created_at").isNotNull(), "created_at", "id")
    seg_stats = j.groupBy(*seg).agg(
        F.count(F.lit(1)).alias("n"), F.sum((~F.col("failed")).cast("int")).alias("_oks"),
        F.max_by("status", position).alias("last_status"))
    run_stats = runs.groupBy(*seg).agg(
        F.max("_run").alias("best"),
        F.max(F.when(F.col("_ok_before") == 0, F.col("_run"))).alias("_head"),
        F.max_by("_run", "_ok_before").alias("_tail_run"),
        F.max("_ok_before").alias("_tail_at"))
    s = seg_stats.join(run_stats, seg, "left").select(
        *seg, "n", "last_status", (F.col("_oks") == 0).alias("all_failed"),
        F.coalesce("best", F.lit(0)).cast("bigint").alias("best"),
        F.coalesce("_head", F.lit(0)).cast("bigint").alias("head"),
        F.when(F.col("_tail_at") == F.col("_oks"), F.col("_tail_run")).otherwise(0)
        .cast("bigint").alias("tail"))
    parts = s.groupBy("connection_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("_day").alias("day"), "n", "all_failed", "head", "tail", "best",
        "last_status"))).alias("segs"))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("all_failed"),
                    F.lit(0).cast("bigint").alias("head"), F.lit(0).cast("bigint").alias("tail"),
                    F.lit(0).cast("bigint").alias("best"),
                    F.lit(None).cast("string").alias("last_status"))

    def combine(a: Column, b: Column) -> Column:
        return F.struct(
            (a["n"] + b["n"]).alias("n"),
            (a["all_failed"] & b["all_failed"]).alias("all_failed"),
            F.when(a["all_failed"], a["n"] + b["head"]).otherwise(a["head"]).alias("head"),
            F.when(b["all_failed"], b["n"] + a["tail"]).otherwise(b["tail"]).alias("tail"),
            F.greatest(a["best"], b["best"], a["tail"] + b["head"]).alias("best"),
            b["last_status"].alias("last_status"))

    folded = parts.select("connection_id", F.aggregate(
        F.transform("segs", lambda x: x.dropFields("day")), zero, combine).alias("r"))
    return folded.select("connection_id", F.col("r.n").alias("jobs"),
                         F.col("r.best").alias("longest_failed_streak"),
                         F.col("r.tail").alias("current_failed_streak"),
                         F.col("r.last_status").alias("last_status"))


# --- data-quality checks -----------------------------------------------------------------

def late_attempt_updates(attempts: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Attempt versions updated more than ``days`` calendar days after they ended (or were
    created, when unfinished)."""
    lag = F.datediff(day_of("updated_at"), day_of(F.coalesce("ended_at", "created_at")))
    rows = attempts.select("id", "updated_at", "status", lag.alias("lag_days")) \
        .where(F.col("lag_days") > days)
    return rows.groupBy("id", "updated_at").agg(F.min("status").alias("status"),
                                               F.max("lag_days").cast("int").alias("lag_days"))


def attempt_json_quarantine(attempts: DataFrame) -> DataFrame:
    """Attempt rows whose ``output`` or ``failure_summary`` cannot be read as declared."""
    o = J.parse("output", ATTEMPT_OUTPUT)
    s = J.parse(J.field(o, "sync", "standardSyncSummary"), SYNC_SUMMARY)

    def bad_volume(key: str) -> Column:
        v = J.field(s, key)
        # Quoted numbers have digits only.
        signed = J.field(o, "sync", "standardSyncSummary").rlike(rf'"{key}"\s*:\s*"-')
        return v.isNotNull() & (~J.is_integer_text(v) | signed)

    checks = [
        ("output", "unparseable", J.not_json(F.col("output"))),
        ("output", "bad_volume", ~J.not_json(F.col("output")) & ~J.is_unparseable(o)
         & F.coalesce(bad_volume("recordsSynced") | bad_volume("bytesSynced"), F.lit(False))),
        ("failure_summary", "unparseable", J.not_json(F.col("failure_summary"))),
    ]
    flagged = attempts.select("id", "updated_at", F.explode(F.array(*[
        F.when(cond, F.struct(F.lit(col).alias("bad_column"), F.lit(reason).alias("reason")))
        for col, reason, cond in checks])).alias("_q")).where(F.col("_q").isNotNull())
    return flagged.select("id", "updated_at", "_q.bad_column", "_q.reason").distinct()


def invalid_job_scopes(jobs: DataFrame) -> DataFrame:
    """Jobs whose scope is NULL, not a uuid, or a uuid with upper-case letters."""
    scope = F.col("scope")
    issue = (F.when(scope.isNull(), "null").when(~scope.rlike(UUID_PATTERN), "not_uuid")
             .when(scope != F.lower(scope), "upper_case"))
    return jobs.select("id", "scope", issue.alias("issue")).where(
        F.col("issue").isNotNull()).distinct()


def jobs_without_attempts(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Jobs with no attempt row, with the connection, status and update time of their
    newest version."""
    latest = latest_job_versions(jobs)
    used = attempts.select(F.col("job_id").alias("id")).distinct()
    return latest.join(used, "id", "left_anti").select(
        F.col("id").alias("job_id"), _connection().alias("connection_id"), "status",
        "updated_at")


def orphan_attempts(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Attempts whose job id has no jobs row, with their number of versions."""
    known = jobs.select(F.col("id").alias("job_id")).distinct()
    return attempts.join(known, "job_id", "left_anti").groupBy("id").agg(
        F.min("job_id").alias("job_id"), F.count(F.lit(1)).alias("versions"))

