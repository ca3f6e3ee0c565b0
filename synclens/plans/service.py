"""How well connections and connectors serve: fresh data, outages, and attempts that hang.

One connection or connector may hold a large share of all attempts.  Its attempts are therefore put
in order day by day, and what a day hands on to later ones is a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclens.functions.expressions import epoch_micros, month_of
from synclens.plans.reports import connection_schedules, latest_attempt_versions, latest_job_versions
from synclens.plans.trends import median_of

DAY = 86_400_000_000
# Runs that a schedule may miss by before data counts as stale, the due one included.
RUNS_MISSED = 2
# Connections that must fail for an outage.
CONNECTIONS_HIT = 3
# An attempt's usual duration is the median of so many successes before it, at least so many.
RECENT, FEWEST = 20, 5
# Attempts are stuck when they take longer than so many times their usual duration.
TOO_LONG = 3


def _attempts_of_connections(jobs: DataFrame, attempts: DataFrame, *columns: str) -> DataFrame:
    """Newest attempts with the ``connection_id`` of their newest job; those without one are left out."""
    j = latest_job_versions(jobs, "id", "scope").where("scope is not null").select(
        F.col("id").alias("job_id"), F.lower("scope").alias("connection_id"))
    return latest_attempt_versions(attempts, "job_id", *columns).join(j, "job_id")


# --- freshness ------------------------------------------------------------------------------

def data_freshness_monthly(attempts: DataFrame, jobs: DataFrame, connections: DataFrame) -> DataFrame:
    """Per connection and month, for how long its data was older than its schedule allows.

    Every succeeded attempt refreshes the data when it ends.  They are stale once ``RUNS_MISSED``
    scheduled runs have passed since, until the next refresh.  A connection is observed from its
    first refresh to the newest update of any attempt; those without a schedule have no row.
    """
    schedules = connection_schedules(connections).groupBy("connection_id").agg(
        F.max("runs_per_day").alias("runs")).where("runs is not null").select(
        "connection_id", F.round(RUNS_MISSED * DAY / F.col("runs")).alias("allowed"))
    end = attempts.select(F.max(epoch_micros("updated_at"))).scalar()
    done = _attempts_of_connections(jobs, attempts, "status", "ended_at").where("status = 'succeeded'").select(
        "connection_id", epoch_micros("ended_at").alias("at")).where(F.col("at") < end).distinct()
    done = done.join(schedules, "connection_id").withColumn("day", F.floor(F.col("at") / DAY))

    # Spans between refreshes of one day, then those from the last of a day to the first of a later one.
    in_day = Window.partitionBy("connection_id", "day").orderBy("at")
    gap = F.lead("at").over(in_day) - F.col("at")
    days = done.withColumn("gap", gap).groupBy("connection_id", "day", "allowed").agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.sum(F.greatest(F.col("gap") - F.col("allowed"), F.lit(0.0))).alias("stale"))
    following = F.lead("first").over(Window.partitionBy("connection_id").orderBy("day"))
    days = days.withColumn("next", F.coalesce(following, end))

    def time(at: Column) -> Column:
        return F.timestamp_add("MICROSECOND", at, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

    within = days.select("connection_id", month_of(time(F.col("last"))).alias("month"),
                         (F.col("last") - F.col("first")).alias("observed"), F.coalesce("stale", F.lit(0.0)).alias("stale"))
    months = F.sequence(F.trunc(time(F.col("last")), "month"), F.trunc(time(F.col("next")), "month"),
                        F.expr("interval 1 month"))
    start, stop = (epoch_micros(c.cast("timestamp_ntz")) for c in (F.col("start"), F.add_months("start", 1)))
    until = F.least("next", stop)
    between = days.select("connection_id", "last", "next", "allowed", F.explode(months).alias("start")).select(
        "connection_id", month_of("start").alias("month"), (until - F.greatest("last", start)).alias("observed"),
        F.greatest(until - F.greatest(F.col("last") + F.col("allowed"), start), F.lit(0.0)).alias("stale"))
    return within.unionByName(between).groupBy("connection_id", "month").agg(
        (F.sum("observed") / 1e6).alias("observed_seconds"), (F.sum("stale") / 1e6).alias("stale_seconds")).where(
        "observed_seconds > 0").withColumn("stale_share", F.col("stale_seconds") / F.col("observed_seconds"))


# --- outages --------------------------------------------------------------------------------

def connector_outages(attempts: DataFrame, jobs: DataFrame, connections: DataFrame, actors: DataFrame,
                      hit: int = CONNECTIONS_HIT) -> DataFrame:
    """Periods in which every attempt through a connector failed, across ``hit`` connections or more.

    That many connections do not break by themselves at once, so the connector or its provider is
    at fault.  A period ends with the next succeeded attempt, ``recovered_at``.  Attempts count by
    the time they ended, for their source's connector and their destination's.
    """
    ends = connections.select(F.col("id").alias("connection_id"), F.explode(F.array("source_id", "destination_id")).alias("id"))
    connectors = ends.join(actors.select("id", F.col("actor_definition_id").alias("connector_definition_id")), "id").where(
        "connector_definition_id is not null").select("connection_id", "connector_definition_id").distinct()
    a = _attempts_of_connections(jobs, attempts, "id", "status", "ended_at").where(
        "status in ('succeeded', 'failed') and ended_at is not null").join(connectors, "connection_id").select(
        "connector_definition_id", "connection_id", "id", "ended_at", (F.col("status") == "failed").alias("failed"),
        F.to_date("ended_at").alias("day"))

    # Attempts with the same number of successes before them are one run of failures and the
    # success that ends it.
    key = "connector_definition_id"
    good = F.when(F.col("failed"), 0).otherwise(1)
    days = a.groupBy(key, "day").agg(F.sum(good).alias("good"))
    days = days.select(key, "day", (F.sum("good").over(Window.partitionBy(key).orderBy("day")) - F.col("good")).alias("earlier"))
    in_day = Window.partitionBy(key, "day").orderBy("ended_at", "id")
    runs = a.withColumn("before", F.sum(good).over(in_day) - good).join(days, [key, "day"]).withColumn(
        "run", F.col("earlier") + F.col("before"))
    failed = F.col("failed")
    each = runs.groupBy(key, "run", "connection_id").agg(
        F.min(F.when(failed, F.struct("ended_at", "id"))).alias("first"), F.max(F.when(failed, F.col("ended_at"))).alias("last"),
        F.max(F.when(~failed, F.col("ended_at"))).alias("recovered_at"), F.count_if(failed).alias("attempts"))
    return each.groupBy(key, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last_failed_at"), F.max("recovered_at").alias("recovered_at"),
        F.sum("attempts").alias("attempts"), F.count("first").alias("connections")).where(F.col("connections") >= hit).select(
        key, F.col("first.id").alias("first_attempt_id"), F.col("first.ended_at").alias("started_at"), "last_failed_at",
        "recovered_at", "attempts", "connections")


# --- attempts that hang -----------------------------------------------------------------------

def _last(values: Column, n: int) -> Column:
    """The last ``n`` elements of an array, or all of a shorter one."""
    return F.slice(values, F.greatest(F.size(values) - n, F.lit(0)) + 1, n)


def usual_durations(attempts: DataFrame) -> DataFrame:
    """Each attempt with ``usual_micros``, the median duration of its connection's last successes.

    ``attempts`` has ``connection_id, id, status, created_at`` and ``ended_at``, one row per id, the
    first and fourth filled.  The last ``RECENT`` other attempts count that succeeded before it was
    created; with fewer than ``FEWEST`` the duration is NULL.
    """
    key, place = ["connection_id", "day"], F.struct("at", "id")
    start, end = epoch_micros("created_at"), epoch_micros("ended_at")
    in_day = Window.partitionBy(*key).orderBy("at", "id")
    # One more than needed, since an attempt that took no time may find itself.
    done = attempts.where((F.col("status") == "succeeded") & (start <= end)).select(
        "connection_id", "id", end.alias("at"), F.floor(end / DAY).alias("day"), (end - start).alias("micros")).withColumn(
        "recent", F.collect_list(F.struct("id", "micros")).over(in_day.rowsBetween(-RECENT, 0)))
    asked = attempts.withColumns({"at": start, "day": F.floor(start / DAY), "asked": F.lit(True)})
    rows = asked.unionByName(done.drop("micros").withColumn("asked", F.lit(False)), allowMissingColumns=True)

    # What each day finds from the days before.
    days = rows.groupBy(*key).agg(F.max_by("recent", F.when(~F.col("asked"), place)).alias("recent"))
    by_day = Window.partitionBy("connection_id").orderBy("day")
    days = days.withColumn("successful", F.count("recent").over(by_day))
    along = Window.partitionBy("connection_id").orderBy("successful").rangeBetween(-RECENT, 0)
    days = days.withColumn("upto", _last(F.flatten(F.collect_list("recent").over(along)), RECENT + 1))
    days = days.select(*key, F.lag("upto").over(by_day).alias("earlier"))

    seen = F.last("recent", ignorenulls=True).over(Window.partitionBy(*key).orderBy("at", "asked", "id").rowsBetween(
        Window.unboundedPreceding, 0))
    rows = rows.withColumn("seen", seen).where("asked").join(days, key)
    none = F.array().cast("array<struct<id:bigint,micros:bigint>>")
    others = _last(F.filter(F.concat(F.coalesce("earlier", none), F.coalesce("seen", none)),
                            lambda s: s["id"] != F.col("id")), RECENT)
    usual = F.when(F.size("others") >= FEWEST, median_of(F.col("others.micros")))
    return rows.withColumn("others", others).select(*attempts.columns, usual.alias("usual_micros"))
