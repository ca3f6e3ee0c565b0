"""Core and mart layers of sync monitoring.

``attempt_facts`` pairs each distinct attempt version with the job versions its job had
around the attempt's day; ``sync_status`` lays every job row next to each of its attempt
rows, the attempt facts and the connection's endpoint names; the marts aggregate
``sync_status`` per route and per route and day.

Deliberate properties of these tables, kept because reports built on them depend on them:
duplicates are not removed before ``sync_status`` (copies multiply), ``total_attempts``
counts rows, and routes group by endpoint *names*.  ``reports.sync_success_latest``
reduces versions first for readers who want one row per attempt, and
``reports.sync_success_by_connection`` keeps connections with equal names apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclens.functions.expressions import (micros_between, null_if_placeholder, ordinal,
                                            route_label, seconds_between)
from synclens.operators.relational import (distinct_except, distinct_with_digest,
                                           latest_by_desc_nulls_first, lookback_join)
from synclens.plans.staging import stage_attempts, stage_connections, stage_connectors, stage_jobs

# The 25 staged attempt columns that identify an attempt version (catalog text, failure
# list and load time are left out).
ATTEMPT_VERSION_COLUMNS = (
    "id", "dt", "job_id", "output", "status", "log_path", "attempt_id", "temporal_workflow_id",
    "standard_sync_summary", "volume_rows", "volume_mb", "sync_unique_key",
    "count_state_messages_from_source", "count_state_messages_from_destination",
    "max_seconds_before_source_state_message_emitted",
    "mean_seconds_before_source_state_message_emitted",
    "max_seconds_between_state_message_emit_and_commit",
    "mean_seconds_between_state_message_emit_and_commit", "failure_type", "failure_origin",
    "internal_message", "external_message", "created_at", "updated_at", "ended_at")

# Staged attempt columns that do not tell versions apart.
ATTEMPT_IGNORED_COLUMNS = ("number_of_streams", "failure_reasons", "loaded_at")

LOOKBACK_DAYS = 4


def distinct_attempts(staged_attempts: DataFrame) -> DataFrame:
    """Distinct attempt versions over the 25 identifying staged columns."""
    return distinct_except(staged_attempts, ATTEMPT_IGNORED_COLUMNS).select(
        *ATTEMPT_VERSION_COLUMNS)


def distinct_jobs(staged_jobs: DataFrame) -> DataFrame:
    """Distinct job versions over all staged columns, with ``{}`` resource requests NULL."""
    return staged_jobs.withColumns({
        "cpu_request": null_if_placeholder("cpu_request"),
        "memory_request": null_if_placeholder("memory_request"),
    }).distinct()


# Attempt version columns the fact table uses; the other version columns are compared
# through a digest only.
FACT_ATTEMPT_KEEP = (
    "sync_unique_key", "job_id", "attempt_id", "dt", "status", "created_at", "ended_at",
    "standard_sync_summary", "volume_rows", "volume_mb", "count_state_messages_from_source",
    "count_state_messages_from_destination", "max_seconds_before_source_state_message_emitted",
    "max_seconds_between_state_message_emit_and_commit")

# Job version columns the fact table uses.
FACT_JOB_KEEP = ("job_id", "connection_id", "config_type", "dt", "created_at", "cpu_request",
                 "memory_request", "source_docker_image", "destination_docker_image")


def distinct_jobs_by_digest(staged_jobs: DataFrame) -> DataFrame:
    """``distinct_jobs`` projected to the fact table's job columns; the rest (settings,
    catalog, state) is compared through a digest."""
    jobs = staged_jobs.withColumns({
        "cpu_request": null_if_placeholder("cpu_request"),
        "memory_request": null_if_placeholder("memory_request"),
    })
    return distinct_with_digest(jobs, FACT_JOB_KEEP,
                                [c for c in jobs.columns if c not in FACT_JOB_KEEP], ["job_id"])


def latest_failure_per_attempt(staged_attempts: DataFrame) -> DataFrame:
    """Newest version of each (attempt id, job, attempt number, workflow) with its failure list.

    Newest means greatest day, then update time, end time and load time, each descending
    with NULL ranking first (an unfinished version wins a tie), then failure list.
    """
    return latest_by_desc_nulls_first(
        staged_attempts,
        keys=["sync_unique_key", "job_id", "attempt_id", "temporal_workflow_id"],
        order=["dt", "updated_at", "ended_at", "loaded_at", "failure_reasons"],
        output=["sync_unique_key", "job_id", "attempt_id", "temporal_workflow_id",
                "failure_reasons", "dt"],
    ).select("sync_unique_key", "job_id", "attempt_id", "failure_reasons", "dt")


def attempt_job_lookback(attempt_versions: DataFrame, job_versions: DataFrame,
                         days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each attempt version with every job version of its job updated no more than ``days``
    days before the attempt's day, or any time after."""
    a = attempt_versions.select("sync_unique_key", F.col("job_id").alias("_a_job_id"),
                                F.col("dt").alias("attempt_dt"))
    j = job_versions.select("job_id", F.col("dt").alias("job_dt"),
                            F.col("status").alias("job_status"))
    return lookback_join(a, j, "_a_job_id", "job_id", "attempt_dt", "job_dt", days).select(
        "sync_unique_key", "job_id", "attempt_dt", "job_dt", "job_status")


ATTEMPT_FACT_COLUMNS = (
    "sync_unique_key", "connection_id", "job_id", "config_type", "dt", "jobs_created_at",
    "event_at", "jobs_cpu_request", "jobs_memory_request", "jobs_source_docker_image",
    "jobs_destination_docker_image", "ended_at", "standard_sync_summary", "attempt_volume_mb",
    "attempt_volume_rows", "failure_reasons", "count_state_messages_from_source",
    "count_state_messages_from_destination", "max_seconds_before_source_state_message_emitted",
    "max_seconds_between_state_message_emit_and_commit", "attempt_id", "attempt_ended",
    "attempt_duration", "attempt_running", "attempt_failed", "attempt_succeeded_first_attempt",
    "attempt_succeeded")


def with_outcome_flags(attempts: DataFrame, status: str = "status",
                       attempt_number: str = "attempt_id") -> DataFrame:
    """Staged attempts with the ended flag and the four outcome flags added."""
    return attempts.withColumns({
        "attempt_ended": F.col("ended_at").isNotNull(),
        **outcome_flags(F.col(status), F.col(attempt_number))})


def outcome_flags(status: Column, attempt_number: Column) -> dict[str, Column]:
    """The outcome flags of an attempt; NULL status gives NULL flags."""
    return {
        "attempt_running": status == F.lit("running"),
        "attempt_failed": status == F.lit("failed"),
        "attempt_succeeded_first_attempt": (status == F.lit("succeeded")) & (attempt_number == 0),
        "attempt_succeeded": status == F.lit("succeeded"),
    }


def attempt_facts_from_staged(staged_attempts: DataFrame, staged_jobs: DataFrame,
                              days: int = LOOKBACK_DAYS) -> DataFrame:
    """Attempt fact table from staged attempts and jobs (see ``attempt_facts``).

    The job side's columns are renamed before the joins, so inputs that share lineage
    (for example a table filtered by a frame derived from itself) resolve unambiguously.

    Attempt and job versions are narrowed before any shuffle: columns the facts compare
    but never output (documents, messages, settings, catalog) travel as one digest.  The
    narrowed rows are then shuffled once by ``job_id``; every later key (the distinct
    versions, the newest-failure groups, the failure join and the lookback join) contains
    ``job_id``, so they all reuse that layout.  A job id holds only its own few versions,
    so the layout is free of hot keys.
    """
    versions = distinct_with_digest(staged_attempts, FACT_ATTEMPT_KEEP, [
        c for c in staged_attempts.columns if c not in (*FACT_ATTEMPT_KEEP, *ATTEMPT_IGNORED_COLUMNS)],
        ["job_id"])
    latest = latest_failure_per_attempt(staged_attempts.repartition("job_id")).select(
        F.col("sync_unique_key").alias("_f_key"), F.col("job_id").alias("_f_job_id"),
        F.col("attempt_id").alias("_f_attempt_id"), F.col("dt").alias("_f_dt"),
        "failure_reasons")
    job_versions = distinct_jobs_by_digest(staged_jobs)
    jobs = job_versions.select(
        F.col("job_id").alias("_j_job_id"), F.col("connection_id").alias("_j_connection_id"),
        F.col("config_type").alias("_j_config_type"), F.col("dt").alias("_j_dt"),
        F.col("created_at").alias("jobs_created_at"),
        F.col("cpu_request").alias("jobs_cpu_request"),
        F.col("memory_request").alias("jobs_memory_request"),
        F.col("source_docker_image").alias("jobs_source_docker_image"),
        F.col("destination_docker_image").alias("jobs_destination_docker_image"))
    with_failure = versions.join(
        latest, (F.col("job_id") == F.col("_f_job_id"))
        & (F.col("attempt_id") == F.col("_f_attempt_id"))
        & (F.col("sync_unique_key") == F.col("_f_key")) & (F.col("dt") == F.col("_f_dt")),
        "left")
    joined = lookback_join(with_failure, jobs, "job_id", "_j_job_id", "dt", "_j_dt", days)
    status, number = F.col("status"), F.col("attempt_id")
    cols = {
        "connection_id": F.col("_j_connection_id"),
        "job_id": F.col("_j_job_id"),
        "config_type": F.col("_j_config_type"),
        "event_at": F.col("created_at"),
        "attempt_volume_mb": F.col("volume_mb"),
        "attempt_volume_rows": F.col("volume_rows"),
        "attempt_id": ordinal(number),
        "attempt_ended": F.col("ended_at").isNotNull(),
        "attempt_duration": seconds_between(F.col("created_at"), F.col("ended_at")),
        **outcome_flags(status, number),
    }
    return joined.select(*[(cols[c] if c in cols else F.col(c)).alias(c)
                           for c in ATTEMPT_FACT_COLUMNS])


def attempt_facts(attempts: DataFrame, jobs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Attempt-level fact table from raw attempts and jobs.

    Each distinct attempt version pairs with every distinct job version of its job updated
    on or after the attempt's day minus ``days``; attempts without such a job are dropped.
    The failure list comes from the newest version of the attempt and is set only on
    versions updated that same day.
    """
    return attempt_facts_from_staged(stage_attempts(attempts), stage_jobs(jobs, strict=False), days)


def route_names_from_staged(staged_connections: DataFrame,
                            staged_connectors: DataFrame) -> DataFrame:
    """One row per connection: its endpoint connector names and route label.

    Built once from the two small dimension tables so that the large job table joins a
    single pre-resolved dimension instead of three tables.
    """
    conn = staged_connections.select("connection_id", "source_id", "destination_id")
    names = staged_connectors.select("connector_id", "connector_name")
    src = names.select(F.col("connector_id").alias("source_id"),
                       F.col("connector_name").alias("source_connector_name"))
    dst = names.select(F.col("connector_id").alias("destination_id"),
                       F.col("connector_name").alias("destination_connector_name"))
    return (conn.join(src, "source_id", "left").join(dst, "destination_id", "left")
            .select("connection_id", "source_connector_name", "destination_connector_name",
                    route_label("source_connector_name", "destination_connector_name")
                    .alias("source2destination_name")))


def route_names(connections: DataFrame, actors: DataFrame) -> DataFrame:
    """``route_names_from_staged`` over the raw connections and actors."""
    return route_names_from_staged(stage_connections(connections), stage_connectors(actors))


SYNC_STATUS_COLUMNS = (
    "sync_unique_key", "status", "volume_rows", "volume_mb", "source_connector_name",
    "destination_connector_name", "sync_started", "sync_updated", "job_id", "config_type",
    "jobs_created_at", "event_at", "jobs_cpu_request", "jobs_memory_request",
    "jobs_source_docker_image", "jobs_destination_docker_image", "ended_at",
    "standard_sync_summary", "attempt_volume_mb", "attempt_volume_rows", "failure_reasons",
    "count_state_messages_from_source", "count_state_messages_from_destination",
    "max_seconds_before_source_state_message_emitted",
    "max_seconds_between_state_message_emit_and_commit", "attempt_id", "attempt_ended",
    "attempt_duration", "attempt_running", "attempt_failed", "attempt_succeeded_first_attempt",
    "attempt_succeeded", "source2destination_name")


def sync_status_from_staged(staged_jobs: DataFrame, staged_attempts: DataFrame,
                            facts: DataFrame, staged_connections: DataFrame,
                            staged_connectors: DataFrame) -> DataFrame:
    """``sync_status`` rows plus the job's ``connection_id`` from staged tables and the
    attempt fact table."""
    return status_rows(staged_jobs, staged_attempts, facts, staged_connections, staged_connectors).select(
        *SYNC_STATUS_COLUMNS, "connection_id")


def status_rows(staged_jobs: DataFrame, staged_attempts: DataFrame, facts: DataFrame,
                staged_connections: DataFrame, staged_connectors: DataFrame) -> DataFrame:
    """The rows of ``sync_status_from_staged`` with the id of the job row that each belongs to, as
    ``_j_job_id`` (``job_id`` is that of the attempt's facts)."""
    j = staged_jobs.select(F.col("job_id").alias("_j_job_id"), "connection_id", "status",
                           F.col("created_at").alias("sync_started"),
                           F.col("updated_at").alias("sync_updated"))
    routes = route_names_from_staged(staged_connections, staged_connectors)
    # Routes join the job rows before attempts multiply them: the connection key is the
    # skewed one (a hot connection), and there it meets one row per job version only.
    return attach_attempt_facts(jobs_with_attempts(attach_route(j, routes), staged_attempts),
                                facts)


def attach_route(job_rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Left lookup of each job row's connection endpoints and route label."""
    return job_rows.join(routes, "connection_id", "left")


def jobs_with_attempts(job_rows: DataFrame, staged_attempts: DataFrame) -> DataFrame:
    """Each job row with each of its raw attempt rows (and their volumes); a job without
    attempts keeps one row with NULL attempt fields."""
    a = staged_attempts.select(F.col("job_id").alias("_a_job_id"), "sync_unique_key",
                               "volume_rows", "volume_mb")
    return job_rows.join(a, F.col("_j_job_id") == F.col("_a_job_id"), "left")


def attach_attempt_facts(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join of rows to the attempt fact rows with the same attempt key."""
    m = facts.drop("connection_id", "dt").withColumnRenamed("sync_unique_key", "_m_key")
    return rows.join(m, F.col("sync_unique_key") == F.col("_m_key"), "left")


def sync_status_with_connection(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                                actors: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """``sync_status`` plus the job's ``connection_id``, for reports keyed by connection."""
    sj = stage_jobs(jobs, strict=False)
    sa = stage_attempts(attempts)
    facts = attempt_facts_from_staged(sa, sj, days)
    return sync_status_from_staged(sj, sa, facts, stage_connections(connections),
                                   stage_connectors(actors))


def sync_status(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                actors: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every job row with each of its attempt rows, the attempt facts and the route.

    A job without attempts gives one row with NULL attempt fields; attempts of missing jobs
    never appear; nothing is de-duplicated, so copies multiply.
    """
    return sync_status_with_connection(jobs, attempts, connections, actors, days).select(
        *SYNC_STATUS_COLUMNS)


MEASURE_COLUMNS = (
    "total_attempts", "attempt_succeeded", "attempt_failed", "attempt_succeeded_first_attempt",
    "success_rate", "success_rate_first_attempt", "attempt_running", "sum_attempt_duration",
    "sum_volume_rows", "sum_volume_mb")


def outcome_counts() -> list[Column]:
    """Rows, and rows whose succeeded, failed, first-try and running flags are true (NULL
    flags count as false)."""
    return [
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(F.col("attempt_succeeded")).alias("attempt_succeeded"),
        F.count_if(F.col("attempt_failed")).alias("attempt_failed"),
        F.count_if(F.col("attempt_succeeded_first_attempt"))
        .alias("attempt_succeeded_first_attempt"),
        F.count_if(F.col("attempt_running")).alias("attempt_running"),
    ]


def success_rates() -> list[Column]:
    """Succeeded and first-try rows as unrounded percentages of all rows."""
    total = F.count(F.lit(1))
    return [
        (F.count_if(F.col("attempt_succeeded")) * F.lit(100.0) / total).alias("success_rate"),
        (F.count_if(F.col("attempt_succeeded_first_attempt")) * F.lit(100.0) / total)
        .alias("success_rate_first_attempt"),
    ]


def volume_totals() -> list[Column]:
    """Sums of duration, rows and MiB; each NULL when all its inputs are.  The duration is
    summed in whole microseconds (from the row's ``event_at`` and ``ended_at``) so that the
    total does not depend on the order rows are added in."""
    return [
        (F.sum(micros_between("event_at", "ended_at")) / F.lit(1e6))
        .alias("sum_attempt_duration"),
        F.sum("volume_rows").cast("bigint").alias("sum_volume_rows"),
        F.sum("volume_mb").alias("sum_volume_mb"),
    ]


def reliability_measures() -> list[Column]:
    """The ten measures of the reliability marts over ``sync_status`` rows, in mart order."""
    counts, rates, volumes = outcome_counts(), success_rates(), volume_totals()
    return [counts[0], counts[1], counts[2], counts[3], rates[0], rates[1], counts[4],
            *volumes]


def success_by(status_rows: DataFrame, *keys: Column | str) -> DataFrame:
    """The ten reliability measures per group of ``sync_status`` rows."""
    return status_rows.groupBy(*keys).agg(*reliability_measures())


def sync_success_from_status(status_rows: DataFrame) -> DataFrame:
    return success_by(status_rows, "source2destination_name")


def sync_success_daily_from_status(status_rows: DataFrame) -> DataFrame:
    return success_by(status_rows, "source2destination_name",
                      F.to_date("sync_updated").alias("sync_updated"))


def sync_success(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                 actors: DataFrame) -> DataFrame:
    """Ten reliability and volume measures per source->destination route (NULL one group)."""
    return sync_success_from_status(sync_status(jobs, attempts, connections, actors))


def sync_success_daily(jobs: DataFrame, attempts: DataFrame, connections: DataFrame,
                       actors: DataFrame) -> DataFrame:
    """The same measures per route and calendar day of the job's last update."""
    return sync_success_daily_from_status(sync_status(jobs, attempts, connections, actors))
