"""Staging layer: raw platform tables renamed, typed and with JSON values extracted.

No staging job filters or de-duplicates rows; every raw row gives one staged row.
Each JSON document is parsed once with a declared schema (see ``sources.schemas``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclens.functions import json as J
from synclens.functions.expressions import as_uuid, day_of, or_zero, to_mib
from synclens.sources.schemas import (ATTEMPT_OUTPUT, FAILURE, FAILURE_SUMMARY, JOB_CONFIG,
                                      RESOURCE_REQUIREMENTS, SCHEDULE, SYNC_SUMMARY, TOTAL_STATS)


def stage_connectors(actors: DataFrame) -> DataFrame:
    """Configured sources and destinations under connector names; tombstoned ones stay."""
    return actors.select(
        F.col("id").alias("connector_id"), F.col("name").alias("connector_name"), "tombstone",
        F.col("actor_type").alias("connector_type"), "workspace_id", "configuration",
        F.col("actor_definition_id").alias("connector_definition_id"))


def stage_connector_definitions(defs: DataFrame) -> DataFrame:
    """The connector catalogue; JSON and SVG text passes through unchanged."""
    return defs.select(
        F.col("id").alias("connector_definition_id"), "icon",
        F.col("name").alias("connector_name"), "spec", F.col("actor_type").alias("connector_type"),
        F.col("source_type").alias("connector_category"), "docker_image_tag", "docker_repository",
        "documentation_url", "tombstone", "release_date", "release_stage", "resource_requirements")


def stage_workspaces(workspaces: DataFrame) -> DataFrame:
    """Workspaces with their preference flags; names keep blanks, case and Unicode."""
    return workspaces.select(
        F.col("id").alias("workspace_id"), F.col("name").alias("workspace_name"), "slug", "email",
        "tombstone", "customer_id", "notifications", "send_newsletter", "feedback_complete",
        "first_sync_complete", "display_setup_wizard", "send_security_updates",
        "initial_setup_complete", "anonymous_data_collection")


def stage_connections(connections: DataFrame) -> DataFrame:
    """Connections with the schedule's time unit and unit count extracted.

    ``units`` accepts a JSON integer or quoted digits; anything else is NULL.
    """
    sched = connections.withColumn("_s", J.parse("schedule", SCHEDULE))
    return sched.select(
        F.col("id").alias("connection_id"), "name", "manual", "prefix", "status", "catalog",
        "schedule", "source_id", "destination_id", "namespace_format", "namespace_definition",
        "resource_requirements",
        J.field(F.col("_s"), "timeUnit").alias("time_unit"),
        J.to_int(J.field(F.col("_s"), "units")).alias("units"))


ATTEMPT_STAGE_COLUMNS = (
    "sync_unique_key", "id", "job_id", "output", "status", "log_path", "attempt_id",
    "temporal_workflow_id", "standard_sync_summary", "volume_rows", "volume_mb",
    "number_of_streams", "count_state_messages_from_source",
    "count_state_messages_from_destination", "max_seconds_before_source_state_message_emitted",
    "mean_seconds_before_source_state_message_emitted",
    "max_seconds_between_state_message_emit_and_commit",
    "mean_seconds_between_state_message_emit_and_commit", "failure_reasons", "failure_type",
    "failure_origin", "internal_message", "external_message", "created_at", "ended_at",
    "updated_at", "loaded_at", "dt")

# Staged checkpoint statistic -> key under output.sync.standardSyncSummary.totalStats
# (the key spelling "EmittedandCommitted" is the platform's).
STAT_KEYS = {
    "count_state_messages_from_source": "sourceStateMessagesEmitted",
    "count_state_messages_from_destination": "destinationStateMessagesEmitted",
    "max_seconds_before_source_state_message_emitted":
        "maxSecondsBeforeSourceStateMessageEmitted",
    "mean_seconds_before_source_state_message_emitted":
        "meanSecondsBeforeSourceStateMessageEmitted",
    "max_seconds_between_state_message_emit_and_commit":
        "maxSecondsBetweenStateMessageEmittedandCommitted",
    "mean_seconds_between_state_message_emit_and_commit":
        "meanSecondsBetweenStateMessageEmittedandCommitted",
}

# Staged failure column -> key of a failure object.
FAILURE_KEYS = {"failure_type": "failureType", "failure_origin": "failureOrigin",
                "internal_message": "internalMessage", "external_message": "externalMessage"}


def stage_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with typed keys and times plus volumes, checkpoint statistics and failures.

    ``output`` and ``failure_summary`` are each parsed once; the sync summary and a
    failure list that is a single object are parsed again from their (small) text.
    Volumes default to 0; statistics stay NULL when missing.  A document that is not valid
    JSON counts as missing.
    """
    p = attempts.select(
        "*",
        J.parse("output", ATTEMPT_OUTPUT).alias("_o"),
        J.parse("failure_summary", FAILURE_SUMMARY).alias("_f"))
    p = p.select(
        "*",
        J.field(F.col("_o"), "sync", "standardSyncSummary").alias("standard_sync_summary"),
        J.field(F.col("_o"), "sync", "output_catalog").alias("number_of_streams"),
        J.field(F.col("_f"), "failures").alias("failure_reasons"))
    p = p.select(
        "*",
        J.parse("standard_sync_summary", SYNC_SUMMARY).alias("_s"),
        # The four failure fields are read only when the failure list is a single object.
        J.parse(F.when(F.ltrim("failure_reasons").startswith("{"), F.col("failure_reasons")),
                FAILURE).alias("_x"))
    p = p.select("*", J.parse(J.field(F.col("_s"), "totalStats"), TOTAL_STATS).alias("_t"))
    s = F.col("_s")
    stats = {name: J.to_long(J.field(F.col("_t"), key)).alias(name)
             for name, key in STAT_KEYS.items()}
    failures = {name: J.field(F.col("_x"), key).alias(name) for name, key in FAILURE_KEYS.items()}
    cols = {
        "sync_unique_key": F.col("id").cast("string"),
        "attempt_id": F.col("attempt_number"),
        "volume_rows": or_zero(J.to_long(J.field(s, "recordsSynced"))).cast("bigint"),
        "volume_mb": or_zero(to_mib(J.to_double(J.field(s, "bytesSynced")))).cast("double"),
        "loaded_at": F.col("created_at"),
        "dt": day_of("updated_at"),
        **stats, **failures,
    }
    return p.select(*[(cols[c].alias(c) if c in cols else F.col(c)) for c in
                      ATTEMPT_STAGE_COLUMNS])


JOB_STAGE_COLUMNS = (
    "job_id", "connection_id", "status", "config_type", "namespace_definition",
    "namespace_format", "prefix", "source_configuration", "destination_configuration",
    "configured_catalog", "source_docker_image", "destination_docker_image", "state",
    "resource_requirements", "cpu_request", "memory_request", "created_at", "updated_at", "dt")

# Staged job column -> key under config.sync.
JOB_KEYS = {
    "namespace_definition": "namespaceDefinition", "namespace_format": "namespaceFormat",
    "prefix": "prefix", "source_configuration": "sourceConfiguration",
    "destination_configuration": "destinationConfiguration",
    "configured_catalog": "configuredCatalog", "source_docker_image": "sourceDockerImage",
    "destination_docker_image": "destinationDockerImage", "state": "state",
    "resource_requirements": "resourceRequirements",
}


def stage_jobs(jobs: DataFrame, strict: bool = True) -> DataFrame:
    """Jobs with the connection id from ``scope`` and twelve values of ``config.sync``.

    ``scope`` becomes a canonical lower-case uuid; with ``strict`` a non-NULL scope that is
    not a uuid fails the job, otherwise it is only lower-cased.
    """
    p = jobs.select("*", J.parse("config", JOB_CONFIG).alias("_c"))
    p = p.select("*", *[J.field(F.col("_c"), "sync", key).alias(name)
                        for name, key in JOB_KEYS.items()])
    p = p.withColumn("_r", J.parse("resource_requirements", RESOURCE_REQUIREMENTS))
    cols = {
        "job_id": F.col("id"),
        "connection_id": as_uuid("scope") if strict else F.lower("scope"),
        "cpu_request": J.field(F.col("_r"), "cpu_request"),
        "memory_request": J.field(F.col("_r"), "memory_request"),
        "dt": day_of("updated_at"),
    }
    return p.select(*[(cols[c].alias(c) if c in cols else F.col(c)) for c in JOB_STAGE_COLUMNS])
