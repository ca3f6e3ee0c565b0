"""Declared schemas of the raw tables and of the JSON documents they carry.

Raw tables are read with these schemas rather than inferred ones, so that a drifted file
fails the read instead of silently changing a column type.  JSON leaves are declared as
``string`` and cast afterwards: the text of a number and of a quoted number are then the
same, and a value of the wrong type becomes NULL in the cast instead of hiding its siblings.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS, D = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                     T.TimestampNTZType(), T.DateType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "actor_definitions": _struct(
        ("id", S), ("icon", S), ("name", S), ("spec", S), ("actor_type", S), ("source_type", S),
        ("docker_image_tag", S), ("docker_repository", S), ("documentation_url", S),
        ("tombstone", B), ("release_date", D), ("release_stage", S), ("resource_requirements", S)),
    "workspaces": _struct(
        ("id", S), ("name", S), ("slug", S), ("email", S), ("customer_id", S),
        ("notifications", S), ("tombstone", B), ("send_newsletter", B), ("feedback_complete", B),
        ("first_sync_complete", B), ("display_setup_wizard", B), ("send_security_updates", B),
        ("initial_setup_complete", B), ("anonymous_data_collection", B)),
    "actors": _struct(
        ("id", S), ("name", S), ("tombstone", B), ("actor_type", S), ("workspace_id", S),
        ("configuration", S), ("actor_definition_id", S)),
    "connections": _struct(
        ("id", S), ("name", S), ("manual", B), ("prefix", S), ("status", S), ("catalog", S),
        ("schedule", S), ("source_id", S), ("destination_id", S), ("namespace_format", S),
        ("namespace_definition", S), ("resource_requirements", S)),
    "jobs": _struct(
        ("id", L), ("scope", S), ("status", S), ("config_type", S), ("config", S),
        ("created_at", TS), ("updated_at", TS)),
    "attempts": _struct(
        ("id", L), ("job_id", L), ("attempt_number", I), ("status", S), ("output", S),
        ("failure_summary", S), ("log_path", S), ("temporal_workflow_id", S),
        ("created_at", TS), ("ended_at", TS), ("updated_at", TS)),
    "stargazers": _struct(("repository", S), ("user_id", L), ("starred_at", TS)),
    "stargazer_users": _struct(("id", L), ("login", S), ("user_type", S), ("site_admin", B)),
    "star_records": _struct(("record_id", S), ("emitted_at", TS), ("payload", S)),
    "web_pages": _struct(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS)),
    "link_status": _struct(("url", S), ("status", I), ("checked_at", TS)),
}

MONITORING_TABLES = ("attempts", "jobs", "connections", "actors", "actor_definitions",
                     "workspaces")

# Name of the field that receives the raw text of a document that is not valid JSON.
CORRUPT = "_corrupt_record"

# attempts.output: only the two sub-documents the staging layer reads.
ATTEMPT_OUTPUT = _struct(("sync", _struct(("standardSyncSummary", S), ("output_catalog", S))),
                         (CORRUPT, S))

# output.sync.standardSyncSummary
SYNC_SUMMARY = _struct(
    ("recordsSynced", S), ("bytesSynced", S),
    ("totalStats", S), (CORRUPT, S))

# output.sync.standardSyncSummary.totalStats
TOTAL_STATS = _struct(
        ("sourceStateMessagesEmitted", S), ("destinationStateMessagesEmitted", S),
        ("maxSecondsBeforeSourceStateMessageEmitted", S),
        ("meanSecondsBeforeSourceStateMessageEmitted", S),
        ("maxSecondsBetweenStateMessageEmittedandCommitted", S),
        ("meanSecondsBetweenStateMessageEmittedandCommitted", S), (CORRUPT, S))

# The fields of one failure object.
FAILURE_FIELDS = ("failureType", "failureOrigin", "internalMessage", "externalMessage")
FAILURE = _struct(*[(f, S) for f in FAILURE_FIELDS], (CORRUPT, S))

# attempts.failure_summary: the failure list as text, plus the fields of a bare failure object.
FAILURE_SUMMARY = _struct(("failures", S), *[(f, S) for f in FAILURE_FIELDS], (CORRUPT, S))

# jobs.config: the values of the sync settings, each as text.
JOB_SYNC_KEYS = ("namespaceDefinition", "namespaceFormat", "prefix", "sourceConfiguration",
                 "destinationConfiguration", "configuredCatalog", "sourceDockerImage",
                 "destinationDockerImage", "state", "resourceRequirements")
JOB_CONFIG = _struct(("sync", _struct(*[(k, S) for k in JOB_SYNC_KEYS])), (CORRUPT, S))
RESOURCE_REQUIREMENTS = _struct(("cpu_request", S), ("memory_request", S), (CORRUPT, S))

# connections.schedule
SCHEDULE = _struct(("timeUnit", S), ("units", S), (CORRUPT, S))

# star_records.payload: a star with its nested user object.
STAR_USER = _struct(("login", S), ("id", S), ("node_id", S), ("type", S), ("site_admin", S))
STAR_PAYLOAD = _struct(("repository", S), ("user_id", S), ("starred_at", S), ("user", S),
                       (CORRUPT, S))
