"""Named queries over a folder of raw tables.

Each function takes a session and the folder holding the raw tables as
``<folder>/<table>.parquet`` and returns the query's DataFrame without running it.  Jobs
that write tables put them in a fresh folder under the session's work root
(``synclens.session.work_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclens.plans import (links, monitoring, quality, reports, service,
                            stars, staging, trends)
from synclens.session import new_location
from synclens.sources import io
from synclens.sources.io import replace_table
from synclens.sources.schemas import MONITORING_TABLES, RAW_SCHEMAS
from synclens.sources.tables import read_source


# The four tables a route-level report reads.
_ROUTE_TABLES = ("jobs", "attempts", "connections", "actors")


def _t(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, location, n) for n in names]


# --- staging -----------------------------------------------------------------------------

def stage_connectors(spark: SparkSession, location: str) -> DataFrame:
    return staging.stage_connectors(*_t(spark, location, "actors"))


def stage_connector_definitions(spark: SparkSession, location: str) -> DataFrame:
    return staging.stage_connector_definitions(*_t(spark, location, "actor_definitions"))


def stage_workspaces(spark: SparkSession, location: str) -> DataFrame:
    return staging.stage_workspaces(*_t(spark, location, "workspaces"))


def stage_connections(spark: SparkSession, location: str) -> DataFrame:
    return staging.stage_connections(*_t(spark, location, "connections"))


def stage_attempts(spark: SparkSession, location: str) -> DataFrame:
    return staging.stage_attempts(*_t(spark, location, "attempts"))


def stage_jobs(spark: SparkSession, location: str) -> DataFrame:
    return staging.stage_jobs(*_t(spark, location, "jobs"))


# --- monitoring core and marts -------------------------------------------------------------

def distinct_attempts(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.distinct_attempts(stage_attempts(spark, location))


def distinct_jobs(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.distinct_jobs(stage_jobs(spark, location))


def latest_failure_per_attempt(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.latest_failure_per_attempt(stage_attempts(spark, location))


def attempt_job_lookback(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.attempt_job_lookback(distinct_attempts(spark, location),
                                           distinct_jobs(spark, location))


def attempt_facts(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.attempt_facts(*_t(spark, location, "attempts", "jobs"))


def sync_status(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.sync_status(*_t(spark, location, "jobs", "attempts", "connections", "actors"))


def sync_success(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.sync_success(*_t(spark, location, "jobs", "attempts", "connections",
                                       "actors"))


def sync_success_daily(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.sync_success_daily(*_t(spark, location, "jobs", "attempts", "connections",
                                             "actors"))


# --- stars ---------------------------------------------------------------------------------

def star_detail(spark: SparkSession, location: str) -> DataFrame:
    return stars.star_detail(*_t(spark, location, "stargazers", "stargazer_users"))


def star_growth(spark: SparkSession, location: str) -> DataFrame:
    return stars.star_growth(*_t(spark, location, "stargazers", "stargazer_users"))


def unique_stargazer_users(spark: SparkSession, location: str) -> DataFrame:
    return stars.unique_stargazer_users(*_t(spark, location, "stargazer_users"))


def star_growth_unique_users(spark: SparkSession, location: str) -> DataFrame:
    return stars.star_growth_unique_users(*_t(spark, location, "stargazers", "stargazer_users"))


def repository_star_summary(spark: SparkSession, location: str) -> DataFrame:
    return stars.repository_star_summary(*_t(spark, location, "stargazers"))


def top_repositories(spark: SparkSession, location: str) -> DataFrame:
    return stars.top_repositories(*_t(spark, location, "stargazers"))


def repository_stargazer_types(spark: SparkSession, location: str) -> DataFrame:
    return stars.repository_stargazer_types(*_t(spark, location, "stargazers",
                                                "stargazer_users"))


def repository_star_velocity(spark: SparkSession, location: str) -> DataFrame:
    return stars.repository_star_velocity(*_t(spark, location, "stargazers"))


def repo_distinct_stargazers_approx(spark: SparkSession, location: str) -> DataFrame:
    return stars.repo_distinct_stargazers_approx(*_t(spark, location, "stargazers"))


# --- links ---------------------------------------------------------------------------------

def extract_links(spark: SparkSession, location: str) -> DataFrame:
    return links.extract_links(*_t(spark, location, "web_pages"))


def link_candidates(spark: SparkSession, location: str) -> DataFrame:
    return links.link_candidates(*_t(spark, location, "web_pages"))


def live_links(spark: SparkSession, location: str) -> DataFrame:
    return links.live_links(*_t(spark, location, "web_pages", "link_status"))


def discover_repositories(spark: SparkSession, location: str) -> DataFrame:
    return links.discover_repositories(*_t(spark, location, "web_pages", "link_status"))


def repository_link_counts(spark: SparkSession, location: str) -> DataFrame:
    return links.repository_link_counts(*_t(spark, location, "web_pages", "link_status"))


def discovered_repository_stars(spark: SparkSession, location: str) -> DataFrame:
    return links.discovered_repository_stars(*_t(spark, location, "web_pages", "link_status",
                                                 "stargazers"))


def reference_sql() -> dict[str, str]:
    """DuckDB statements of the queries whose result SQL can state, keyed by query name.

    Each reads the raw tables as views named after them.
    """
    from synclens.plans import (ingest_sql, links_sql, quality_sql, related_sql,
                                reports_sql, service_sql, stars_sql, trends_sql)
    out = {}
    for module in (stars_sql, links_sql, reports_sql, ingest_sql, trends_sql,
                   quality_sql, related_sql, service_sql):
        for name, value in vars(module).items():
            if name.isupper() and not name.startswith("_") and name != "PREFIX":
                out[name.lower()] = value
    return out


# --- monitoring reports --------------------------------------------------------------------

def latest_attempt_versions(spark: SparkSession, location: str) -> DataFrame:
    return reports.latest_attempt_versions(*_t(spark, location, "attempts"))


def latest_job_versions(spark: SparkSession, location: str) -> DataFrame:
    return reports.latest_job_versions(*_t(spark, location, "jobs"))


def sync_success_latest(spark: SparkSession, location: str) -> DataFrame:
    return reports.sync_success_latest(*_t(spark, location, *_ROUTE_TABLES))


def sync_success_by_connection(spark: SparkSession, location: str) -> DataFrame:
    return reports.sync_success_by_connection(*_t(spark, location, *_ROUTE_TABLES))


def checkpoint_stats_by_route(spark: SparkSession, location: str) -> DataFrame:
    return reports.checkpoint_stats_by_route(*_t(spark, location, *_ROUTE_TABLES))


def route_duration_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return reports.route_duration_percentiles(*_t(spark, location, *_ROUTE_TABLES))


def retry_profile(spark: SparkSession, location: str) -> DataFrame:
    return reports.retry_profile(*_t(spark, location, *_ROUTE_TABLES))


def failure_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return reports.failure_breakdown(*_t(spark, location, "attempts", "jobs", "connections",
                                         "actors"))


def connector_usage(spark: SparkSession, location: str) -> DataFrame:
    return reports.connector_usage(*_t(spark, location, "actor_definitions", "actors",
                                       "connections"))


def connector_reliability(spark: SparkSession, location: str) -> DataFrame:
    return reports.connector_reliability(*_t(spark, location, *_ROUTE_TABLES,
                                             "actor_definitions"))


def connection_schedules(spark: SparkSession, location: str) -> DataFrame:
    return reports.connection_schedules(*_t(spark, location, "connections"))


def schedule_adherence_daily(spark: SparkSession, location: str) -> DataFrame:
    return reports.schedule_adherence_daily(*_t(spark, location, "jobs", "connections"))


def daily_active_connections_approx(spark: SparkSession, location: str) -> DataFrame:
    return reports.daily_active_connections_approx(*_t(spark, location, "attempts", "jobs"))


def workspace_sync_daily(spark: SparkSession, location: str) -> DataFrame:
    return reports.workspace_sync_daily(*_t(spark, location, *_ROUTE_TABLES))


def stale_connections(spark: SparkSession, location: str) -> DataFrame:
    return reports.stale_connections(*_t(spark, location, "connections", "jobs", "attempts"))


def sync_volume_by_connection_daily(spark: SparkSession, location: str) -> DataFrame:
    return reports.sync_volume_by_connection_daily(*_t(spark, location, "jobs", "attempts"))


def failure_streaks(spark: SparkSession, location: str) -> DataFrame:
    return reports.failure_streaks(*_t(spark, location, "jobs"))


def late_attempt_updates(spark: SparkSession, location: str) -> DataFrame:
    return reports.late_attempt_updates(*_t(spark, location, "attempts"))


def attempt_json_quarantine(spark: SparkSession, location: str) -> DataFrame:
    target = new_location(spark, "attempt_json_quarantine")
    replace_table(reports.attempt_json_quarantine(*_t(spark, location, "attempts")), target)
    return spark.read.parquet(target)


def invalid_job_scopes(spark: SparkSession, location: str) -> DataFrame:
    return reports.invalid_job_scopes(*_t(spark, location, "jobs"))


def jobs_without_attempts(spark: SparkSession, location: str) -> DataFrame:
    return reports.jobs_without_attempts(*_t(spark, location, "jobs", "attempts"))


def orphan_attempts(spark: SparkSession, location: str) -> DataFrame:
    return reports.orphan_attempts(*_t(spark, location, "attempts", "jobs"))


def sync_concurrency_hourly(spark: SparkSession, location: str) -> DataFrame:
    return trends.sync_concurrency_hourly(*_t(spark, location, "attempts"))


def sync_volume_baseline(spark: SparkSession, location: str) -> DataFrame:
    return trends.sync_volume_baseline(sync_volume_by_connection_daily(spark, location))


def volume_change_points(spark: SparkSession, location: str) -> DataFrame:
    return trends.volume_change_points(sync_volume_by_connection_daily(spark, location))


def source_table_checks(spark: SparkSession, location: str) -> DataFrame:
    tables = {n: read_source(spark, location, n) for n in MONITORING_TABLES}
    return quality.source_table_checks(tables, new_location(spark, "source_table_checks"))


def stream_delivery(spark: SparkSession, location: str) -> DataFrame:
    return quality.stream_delivery(*_t(spark, location, "jobs", "attempts"))


def failure_signatures(spark: SparkSession, location: str) -> DataFrame:
    return quality.failure_signatures(*_t(spark, location, "attempts"))


def connector_release_regressions(spark: SparkSession, location: str) -> DataFrame:
    return quality.connector_release_regressions(*_t(spark, location, "jobs"))


def data_freshness_monthly(spark: SparkSession, location: str) -> DataFrame:
    return service.data_freshness_monthly(*_t(spark, location, "attempts", "jobs", "connections"))


def connector_outages(spark: SparkSession, location: str) -> DataFrame:
    return service.connector_outages(*_t(spark, location, "attempts", "jobs", "connections", "actors"))


# --- star loading --------------------------------------------------------------------------

def _listed_repositories(spark: SparkSession, location: str) -> DataFrame:
    return links.discovered_names(discover_repositories(spark, location))


# --- export, replication and layout --------------------------------------------------------

def snapshot_export(spark: SparkSession, location: str) -> DataFrame:
    path = new_location(spark, "snapshot_export")
    io.export_csv(read_source(spark, location, "attempts"), path)
    return io.import_csv(spark, path, RAW_SCHEMAS["attempts"])


def catalog_replicate(spark: SparkSession, location: str) -> DataFrame:
    tables = {n: read_source(spark, location, n) for n in MONITORING_TABLES}
    return io.replicate(spark, tables, new_location(spark, "catalog_replicate"))


def table_replace(spark: SparkSession, location: str) -> DataFrame:
    target = new_location(spark, "table_replace")
    io.replace_table(read_source(spark, location, "stargazer_users"), target)
    return spark.read.parquet(target)


def partitioned_attempt_facts(spark: SparkSession, location: str) -> DataFrame:
    facts = attempt_facts(spark, location)
    path = new_location(spark, "partitioned_attempt_facts")
    io.write_partitioned(facts, path, "dt", ("job_id", "attempt_id"))
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


def partitioned_sync_status(spark: SparkSession, location: str) -> DataFrame:
    rows = monitoring.sync_status_with_connection(*_t(spark, location, *_ROUTE_TABLES))
    rows = rows.select(*monitoring.SYNC_STATUS_COLUMNS, "connection_id",
                       F.to_date("sync_updated").alias("dt"))
    path = new_location(spark, "partitioned_sync_status")
    io.write_partitioned(rows, path, "dt", ("connection_id",))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
