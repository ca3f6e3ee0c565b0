"""Checks of what arrived: keys and references of the raw tables, streams that were not delivered,
recurring error messages, and connector releases that fail more often than the one before."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclens.plans.reports import latest_attempt_versions, latest_job_versions
from synclens.sources.io import replace_table


# --- keys and references ----------------------------------------------------------------------

class Reference(NamedTuple):
    """A column whose values must be ids of another table."""
    table: str
    column: str
    to: str


REFERENCES = (
    Reference("attempts", "job_id", "jobs"), Reference("jobs", "scope", "connections"),
    Reference("connections", "source_id", "actors"), Reference("connections", "destination_id", "actors"),
    Reference("actors", "workspace_id", "workspaces"),
    Reference("actors", "actor_definition_id", "actor_definitions"))
# Tables that hold versions: an id may repeat with another time.
VERSIONED = ("jobs", "attempts")


def _repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")


def _flagged(df: DataFrame, bad: DataFrame, keys: dict[str, Column], flag: str) -> DataFrame:
    """``df`` with ``flag``, whether its ``keys`` are among the rows of ``bad``."""
    bad = bad.select(*[F.col(k).alias(f"_bad_{k}") for k in keys], F.lit(True).alias(flag))
    same = F.lit(True)
    for name, value in keys.items():
        same = same & value.eqNullSafe(F.col(f"_bad_{name}"))
    return df.join(bad, same, "left").drop(*[f"_bad_{k}" for k in keys])


def failing_rows(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """The rows of one table that fail a check, once for each, with ``column_name`` and ``check_name``.

    Each check first reduces its column to the few values that fail, in every task before the
    shuffle, so that a value with very many rows is no burden.  One pass then marks the rows.
    """
    df = tables[table]
    columns, keys = df.columns, ["id", "updated_at"] if table in VERSIONED else ["id"]
    rows = _flagged(df, _repeated(df, keys), {k: F.col(k) for k in keys}, "_repeated")
    checks = [("id", "unique", F.col("_repeated"))]
    for ref in (r for r in REFERENCES if r.table == table):
        value = F.lower(ref.column) if ref.column == "scope" else F.col(ref.column)
        missing = df.select(value.alias("value")).where("value is not null").distinct().join(
            tables[ref.to].select(F.col("id").alias("value")), "value", "left_anti")
        rows = _flagged(rows, missing, {"value": value}, f"_missing_{ref.column}")
        checks += [(ref.column, "not_null", F.col(ref.column).isNull()),
                   (ref.column, "reference", F.col(f"_missing_{ref.column}"))]
    failed = F.explode(F.array_compact(F.array(*[F.when(fails, F.struct(
        F.lit(column).alias("column_name"), F.lit(check).alias("check_name"))) for column, check, fails in checks])))
    return rows.select(*columns, failed.alias("_check")).select("_check.*", *columns)


def source_table_checks(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the failing rows of each table to ``<target>/<table>``, and count them per check.

    ``tables`` are the six raw platform tables by name.  Ids must be unique, and references must be
    filled and known; ``scope`` is compared in lower case.  Returns one row per check, also where
    nothing fails: ``table_name, column_name, check_name, row_count, failed_rows``.
    """
    spark = next(iter(tables.values())).sparkSession
    reports = []
    for table, df in tables.items():
        path = f"{target.rstrip('/')}/{table}"
        replace_table(failing_rows(tables, table), path)
        checks = [("id", "unique")] + [(r.column, check) for r in REFERENCES if r.table == table
                                       for check in ("not_null", "reference")]
        every = df.agg(F.count("*").alias("row_count")).select("row_count", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("check_name")) for c, k in checks])).alias("c"))
        failed = spark.read.parquet(path).groupBy("column_name", "check_name").agg(
            F.count("*").alias("failed_rows"))
        reports.append(every.select(F.lit(table).alias("table_name"), "c.*", "row_count").join(
            failed, ["column_name", "check_name"], "left").select(
            "table_name", "column_name", "check_name", "row_count",
            F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows")))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


# --- JSON lists -------------------------------------------------------------------------------

def _text(value: Column, path: str) -> Column:
    """The text at a path of a parsed document; NULL for anything but a text."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))


def _texts(document: Column, path: str, name: str) -> Column:
    """The different texts at ``name`` in the list at ``path``.

    NULL if there is no such list, and empty if it has no such text.
    """
    items = F.try_variant_get(document, path, "array<variant>")
    return F.array_distinct(F.array_compact(F.transform(items, lambda item: _text(item, name))))


# --- streams that were not delivered --------------------------------------------------------------

def stream_delivery(jobs: DataFrame, attempts: DataFrame) -> DataFrame:
    """How often each connection's jobs delivered each stream that they were configured to copy.

    A job delivers the streams in the output catalogs of its succeeded attempts.  Jobs without a
    list of configured streams, or without any readable catalog, say nothing and are left out; an
    empty list is a list.  Newest versions only; a stream named twice in a job counts once.
    """
    j = latest_job_versions(jobs, "id", "scope", "config").select(
        F.col("id").alias("job_id"), F.lower("scope").alias("connection_id"),
        _texts(F.try_parse_json("config"), "$.sync.configuredCatalog.streams", "$.stream.name").alias("streams"))
    a = latest_attempt_versions(attempts, "job_id", "status", "output", "ended_at").where("status = 'succeeded'").select(
        "job_id", "ended_at", _texts(F.try_parse_json("output"), "$.sync.output_catalog.streams", "$.name").alias("streams"))
    # A job whose catalogs are all empty keeps one row, without a stream.
    delivered = a.where("streams is not null").select("job_id", "ended_at", F.explode_outer("streams").alias(
        "stream_name")).groupBy("job_id", "stream_name").agg(F.max("ended_at").alias("ended_at"))
    j = j.where("streams is not null").join(delivered, "job_id", "left_semi")
    configured = j.select("job_id", "connection_id", F.explode("streams").alias("stream_name"))
    keys = ["job_id", "stream_name"]
    both = configured.withColumn("configured", F.lit(1)).unionByName(
        delivered.where("stream_name is not null").withColumn("delivered", F.lit(1)).join(
            j.select("job_id", "connection_id"), "job_id"), allowMissingColumns=True)
    per_job = both.groupBy(*keys).agg(
        F.max("connection_id").alias("connection_id"), F.count("configured").alias("configured"),
        F.count("delivered").alias("delivered"), F.max("ended_at").alias("ended_at"))
    return per_job.groupBy("connection_id", "stream_name").agg(
        F.sum("configured").alias("configured_jobs"), F.sum("delivered").alias("delivered_jobs"),
        F.count_if(F.col("configured") > F.col("delivered")).alias("missing_jobs"),
        F.max("ended_at").alias("last_delivered_at"))


# --- recurring error messages -----------------------------------------------------------------

def signature(message: Column) -> Column:
    """The first line of a message, with numbers as ``#`` and single spaces."""
    line = F.regexp_extract(message, r"\A[^\n\r]*", 0)
    return F.trim(F.regexp_replace(F.regexp_replace(line, "[0-9]+", "#"), r"[ \t]+", " "))


def failure_signatures(attempts: DataFrame) -> DataFrame:
    """Error messages of failed attempts (newest versions), those that differ in numbers as one.

    The failures are the objects in the list ``failures`` of ``failure_summary``, or the summary itself
    where it is an object without that key.  Failures without a message share the signature NULL.
    """
    a = latest_attempt_versions(attempts, "id", "status", "failure_summary", "created_at").where("status = 'failed'")
    a = a.select("id", "created_at", F.try_parse_json("failure_summary").alias("summary"))

    def is_object(value: Column) -> Column:
        return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()

    summary = F.col("summary")
    failures = F.when(F.try_variant_get(summary, "$.failures", "variant").isNotNull(), F.filter(
        F.try_variant_get(summary, "$.failures", "array<variant>"), is_object)).when(
        is_object(summary), F.array(summary))
    rows = a.select("id", "created_at", F.explode(F.transform(
        failures, lambda f: signature(_text(f, "$.internalMessage")))).alias("signature"))
    each = rows.groupBy("signature", "id").agg(F.count("*").alias("failures"), F.max("created_at").alias("created_at"))
    return each.groupBy("signature").agg(
        F.sum("failures").alias("failures"), F.count("*").alias("attempts"),
        F.min("created_at").alias("first_seen_at"), F.max("created_at").alias("last_seen_at"))


# --- connector releases -----------------------------------------------------------------------

def _version_order(version: Column) -> Column:
    """Sorts versions of dotted numbers group by group, of any length; missing groups are 0."""
    groups = F.split(F.regexp_replace(version, r"(\.0+)+\z", ""), r"\.")
    numbers = F.transform(groups, lambda g: F.ltrim(g, F.lit("0")))
    return F.transform(numbers, lambda g: F.struct(F.length(g).alias("digits"), g.alias("number")))


def connector_release_regressions(jobs: DataFrame) -> DataFrame:
    """How often the jobs of each connector release fail, against the next lower release.

    A finished job (newest versions, succeeded or failed) counts for its source's and its
    destination's image.  ``z_score`` measures the change of the failure rate in standard errors.
    Versions other than dotted numbers are not ordered.  Jobs are reduced to one row per release
    before any are compared.
    """
    j = latest_job_versions(jobs, "id", "status", "config").where("status in ('succeeded', 'failed')").select(
        "status", F.try_parse_json("config").alias("config"))
    images = F.array_distinct(F.array_compact(F.array(*[
        F.nullif(_text(F.col("config"), f"$.sync.{side}DockerImage"), F.lit("")) for side in ("source", "destination")])))
    tagged = r"(?s)\A(.*):([^:/]*)\z"
    name = F.col("name")
    each = j.select("status", F.explode(images).alias("name")).groupBy(
        F.when(name.rlike(tagged), F.regexp_extract(name, tagged, 1)).otherwise(name).alias("image"),
        F.when(name.rlike(tagged), F.regexp_extract(name, tagged, 2)).alias("version")).agg(
        F.count("*").alias("jobs"), F.count_if(F.col("status") == "failed").alias("failed_jobs"))
    each = each.withColumn("failure_rate", F.col("failed_jobs") / F.col("jobs")).withColumn(
        "ordered", F.coalesce(F.col("version").rlike(r"\A[0-9]+(\.[0-9]+)*\z"), F.lit(False)))
    below = Window.partitionBy("image", "ordered").orderBy(_version_order(F.col("version")), "version")
    before = F.when(F.col("ordered"), F.lag(F.struct("version", "jobs", "failed_jobs", "failure_rate")).over(below))
    each = each.withColumn("before", before).withColumn("rate_change", F.col("failure_rate") - F.col("before.failure_rate"))
    joint = (F.col("failed_jobs") + F.col("before.failed_jobs")) / (F.col("jobs") + F.col("before.jobs"))
    error = F.sqrt(joint * (1 - joint) * (1 / F.col("jobs") + 1 / F.col("before.jobs")))
    return each.select("image", "version", "jobs", "failed_jobs", "failure_rate", F.col("before.version").alias(
        "previous_version"), "rate_change", (F.col("rate_change") / F.nullif(error, F.lit(0.0))).alias("z_score"))
