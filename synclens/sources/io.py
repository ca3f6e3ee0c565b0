"""Writing, replacing, exporting, importing and replicating tables.

Tables are Parquet folders addressed by path, or catalog tables addressed by name.  Jobs
that rebuild a table write a complete new folder and never write over a table they read,
so a stopped run leaves the previous table whole and a re-run replaces it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from synclens.session import new_location


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def read_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target) if _is_path(target) else spark.read.table(target)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so that what follows starts from the
    written rows, also after an executor is lost."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame | None, target: str, spark: SparkSession | None = None) -> None:
    """Replace ``target`` with ``df``, content and schema.  ``None`` is a no-op; any other
    non-frame value is refused before anything is written.  No index column is added."""
    if df is None:
        return
    if not isinstance(df, DataFrame):
        raise ValueError(f"expected a DataFrame or None, got {type(df).__name__}")
    writer = df.write.mode("overwrite")
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.option("overwriteSchema", "true").saveAsTable(target)


# CSV options that make an export read back exactly: a header row, a NULL marker distinct
# from the empty string, RFC 4180 quoting (quotes doubled), blanks kept, records that span
# lines, and timestamps to the microsecond.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


# Text that is the NULL marker followed by zero or more underscores.  On export such text
# gets one more underscore and on import loses one, so a stored value equal to the marker
# survives and only the bare marker reads as NULL.
_MARKED = r"\A\\N_*\z"
_ESCAPED = r"\A\\N_+\z"


def _map_text(df: DataFrame, pattern: str, change) -> DataFrame:
    cols = [F.when(F.col(f.name).rlike(pattern), change(F.col(f.name)))
            .otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Snapshot a table, JSON text included, as a CSV folder."""
    escaped = _map_text(df, _MARKED, lambda c: F.concat(c, F.lit("_")))
    escaped.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def import_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a CSV snapshot with a declared schema; a malformed record fails the read."""
    read_opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("quoteAll", "emptyValue")}
    raw = (spark.read.schema(schema).options(**read_opts).option("emptyValue", "")
           .option("mode", "FAILFAST").csv(path))
    return _map_text(raw, _ESCAPED, lambda c: F.substring(c, F.lit(1), F.length(c) - 1))


def replicate(spark: SparkSession, tables: Mapping[str, DataFrame], destination: str,
              prefix: str = "raw_") -> DataFrame:
    """Copy each named frame to ``destination/<prefix><name>``, replacing what was there.

    Returns one row per table with the rows found in the written copy; the counts are
    aggregates over the copies, computed by Spark when the report is read.
    """
    reports = []
    for name, df in tables.items():
        target = f"{destination.rstrip('/')}/{prefix}{name}"
        replace_table(df, target)
        copy = spark.read.parquet(target)
        reports.append(copy.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source_table"), F.lit(f"{prefix}{name}").alias("target_table"),
            "row_count"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def write_partitioned(df: DataFrame, path: str, by: str = "dt",
                      cluster: Sequence[str] = ()) -> None:
    """Write ``df`` laid out in one folder per value of ``by`` (NULL in its own folder),
    rows sorted by ``cluster`` inside each file.

    The ``rebalance`` hint shuffles rows by ``by`` and lets adaptive execution split a
    large value over several tasks and merge small ones, so neither a hot day nor a long
    tail of small days turns into one huge task or many tiny files.
    """
    laid = df.hint("rebalance", by).sortWithinPartitions(by, *cluster)
    # Static: a replaced table keeps no folder of its old contents.
    (laid.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(by)
     .parquet(path))


class SchemaDriftError(ValueError):
    """A batch's columns differ from its target's."""


def schema_signature(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def append_checked(spark: SparkSession, df: DataFrame, target: str,
                   full_refresh: bool = False) -> None:
    """Append ``df`` to the table at ``target`` only when its column names, order and types
    equal the target's; with ``full_refresh`` replace the target by ``df`` and its schema.

    The schemas are compared before anything is written, so drift fails without writing.
    """
    if full_refresh:
        replace_table(df, target)
        return
    current = read_table(spark, target)
    if schema_signature(current.schema) != schema_signature(df.schema):
        raise SchemaDriftError(
            f"columns {schema_signature(df.schema)} differ from target "
            f"{schema_signature(current.schema)}")
    if _is_path(target):
        df.write.mode("append").parquet(target)
    else:
        df.write.mode("append").insertInto(target)


def refresh_recent(spark: SparkSession, fresh: DataFrame, current: DataFrame, target: str,
                   by: str = "dt", days: int = 4, cluster: Sequence[str] = ()) -> Column:
    """Write to ``target`` the partitions of ``current`` before the refresh window and the
    rows of ``fresh`` inside it.

    The window starts at the greatest ``by`` of ``fresh`` minus ``days``; days inside it
    that ``fresh`` no longer has disappear, days before it keep their old rows, and so do rows
    without a day.  Without any day in ``fresh`` the whole table stays.  The start is a scalar
    subquery of the same plan.  ``target`` must be a new folder: the table
    being read is never written over.  Returns the window start as a Column.
    """
    cutoff = F.date_sub(fresh.select(F.max(by)).scalar(), days)
    kept = current.where(F.coalesce(F.col(by) < cutoff, F.lit(True)))
    recent = fresh.where(F.col(by) >= cutoff)
    write_partitioned(kept.unionByName(recent), target, by, cluster)
    return cutoff


def overwrite_recent_partitions(spark: SparkSession, fresh: DataFrame, target: str,
                                by: str = "dt", days: int = 4,
                                cluster: Sequence[str] = ()) -> list:
    """In place: replace the day folders of ``target`` inside the refresh window (from the
    greatest ``by`` of ``fresh`` minus ``days``) with the rows of ``fresh``, by dynamic
    partition overwrite; folders before the window are not touched.

    Days inside the window that ``fresh`` no longer has cannot be emptied by a write; they
    are returned (a list bounded by the window's days) for the caller to drop with its
    table format, because this library removes no folder it did not make in the same run.
    ``refresh_recent`` gives the exact result in a new folder instead.
    """
    cutoff = fresh.select(F.date_sub(F.max(by), days)).first()[0]
    if cutoff is None:
        return []
    recent = fresh.where(F.col(by) >= F.lit(cutoff))
    present = {r[0] for r in recent.select(by).distinct().collect()}
    existing = spark.read.parquet(target).where(F.col(by) >= F.lit(cutoff))
    emptied = sorted(r[0] for r in existing.select(by).distinct().collect()
                     if r[0] not in present)
    (recent.hint("rebalance", by).sortWithinPartitions(by, *cluster).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(target))
    return emptied
