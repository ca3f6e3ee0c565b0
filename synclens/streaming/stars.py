"""Streaming star loading and streaming star growth.

``ingest_star_stream`` runs the star load over landed record files as they arrive.  The
cursors are fixed when the stream first starts (written next to its checkpoint and read
back on every restart), so what a micro-batch takes does not depend on the batches before it.
The history is its newest full snapshot together with the recent stars, those loaded since.  Each
micro-batch is merged into the recent stars by the same grouped ``max`` as the batch load, so its
cost does not depend on how long the history is.  Once all files are processed, the recent
stars are merged into a new full snapshot.  Both are named by the batch id.  A stream that stops
leaves every finished batch: ``star_history`` reads the history as it is then, and the next start
goes on from it.  Replayed files and re-run batches change nothing.

``star_growth_stream`` keeps monthly star counts per repository from stars arriving in any
order: each micro-batch is reduced to counts per (repository, month), joined first to the
user multiplicity table so that each user row multiplies its stars as in ``star_growth``,
and added to the totals the previous batch wrote, giving a new totals snapshot named by
the batch id; the growth table is rebuilt from it.  The totals have one row per
repository and month, small next to the stars, so each batch costs the same however
many came before, and a late star updates its month and every later cumulative value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclens.functions.expressions import month_of
from synclens.plans import ingest
from synclens.plans.stars import GROWTH_COLUMNS, growth_from_counts, user_multiplicity
from synclens.sources.io import replace_table, written
from synclens.sources.schemas import RAW_SCHEMAS
from synclens.streaming.common import (batch_of, file_stream, newest_snapshot, read_if_written,
                                       run_available)


def _unmerged(spark: SparkSession, root: str) -> str | None:
    """The folder of the recent stars that no full snapshot has yet, or None.

    A full snapshot counts only once the recent stars of its batch are emptied, so one that was
    stopped while it was written is written again.
    """
    recent, full = (newest_snapshot(spark, f"{root}/{t}") for t in ("recent_stars", "stargazers"))
    if recent is None or batch_of(recent) < batch_of(full) or spark.read.parquet(recent).isEmpty():
        return None
    return recent


def star_history(spark: SparkSession, target: str) -> DataFrame:
    """The history under ``target`` with every finished batch, also after a stream that stopped early."""
    root = target.rstrip("/")
    recent = _unmerged(spark, root)
    full = newest_snapshot(spark, f"{root}/stargazers", None if recent is None else batch_of(recent))
    history = spark.read.parquet(full)
    return history if recent is None else ingest.merge_into(history, spark.read.parquet(recent))


def _merge_recent(spark: SparkSession, root: str) -> None:
    """Write the history as a new full snapshot, if there are recent stars, and empty these."""
    recent = _unmerged(spark, root)
    if recent is not None:
        full = f"{root}/stargazers/batch_id={batch_of(recent)}"
        star_history(spark, root).write.mode("overwrite").parquet(full)
        spark.read.parquet(full).limit(0).write.mode("overwrite").parquet(recent)


def ingest_star_stream(spark: SparkSession, landing: str, history: DataFrame,
                       repositories: DataFrame | None, target: str,
                       start: str = ingest.START, files_per_batch: int | None = None) -> str:
    """Load every landed record file available in ``landing`` and return the path of the
    newest history snapshot under ``target``.  ``history`` is read at the first start only."""
    root = target.rstrip("/")
    cursors_path = f"{root}/cursors"
    if read_if_written(spark, cursors_path) is None:
        ingest.repository_cursors(history).write.mode("overwrite").parquet(cursors_path)
    cursors = spark.read.parquet(cursors_path)
    listed = None
    if repositories is not None:
        listed_path = f"{root}/repositories"
        if read_if_written(spark, listed_path) is None:
            repositories.select("repository").distinct().write.mode("overwrite") \
                .parquet(listed_path)
        listed = spark.read.parquet(listed_path)

    snapshots, recent, quarantine = (f"{root}/{t}" for t in ("stargazers", "recent_stars", "star_quarantine"))
    if newest_snapshot(spark, snapshots) is None:
        # The history as it was before the first batch, one row per star.
        ingest.append_dedup(history, history.limit(0)).write.mode("overwrite").parquet(
            f"{snapshots}/batch_id=-1")
    # What a run that stopped early has left.
    _merge_recent(spark, root)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Written once, so that the payloads are parsed for both tables together.
        landed = written(ingest.parse_star_records(batch).drop("user"), "landed")
        bad = ingest.star_quarantine(landed)
        known = read_if_written(spark, quarantine)
        if known is not None:
            known = known.where(F.col("batch_id") < batch_id).select(F.col("record_id").alias("_known"))
            bad = bad.join(known, F.col("record_id").eqNullSafe(F.col("_known")), "left_anti")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        taken_path = f"{root}/taken/batch_id={batch_id}"
        taken = ingest.cursor_increment(ingest.valid_stars(landed), cursors, start, listed)
        taken.select("record_id", "repository", "user_id", "starred_at").write \
            .mode("overwrite").parquet(taken_path)
        taken = spark.read.parquet(taken_path)
        previous = newest_snapshot(spark, recent, batch_id)
        merged = ingest.append_dedup(taken, taken.limit(0)) if previous is None else ingest.merge_into(
            spark.read.parquet(previous), taken)
        merged.write.mode("overwrite").parquet(f"{recent}/batch_id={batch_id}")

    stream = file_stream(spark, landing, RAW_SCHEMAS["star_records"], files_per_batch)
    run_available(stream, load_batch, f"{root}/checkpoint")
    _merge_recent(spark, root)
    return newest_snapshot(spark, snapshots)


def star_growth_stream(spark: SparkSession, landing: str, users: DataFrame, target: str,
                       files_per_batch: int | None = None) -> str:
    """Keep ``star_growth`` current over star files arriving in ``landing``; returns the
    path of the growth table, which is rewritten after every micro-batch."""
    root = target.rstrip("/")
    mult_path = f"{root}/user_multiplicity"
    if read_if_written(spark, mult_path) is None:
        # Only ids listed more than once change a count, which keeps the joined side small.
        user_multiplicity(users).where(F.col("_mult") > 1).write.mode("overwrite").parquet(mult_path)
    mult = spark.read.parquet(mult_path)
    growth_path = f"{root}/star_growth"

    totals_root = f"{root}/monthly_totals"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("repository", "user_id",
                            month_of("starred_at").alias("starred_at_month")) \
            .join(mult, F.col("user_id") == mult["_uid"], "left")
        monthly = rows.groupBy("repository", "starred_at_month").agg(
            F.sum(F.coalesce("_mult", F.lit(1))).cast("bigint").alias("sum_stars"))
        previous = newest_snapshot(spark, totals_root, batch_id)
        if previous is not None:
            monthly = monthly.unionByName(spark.read.parquet(previous))
        totals = monthly.groupBy("repository", "starred_at_month").agg(
            F.sum("sum_stars").cast("bigint").alias("sum_stars"))
        path = f"{totals_root}/batch_id={batch_id}"
        totals.write.mode("overwrite").parquet(path)
        replace_table(growth_from_counts(spark.read.parquet(path)).select(*GROWTH_COLUMNS),
                      growth_path)

    stream = file_stream(spark, landing, RAW_SCHEMAS["stargazers"], files_per_batch)
    run_available(stream, count_batch, f"{root}/checkpoint")
    return growth_path
