"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, landing: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing``, read with a declared schema, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def batch_of(path: str) -> int:
    """The batch id that a snapshot's folder or file is named by."""
    return int(path.rsplit("/batch_id=", 1)[1].split("/")[0])


def newest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The folder of the newest snapshot ``batch_id=N`` under ``root``, or None.

    With ``before`` only batches ahead of that one count, so a batch that is run again after
    a failure does not see what it wrote itself.
    """
    written = read_if_written(spark, root)
    if written is None:
        return None
    # Told by the files, since a snapshot may have no rows.
    batches = {batch_of(f) for f in written.inputFiles()}
    last = max((b for b in batches if before is None or b < before), default=None)
    return None if last is None else f"{root}/batch_id={last}"


def run_available(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process every file available now in micro-batches with ``handler(batch, batch_id)``
    and stop.  Offsets are logged in ``checkpoint`` before a batch runs, so a restarted
    query re-runs an unfinished batch with the same id and files; handlers write each
    batch's output to a folder named by its id with overwrite, which makes the re-run
    replace rather than add.  With ``mode`` "update" an aggregated stream hands over the keys
    that changed."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
