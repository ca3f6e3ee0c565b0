"""Reading raw tables by logical name with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synclens.sources.schemas import RAW_SCHEMAS


def table_path(location: str, name: str) -> str:
    """Physical path of a logical table stored as ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, name: str,
                physical_name: str | None = None) -> DataFrame:
    """Read one raw table with its declared schema.

    ``physical_name`` lets a logical table live under another file name.  The explicit
    schema means Parquet column pruning and filter push-down work from the first
    projection, and no job is spent inferring a schema.
    """
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(location, physical_name or name))

