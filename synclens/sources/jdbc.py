"""Parallel reads of whole relational tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def table_of(asset_key: str | Sequence[str]) -> str:
    """The table named by the last part of an asset key (``["public", "stargazers"]``,
    ``"public/stargazers"`` or ``"public.stargazers"``)."""
    if isinstance(asset_key, str):
        asset_key = asset_key.replace(".", "/").split("/")
    return list(asset_key)[-1]


def read_jdbc(spark: SparkSession, url: str, asset_key: str | Sequence[str],
              partition_column: str | None = None, num_partitions: int = 64,
              properties: Mapping[str, str] | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read the whole table named by ``asset_key``.

    With ``partition_column`` (a numeric, date or timestamp column) the table is read by
    ``num_partitions`` tasks over equal ranges between the column's smallest and greatest
    values, which one small bounds query finds first; rows outside or NULL in the column
    are still read, by the first and last ranges.  Without it the read is one task.
    """
    table = table_of(asset_key)
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(select min({partition_column}) as lo, max({partition_column}) as hi "
             f"from {table}) bounds", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    # As text the bounds may be numbers, dates or timestamps.
    return (spark.read.format("jdbc").options(**props).option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column).option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"])).option("numPartitions", num_partitions).load())
