"""JDBC sink and source for the serving database.

The caller supplies the URL and connection properties (user, password,
driver class). Reads of large tables should pass a numeric partition column
with bounds so that the table is read by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Replace ``table`` in the database with the rows of ``df``."""
    out = df if num_partitions is None else df.coalesce(num_partitions)
    (out.write.option("batchsize", batch_size)
        .jdbc(url=url, table=table, mode="overwrite", properties=properties))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``table`` back; optionally split into ranges of ``partition_column``."""
    if partition_column is not None:
        return spark.read.jdbc(url=url, table=table, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url=url, table=table, properties=properties)
