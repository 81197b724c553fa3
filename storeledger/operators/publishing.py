"""Publishing the star schema to a serving store, with a read-back check.

A serving store replaces whole tables by name and reads them back. Two are
provided: a folder of Parquet tables, and a JDBC database (for example the
MySQL serving database), whose URL and connection properties the caller
supplies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import star
from storeledger.sources.files import write_parquet
from storeledger.sources.jdbc import read_jdbc, write_jdbc
from storeledger.sources.scratch import materialize

SERVING_TABLES = ("Retail_Data", "Cust_Dim", "Product_Dim", "Loc_Dim", "Time_Dim", "Fact_Trans")


class ParquetStore:
    """Serving tables as Parquet datasets under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, df: DataFrame) -> None:
        write_parquet(df, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")


class JdbcStore:
    """Serving tables in a database reached over JDBC (tables replaced on each write)."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str]):
        self.spark = spark
        self.url = url
        self.properties = properties

    def write(self, name: str, df: DataFrame) -> None:
        write_jdbc(df, self.url, name, self.properties)

    def read(self, name: str) -> DataFrame:
        return read_jdbc(self.spark, self.url, name, self.properties)


def serving_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The six serving tables: all cleaned rows, four dimensions and the fact."""
    return {
        "Retail_Data": clean,
        "Cust_Dim": star.customer_dim(clean),
        "Product_Dim": star.product_dim(clean),
        "Loc_Dim": star.location_dim(clean),
        "Time_Dim": star.time_dim(clean),
        "Fact_Trans": star.sales_fact(clean),
    }


def _hashes(df: DataFrame) -> tuple[Column, Column]:
    columns = [F.col(f"`{c}`") for c in df.columns]
    # Hashes pass over NULLs, so where these stand is hashed too.
    missing = [c.isNull() for c in columns]
    return F.xxhash64(*columns, *missing), F.xxhash64(F.lit(1), *missing, *columns)


def row_hashes(df: DataFrame) -> DataFrame:
    """Every row as two independent 64-bit hashes of its columns.

    They stand for the rows wherever whole tables are compared, so that 16
    bytes a row are shuffled. Equal rows (NULL equal to NULL) have equal
    hashes; that two different rows agree in all 128 bits is beyond chance.
    """
    first, second = _hashes(df)
    return df.select(first.alias("_hash"), second.alias("_check"))


def table_totals(df: DataFrame) -> list[Column]:
    """Aggregates that are equal for two tables with the same columns if these hold the same rows equally often.

    They are the number of rows and the sums of both :func:`row_hashes`. Sums
    don't depend on the order of rows, so no row is shuffled, and they can be
    observed while a table is written.
    """
    return [F.count(F.lit(1)).alias("rows"), *[F.sum(h.cast("decimal(20,0)")).alias(f"sum{i}") for i, h in enumerate(_hashes(df))]]


def publish_star(clean: DataFrame, store) -> DataFrame:
    """Write the six serving tables in turn, read each back and compare.

    Every table is replaced, so a rerun after a stop rewrites all six. Both
    versions are compared by their column names and types and their
    :func:`table_totals`. Returns one row per table: rows written (counted while
    writing), rows read back and whether the read-back equals what was written.
    """
    spark = clean.sparkSession
    rows = []
    for name, df in serving_tables(clean).items():
        written = Observation(f"written_{name}_{uuid.uuid4().hex}")
        store.write(name, df.observe(written, *table_totals(df)))
        back = store.read(name)
        sent, found = written.get, back.agg(*table_totals(back)).first().asDict()
        columns, stored = ([(f.name, f.dataType) for f in table.schema] for table in (df, back))
        rows.append((name, sent["rows"], found["rows"], columns == stored and sent == found))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, read_rows bigint, same_rows boolean"
    ).orderBy(F.array_position(F.array(*[F.lit(t) for t in SERVING_TABLES]), F.col("table_name")))


def row_changes(before: DataFrame, after: DataFrame) -> tuple[int, int, int, int]:
    """Rows of both versions of a table, and the rows left of each when equal rows cancel out one by one.

    Rows are equal when all columns are, NULL equal to NULL. Large tables are
    compared by their :func:`row_hashes`.
    """
    sides = before.withColumn("_change", F.lit(-1)).unionByName(after.withColumn("_change", F.lit(1)))
    rows = sides.groupBy(*[f"`{c}`" for c in before.columns]).agg(
        F.sum("_change").alias("_surplus"), F.count(F.lit(1)).alias("_rows"))
    new = (F.col("_rows") + F.col("_surplus")) / 2
    counts = rows.agg(F.sum(F.col("_rows") - new), F.sum(new), F.sum(F.greatest(-F.col("_surplus"), F.lit(0))),
                      F.sum(F.greatest("_surplus", F.lit(0))))
    return tuple(int(n or 0) for n in counts.first())


def replace_star(clean: DataFrame, store) -> DataFrame:
    """Replace the six serving tables in their store and report what changed in each.

    Replacing a table deletes the stored version, so the hashes of its rows are
    written down first and then compared with what the store returns afterwards.
    """
    rows = []
    for name, df in serving_tables(clean).items():
        before = materialize(row_hashes(store.read(name)), f"earlier-{name}")
        store.write(name, df)
        rows.append((name, *row_changes(before, row_hashes(store.read(name)))))
    return clean.sparkSession.createDataFrame(
        rows, "table_name string, old_rows bigint, new_rows bigint, removed_rows bigint, added_rows bigint")
