"""Working tables in the cluster's shared checkpoint folder.

Jobs that reuse an expensive intermediate (a deduplicated table read by several
statistics, a customer table a model iterates over) write it once as Parquet
under ``spark.checkpoint.dir`` and read it back. That cuts the lineage, lets
later passes prune columns and push filters into the scan, and survives the
loss of executors, unlike a cache or a local checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Working tables made by this process, per Spark application.
_MADE: dict[str, list[str]] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; an error if none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "storeledger needs a shared folder for working tables: "
            "set spark.checkpoint.dir (or call sparkContext.setCheckpointDir)"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path for a working table of this run."""
    path = f"{shared_dir(spark)}/storeledger/{label}-{uuid.uuid4().hex}"
    _MADE.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def materialize(df: DataFrame, label: str, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return it read back.

    ``rows_per_file`` limits the rows of a file. A task that reads very large
    rows then holds only those of one file at a time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)
    return spark.read.parquet(path)


def drop_working_tables(spark: SparkSession) -> int:
    """Delete the working tables this process made for this application; returns how many.

    Only paths handed out by :func:`scratch_path` in this run are removed, and
    only once no DataFrame still reading them is needed.
    """
    made = _MADE.pop(spark.sparkContext.applicationId, [])
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for p in made:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
