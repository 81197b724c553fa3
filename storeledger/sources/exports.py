"""Reading CSV export files from a drop folder as export lines.

Each file is read whole (``wholetext``), split on ``\\n`` into physical lines
with their 1-based position, and tagged with its path and modification time,
giving the export-line shape (``line_id``, ``file_name``, ``line_number``,
``landed_at``, ``text``) that :mod:`storeledger.operators.exports` parses.
A trailing ``\\r`` stays on its line, as the parser expects. The same reader
works on a stream of files landing in the folder.

Files are read whole, one per task, so a single export file must fit in a
task's memory (exports of about a week of lines do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_lines(files: DataFrame) -> DataFrame:
    with_meta = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value"))
    lines = with_meta.select("file_name", "landed_at",
                             F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "text"))
    return lines.select(
        F.xxhash64("file_name", "pos").alias("line_id"),
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_number"),
        "landed_at", "text")


def read_export_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Export lines of every CSV file under ``folder`` (searched recursively)."""
    files = (spark.read.format("text").option("wholetext", True)
                  .option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
                  .load(folder))
    return _as_lines(files)


def export_file_stream(spark: SparkSession, folder: str, pattern: str = "*.csv",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines of CSV files as they land in ``folder``, as a stream."""
    reader = (spark.readStream.format("text").option("wholetext", True)
                   .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_lines(reader.load(folder))
