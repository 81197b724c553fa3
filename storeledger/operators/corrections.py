"""Applying the correction feed (updates and deletes) to sales lines.

Two forms share one rule set:

* :func:`apply_changes` returns the lines with all changes applied. A line
  with any delete is removed; otherwise each of
  ``sales`` and ``postal_code`` takes the value of its latest update that sets
  it (latest = greatest ``changed_at``, then greatest ``change_id``).
* :class:`LineTable` keeps a stored Parquet line table current, batch after
  batch. The corrections in force of each row id are kept beside the lines,
  with the version (``changed_at``, ``change_id``) of the update that last set
  each field and a delete mark, so a change that was made earlier than one
  already applied never overrides it, and applying a batch twice changes
  nothing. Changes whose row id matches no line are set aside in a quarantine
  table.

Lines are written once and put together with their corrections when the table
is read, so a batch costs as much as its changes, not as much as the table.
Corrections are divided by a hash bucket of ``row_id``. A batch writes the
buckets its changes touch once, as a new version beside the old one, and then
makes all of them current by appending a single file to the table's log. A
stop before that leaves every line as it was, and the batch can run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.columns import LINE_CORRECTIONS_SCHEMA, RAW_COLUMNS, RETAIL_LINES_SCHEMA
from storeledger.operators.matching import split_by_keys
from storeledger.sources.scratch import materialize, path_exists

CHANGE_TYPES = ("update", "delete")
_VERSION_TYPE = "struct<changed_at:timestamp_ntz,change_id:bigint>"
BUCKET = "_bucket"
WRITE = "_write"
SALES_VERSION = "_sales_version"
POSTAL_VERSION = "_postal_version"
DELETED = "_deleted"


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Repeated deliveries dropped; change type trimmed and lower-cased; unknown types ignored."""
    ct = F.lower(F.trim(F.col("change_type")))
    return (changes.dropDuplicates().withColumn("change_type", ct)
                   .where(F.col("change_type").isin(*CHANGE_TYPES)))


def _version() -> Column:
    return F.struct(F.col("changed_at").alias("changed_at"), F.col("change_id").alias("change_id"))


def summarize_changes(changes: DataFrame) -> DataFrame:
    """One row per row id: delete mark and the latest setting update of each field.

    This is a partial aggregate keyed by row id, so the shuffle carries at
    most one row per row id and task, however often a line is changed.
    """
    c = normalize_changes(changes)
    is_update = F.col("change_type") == "update"
    sets_sales = is_update & F.col("sales").isNotNull()
    sets_postal = is_update & F.col("postal_code").isNotNull()
    v = _version()
    return c.groupBy("row_id").agg(
        F.max(F.col("change_type") == "delete").alias("_delete"),
        F.max_by(F.col("sales"), F.when(sets_sales, v)).alias("_new_sales"),
        F.max(F.when(sets_sales, v)).alias("_new_sales_version"),
        F.max_by(F.col("postal_code"), F.when(sets_postal, v)).alias("_new_postal"),
        F.max(F.when(sets_postal, v)).alias("_new_postal_version"),
    )


def _with_corrections(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """The lines with the values of a summary of changes, the versions these have, and a delete mark.

    Only lines that may have changes are joined with them; the others are not shuffled.
    """
    def value(column: str, new: str, version: str) -> Column:
        return F.when(F.col(version).isNotNull(), F.col(new)).otherwise(F.col(column)).alias(column)

    corrected = {"sales": value("sales", "_new_sales", "_new_sales_version"),
                 "postal_code": value("postal_code", "_new_postal", "_new_postal_version")}
    changed, unchanged = split_by_keys(lines, "row_id", summary.select("row_id"))
    no_version = F.lit(None).cast(_VERSION_TYPE)
    return changed.join(summary, "row_id", "left").select(
        *[corrected.get(c, F.col(c)) for c in RAW_COLUMNS],
        F.col("_new_sales_version").alias(SALES_VERSION), F.col("_new_postal_version").alias(POSTAL_VERSION),
        F.coalesce("_delete", F.lit(False)).alias(DELETED),
    ).union(unchanged.select(*RAW_COLUMNS, no_version, no_version, F.lit(False)))


def apply_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The lines with every change applied; lines without changes are unchanged."""
    summary = materialize(summarize_changes(changes), "changes-in-force")
    return _with_corrections(lines, summary).where(~F.col(DELETED)).select(*RAW_COLUMNS)


def orphan_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct changes, as stored, whose row id matches no line."""
    known, _ = split_by_keys(lines.select("row_id"), "row_id", changes.select("row_id"))
    return changes.dropDuplicates().join(known, "row_id", "left_anti").select(*changes.columns)


SUMMARY_SCHEMA = (f"row_id bigint, _delete boolean, _new_sales double, _new_sales_version {_VERSION_TYPE}, "
                  f"_new_postal int, _new_postal_version {_VERSION_TYPE}")
LOG_SCHEMA = f"{BUCKET} int, {WRITE} string, serial bigint, buckets int"


class LineTable:
    """A stored Parquet line table that correction batches keep current.

    ``buckets`` is the number of parts the corrections of a new table get; a
    batch rewrites the parts its row ids fall in, so choose it to keep a part
    at some hundred megabytes. The table keeps the number it was created with.
    Earlier versions of rewritten parts stay in the folder. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str, buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.quarantine_path = quarantine_path.rstrip("/")
        self.buckets = buckets

    def _log(self) -> DataFrame:
        """Which write became current when: of the lines, without a bucket, or of a bucket of corrections."""
        path = f"{self.path}/log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def _make_current(self, buckets: DataFrame, write: str) -> None:
        """The final step of a change: one file that names the new version of all its buckets."""
        serial = self._log().agg(F.coalesce(F.max("serial"), F.lit(0)) + 1).first()[0]
        (buckets.select(F.col(BUCKET).cast("int").alias(BUCKET), F.lit(write).alias(WRITE),
                        F.lit(serial).cast("bigint").alias("serial"), F.lit(self.buckets).alias("buckets"))
                .coalesce(1).write.mode("append").parquet(f"{self.path}/log"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("row_id"), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def create(self, lines: DataFrame) -> None:
        """Replace the table with ``lines`` (the 18 line columns), with no changes applied."""
        write = uuid.uuid4().hex
        lines.select(*RAW_COLUMNS).write.parquet(f"{self.path}/lines/{write}")
        self._make_current(self.spark.range(1).select(F.lit(None).alias(BUCKET)), write)

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        """The lines as created, and the corrections in force, at most one row per row id."""
        log = self._log()
        write, created, self.buckets = log.where(F.col(BUCKET).isNull()).agg(
            F.max_by(WRITE, "serial"), F.max("serial"), F.max_by("buckets", "serial")).first()
        lines = self.spark.read.schema(RETAIL_LINES_SCHEMA).parquet(f"{self.path}/lines/{write}")
        if not path_exists(self.spark, f"{self.path}/corrections"):
            return lines, self.spark.createDataFrame([], f"{SUMMARY_SCHEMA}, {BUCKET} int")
        current = (log.where(F.col(BUCKET).isNotNull() & (F.col("serial") > created)).groupBy(BUCKET)
                      .agg(F.max_by(WRITE, "serial").alias(WRITE)))
        stored = self.spark.read.schema(f"{SUMMARY_SCHEMA}, {WRITE} string, {BUCKET} int").parquet(f"{self.path}/corrections")
        # One row per bucket: small enough to broadcast, and it prunes the scan to current versions.
        return lines, stored.join(F.broadcast(current), [WRITE, BUCKET], "left_semi").drop(WRITE)

    def stored(self) -> DataFrame:
        """All lines with their corrections, deleted ones included, and the bookkeeping columns."""
        lines, corrections = self._parts()
        return _with_corrections(lines, corrections).select("*", self._bucket())

    def current(self) -> DataFrame:
        """The lines as they stand: deleted lines hidden, bookkeeping columns dropped."""
        return self.stored().where(~F.col(DELETED)).select(*RAW_COLUMNS)

    def quarantine(self) -> DataFrame:
        """All changes set aside so far (distinct), as delivered."""
        if not path_exists(self.spark, self.quarantine_path):
            return self.spark.createDataFrame([], LINE_CORRECTIONS_SCHEMA)
        set_aside = self.spark.read.schema(LINE_CORRECTIONS_SCHEMA).parquet(self.quarantine_path)
        return set_aside.drop("_batch").dropDuplicates()

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one batch of changes; rerunning the same batch id is harmless."""
        lines, corrections = self._parts()
        raw = materialize(changes.select(*LINE_CORRECTIONS_SCHEMA.fieldNames()), "changes")
        if raw.isEmpty():
            return
        (orphan_changes(lines, raw).withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_batch").parquet(self.quarantine_path))
        touched = raw.select(self._bucket()).distinct()
        earlier = corrections.join(F.broadcast(touched), BUCKET, "left_semi").drop(BUCKET)
        write = uuid.uuid4().hex
        (_latest(earlier.unionByName(summarize_changes(raw))).select("*", F.lit(write).alias(WRITE), self._bucket())
            .repartition(BUCKET).write.mode("append").partitionBy(WRITE, BUCKET).parquet(f"{self.path}/corrections"))
        self._make_current(touched, write)


def _latest(summaries: DataFrame) -> DataFrame:
    """Several summaries of changes as one: the latest setting of each field, and any delete."""
    return summaries.groupBy("row_id").agg(
        F.max("_delete").alias("_delete"),
        F.max_by("_new_sales", "_new_sales_version").alias("_new_sales"),
        F.max("_new_sales_version").alias("_new_sales_version"),
        F.max_by("_new_postal", "_new_postal_version").alias("_new_postal"),
        F.max("_new_postal_version").alias("_new_postal_version"))
