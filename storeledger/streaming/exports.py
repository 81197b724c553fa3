"""Streaming ingestion of landed CSV export lines.

The source is the landing folder of export lines (one Parquet file per
landed export file, with ``line_id``, ``file_name``, ``line_number``,
``landed_at`` and ``text``), read as a file stream with a declared schema.
Two streaming jobs are provided:

* :func:`start_export_ingest` keeps a table of distinct sales records and,
  optionally, running month totals. Each micro-batch is parsed, its
  malformed lines set aside, its records reduced to one row per distinct
  record with the earliest landing time, compared with the records already
  stored (on all 18 columns, NULL equal to NULL, NaN equal to NaN; earlier
  batches are probed on a record-hash column first, so a batch reads one
  narrow column of the history, not all of it) and only new ones appended. Every write of batch ``N`` goes to partitions
  ``_batch=N`` replaced by dynamic overwrite, so a batch replayed after a
  restart rewrites exactly what it wrote before: nothing is lost or doubled.
* The same stream can close sales weeks: a week's total stops changing
  ``CLOSED_AFTER_DAYS`` after its Monday, and records that land later are set
  aside in a table of their own.
* :func:`start_late_line_counts` counts, per landing day, lines whose order
  date lies well before their landing, as a streaming aggregate, and
  :func:`start_late_line_flags` writes each such line to a file sink.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storeledger.functions.columns import EXPORT_LINES_SCHEMA, RAW_COLUMNS, RETAIL_LINES_SCHEMA
from storeledger.functions.dates import strict_date
from storeledger.functions.money import amount_that_fits, joined_total, too_large_amount
from storeledger.operators.exports import classify_lines, typed_fields
from storeledger.sources.exports import export_file_stream
from storeledger.sources.scratch import path_exists

BATCH = "_batch"
KEY = "_record_key"
CLOSED_AFTER_DAYS = 21


def export_line_stream(spark: SparkSession, landing_path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of export lines, with the declared schema."""
    reader = spark.readStream.schema(EXPORT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


RECORDS_SCHEMA = T.StructType(list(RETAIL_LINES_SCHEMA.fields)
                              + [T.StructField("first_landed_at", T.TimestampNTZType(), True)])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True), T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.IntegerType(), True), T.StructField("reason", T.StringType(), True),
    T.StructField("text", T.StringType(), True), T.StructField("landed_at", T.TimestampNTZType(), True)])
MONTHS_SCHEMA = T.StructType([
    T.StructField("Year", T.IntegerType(), True), T.StructField("Month", T.IntegerType(), True),
    T.StructField("lines", T.LongType(), True), T.StructField("total", T.DecimalType(38, 4), True),
    T.StructField("large", T.DoubleType(), True)])
WEEKS_SCHEMA = T.StructType([
    T.StructField("week_start", T.DateType(), True), T.StructField("lines", T.LongType(), True),
    T.StructField("late_lines", T.LongType(), True), T.StructField("total", T.DecimalType(38, 4), True),
    T.StructField("large", T.DoubleType(), True)])
LATE_SCHEMA = T.StructType([
    T.StructField("landing_day", T.DateType(), True), T.StructField("lines", T.LongType(), True),
    T.StructField("late_lines", T.LongType(), True), T.StructField("undated_lines", T.LongType(), True),
    T.StructField("max_delay_days", T.IntegerType(), True)])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What all batches so far wrote to ``path``, with the batch number.

    The schema is declared, since batches that had nothing to write leave no
    file to infer one from. Before the first batch the table is empty.
    """
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType(), True)])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def _same_record(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in RAW_COLUMNS])


def record_key():
    """64-bit hash of a record (``-0.0`` folded into ``0.0``), a pre-filter for equality.

    Equal records always share a key; different records rarely do, and such a
    collision only sends them to the exact comparison.
    """
    cols = [F.col(c) + F.lit(0.0) if c == "sales" else F.col(c) for c in RAW_COLUMNS]
    return F.xxhash64(*cols)


class ExportIngest:
    """Per-batch logic of the export ingestion stream (usable on static batches too)."""

    def __init__(self, spark: SparkSession, table_path: str, quarantine_path: str,
                 monthly_path: str | None = None, weekly_path: str | None = None,
                 late_path: str | None = None):
        self.spark = spark
        self.weekly_path = weekly_path
        self.late_path = late_path
        self.table_path = table_path
        self.quarantine_path = quarantine_path
        self.monthly_path = monthly_path

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = classify_lines(batch).persist()
        held = [lines]
        try:
            malformed = lines.where(F.col("_kind") == "malformed").select(
                "line_id", "file_name", "line_number", F.col("_reason").alias("reason"), "text",
                "landed_at")
            _write_batch(malformed, self.quarantine_path, batch_id)
            records = (lines.where(F.col("_kind") == "data")
                            .select(*typed_fields(), "landed_at")
                            .groupBy(*RAW_COLUMNS)
                            .agg(F.min("landed_at").alias("first_landed_at"))
                            .withColumn(KEY, record_key()))
            schema = T.StructType([*RECORDS_SCHEMA.fields, T.StructField(KEY, T.LongType(), True)])
            stored = read_batches(self.spark, self.table_path, schema)
            _write_batch(self._not_seen_before(records.persist(), stored, batch_id, held), self.table_path, batch_id)
            written = read_batches(self.spark, self.table_path, schema).where(F.col(BATCH) == batch_id)
            if self.monthly_path:
                self._update_months(written, batch_id)
            if self.weekly_path and self.late_path:
                self._update_weeks(written.drop(BATCH, KEY), batch_id)
        finally:
            for df in held:
                df.unpersist()

    @staticmethod
    def _not_seen_before(records: DataFrame, stored: DataFrame, batch_id: int,
                         held: list[DataFrame]) -> DataFrame:
        """Records of this batch absent from earlier batches (exact, NULL = NULL, NaN = NaN).

        Earlier batches are first probed on the key column alone, a narrow
        columnar scan; only records whose key was seen before are compared
        field by field with the earlier rows carrying that key.
        """
        earlier = stored.where(F.col(BATCH) < batch_id)
        seen = (earlier.select(KEY).join(records.select(KEY), KEY, "left_semi")
                       .distinct().persist())
        held += [records, seen]
        fresh = records.join(seen, KEY, "left_anti")
        if seen.isEmpty():
            return fresh
        again = records.join(seen, KEY, "left_semi")
        prior = earlier.join(seen, KEY, "left_semi").select(*RAW_COLUMNS)
        return fresh.unionByName(again.join(prior, _same_record(again, prior), "left_anti"))

    def _update_weeks(self, new: DataFrame, batch_id: int) -> None:
        """Set late records aside, and write what the others add to their weeks."""
        week = F.trunc(strict_date("order_date"), "week")
        closed = F.col("first_landed_at") >= F.date_add("week_start", CLOSED_AFTER_DAYS).cast("timestamp_ntz")
        dated = (new.where(F.col("sales").isNotNull() & ~F.isnan("sales")).withColumn("week_start", week)
                    .where(F.col("week_start").isNotNull()).withColumn("late", closed))
        _write_batch(dated.where("late").drop("late"), self.late_path, batch_id)
        in_time = dated.withColumn("sales", F.when(~F.col("late"), F.col("sales")))
        _write_batch(in_time.groupBy("week_start").agg(
            F.count_if(~F.col("late")).alias("lines"), F.count_if("late").alias("late_lines"),
            F.sum(amount_that_fits("sales")).cast("decimal(38,4)").alias("total"),
            F.sum(too_large_amount("sales")).alias("large")), self.weekly_path, batch_id)

    def _update_months(self, new: DataFrame, batch_id: int) -> None:
        d = strict_date("order_date")
        s = F.col("sales")
        delta = (new.where(d.isNotNull() & s.isNotNull() & ~F.isnan(s))
                    .groupBy(F.year(d).alias("Year"), F.month(d).alias("Month"))
                    .agg(F.count(F.lit(1)).alias("lines"),
                         F.sum(amount_that_fits("sales")).cast("decimal(38,4)").alias("total"),
                         F.sum(too_large_amount("sales")).alias("large")))
        previous = read_batches(self.spark, self.monthly_path, MONTHS_SCHEMA)
        last = previous.where(F.col(BATCH) < batch_id).agg(F.max(BATCH)).first()[0]
        if last is not None:
            before = previous.where(F.col(BATCH) == last).drop(BATCH)
            delta = (before.unionByName(delta).groupBy("Year", "Month")
                           .agg(F.sum("lines").alias("lines"),
                                F.sum("total").cast("decimal(38,4)").alias("total"),
                                F.sum("large").alias("large")))
        _write_batch(delta, self.monthly_path, batch_id)


def start_export_ingest(spark: SparkSession, landing_path: str, table_path: str,
                        quarantine_path: str, checkpoint_path: str,
                        monthly_path: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None,
                        csv_files: bool = False, weekly_path: str | None = None,
                        late_path: str | None = None) -> StreamingQuery:
    """Start (or resume from ``checkpoint_path``) the export ingestion stream.

    ``landing_path`` holds landed export lines as Parquet, or, with
    ``csv_files=True``, the CSV export files themselves (their modification
    time is the landing time). ``weekly_path`` and ``late_path`` together
    switch on the closing of weeks.
    """
    job = ExportIngest(spark, table_path, quarantine_path, monthly_path, weekly_path, late_path)
    if csv_files:
        stream = export_file_stream(spark, landing_path, max_files_per_trigger=max_files_per_trigger)
    else:
        stream = export_line_stream(spark, landing_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(job.process)
                    .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, trigger).start()


def ingested_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The distinct records ingested so far, with their first landing time."""
    return read_batches(spark, table_path, RECORDS_SCHEMA).drop(BATCH)


def quarantined_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The malformed lines set aside so far, with the reason."""
    return read_batches(spark, quarantine_path, QUARANTINE_SCHEMA).drop(BATCH)


def running_month_totals(spark: SparkSession, monthly_path: str) -> DataFrame:
    """Month totals as of the latest completed batch."""
    return latest_version(spark, monthly_path, MONTHS_SCHEMA).select(
        "Year", "Month", "lines", joined_total(F.col("total"), F.col("large")).alias("Total_Sales"))


def weekly_closing(spark: SparkSession, weekly_path: str) -> DataFrame:
    """Per week, from Monday on: lines and sales that landed before it closed, and the lines that came too late."""
    weeks = read_batches(spark, weekly_path, WEEKS_SCHEMA).groupBy("week_start").agg(
        F.sum("lines").alias("lines"), F.sum("total").alias("total"), F.sum("large").alias("large"),
        F.sum("late_lines").alias("late_lines"))
    return weeks.select("week_start", "lines",
                        F.coalesce(joined_total(F.col("total"), F.col("large")), F.lit(0.0)).alias("Total_Sales"),
                        "late_lines").orderBy("week_start")


def late_records(spark: SparkSession, late_path: str) -> DataFrame:
    """The records set aside so far because their week had closed."""
    week = T.StructField("week_start", T.DateType(), True)
    return read_batches(spark, late_path, T.StructType([*RECORDS_SCHEMA.fields, week])).drop(BATCH)


def late_line_counts(lines: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per landing day: well-formed lines, and those landing over ``late_after_days`` after their order date.

    Works on a stream or on a static DataFrame of export lines alike. The
    result has one row per landing day, so a streaming run keeps it whole
    (complete output mode) with state bounded by the calendar, not the data.
    Re-delivered files count again on the day they land.
    """
    c = classify_lines(lines).where(F.col("_kind") == "data")
    d = strict_date(F.element_at(F.col("_fields"), 3))
    day = F.to_date(F.col("landed_at"))
    flagged = c.select(day.alias("landing_day"), F.datediff(day, d).alias("delay_days"))
    return (flagged.groupBy("landing_day")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count_if(F.col("delay_days") > late_after_days).alias("late_lines"),
                        F.count_if(F.col("delay_days").isNull()).alias("undated_lines"),
                        F.max("delay_days").alias("max_delay_days")))


def start_late_line_counts(spark: SparkSession, landing_path: str, output_path: str,
                           checkpoint_path: str, late_after_days: int = 14,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start (or resume) the late-line counting stream.

    The aggregate is small (one row per landing day), so every batch writes
    the complete result as version ``_batch=N``; readers take the latest.
    """
    counts = late_line_counts(export_line_stream(spark, landing_path), late_after_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, output_path, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
                    .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, trigger).start()


def late_lines(lines: DataFrame, late_after_days: int = 14) -> DataFrame:
    """The well-formed lines that land more than ``late_after_days`` after their order date."""
    c = classify_lines(lines).where(F.col("_kind") == "data")
    order_text = F.element_at(F.col("_fields"), 3)
    delay = F.datediff(F.to_date(F.col("landed_at")), strict_date(order_text))
    return (c.select("file_name", "line_number", order_text.alias("order_date"), "landed_at",
                     delay.alias("delay_days"))
             .where(F.col("delay_days") > late_after_days))


def start_late_line_flags(spark: SparkSession, landing_path: str, output_path: str,
                          checkpoint_path: str, late_after_days: int = 14,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start (or resume) a stream that writes every late line to a Parquet file sink.

    The query is stateless; the file sink's metadata log makes its output
    exactly-once across restarts.
    """
    flagged = late_lines(export_line_stream(spark, landing_path), late_after_days)
    writer = (flagged.writeStream.format("parquet").outputMode("append")
                     .option("path", output_path).option("checkpointLocation", checkpoint_path))
    return _trigger(writer, trigger).start()


def latest_version(spark: SparkSession, path: str, schema: T.StructType = LATE_SCHEMA) -> DataFrame:
    """The newest ``_batch`` version of a versioned result table (empty if none yet)."""
    t = read_batches(spark, path, schema)
    return t.where(F.col(BATCH) == t.agg(F.max(BATCH)).scalar()).drop(BATCH)
