"""End-to-end jobs: cleaning to Parquet, the analysis run, and incremental export loading.

* :func:`cleaning_job` reads raw lines and replaces the cleaned Parquet dataset.
* :func:`analysis_job` reads the cleaned dataset and, in one run, publishes the
  star schema, writes the fact profile, the seven sales reports and the
  customer segmentation to an output folder, and returns a summary.
* :func:`audited_cleaning_job` is the cleaning job with its audit figures.
* :func:`append_new_exports` adds newly landed export files to a stored line
  table: files already loaded (per a load log) are skipped, and records
  already in the table are not added again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.columns import RAW_COLUMNS, RETAIL_LINES_SCHEMA
from storeledger.operators import cleaning, corrections, exports, profiling, publishing, reports, segmentation, star
from storeledger.sources.files import read_parquet, write_parquet
from storeledger.sources.scratch import materialize, path_exists, scratch_path
from storeledger.sources.tables import read_table
from storeledger.streaming.exports import KEY as RECORD_KEY
from storeledger.streaming.exports import record_key


def cleaning_job(raw: DataFrame, cleaned_path: str) -> None:
    """Clean raw sales lines and replace the cleaned dataset at ``cleaned_path``."""
    write_parquet(cleaning.clean_sales(raw), cleaned_path)


def analysis_outputs(clean: DataFrame) -> dict[str, DataFrame]:
    """Every output of the analysis run, as lazy DataFrames over the cleaned table."""
    s = star.build_star(clean)
    segments, _ = segmentation.cluster_customers(segmentation.rfm(clean))
    return {
        "column_info": profiling.column_info(s.fact),
        "describe_numeric": profiling.describe_numeric(s.fact),
        "describe_categorical": profiling.describe_categorical(s.fact),
        "missing_report": profiling.missing_report(s.fact),
        "sales_by_category_product": reports.sales_by_category_product(s),
        "sales_by_subcategory_product": reports.sales_by_subcategory_product(s),
        "sales_by_location_segment": reports.sales_by_location_segment(s),
        "monthly_sales": reports.monthly_sales(s),
        "quarterly_sales": reports.quarterly_sales(s),
        "yearly_sales": reports.yearly_sales(s),
        "sales_by_location": reports.sales_by_location(s),
        "rfm_segments": segments,
        "rfm_segmentation": segmentation.segment_strategy(segmentation.segment_summary(segments)),
    }


def analysis_job(spark: SparkSession, cleaned_path: str, store, output_root: str) -> DataFrame:
    """Publish the star schema and write every analysis output; one summary row per table."""
    clean = read_parquet(spark, cleaned_path)
    published = publishing.publish_star(clean, store)
    rows = [(f"serving/{r['table_name']}", r["row_count"]) for r in published.collect()]
    for name, df in analysis_outputs(clean).items():
        written = Observation(f"{name}_{uuid.uuid4().hex}")
        write_parquet(df.observe(written, F.count(F.lit(1)).alias("rows")), f"{output_root.rstrip('/')}/{name}")
        rows.append((name, int(written.get["rows"])))
    return spark.createDataFrame(rows, "output string, rows bigint")


def retail_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job and then the analysis run over a data folder's line table.

    The cleaned dataset, the serving tables (a Parquet serving store) and the
    outputs go to fresh working folders under the session's checkpoint folder.
    """
    cleaned_path = scratch_path(spark, "cleaned-sales")
    cleaning_job(read_table(spark, folder, "retail_lines"), cleaned_path)
    store = publishing.ParquetStore(spark, scratch_path(spark, "serving"))
    return analysis_job(spark, cleaned_path, store, scratch_path(spark, "analysis"))


def publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the line table, publish the six serving tables, replace them, and check each read-back.

    Publishing twice into one store shows that a rerun leaves no row of the
    earlier version behind.
    """
    clean = cleaning.clean_sales(read_table(spark, folder, "retail_lines"))
    store = publishing.ParquetStore(spark, scratch_path(spark, "serving"))
    publishing.publish_star(clean, store)
    return publishing.publish_star(clean, store)


def republish_corrected_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema, then replace it in the same store by the one after corrections.

    The corrected lines are cleaned afresh, so their median and fences may
    differ. Returns what changed in each table.
    """
    raw = read_table(spark, folder, "retail_lines")
    store = publishing.ParquetStore(spark, scratch_path(spark, "serving"))
    for name, df in publishing.serving_tables(cleaning.clean_sales(raw)).items():
        store.write(name, df)
    corrected = corrections.apply_changes(cleaning.drop_duplicates(raw), read_table(spark, folder, "line_corrections"))
    return publishing.replace_star(cleaning.clean_sales(materialize(corrected, "corrected-lines")), store)


def audited_cleaning_job(raw: DataFrame, cleaned_path: str) -> DataFrame:
    """Clean raw lines, replace the cleaned dataset at ``cleaned_path``, and return the audit figures.

    One row per figure: counts of the lines read, repeated, outlying and
    written under ``*``, and the missing values of every column before and
    after missing postal codes are filled.
    """
    spark = raw.sparkSession
    raw = materialize(raw, "read-lines")
    deduped, probe = cleaning.deduplicated_lines_with_probe(raw)
    stats = cleaning.cleaning_stats(deduped, probe)
    write_parquet(cleaning.clean_from_deduplicated(deduped, stats), cleaned_path)
    outliers = cleaning.outlier_report(deduped, stats.fences).first()
    filled = deduped if stats.postal_median is None else cleaning.fill_value(deduped, "Postal_Code", stats.postal_median)
    read = raw.count()
    rows = [("read_rows", "*", read), ("duplicate_rows", "*", read - outliers["total_rows"]),
            ("outlier_rows", "*", outliers["outlier_rows"]), ("reported_clean_rows", "*", outliers["reported_clean_rows"]),
            ("written_rows", "*", read_parquet(spark, cleaned_path).count())]
    for figure, lines in (("missing_before", deduped), ("missing_after", filled)):
        rows += [(figure, column, missing) for column, missing in cleaning.null_counts(lines).first().asDict().items()]
    return spark.createDataFrame(rows, "figure string, column_name string, rows bigint")


def retail_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV export lines to a stored cleaned table; returns the audit figures."""
    records = exports.parse_export_lines(read_table(spark, folder, "export_lines")).select(*RAW_COLUMNS)
    return audited_cleaning_job(records, scratch_path(spark, "cleaned-sales"))


def append_new_exports(spark: SparkSession, export_lines: DataFrame, table_path: str,
                       log_path: str) -> int:
    """Load the export files not yet in the load log into the line table; returns files added.

    The line table holds distinct parsed records with the 18 line-table
    columns (dates still text), like ``retail_lines``; cleaning depends on
    whole-table statistics and is applied when the table is read
    (:func:`cleaned_line_table`). New records are probed against the table on
    a record-hash column first and compared field by field only where a hash
    matches, so loading a file twice, or a re-delivered copy, adds nothing,
    and a run that stops after the append but before the log is written is
    repaired by the next run.
    """
    files = export_lines.select("file_name").distinct()
    if path_exists(spark, log_path):
        files = files.join(spark.read.parquet(log_path).select("file_name"), "file_name", "left_anti")
    new_files = files.persist()
    held = [new_files]
    try:
        if new_files.isEmpty():
            return 0
        lines = export_lines.join(new_files, "file_name", "left_semi")
        records = (exports.parse_export_lines(lines).select(*RAW_COLUMNS).dropDuplicates()
                          .withColumn(RECORD_KEY, record_key()))
        if path_exists(spark, table_path):
            stored = spark.read.parquet(table_path)
            records = records.persist()
            seen = (stored.select(RECORD_KEY).join(records.select(RECORD_KEY), RECORD_KEY, "left_semi")
                          .distinct().persist())
            held += [records, seen]
            fresh = records.join(seen, RECORD_KEY, "left_anti")
            if not seen.isEmpty():
                again = records.join(seen, RECORD_KEY, "left_semi")
                prior = stored.join(seen, RECORD_KEY, "left_semi").select(*RAW_COLUMNS)
                cond = None
                for c in RAW_COLUMNS:
                    e = again[c].eqNullSafe(prior[c])
                    cond = e if cond is None else cond & e
                fresh = fresh.unionByName(again.join(prior, cond, "left_anti"))
            records = fresh
        staged = scratch_path(spark, "export-append")
        records.write.parquet(staged)
        spark.read.parquet(staged).write.mode("append").parquet(table_path)
        log = (lines.groupBy("file_name")
                    .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"))
                    .withColumn("loaded_at", F.current_timestamp()))
        log.write.mode("append").parquet(log_path)
        return new_files.count()
    finally:
        for df in held:
            df.unpersist()


def cleaned_line_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The line table cleaned as the sales lines are (dates parsed, postal codes filled, fences)."""
    if not path_exists(spark, table_path):
        return cleaning.clean_sales(spark.createDataFrame([], RETAIL_LINES_SCHEMA))
    return cleaning.clean_sales(spark.read.parquet(table_path).select(*RAW_COLUMNS))
