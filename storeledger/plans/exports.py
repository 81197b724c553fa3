"""Jobs over landed CSV export lines (the ``export_lines`` table of a data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.functions.columns import RAW_COLUMNS
from storeledger.operators import cleaning, exports, reports, star
from storeledger.sources.scratch import materialize
from storeledger.sources.tables import read_table


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def parse_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    return exports.parse_export_lines(export_lines(spark, folder))


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return exports.malformed_lines(export_lines(spark, folder))


def export_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_file_validation(export_lines(spark, folder))


def records_to_clean_sales(records: DataFrame) -> DataFrame:
    """Clean parsed export records as the line table is cleaned (lineage columns dropped)."""
    return cleaning.clean_sales(materialize(records.select(*RAW_COLUMNS), "parsed-records"))


def csv_to_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines to the cleaned sales table: parse, then the cleaning job."""
    return records_to_clean_sales(parse_csv_exports(spark, folder))


def monthly_sales_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales(star.build_star(csv_to_clean_sales(spark, folder)))
