"""Jobs that merge the correction feed (``line_corrections``) into the sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import cleaning, corrections, reports, star
from storeledger.sources.scratch import materialize, scratch_path
from storeledger.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lines = cleaning.drop_duplicates(read_table(spark, folder, "retail_lines"))
    return lines, read_table(spark, folder, "line_corrections")


def apply_line_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Load the distinct lines into a stored line table, merge all changes in place, read it."""
    lines, changes = _inputs(spark, folder)
    table = corrections.LineTable(spark, scratch_path(spark, "line-table"),
                                  scratch_path(spark, "line-quarantine"))
    table.create(lines)
    table.merge(changes, batch_id=0)
    return table.current()


def orphan_corrections(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "retail_lines")
    return corrections.orphan_changes(lines, read_table(spark, folder, "line_corrections"))


def corrected_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales after the corrections are applied and the lines cleaned again."""
    lines, changes = _inputs(spark, folder)
    corrected = materialize(corrections.apply_changes(lines, changes), "corrected-lines")
    return reports.monthly_sales(star.build_star(cleaning.clean_sales(corrected)))
