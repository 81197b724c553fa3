"""Jobs over the sales line table of a data folder: cleaning, star schema and reports.

Each function takes a session and the folder holding ``retail_lines.parquet``
and returns a DataFrame; nothing is collected except bounded statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import cleaning, forecast, history, reports, segmentation, sketches, star
from storeledger.sources.tables import read_table


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_lines")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned sales table of the folder's line table."""
    return cleaning.clean_sales(raw_lines(spark, folder))


def star_of(spark: SparkSession, folder: str, unique_keys: bool = False) -> star.Star:
    return star.build_star(cleaned(spark, folder), unique_keys)


# Cleaning

def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_report(raw_lines(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the deduplicated, parsed lines, before imputation."""
    return cleaning.null_counts(cleaning.distinct_lines(raw_lines(spark, folder)))


def null_counts_after_filling(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column once missing postal codes are filled with the median code."""
    raw = raw_lines(spark, folder)
    stats = cleaning.exact_quantiles(cleaning.deduplicated_columns(raw, "Postal_Code"), {"Postal_Code": [0.5]})
    median = stats["Postal_Code"][1][0.5]
    lines = cleaning.distinct_lines(raw)
    return cleaning.null_counts(lines if median is None else cleaning.fill_value(lines, "Postal_Code", median))


def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    deduped = cleaning.deduplicated_columns(raw_lines(spark, folder), "Postal_Code", "Sales")
    return cleaning.exact_quantiles_report(deduped)


def sales_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    deduped = cleaning.deduplicated_columns(raw_lines(spark, folder), "Sales")
    return cleaning.fences_frame(spark, cleaning.iqr_bounds(deduped, "Sales"))


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    deduped = cleaning.deduplicated_columns(raw_lines(spark, folder), "Sales")
    return cleaning.outlier_report(deduped, cleaning.iqr_bounds(deduped, "Sales"), "Sales")


def date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.date_parse_failures(cleaning.drop_duplicates(raw_lines(spark, folder)))


# Star schema

def customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    return star.customer_dim(cleaned(spark, folder))


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    return star.product_dim(cleaned(spark, folder))


def location_dim(spark: SparkSession, folder: str) -> DataFrame:
    return star.location_dim(cleaned(spark, folder))


def time_dim(spark: SparkSession, folder: str) -> DataFrame:
    return star.time_dim(cleaned(spark, folder))


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return star.sales_fact(cleaned(spark, folder))


def customer_dim_unique(spark: SparkSession, folder: str) -> DataFrame:
    return star.customer_dim(cleaned(spark, folder), unique_keys=True)


def product_dim_unique(spark: SparkSession, folder: str) -> DataFrame:
    return star.product_dim(cleaned(spark, folder), unique_keys=True)


def location_dim_unique(spark: SparkSession, folder: str) -> DataFrame:
    return star.location_dim(cleaned(spark, folder), unique_keys=True)


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return star.dimension_key_conflicts(cleaned(spark, folder))


# Reports

def sales_by_category_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category_product(star_of(spark, folder))


def sales_by_category_product_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category_product(star_of(spark, folder, unique_keys=True))


def sales_by_subcategory_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_subcategory_product(star_of(spark, folder))


def sales_by_location_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_location_segment(star_of(spark, folder))


def sales_by_location_segment_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_location_segment(star_of(spark, folder, unique_keys=True))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales(star_of(spark, folder))


def quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_sales(star_of(spark, folder))


def yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_sales(star_of(spark, folder))


def sales_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_location(star_of(spark, folder))


def sales_by_location_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_location(star_of(spark, folder, unique_keys=True))


def top_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_location_rows(star_of(spark, folder), 20)


def best_sellers_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_sellers_per_category(star_of(spark, folder), 10)


def report_join_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_join_totals(star_of(spark, folder))


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_subtotals(cleaned(spark, folder))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.monthly_sales_forecast(cleaned(spark, folder))


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    deduped = cleaning.drop_duplicates(raw_lines(spark, folder))
    return sketches.approx_quantiles(deduped, "sales")


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_per_month(cleaned(spark, folder))


def reference_date(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.reference_date(cleaned(spark, folder))


# Dated views

def product_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_dim_history(cleaned(spark, folder))


def ship_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return history.ship_delay_by_mode(cleaning.distinct_lines(raw_lines(spark, folder)))


def returns_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return history.returns_by_category(cleaning.distinct_lines(raw_lines(spark, folder)))


def customer_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_dim_history(cleaned(spark, folder))
