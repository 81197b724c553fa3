"""Jobs of the analysis side: fact profile and customer segmentation.

Each function takes a session and the folder holding ``retail_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import profiling, segmentation, star
from storeledger.plans.sales import cleaned


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return star.sales_fact(cleaned(spark, folder))


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_info(_fact(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(_fact(spark, folder))


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_categorical(_fact(spark, folder))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_report(_fact(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.rfm(cleaned(spark, folder), basis="pairs")


def rfm_scores_lines(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.rfm(cleaned(spark, folder), basis="lines")


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.rfm_features(rfm_scores(spark, folder))


def rfm_standardized(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.rfm_standardized(rfm_scores(spark, folder))


def rfm_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    segments, _ = segmentation.cluster_customers(rfm_scores(spark, folder))
    return segments


def rfm_cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    _, clustering = segmentation.cluster_customers(rfm_scores(spark, folder))
    return segmentation.cluster_centres(spark, clustering)


def rfm_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to RFM clusters, a summary per cluster and the advice for each."""
    segments, _ = segmentation.cluster_customers(rfm_scores(spark, folder))
    return segmentation.segment_strategy(segmentation.segment_summary(segments))


def rule_segment_strategy(spark: SparkSession, folder: str) -> DataFrame:
    bands = segmentation.recency_band_segments(rfm_scores(spark, folder))
    return segmentation.segment_strategy(segmentation.segment_summary(bands))
