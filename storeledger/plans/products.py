"""Jobs over the sales line table about products: baskets, ABC classes, and descriptions over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import baskets, cleaning, history, ranking, star
from storeledger.plans.sales import cleaned, raw_lines


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(cleaning.normalize_columns(raw_lines(spark, folder)))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.product_abc_classes(star.sales_fact(cleaned(spark, folder)))


def sales_by_description_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return history.sales_by_description_of_day(cleaned(spark, folder))
