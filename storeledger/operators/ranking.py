"""Global ranks and running totals, and the ABC classes of products built on them.

A window without a partition key sends all rows to one task. Here the rows are
dealt into ranges of the wanted order instead. Each range is numbered and added
up on its own, and what comes before it is known from one row per range.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.money import amount
from storeledger.sources.scratch import materialize

A_SHARE, B_SHARE = 0.8, 0.95


def rank_and_running_total(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``rank``, from 1 in the given order, and ``running``, the sum of ``value`` up to the row.

    ``value`` is a decimal column without NULLs; ``order`` must leave no ties.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    # One row per range, so as many as there are shuffle partitions.
    sums = ranges.groupBy("_range").agg(F.count(F.lit(1)), F.sum(value)).orderBy("_range").collect()
    before, count, total = [], 0, Decimal(0)
    for number, in_range, sum_of_range in sums:
        before.append((number, count, total))
        count, total = count + in_range, total + sum_of_range
    offsets = ranges.sparkSession.createDataFrame(before, "_range int, _rank bigint, _running decimal(38,4)")
    here = Window.partitionBy("_range").orderBy(*order)
    return (ranges.withColumn("rank", F.row_number().over(here))
                  .withColumn("running", F.sum(value).over(here.rowsBetween(Window.unboundedPreceding, 0)))
                  .join(F.broadcast(offsets), "_range")
                  .withColumn("rank", F.col("rank") + F.col("_rank"))
                  .withColumn("running", (F.col("running") + F.col("_running")).cast("decimal(38,4)"))
                  .drop("_range", "_rank", "_running"))


def product_abc_classes(fact: DataFrame) -> DataFrame:
    """Products ranked by sales, with their cumulative share and ABC class.

    Class A are the products that bring in the first 80 % of all positive
    sales, B the next 15 %, C the rest and all without positive sales. A
    product belongs to the class in which its share begins.
    """
    totals = (fact.where(F.col("Product_ID").isNotNull()).groupBy("Product_ID")
                  .agg(F.coalesce(F.sum(amount("Sales")), F.lit(0)).cast("decimal(38,4)").alias("total"))
                  .withColumn("earned", F.greatest("total", F.lit(0).cast("decimal(38,4)"))))
    totals = materialize(totals, "product-totals")
    earned = totals.agg(F.sum("earned")).first()[0]
    all_earned = F.lit(float(earned) if earned else None).cast("double")
    ranked = rank_and_running_total(totals, [F.desc("total"), F.asc("Product_ID")], "earned")
    share_before = (F.col("running") - F.col("earned")).cast("double") / all_earned
    return ranked.select(
        "Product_ID", F.col("total").cast("double").alias("Total_Sales"), "rank",
        (F.col("running").cast("double") / all_earned).alias("cumulative_share"),
        F.when(F.col("total") <= 0, "C").when(share_before < A_SHARE, "A").when(share_before < B_SHARE, "B")
         .otherwise("C").alias("abc_class"))
