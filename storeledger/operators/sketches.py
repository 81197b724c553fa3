"""Approximate statistics for very large inputs: quantile and distinct-count sketches.

Both run as ordinary partial aggregates: each task builds a small sketch
(a Greenwald-Khanna summary, a HyperLogLog++ register set) and only the
sketches are merged, so memory stays fixed whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.quantiles import valid_value

SALES_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# A sketch has 2 ** 14 registers: a standard error of 0.8 % in at most 16 KB.
SKETCH_BITS = 14


def approx_quantiles(df: DataFrame, column: str, probabilities=SALES_PROBABILITIES,
                     accuracy: int = 10_000) -> DataFrame:
    """Percentile estimates with rank error at most ``n / accuracy``, plus the exact ``n``.

    Every estimate is one of the column's values; NULL and NaN are skipped.
    """
    v = valid_value(df, column)
    probs = [float(p) for p in probabilities]
    agg = df.agg(F.count(v).alias("n"), F.percentile_approx(v, probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"),
                         F.col("_q").alias("value"))
    return (agg.select("n", F.inline(F.when(F.col("n") > 0, pairs).otherwise(
                F.transform(F.array(*[F.lit(p) for p in probs]),
                            lambda p: F.struct(p.alias("probability"),
                                               F.lit(None).cast("double").alias("value"))))))
               .select("probability", "n", "value"))


def approx_distinct_per_month(clean: DataFrame, date_col: str = "Order_Date",
                              id_col: str = "Customer_ID", rsd: float = 0.01) -> DataFrame:
    """Exact lines and estimated distinct customers per calendar month (HyperLogLog++)."""
    d = F.col(date_col)
    return (clean.where(d.isNotNull())
                 .groupBy(F.year(d).alias("Year"), F.month(d).alias("Month"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.approx_count_distinct(id_col, rsd).alias("customers"))
                 .orderBy("Year", "Month"))


def monthly_customer_sketches(clean: DataFrame) -> DataFrame:
    """One summary per calendar month: its lines and a HyperLogLog sketch of its customers."""
    return (clean.where(F.col("Order_Date").isNotNull()).groupBy(F.trunc("Order_Date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("Customer_ID", F.lit(SKETCH_BITS)).alias("customers")))


def customers_by_month_span(summaries: DataFrame) -> DataFrame:
    """Lines and estimated distinct customers of every span of months, from their stored summaries.

    A customer of several months counts once, since sketches are merged and
    not added up. Spans that begin in the same month are merged step by step,
    so the work grows with the calendar only, whatever the number of lines.
    """
    begins = summaries.select(F.col("month").alias("from_month"))
    # Every month belongs to the spans that begin in it or before.
    back = F.explode(F.sequence(summaries.agg(F.min("month")).scalar(), F.col("month"), F.expr("interval 1 month")))
    covered = summaries.withColumn("from_month", back).join(begins, "from_month")
    so_far = Window.partitionBy("from_month").orderBy("month")
    merged = covered.withColumns({"lines": F.sum("lines").over(so_far), "merged": F.hll_union_agg("customers").over(so_far)})
    return merged.select("from_month", F.col("month").alias("to_month"), "lines",
                         F.hll_sketch_estimate("merged").alias("customers")).orderBy("from_month", "to_month")
