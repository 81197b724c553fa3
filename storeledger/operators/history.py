"""Dated views of the sales: description history, shipping delays and returns.

* :func:`product_dim_history` and :func:`customer_dim_history` turn the
  descriptions seen over time into a dated dimension: one row per key and
  period in which a description held, so a report can use the description of
  the day of each sale.
* :func:`sales_by_description_of_day` reports sales under the description that
  the product had on the day of each sale.
* :func:`ship_delay_by_mode` measures the days from order to shipment per
  ship mode, counting shipments dated before their order.
* :func:`returns_by_category` totals the negative amounts (returns) per
  product category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.money import amount, amount_that_fits, joined_total, too_large_amount

PRODUCT_ATTRS = ("Product_Name", "Category", "Sub-Category")
CUSTOMER_ATTRS = ("Customer_Name", "Segment")


def dimension_history(clean: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    """One row per key and period in which one description held.

    A day's description is the one most of the key's lines of that day carry
    (the smallest on ties, NULL first), so a stray spelling among them counts
    for nothing. Days in a row with the same description make a period; a
    description that returns later has another. ``valid_to`` is the day before
    the next period (NULL for the last one), ``lines`` counts the lines that
    carry the description on the period's days. The windows run over the days
    of a key, never over its lines.
    """
    q = [f"`{a}`" for a in attrs]
    daily = (clean.where(F.col(key).isNotNull() & F.col("Order_Date").isNotNull())
                  .groupBy(key, "Order_Date", *q).agg(F.count(F.lit(1)).alias("lines")))
    commonest = Window.partitionBy(key, "Order_Date").orderBy(F.desc("lines"), *[F.asc_nulls_first(c) for c in q])
    days = daily.withColumn("place", F.row_number().over(commonest)).where(F.col("place") == 1)
    in_time = Window.partitionBy(key).orderBy("Order_Date")
    description = F.struct(*q)
    starts = days.withColumn("starts", F.when(description.eqNullSafe(F.lag(description).over(in_time)), 0).otherwise(1))
    periods = (starts.withColumn("version", F.sum("starts").over(in_time)).groupBy(key, "version", *q)
                     .agg(F.min("Order_Date").alias("valid_from"), F.max("Order_Date").alias("last_seen"),
                          F.sum("lines").alias("lines")))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return periods.select(key, *q, "valid_from", F.date_sub(following, 1).alias("valid_to"), "last_seen", "lines",
                          F.col("version").cast("int").alias("version"))


def product_dim_history(clean: DataFrame) -> DataFrame:
    """Dated product dimension: the description of each product id over time."""
    return dimension_history(clean, "Product_ID", PRODUCT_ATTRS)


def customer_dim_history(clean: DataFrame) -> DataFrame:
    """Dated customer dimension: the name and segment of each customer id over time."""
    return dimension_history(clean, "Customer_ID", CUSTOMER_ATTRS)


def sales_by_description_of_day(clean: DataFrame) -> DataFrame:
    """Sales per product description, each line under the one valid on its order date.

    Periods of a product don't overlap, so every line counts once. Lines
    without a product or date have no description. The lines are totalled per
    product and day before they meet the periods.
    """
    daily = (clean.groupBy("Product_ID", "Order_Date")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount("Sales")).alias("sales")))
    periods = product_dim_history(clean).select(
        F.col("Product_ID").alias("described"), *[f"`{a}`" for a in PRODUCT_ATTRS], "valid_from", "valid_to")
    valid = (F.col("Product_ID") == F.col("described")) & (F.col("Order_Date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("Order_Date") <= F.col("valid_to")))
    return (daily.join(periods, valid, "left").groupBy("Category", "`Sub-Category`", "Product_Name")
                 .agg(F.sum("lines").alias("lines"), F.sum("sales").cast("double").alias("Total_Sales")))


def ship_delay_by_mode(lines: DataFrame) -> DataFrame:
    """Per ship mode: dated lines, mean, least and greatest delay, and early shipments."""
    delay = F.datediff(F.col("Ship_Date"), F.col("Order_Date"))
    dated = lines.where(F.col("Order_Date").isNotNull() & F.col("Ship_Date").isNotNull())
    return (dated.groupBy("Ship_Mode")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.try_divide(F.sum(delay).cast("double"), F.count(F.lit(1))).alias("avg_delay_days"),
                      F.min(delay).alias("min_delay_days"),
                      F.max(delay).alias("max_delay_days"),
                      F.count_if(delay < 0).alias("shipped_before_order"))
                 .orderBy(F.asc_nulls_first("Ship_Mode")))


def returns_by_category(lines: DataFrame) -> DataFrame:
    """Per category: return lines (negative amounts), their total, and their share of lines.

    Takes all distinct lines: the outlier fences of the cleaning would drop
    the largest returns.
    """
    s = F.col("Sales")
    total = joined_total(F.sum(F.when(s < 0, amount_that_fits("Sales"))), F.sum(F.when(s < 0, too_large_amount("Sales"))))
    return (lines.groupBy("Category")
                 .agg(F.count_if(s < 0).alias("return_lines"), F.coalesce(total, F.lit(0.0)).alias("returned_sales"),
                      F.count(F.lit(1)).alias("lines"))
                 .withColumn("return_share", F.col("return_lines") / F.col("lines"))
                 .orderBy(F.asc_nulls_first("Category")))
