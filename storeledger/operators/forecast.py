"""Monthly sales forecasts per product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.money import amount
from storeledger.sources.scratch import materialize

YEARS = 3


def month_number(column: str) -> Column:
    """Months since year 0, so that months can be counted."""
    return F.year(column) * 12 + F.month(column) - 1


def first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))


def without_gaps(monthly: DataFrame, last: int) -> DataFrame:
    """Every month of a category from its first one to ``last``, with 0 where it sold nothing."""
    months = monthly.groupBy("category").agg(F.explode(F.sequence(F.min("month"), F.lit(last))).alias("month"))
    return months.join(monthly, ["category", "month"], "left").withColumn("sales", F.coalesce("sales", F.lit(0.0)))


def year_ahead(history: DataFrame, last: int) -> DataFrame:
    """``(category, month, forecast)`` for the 12 months after ``last``, from the months up to it.

    A forecast is the mean share that the same month had in its year, over the
    latest years, times the sales of the latest twelve months. A category with
    less than a full year is expected to go on at its mean.
    """
    age = F.floor((F.lit(last) - F.col("month")) / 12)
    known = history.where(F.col("month") <= last).withColumn("age", age).where(F.col("age") < YEARS)
    years = known.groupBy("category", "age").agg(F.sum("sales").alias("year_sales"), F.count(F.lit(1)).alias("months"))
    whole = years.where("months = 12 AND year_sales > 0").drop("months")
    same_month = F.lit(last + 1) + F.pmod(F.col("month") - F.lit(last + 1), F.lit(12))
    shares = (known.join(whole, ["category", "age"]).groupBy("category", same_month.alias("month"))
                   .agg(F.avg(F.col("sales") / F.col("year_sales")).alias("share")))
    level = years.where("age = 0").select("category", (F.col("year_sales") * 12 / F.col("months")).alias("level"))
    ahead = level.withColumn("month", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12))))
    return ahead.join(shares, ["category", "month"], "left").select(
        "category", "month", (F.col("level") * F.coalesce("share", F.lit(1 / 12))).alias("forecast"))


def monthly_sales_forecast(clean: DataFrame) -> DataFrame:
    """Sales of the latest twelve months and the twelve after them per category, with forecasts.

    The latest twelve months are forecast from what came before all of them,
    so they show how good the method is. A category that is new in them is
    forecast as 0 there.
    """
    # A struct equals another one also where the category is NULL in both.
    monthly = (clean.where(F.col("Order_Date").isNotNull())
                    .groupBy(F.struct("Category").alias("category"), month_number("Order_Date").alias("month"))
                    .agg(F.sum(amount("Sales")).cast("double").alias("sales")))
    monthly = materialize(monthly, "monthly-sales")
    last = monthly.agg(F.max("month")).first()[0] or 0
    history = without_gaps(monthly, last)
    forecasts = year_ahead(history, last - 12).union(year_ahead(history, last))
    shown = monthly.select("category").distinct().withColumn("month", F.explode(F.sequence(F.lit(last - 11), F.lit(last + 12))))
    sold = F.when(F.col("month") <= last, F.coalesce("sales", F.lit(0.0)))
    return (shown.join(history, ["category", "month"], "left").join(forecasts, ["category", "month"], "left")
                 .select(F.col("category.Category").alias("Category"), first_day(F.col("month")).alias("Month"),
                         sold.alias("Total_Sales"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
                 .orderBy(F.asc_nulls_first("Category"), "Month"))
