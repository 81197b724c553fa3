"""Customer behaviour over time: retention by first month, and the chance of another order.

Both look at every line with a customer and a date, whatever its amount.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.sources.scratch import materialize

HORIZON_DAYS = 100
YEAR_DAYS = 365
FEATURES = ("orders", "recent", "year", "since_last", "since_first", "pace")


def retention_cohorts(lines: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each later one."""
    months = (lines.where(F.col("Customer_ID").isNotNull() & F.col("Order_Date").isNotNull())
                   .select("Customer_ID", F.trunc("Order_Date", "month").alias("month")).distinct())
    # The window holds one row per month a customer was active in, never the lines.
    first = F.min("month").over(Window.partitionBy("Customer_ID"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (months.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since"))
                    .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
                  .select("cohort_month", "months_since", "cohort_size", "active_customers",
                          (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
                  .orderBy("cohort_month", "months_since"))


def _history(day: date) -> list[Column]:
    """What is known of a customer at the end of ``day``, and ``again``: an order in the days that follow."""
    at, known = F.lit(day), F.col("Order_Date") <= F.lit(day)

    def orders_within(days: int) -> Column:
        return F.count_if(known & (F.col("Order_Date") > F.lit(day - timedelta(days))))

    later = (F.col("Order_Date") > at) & (F.col("Order_Date") <= F.lit(day + timedelta(HORIZON_DAYS)))
    return [F.count_if(known).alias("orders"), orders_within(HORIZON_DAYS).alias("recent"),
            orders_within(YEAR_DAYS).alias("year"),
            F.datediff(at, F.max(F.when(known, F.col("Order_Date")))).alias("since_last"),
            F.datediff(at, F.min(F.when(known, F.col("Order_Date")))).alias("since_first"),
            F.coalesce(F.max(later), F.lit(False)).alias("again")]


def _features(history: str) -> list[Column]:
    """The figures of a history on a logarithmic scale; ``pace`` is the usual number of orders per day."""
    h = F.col(history)
    logs = {c: F.log1p(h[c].cast("double")) for c in FEATURES if c != "pace"}
    logs["pace"] = logs["orders"] - logs["since_first"]
    return [logs[c].alias(c) for c in FEATURES]


def _chance(customers: DataFrame, learn_from: list[str], history: str) -> DataFrame:
    """``(Customer_ID, probability)`` of another order for the customers known in ``history``."""
    taught = None
    for past in learn_from:
        known = customers.where(F.col(past)["orders"] > 0)
        part = known.select(*_features(past), F.col(past)["again"].cast("double").alias("label"))
        taught = part if taught is None else taught.union(part)
    taught = materialize(taught, "repurchase-training")
    count, bought = taught.agg(F.count("label"), F.sum("label")).first()
    asked = customers.where(F.col(history)["orders"] > 0).select("Customer_ID", *_features(history))
    if not count or bought in (0, count):
        # Nothing to tell customers apart by: the share seen so far, drawn towards a half.
        return asked.select("Customer_ID", F.lit(((bought or 0) + 1) / (count + 2)).alias("probability"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vector.transform(taught))
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.tolist()):
        odds = odds + F.col(name) * F.lit(weight)
    return asked.select("Customer_ID", (F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))).alias("probability"))


def repurchase_prediction(lines: DataFrame) -> DataFrame:
    """The chance that a customer orders again within 100 days, and how such a forecast did before.

    A logistic regression learns from how customers stood 100 days and a year
    before a day, and whether they ordered in the 100 days after that; the year
    brings in the season. ``next_probability`` is its forecast from the latest
    date on, ``past_probability`` what it would have said 100 days earlier, and
    ``bought_again`` whether the customer did order since then.
    """
    orders = (lines.where(F.col("Customer_ID").isNotNull() & F.col("Order_Date").isNotNull())
                   .select("Customer_ID", "Order_ID", "Order_Date").distinct())
    latest = lines.where(F.col("Customer_ID").isNotNull()).agg(F.max("Order_Date")).first()[0] or date(2000, 1, 1)
    checked = latest - timedelta(HORIZON_DAYS)
    days = {"now": latest, "checked": checked, "before_checked": checked - timedelta(HORIZON_DAYS),
            "year_ago": latest - timedelta(YEAR_DAYS), "checked_year_ago": checked - timedelta(YEAR_DAYS)}
    customers = materialize(orders.groupBy("Customer_ID").agg(
        *[F.struct(*_history(day)).alias(name) for name, day in days.items()]), "customer-histories")
    ahead = _chance(customers, ["checked", "year_ago"], "now")
    past = _chance(customers, ["before_checked", "checked_year_ago"], "checked")
    known = F.col("checked")["orders"] > 0
    return (customers.select("Customer_ID", F.when(known, F.col("checked")["again"]).alias("bought_again"))
                     .join(ahead.withColumnRenamed("probability", "next_probability"), "Customer_ID")
                     .join(past.withColumnRenamed("probability", "past_probability"), "Customer_ID", "left")
                     .select("Customer_ID", "next_probability", "past_probability", "bought_again"))
