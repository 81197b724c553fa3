"""Profile of the fact table as distributed aggregates, one output row per column.

Column types and present-value counts, numeric statistics with exact
interpolated quartiles, categorical statistics (distinct count and commonest
value) and missing-value shares. Nothing is collected to the driver except
the bounded bracket candidates of the exact quartile search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.quantiles import exact_quantiles, valid_value

NUMERIC_COLUMNS = ("Postal_Code", "Sales")
CATEGORICAL_COLUMNS = ("Order_ID", "Customer_ID", "Product_ID", "Order_Date")


def _rows(structs: list) -> DataFrame:
    return F.inline(F.array(*structs))


def column_info(df: DataFrame) -> DataFrame:
    """Type name and non-NULL count of every column (NaN counts as present)."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    structs = [
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"),
                 F.col("_total").alias("total_rows"))
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(_rows(structs))


def describe_numeric(df: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column.

    Statistics skip NULL and NaN. The mean is the exact decimal sum over the
    count; the quartiles are exact (see ``storeledger.functions.quantiles``).
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        v = valid_value(df, c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.try_divide(F.sum(v.cast("decimal(38,4)")).cast("double"), F.count(v)).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    base = df.agg(*aggs)
    quart = exact_quantiles(df, {c: [0.25, 0.5, 0.75] for c in columns}, interpolate=True)
    structs = []
    for i, c in enumerate(columns):
        n, q = quart[c]
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.lit(q[0.25]).cast("double").alias("p25"),
            F.lit(q[0.5]).cast("double").alias("p50"),
            F.lit(q[0.75]).cast("double").alias("p75"),
            F.col(f"max{i}").alias("max"),
        ))
    return base.select(_rows(structs))


def describe_categorical(df: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Count, distinct count, commonest value and its frequency per column.

    Values are compared as text (dates as ``yyyy-MM-dd``), exactly. Ties for
    the commonest value go to the smallest by code point. The long form is
    counted per (column, value) with map-side combining, so a hot value costs
    one partial row per task, not one row per occurrence.
    """
    def as_text(c: str):
        col = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, T.DateType):
            return F.date_format(col, "yyyy-MM-dd")
        return col.cast("string")

    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in columns
    ])).alias("_p")).select("_p.column_name", "_p.value").where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("value", F.struct((-F.col("_n")).alias("_neg"), F.col("value").alias("_v"))).alias("top"),
        F.max("_n").cast("bigint").alias("freq"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(stats, "column_name", "left")
                 .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                         F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"), "top", "freq"))


def missing_report(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, and NaN for floating columns) and their share of rows."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        miss = col.isNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(col)
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"),
                 F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_total")).alias("percentage"))
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(_rows(structs))
