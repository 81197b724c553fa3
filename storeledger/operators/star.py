"""Star schema over cleaned sales: four dimensions and one fact on natural keys.

By default a dimension holds the distinct description tuples, so a key with
several descriptions has several rows and a join on the key counts its sales
once per description. ``unique_keys=True`` keeps instead the commonest tuple
per key (smallest on ties, NULL before text), so no sale is counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import FACT_COLUMNS

CUSTOMER_COLUMNS = ("Customer_ID", "Customer_Name", "Segment")
PRODUCT_COLUMNS = ("Product_ID", "Product_Name", "Category", "Sub-Category")
LOCATION_COLUMNS = ("Postal_Code", "Country", "Region", "State", "City")


def _q(name: str) -> str:
    return f"`{name}`"


def commonest_tuple(df: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    """One row per non-NULL key: the attribute tuple carried by most rows.

    Ties go to the smallest tuple, compared attribute by attribute with NULL
    first and text by code point. The count per (key, tuple) is partially
    aggregated on the map side, so a key holding a large share of the rows
    does not overload one task.
    """
    counted = (df.where(F.col(_q(key)).isNotNull())
                 .groupBy(*[_q(c) for c in (key, *attrs)])
                 .agg(F.count(F.lit(1)).alias("_rows")))
    tup = F.struct(*[F.col(_q(a)).alias(a) for a in attrs])
    order = F.struct((-F.col("_rows")).alias("_neg_rows"), *[F.col(_q(a)).alias(a) for a in attrs])
    best = counted.groupBy(_q(key)).agg(F.min_by(tup, order).alias("_best"))
    return best.select(_q(key), *[F.col("_best").getField(a).alias(a) for a in attrs])


def _dimension(clean: DataFrame, columns: tuple[str, ...], unique_keys: bool) -> DataFrame:
    if unique_keys:
        return commonest_tuple(clean, columns[0], columns[1:])
    return clean.select(*[_q(c) for c in columns]).distinct()


def customer_dim(clean: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Distinct (Customer_ID, Customer_Name, Segment) tuples."""
    return _dimension(clean, CUSTOMER_COLUMNS, unique_keys)


def product_dim(clean: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Distinct (Product_ID, Product_Name, Category, Sub-Category) tuples."""
    return _dimension(clean, PRODUCT_COLUMNS, unique_keys)


def location_dim(clean: DataFrame, unique_keys: bool = False) -> DataFrame:
    """Distinct (Postal_Code, Country, Region, State, City) tuples."""
    return _dimension(clean, LOCATION_COLUMNS, unique_keys)


def calendar_columns(date_col: str = "Order_Date") -> dict:
    """Calendar parts of a date: ISO week beside the calendar year, as in the reports."""
    d = F.col(date_col)
    return {
        "Year": F.year(d),
        "Quarter": (F.floor((F.month(d) - 1) / 3) + 1).cast("bigint"),
        "Month": F.month(d),
        "Week": F.weekofyear(d),
        "Day": F.dayofmonth(d),
    }


def time_dim(clean: DataFrame) -> DataFrame:
    """One row per distinct order date (NULL included) with its calendar parts."""
    return clean.select("Order_Date").distinct().withColumns(calendar_columns())


def sales_fact(clean: DataFrame) -> DataFrame:
    """One row per cleaned line with the dimension keys and the amount."""
    return clean.select(*[_q(c) for c in FACT_COLUMNS])


@dataclass
class Star:
    fact: DataFrame
    customer: DataFrame
    product: DataFrame
    location: DataFrame
    time: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"cust_dim": self.customer, "product_dim": self.product,
                "loc_dim": self.location, "time_dim": self.time, "fact_trans": self.fact}


def build_star(clean: DataFrame, unique_keys: bool = False) -> Star:
    return Star(
        fact=sales_fact(clean),
        customer=customer_dim(clean, unique_keys),
        product=product_dim(clean, unique_keys),
        location=location_dim(clean, unique_keys),
        time=time_dim(clean),
    )


def register_views(star: Star) -> None:
    """Expose the star to SQL as cust_dim, product_dim, loc_dim, time_dim and fact_trans."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)


def dimension_key_conflicts(clean: DataFrame) -> DataFrame:
    """Dimension keys with more than one description, with their rows and sales lines."""
    parts = []
    for name, columns in (("customer", CUSTOMER_COLUMNS), ("product", PRODUCT_COLUMNS),
                          ("location", LOCATION_COLUMNS)):
        key = columns[0]
        dim = _dimension(clean, columns, unique_keys=False)
        tuples = (dim.where(F.col(_q(key)).isNotNull()).groupBy(_q(key))
                     .agg(F.count(F.lit(1)).alias("tuples")).where(F.col("tuples") > 1))
        # Lines per key by a partial aggregate first, so a key holding a large
        # share of the lines costs one row per task; then the few conflicts join.
        lines = (clean.where(F.col(_q(key)).isNotNull()).groupBy(_q(key))
                      .agg(F.count(F.lit(1)).alias("lines")))
        parts.append(
            tuples.join(lines, key).select(
                F.lit(name).alias("dimension"),
                F.col(_q(key)).cast("string").alias("key_value"),
                F.col("tuples").cast("bigint").alias("tuples"),
                F.col("lines").cast("bigint").alias("lines"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
