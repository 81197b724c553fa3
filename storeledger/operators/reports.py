"""Sales reports over the star schema.

Every report joins the fact to its dimensions on natural keys and sums
``Sales``. The fact is first totalled per join key (a partial, map-side
aggregate), and only these per-key totals meet the dimensions: a join input
the size of the key domain instead of the fact, and no skew from a key that
holds a large share of the lines. Because amounts are summed as decimals,
totalling before or after the join gives exactly the same figures, including
the multiplication of a line's amount by the number of dimension rows its
key matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.money import amount
from storeledger.operators.star import Star, calendar_columns


def _q(name: str) -> str:
    return f"`{name}`"


def totals_by_key(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Lines and decimal sales per combination of non-NULL join keys."""
    cond = None
    for k in keys:
        c = F.col(_q(k)).isNotNull()
        cond = c if cond is None else cond & c
    return (fact.where(cond).groupBy(*[_q(k) for k in keys])
                .agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount("Sales")).alias("_sales")))


def _report(joined: DataFrame, group: list[str]) -> DataFrame:
    return (joined.groupBy(*[_q(g) for g in group])
                  .agg(F.sum("_sales").cast("double").alias("Total_Sales")))


def _category_product_totals(star: Star) -> DataFrame:
    t = totals_by_key(star.fact, ["Product_ID"])
    return _report(t.join(star.product, "Product_ID"), ["Category", "Product_Name"])


def sales_by_category_product(star: Star) -> DataFrame:
    """Product totals by category ascending, then total descending."""
    return _category_product_totals(star).orderBy(F.asc("Category"), F.desc("Total_Sales"), F.asc("Product_Name"))


def sales_by_subcategory_product(star: Star) -> DataFrame:
    """Product totals by sub-category ascending, then total descending."""
    t = totals_by_key(star.fact, ["Product_ID"])
    out = _report(t.join(star.product, "Product_ID"), ["Sub-Category", "Product_Name"])
    return out.orderBy(F.asc(_q("Sub-Category")), F.desc("Total_Sales"), F.asc("Product_Name"))


def sales_by_location_segment(star: Star) -> DataFrame:
    """Spend per place and customer segment, largest first (the three-table join).

    Totals per postal code and segment, not per customer, meet the places: a
    code with many customers and many places would multiply them.
    """
    t = totals_by_key(star.fact, ["Customer_ID", "Postal_Code"])
    by_segment = (t.join(star.customer, "Customer_ID").groupBy("Postal_Code", "Segment")
                  .agg(F.sum("_sales").alias("_sales")))
    joined = by_segment.join(star.location, "Postal_Code")
    group = ["Country", "Region", "State", "City", "Segment"]
    return _report(joined, group).orderBy(F.desc("Total_Sales"), *[F.asc(g) for g in group])


def _by_period(star: Star, group: list[str]) -> DataFrame:
    t = totals_by_key(star.fact, ["Order_Date"])
    return _report(t.join(star.time, "Order_Date"), group).orderBy(*group)


def monthly_sales(star: Star) -> DataFrame:
    """Totals per calendar (Year, Month) in date order; months without sales are absent."""
    return _by_period(star, ["Year", "Month"])


def quarterly_sales(star: Star) -> DataFrame:
    """Totals per calendar (Year, Quarter) in date order."""
    return _by_period(star, ["Year", "Quarter"])


def yearly_sales(star: Star) -> DataFrame:
    """Totals per calendar year."""
    return _by_period(star, ["Year"])


def sales_by_location(star: Star) -> DataFrame:
    """City totals per (Region, State, City), largest first; Country is not a key."""
    t = totals_by_key(star.fact, ["Postal_Code"])
    group = ["Region", "State", "City"]
    out = _report(t.join(star.location, "Postal_Code"), group)
    return out.orderBy(F.desc("Total_Sales"), *[F.asc(g) for g in group])


def top_rows(df: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows in a fully fixed order, numbered by ``rank``."""
    order = order_by if order_by is not None else [F.asc(_q(c)) for c in df.columns]
    head = df.orderBy(*order).limit(n)
    # At most n rows reach this window, so one partition is the right size.
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *[_q(c) for c in df.columns])


def top_location_rows(star: Star, n: int = 20) -> DataFrame:
    report = sales_by_location(star)
    order = [F.desc("Total_Sales"), F.asc_nulls_first("Region"),
             F.asc_nulls_first("State"), F.asc_nulls_first("City")]
    return top_rows(report, n, order)


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    salt_buckets: int = 16, salt_on: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k by ``rank``.

    Two stages keep one large group from landing in a single task: rows are
    first ranked within (group, salt) sub-groups, where the salt hashes
    ``salt_on``, keeping k per sub-group; the final ranking then sees at most
    ``k * salt_buckets`` rows per group.
    """
    cols = [c for c in df.columns]
    salt_col = F.col(_q(salt_on)) if salt_on else F.struct(*[F.col(_q(c)) for c in cols])
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*[_q(g) for g in group], "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*[_q(g) for g in group]).orderBy(*order)
    ranked = pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
    return ranked.select(*[_q(g) for g in group], "rank", *[_q(c) for c in cols if c not in group])


def best_sellers_per_category(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product names of every category."""
    report = _category_product_totals(star)
    order = [F.desc("Total_Sales"), F.asc_nulls_first("Product_Name")]
    out = top_k_per_group(report, ["Category"], order, k, salt_on="Product_Name")
    return out.select("Category", "rank", "Product_Name", "Total_Sales")


def report_join_totals(star: Star) -> DataFrame:
    """Matched lines and sales of the fact alone and through each dimension join."""
    fact = star.fact
    base = fact.agg(F.count(F.lit(1)).alias("matched_rows"),
                    F.sum(amount("Sales")).alias("_sales")).select(
        F.lit("fact").alias("path"), "matched_rows", "_sales")

    def multiplicity(dim: DataFrame, key: str, name: str) -> DataFrame:
        return dim.where(F.col(_q(key)).isNotNull()).groupBy(_q(key)).agg(
            F.count(F.lit(1)).alias(name))

    def through(path: str, keys: list[str], dims: list[tuple[DataFrame, str]]) -> DataFrame:
        t = totals_by_key(fact, keys)
        rows, sales = F.col("_rows"), F.col("_sales")
        for i, (dim, key) in enumerate(dims):
            m = f"_m{i}"
            t = t.join(multiplicity(dim, key, m), key)
            rows = rows * F.col(m)
            sales = sales * F.col(m)
        return t.agg(F.coalesce(F.sum(rows), F.lit(0)).alias("matched_rows"),
                     F.sum(sales).alias("_sales")).select(
            F.lit(path).alias("path"), "matched_rows", "_sales")

    parts = [
        base,
        through("product", ["Product_ID"], [(star.product, "Product_ID")]),
        through("location", ["Postal_Code"], [(star.location, "Postal_Code")]),
        through("customer_location", ["Customer_ID", "Postal_Code"],
                [(star.customer, "Customer_ID"), (star.location, "Postal_Code")]),
        through("time", ["Order_Date"], [(star.time, "Order_Date")]),
    ]
    out = parts[0].select("path", "matched_rows", F.col("_sales").cast("decimal(38,4)").alias("_sales"))
    for p in parts[1:]:
        out = out.unionByName(p.select("path", "matched_rows",
                                       F.col("_sales").cast("decimal(38,4)").alias("_sales")))
    return out.select("path", F.col("matched_rows").cast("bigint").alias("matched_rows"),
                      F.col("_sales").cast("double").alias("Total_Sales"))


PLACE_LEVELS = {"all": 0, "region": 1, "state": 2, "city": 3}
PERIOD_LEVELS = {"all": 0, "year": 1, "quarter": 2, "month": 3}


def sales_subtotals(clean: DataFrame) -> DataFrame:
    """Lines and sales at every level of place and period, from city and month to the grand total.

    The lines are first totalled per city and month; only these totals are
    repeated for the 16 pairs of levels. A column is NULL where its level does
    not group by it, and also for its own group of missing values.
    """
    places, periods = ["Region", "State", "City"], ["Year", "Quarter", "Month"]
    dated = clean.withColumns({name: column for name, column in calendar_columns().items() if name in periods})
    finest = (dated.groupBy(*places, *periods)
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount("Sales")).alias("_sales")))
    levels = [[*places[:place], *periods[:period]] for place in PLACE_LEVELS.values() for period in PERIOD_LEVELS.values()]

    def level(names: dict[str, int], columns: list[str]):
        grouped = sum(1 - F.grouping(c).cast("int") for c in columns)
        return F.element_at(F.array(*[F.lit(n) for n in names]), grouped + 1)

    return finest.groupingSets(levels, *places, *periods).agg(
        level(PLACE_LEVELS, places).alias("place_level"), level(PERIOD_LEVELS, periods).alias("period_level"),
        F.sum("lines").alias("lines"), F.sum("_sales").cast("double").alias("Total_Sales")).select(
        "place_level", "period_level", *places, *periods, "lines", "Total_Sales")
