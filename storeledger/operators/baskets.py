"""Basket analysis: products that are ordered together.

Every pair of products of an order is counted, so an order of ``n`` products
gives ``n * (n - 1) / 2`` pairs. The products of an order are dealt into blocks
of about ``BLOCK``, and two blocks at a time are paired: a wholesale order with
many thousands of products is spread over many tasks, while an ordinary order
is a single block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.scratch import materialize

BLOCK = 500


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct non-NULL products of every non-NULL order: ``(Order_ID, Product_ID)``."""
    return (lines.where(F.col("Order_ID").isNotNull() & F.col("Product_ID").isNotNull())
                 .select("Order_ID", "Product_ID").distinct())


def product_pairs(items: DataFrame, sizes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Orders per pair of different products, the smaller id first.

    ``sizes`` holds the number of products (``products``) of every order.
    """
    many = sizes.where("products > 1").select("Order_ID", F.ceil(F.col("products") / F.lit(block)).alias("blocks"))
    dealt = items.join(many, "Order_ID").withColumn("block", F.pmod(F.xxhash64("Product_ID"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = dealt.select("Order_ID", F.col("block").alias("block_a"), every.alias("block_b"),
                        F.col("Product_ID").alias("Product_A"))
    right = dealt.select("Order_ID", every.alias("block_a"), F.col("block").alias("block_b"),
                         F.col("Product_ID").alias("Product_B"))
    return (left.join(right, ["Order_ID", "block_a", "block_b"]).where("Product_A < Product_B")
                .groupBy("Product_A", "Product_B").agg(F.count(F.lit(1)).alias("orders")))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products with the orders that hold both, both confidences and the lift.

    Lift is how many times more often the two are ordered together than they
    would be if each were ordered independently of the other.
    """
    items = materialize(baskets(lines), "baskets")
    sizes = items.groupBy("Order_ID").agg(F.count(F.lit(1)).alias("products"))
    orders = F.lit(float(sizes.count()))
    sold = items.groupBy("Product_ID").agg(F.count(F.lit(1)).cast("double").alias("sold"))
    a, b = (sold.select(F.col("Product_ID").alias(f"Product_{side}"), F.col("sold").alias(f"sold_{side}")) for side in "AB")
    return product_pairs(items, sizes).join(a, "Product_A").join(b, "Product_B").select(
        "Product_A", "Product_B", "orders",
        (F.col("orders") / F.col("sold_A")).alias("confidence_a_to_b"),
        (F.col("orders") / F.col("sold_B")).alias("confidence_b_to_a"),
        (F.col("orders") * orders / (F.col("sold_A") * F.col("sold_B"))).alias("lift"))
