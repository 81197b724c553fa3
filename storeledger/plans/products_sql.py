"""Reference SQL (DuckDB dialect) for the product jobs, used to test them."""

from storeledger.plans.sales_sql import CLEAN_SALES_SQL, PRODUCT_DIM_HISTORY_SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM retail_lines
               WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS orders
          FROM items x JOIN items y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT a AS Product_A, b AS Product_B, orders, orders / s.n AS confidence_a_to_b, orders / t.n AS confidence_b_to_a,
       orders * (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) FROM items) / (CAST(s.n AS DOUBLE) * t.n) AS lift
FROM pairs JOIN sold s ON s.product_id = a JOIN sold t ON t.product_id = b
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
totals AS (SELECT Product_ID, sum(CAST(Sales AS DECIMAL(18,4))) AS total FROM clean
           WHERE Product_ID IS NOT NULL GROUP BY Product_ID),
ranked AS (SELECT *, row_number() OVER w AS rank, greatest(total, 0) AS earned, sum(greatest(total, 0)) OVER w AS running
           FROM totals WINDOW w AS (ORDER BY total DESC, Product_ID)),
shares AS (SELECT *, CAST(running AS DOUBLE) / nullif(CAST(sum(earned) OVER () AS DOUBLE), 0) AS share,
                  CAST(running - earned AS DOUBLE) / nullif(CAST(sum(earned) OVER () AS DOUBLE), 0) AS share_before FROM ranked)
SELECT Product_ID, CAST(total AS DOUBLE) AS Total_Sales, rank, share AS cumulative_share,
       CASE WHEN total <= 0 THEN 'C' WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares
"""

# Every cleaned line finds at most one period of its product; lines without one have no description.
SALES_BY_DESCRIPTION_OF_DAY_SQL = f"""
WITH clean_lines AS ({CLEAN_SALES_SQL}), periods AS ({PRODUCT_DIM_HISTORY_SQL})
SELECT p.Category, p."Sub-Category", p.Product_Name, count(*) AS lines,
       CAST(sum(CAST(l.Sales AS DECIMAL(18,4))) AS DOUBLE) AS Total_Sales
FROM clean_lines l LEFT JOIN periods p ON l.Product_ID = p.Product_ID AND l.Order_Date >= p.valid_from
     AND (p.valid_to IS NULL OR l.Order_Date <= p.valid_to)
GROUP BY ALL
"""
