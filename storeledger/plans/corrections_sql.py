"""Reference SQL (DuckDB dialect) for the correction jobs, used to test them."""

from storeledger.plans.sales_sql import CLEAN_SALES_SQL

# Lines with all changes applied: any delete removes the line; each field takes
# its latest setting update (greatest changed_at, then change_id).
APPLY_LINE_CORRECTIONS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM retail_lines),
ch AS (SELECT * REPLACE (lower(trim(change_type)) AS change_type)
       FROM (SELECT DISTINCT * FROM line_corrections)),
ok AS (SELECT * FROM ch WHERE change_type IN ('update', 'delete')),
del AS (SELECT DISTINCT row_id FROM ok WHERE change_type = 'delete'),
su AS (SELECT row_id, sales AS new_sales FROM (
         SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) AS rk
         FROM ok WHERE change_type = 'update' AND sales IS NOT NULL) WHERE rk = 1),
pu AS (SELECT row_id, postal_code AS new_postal FROM (
         SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) AS rk
         FROM ok WHERE change_type = 'update' AND postal_code IS NOT NULL) WHERE rk = 1)
SELECT l.* REPLACE (CASE WHEN su.row_id IS NOT NULL THEN su.new_sales ELSE l.sales END AS sales,
                    CASE WHEN pu.row_id IS NOT NULL THEN pu.new_postal ELSE l.postal_code END AS postal_code)
FROM lines l LEFT JOIN su ON l.row_id = su.row_id LEFT JOIN pu ON l.row_id = pu.row_id
WHERE l.row_id NOT IN (SELECT row_id FROM del)
"""

ORPHAN_CORRECTIONS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM line_corrections) c
WHERE NOT EXISTS (SELECT 1 FROM retail_lines l WHERE l.row_id = c.row_id)
"""

CORRECTED_MONTHLY_SALES_SQL = f"""
WITH retail_lines AS ({APPLY_LINE_CORRECTIONS_SQL}),
clean AS ({CLEAN_SALES_SQL})
SELECT CAST(year(Order_Date) AS INTEGER) AS Year, CAST(month(Order_Date) AS INTEGER) AS Month,
       CAST(sum(CAST(Sales AS DECIMAL(18,4))) AS DOUBLE) AS Total_Sales
FROM clean WHERE Order_Date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

_SERVING_TABLES = {"Retail_Data": "*", "Cust_Dim": "DISTINCT Customer_ID, Customer_Name, Segment",
                   "Product_Dim": 'DISTINCT Product_ID, Product_Name, Category, "Sub-Category"',
                   "Loc_Dim": "DISTINCT Postal_Code, Country, Region, State, City", "Time_Dim": "DISTINCT Order_Date",
                   "Fact_Trans": "Order_ID, Customer_ID, Product_ID, Postal_Code, Order_Date, Sales"}


def _changes(table: str, columns: str) -> str:
    old, new = f"SELECT {columns} FROM old_clean", f"SELECT {columns} FROM new_clean"
    counts = (old, new, f"{old} EXCEPT ALL {new}", f"{new} EXCEPT ALL {old}")
    names = ("old_rows", "new_rows", "removed_rows", "added_rows")
    return f"SELECT '{table}' AS table_name, " + ", ".join(
        f"(SELECT count(*) FROM ({rows})) AS {name}" for name, rows in zip(names, counts))


# The serving tables before and after the corrections, compared as multisets.
REPUBLISH_CORRECTED_STAR_SQL = f"""
WITH old_clean AS MATERIALIZED ({CLEAN_SALES_SQL}),
new_clean AS MATERIALIZED (WITH retail_lines AS ({APPLY_LINE_CORRECTIONS_SQL}) SELECT * FROM ({CLEAN_SALES_SQL}))
{" UNION ALL ".join(_changes(*table) for table in _SERVING_TABLES.items())}
"""
