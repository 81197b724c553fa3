"""Reference SQL (DuckDB dialect) for the profile and segmentation jobs, used to test them."""

from storeledger.plans.sales_sql import CLEAN_SALES_SQL

_FACT = f"""WITH clean AS ({CLEAN_SALES_SQL}),
fact AS (SELECT Order_ID, Customer_ID, Product_ID, Postal_Code, Order_Date, Sales FROM clean)
"""

_FACT_TYPES = [("Order_ID", "string"), ("Customer_ID", "string"), ("Product_ID", "string"),
               ("Postal_Code", "int"), ("Order_Date", "date"), ("Sales", "double")]

COLUMN_INFO_SQL = _FACT + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null, "
    f"count(*)::BIGINT AS total_rows FROM fact" for c, t in _FACT_TYPES)

MISSING_REPORT_SQL = _FACT + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "")
    + f")::BIGINT AS missing, CASE WHEN count(*) = 0 THEN NULL ELSE CAST(100.0 * count(*) FILTER "
    f"(WHERE {c} IS NULL" + (f" OR isnan({c})" if t == "double" else "")
    + ") AS DOUBLE) / count(*) END AS percentage FROM fact" for c, t in _FACT_TYPES)


def _numeric(c: str, nan: bool) -> str:
    valid = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if nan else "")
    v = f"CAST({c} AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, count(*)::BIGINT AS count, "
            f"CAST(sum(CAST({c} AS DECIMAL(38,4))) AS DOUBLE) / count(*) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM fact WHERE {valid}")


DESCRIBE_NUMERIC_SQL = _FACT + _numeric("Postal_Code", False) + "\nUNION ALL\n" + _numeric("Sales", True)


def _categorical(c: str, expr: str) -> str:
    return f"""SELECT '{c}' AS column_name, coalesce(sum(n), 0)::BIGINT AS count,
  count(v)::BIGINT AS unique, arg_min(v, (-n, v)) AS top, max(n)::BIGINT AS freq
FROM (SELECT {expr} AS v, count(*) AS n FROM fact WHERE {c} IS NOT NULL GROUP BY 1)"""


DESCRIBE_CATEGORICAL_SQL = _FACT + "\nUNION ALL\n".join([
    _categorical("Order_ID", "Order_ID"), _categorical("Customer_ID", "Customer_ID"),
    _categorical("Product_ID", "Product_ID"),
    _categorical("Order_Date", "strftime(Order_Date, '%Y-%m-%d')"),
])

# RFM by a real self-join of each customer's lines, the definition the pairwise scores follow.
RFM_SCORES_SQL = f"""WITH clean AS ({CLEAN_SALES_SQL}),
ref AS (SELECT max(Order_Date) AS r FROM clean)
SELECT a.Customer_ID,
  CAST(date_diff('day', max(a.Order_Date), (SELECT r FROM ref)) AS INTEGER) AS Recency,
  count(*)::BIGINT AS Frequency,
  CAST(sum(CAST(a.Sales AS DECIMAL(18,4))) AS DOUBLE) AS Monetary
FROM clean a JOIN clean b ON a.Customer_ID = b.Customer_ID
GROUP BY a.Customer_ID
"""

RFM_SCORES_LINES_SQL = f"""WITH clean AS ({CLEAN_SALES_SQL}),
ref AS (SELECT max(Order_Date) AS r FROM clean)
SELECT Customer_ID,
  CAST(date_diff('day', max(Order_Date), (SELECT r FROM ref)) AS INTEGER) AS Recency,
  count(*)::BIGINT AS Frequency,
  CAST(sum(CAST(Sales AS DECIMAL(18,4))) AS DOUBLE) AS Monetary
FROM clean WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID
"""

_RFM_CLOSED = f"""WITH clean AS ({CLEAN_SALES_SQL}),
ref AS (SELECT max(Order_Date) AS r FROM clean),
rfm AS (SELECT Customer_ID,
  CAST(date_diff('day', max(Order_Date), (SELECT r FROM ref)) AS INTEGER) AS Recency,
  (count(*) * count(*))::BIGINT AS Frequency,
  CAST(count(*) * sum(CAST(Sales AS DECIMAL(18,4))) AS DOUBLE) AS Monetary
  FROM clean WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID)
"""

RFM_FEATURES_SQL = _RFM_CLOSED + """
SELECT Customer_ID, [CAST(Recency AS DOUBLE), CAST(Frequency AS DOUBLE), Monetary] AS features
FROM rfm WHERE Recency IS NOT NULL
"""

RFM_STANDARDIZED_SQL = _RFM_CLOSED + """,
f AS (SELECT * FROM rfm WHERE Recency IS NOT NULL),
s AS (SELECT count(*) AS m, avg(CAST(Recency AS DOUBLE)) AS mr, stddev_samp(CAST(Recency AS DOUBLE)) AS sr,
        avg(CAST(Frequency AS DOUBLE)) AS mf, stddev_samp(CAST(Frequency AS DOUBLE)) AS sf,
        avg(Monetary) AS mm, stddev_samp(Monetary) AS sm FROM f)
SELECT Customer_ID,
  CASE WHEN m > 1 AND sr > 0 THEN (Recency - mr) / sr ELSE 0.0 END AS Recency_z,
  CASE WHEN m > 1 AND sf > 0 THEN (Frequency - mf) / sf ELSE 0.0 END AS Frequency_z,
  CASE WHEN m > 1 AND sm > 0 THEN (Monetary - mm) / sm ELSE 0.0 END AS Monetary_z
FROM f, s
"""

RULE_SEGMENT_STRATEGY_SQL = _RFM_CLOSED + """,
seg AS (SELECT *, CAST(least(floor(Recency / 100), 3) AS INTEGER) AS Segment FROM rfm WHERE Recency IS NOT NULL),
summ AS (SELECT Segment,
  CAST(sum(Recency) AS DOUBLE) / count(*) AS Avg_Recency,
  CAST(sum(CAST(Frequency AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS Avg_Frequency,
  CAST(sum(CAST(Monetary AS DECIMAL(38,4))) AS DOUBLE) / count(*) AS Avg_Monetary,
  count(*)::BIGINT AS Customer_Count FROM seg GROUP BY Segment)
SELECT *, CASE WHEN Avg_Recency < 100 AND Avg_Frequency > 50 THEN 'loyalty'
               WHEN Avg_Recency < 200 AND Avg_Frequency <= 50 THEN 'discount'
               WHEN Avg_Recency >= 300 THEN 'reactivation' END AS Strategy
FROM summ ORDER BY Segment
"""
