"""Reference SQL (DuckDB dialect) for the customer jobs, used to test them."""

from storeledger.plans.sales_sql import PARSED_LINES_SQL

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH days AS (SELECT Customer_ID, Order_Date FROM ({PARSED_LINES_SQL})
              WHERE Customer_ID IS NOT NULL AND Order_Date IS NOT NULL),
cohorts AS (SELECT Customer_ID, CAST(date_trunc('month', min(Order_Date)) AS DATE) AS cohort_month
            FROM days GROUP BY Customer_ID),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, Order_Date) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT Customer_ID) AS active_customers,
       count(DISTINCT Customer_ID) / cohort_size AS retention
FROM days JOIN cohorts USING (Customer_ID) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""
