"""Reference SQL (DuckDB dialect) for the sales jobs, used to test them.

Each constant is a complete query over the tables registered as views under
their own names (``retail_lines``, ``line_corrections``, ...), written from
the definition of the result rather than from the Spark plan: quantiles by
explicit ranks, dimension joins as plain joins. Amounts are summed as
``DECIMAL(18,4)`` so totals do not depend on summation order.
"""

# Deduplicated lines with cleaned names and strictly parsed dates.
PARSED_LINES_SQL = """
SELECT row_id AS Row_ID, order_id AS Order_ID,
  CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS Order_Date,
  CASE WHEN regexp_full_match(ship_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(ship_date, '%d/%m/%Y') AS DATE) END AS Ship_Date,
  ship_mode AS Ship_Mode, customer_id AS Customer_ID, customer_name AS Customer_Name,
  segment AS Segment, country AS Country, city AS City, state AS State,
  postal_code AS Postal_Code, region AS Region, product_id AS Product_ID,
  category AS Category, sub_category AS "Sub-Category", product_name AS Product_Name,
  sales AS Sales
FROM (SELECT DISTINCT * FROM retail_lines) d
"""

# The cleaned sales table: parsed lines, median-filled postal codes, sales inside the fences.
CLEAN_SALES_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
pc AS (SELECT Postal_Code AS v, row_number() OVER (ORDER BY Postal_Code) AS r,
              count(*) OVER () AS n FROM parsed WHERE Postal_Code IS NOT NULL),
med AS (SELECT min(v) AS m FROM pc WHERE r = greatest(1, ceil(0.5 * n))),
sv AS (SELECT Sales AS v, row_number() OVER (ORDER BY Sales) AS r, count(*) OVER () AS n
       FROM parsed WHERE Sales IS NOT NULL AND NOT isnan(Sales)),
q AS (SELECT max(CASE WHEN r = greatest(1, ceil(0.25 * n)) THEN v END) AS q1,
             max(CASE WHEN r = greatest(1, ceil(0.75 * n)) THEN v END) AS q3 FROM sv),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT p.* REPLACE (coalesce(p.Postal_Code, CAST((SELECT m FROM med) AS INTEGER)) AS Postal_Code)
FROM parsed p, f
WHERE p.Sales >= f.lo AND p.Sales <= f.hi
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_SALES_SQL})\n{body}"


DUPLICATE_REPORT_SQL = """
SELECT count(*)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_lines))::BIGINT AS distinct_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_lines)))::BIGINT AS duplicate_rows
FROM retail_lines
"""

EXACT_QUANTILES_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
pc AS (SELECT CAST(Postal_Code AS DOUBLE) AS v, row_number() OVER (ORDER BY Postal_Code) AS r,
              count(*) OVER () AS n FROM parsed WHERE Postal_Code IS NOT NULL),
sv AS (SELECT Sales AS v, row_number() OVER (ORDER BY Sales) AS r, count(*) OVER () AS n
       FROM parsed WHERE Sales IS NOT NULL AND NOT isnan(Sales)),
probs AS (SELECT * FROM (VALUES ('Postal_Code', 0.5), ('Sales', 0.25), ('Sales', 0.5), ('Sales', 0.75)) t(column_name, probability)),
counts AS (SELECT 'Postal_Code' AS column_name, (SELECT count(*) FROM pc) AS n
           UNION ALL SELECT 'Sales', (SELECT count(*) FROM sv))
SELECT p.column_name, CAST(p.probability AS DOUBLE) AS probability, CAST(c.n AS BIGINT) AS n,
  CASE WHEN p.column_name = 'Postal_Code'
       THEN (SELECT min(v) FROM pc WHERE r = greatest(1, ceil(p.probability * pc.n)))
       ELSE (SELECT min(v) FROM sv WHERE r = greatest(1, ceil(p.probability * sv.n))) END AS value
FROM probs p JOIN counts c USING (column_name)
"""

_SALES_QUARTILE_CTES = """
sv AS (SELECT Sales AS v, row_number() OVER (ORDER BY Sales) AS r, count(*) OVER () AS n
       FROM parsed WHERE Sales IS NOT NULL AND NOT isnan(Sales)),
q AS (SELECT max(CASE WHEN r = greatest(1, ceil(0.25 * n)) THEN v END) AS q1,
             max(CASE WHEN r = greatest(1, ceil(0.75 * n)) THEN v END) AS q3 FROM sv),
f AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
"""

SALES_IQR_FENCES_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}), {_SALES_QUARTILE_CTES}
SELECT q1, q3, lower, upper FROM f
"""

OUTLIER_REPORT_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}), {_SALES_QUARTILE_CTES}
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE Sales < lower OR Sales > upper)::BIGINT AS outlier_rows,
       (count(*) - count(*) FILTER (WHERE Sales < lower OR Sales > upper))::BIGINT AS reported_clean_rows,
       count(*) FILTER (WHERE Sales >= lower AND Sales <= upper)::BIGINT AS kept_rows
FROM parsed, f
"""

DATE_PARSE_FAILURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM retail_lines)
SELECT row_id AS Row_ID, 'Order_Date' AS column_name, order_date AS raw_value FROM d
WHERE order_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL, false)
UNION ALL
SELECT row_id, 'Ship_Date', ship_date FROM d
WHERE ship_date IS NOT NULL AND NOT coalesce(regexp_full_match(ship_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(ship_date, '%d/%m/%Y') IS NOT NULL, false)
"""

# NULLs per column of the deduplicated, parsed lines (NaN is not NULL).
NULL_COUNTS_SQL = f"""
SELECT
  count(*) FILTER (WHERE "Row_ID" IS NULL)::BIGINT AS "Row_ID",
  count(*) FILTER (WHERE "Order_ID" IS NULL)::BIGINT AS "Order_ID",
  count(*) FILTER (WHERE "Order_Date" IS NULL)::BIGINT AS "Order_Date",
  count(*) FILTER (WHERE "Ship_Date" IS NULL)::BIGINT AS "Ship_Date",
  count(*) FILTER (WHERE "Ship_Mode" IS NULL)::BIGINT AS "Ship_Mode",
  count(*) FILTER (WHERE "Customer_ID" IS NULL)::BIGINT AS "Customer_ID",
  count(*) FILTER (WHERE "Customer_Name" IS NULL)::BIGINT AS "Customer_Name",
  count(*) FILTER (WHERE "Segment" IS NULL)::BIGINT AS "Segment",
  count(*) FILTER (WHERE "Country" IS NULL)::BIGINT AS "Country",
  count(*) FILTER (WHERE "City" IS NULL)::BIGINT AS "City",
  count(*) FILTER (WHERE "State" IS NULL)::BIGINT AS "State",
  count(*) FILTER (WHERE "Postal_Code" IS NULL)::BIGINT AS "Postal_Code",
  count(*) FILTER (WHERE "Region" IS NULL)::BIGINT AS "Region",
  count(*) FILTER (WHERE "Product_ID" IS NULL)::BIGINT AS "Product_ID",
  count(*) FILTER (WHERE "Category" IS NULL)::BIGINT AS "Category",
  count(*) FILTER (WHERE "Sub-Category" IS NULL)::BIGINT AS "Sub-Category",
  count(*) FILTER (WHERE "Product_Name" IS NULL)::BIGINT AS "Product_Name",
  count(*) FILTER (WHERE "Sales" IS NULL)::BIGINT AS "Sales"
FROM ({PARSED_LINES_SQL})
"""

NULL_COUNTS_AFTER_FILLING_SQL = f"""SELECT * REPLACE (
  CASE WHEN EXISTS (FROM retail_lines WHERE postal_code IS NOT NULL) THEN 0 ELSE Postal_Code END AS Postal_Code)
FROM ({NULL_COUNTS_SQL})"""

CUSTOMER_DIM_SQL = _with_clean("SELECT DISTINCT Customer_ID, Customer_Name, Segment FROM clean")

PRODUCT_DIM_SQL = _with_clean(
    'SELECT DISTINCT Product_ID, Product_Name, Category, "Sub-Category" FROM clean')

LOCATION_DIM_SQL = _with_clean(
    "SELECT DISTINCT Postal_Code, Country, Region, State, City FROM clean")

TIME_DIM_SQL = _with_clean("""
SELECT Order_Date, CAST(year(Order_Date) AS INTEGER) AS Year,
       CAST(floor((month(Order_Date) - 1) / 3) + 1 AS BIGINT) AS Quarter,
       CAST(month(Order_Date) AS INTEGER) AS Month, CAST(weekofyear(Order_Date) AS INTEGER) AS Week,
       CAST(day(Order_Date) AS INTEGER) AS Day
FROM (SELECT DISTINCT Order_Date FROM clean)
""")

SALES_FACT_SQL = _with_clean(
    "SELECT Order_ID, Customer_ID, Product_ID, Postal_Code, Order_Date, Sales FROM clean")


def _commonest(key: str, attrs: list[str]) -> str:
    cols = ", ".join([key, *attrs])
    order = ", ".join(f"{a} ASC NULLS FIRST" for a in attrs)
    return f"""SELECT {cols} FROM (
  SELECT {cols}, row_number() OVER (PARTITION BY {key} ORDER BY n DESC, {order}) AS rk
  FROM (SELECT {cols}, count(*) AS n FROM clean WHERE {key} IS NOT NULL GROUP BY ALL))
WHERE rk = 1"""


CUSTOMER_DIM_UNIQUE_SQL = _with_clean(_commonest("Customer_ID", ["Customer_Name", "Segment"]))
PRODUCT_DIM_UNIQUE_SQL = _with_clean(
    _commonest("Product_ID", ["Product_Name", "Category", '"Sub-Category"']))
LOCATION_DIM_UNIQUE_SQL = _with_clean(
    _commonest("Postal_Code", ["Country", "Region", "State", "City"]))

_DIMS = f"""
cust AS (SELECT DISTINCT Customer_ID, Customer_Name, Segment FROM clean),
prod AS (SELECT DISTINCT Product_ID, Product_Name, Category, "Sub-Category" FROM clean),
loc AS (SELECT DISTINCT Postal_Code, Country, Region, State, City FROM clean),
tim AS (SELECT DISTINCT Order_Date, year(Order_Date) AS Year, month(Order_Date) AS Month,
        floor((month(Order_Date) - 1) / 3) + 1 AS Quarter FROM clean)
"""

_UDIMS = f"""
cust AS ({_commonest("Customer_ID", ["Customer_Name", "Segment"])}),
prod AS ({_commonest("Product_ID", ["Product_Name", "Category", '"Sub-Category"'])}),
loc AS ({_commonest("Postal_Code", ["Country", "Region", "State", "City"])})
"""


def _report(dims: str, body: str) -> str:
    return f"WITH clean AS ({CLEAN_SALES_SQL}),\n{dims}\n{body}"


_TOTAL = "CAST(sum(CAST(f.Sales AS DECIMAL(18,4))) AS DOUBLE) AS Total_Sales"

SALES_BY_CATEGORY_PRODUCT_SQL = _report(_DIMS, f"""
SELECT p.Category, p.Product_Name, {_TOTAL}
FROM clean f JOIN prod p ON f.Product_ID = p.Product_ID
GROUP BY p.Category, p.Product_Name ORDER BY p.Category, Total_Sales DESC""")

SALES_BY_CATEGORY_PRODUCT_UNIQUE_KEYS_SQL = _report(_UDIMS, f"""
SELECT p.Category, p.Product_Name, {_TOTAL}
FROM clean f JOIN prod p ON f.Product_ID = p.Product_ID
GROUP BY p.Category, p.Product_Name ORDER BY p.Category, Total_Sales DESC""")

SALES_BY_SUBCATEGORY_PRODUCT_SQL = _report(_DIMS, f"""
SELECT p."Sub-Category", p.Product_Name, {_TOTAL}
FROM clean f JOIN prod p ON f.Product_ID = p.Product_ID
GROUP BY p."Sub-Category", p.Product_Name ORDER BY p."Sub-Category", Total_Sales DESC""")

SALES_BY_LOCATION_SEGMENT_SQL = _report(_DIMS, f"""
SELECT l.Country, l.Region, l.State, l.City, c.Segment, {_TOTAL}
FROM clean f JOIN cust c ON f.Customer_ID = c.Customer_ID
JOIN loc l ON f.Postal_Code = l.Postal_Code
GROUP BY l.Country, l.Region, l.State, l.City, c.Segment ORDER BY Total_Sales DESC""")

SALES_BY_LOCATION_SEGMENT_UNIQUE_KEYS_SQL = _report(_UDIMS, f"""
SELECT l.Country, l.Region, l.State, l.City, c.Segment, {_TOTAL}
FROM clean f JOIN cust c ON f.Customer_ID = c.Customer_ID
JOIN loc l ON f.Postal_Code = l.Postal_Code
GROUP BY l.Country, l.Region, l.State, l.City, c.Segment ORDER BY Total_Sales DESC""")

MONTHLY_SALES_SQL = _report(_DIMS, f"""
SELECT CAST(t.Year AS INTEGER) AS Year, CAST(t.Month AS INTEGER) AS Month, {_TOTAL}
FROM clean f JOIN tim t ON f.Order_Date = t.Order_Date
GROUP BY t.Year, t.Month ORDER BY Year, Month""")

QUARTERLY_SALES_SQL = _report(_DIMS, f"""
SELECT CAST(t.Year AS INTEGER) AS Year, CAST(t.Quarter AS BIGINT) AS Quarter, {_TOTAL}
FROM clean f JOIN tim t ON f.Order_Date = t.Order_Date
GROUP BY t.Year, t.Quarter ORDER BY Year, Quarter""")

YEARLY_SALES_SQL = _report(_DIMS, f"""
SELECT CAST(t.Year AS INTEGER) AS Year, {_TOTAL}
FROM clean f JOIN tim t ON f.Order_Date = t.Order_Date
GROUP BY t.Year ORDER BY Year""")

SALES_BY_LOCATION_SQL = _report(_DIMS, f"""
SELECT l.Region, l.State, l.City, {_TOTAL}
FROM clean f JOIN loc l ON f.Postal_Code = l.Postal_Code
GROUP BY l.Region, l.State, l.City ORDER BY Total_Sales DESC""")

SALES_BY_LOCATION_UNIQUE_KEYS_SQL = _report(_UDIMS, f"""
SELECT l.Region, l.State, l.City, {_TOTAL}
FROM clean f JOIN loc l ON f.Postal_Code = l.Postal_Code
GROUP BY l.Region, l.State, l.City ORDER BY Total_Sales DESC""")

TOP_REPORT_ROWS_SQL = f"""
WITH rep AS ({SALES_BY_LOCATION_SQL})
SELECT CAST(row_number() OVER (ORDER BY Total_Sales DESC, Region ASC NULLS FIRST,
            State ASC NULLS FIRST, City ASC NULLS FIRST) AS INTEGER) AS rank,
       Region, State, City, Total_Sales
FROM rep ORDER BY rank LIMIT 20
"""

BEST_SELLERS_PER_CATEGORY_SQL = f"""
WITH rep AS ({SALES_BY_CATEGORY_PRODUCT_SQL}),
ranked AS (SELECT Category, CAST(row_number() OVER (PARTITION BY Category
             ORDER BY Total_Sales DESC, Product_Name ASC NULLS FIRST) AS INTEGER) AS rank,
             Product_Name, Total_Sales FROM rep)
SELECT * FROM ranked WHERE rank <= 10
"""

REPORT_JOIN_TOTALS_SQL = _report(_DIMS, """
SELECT 'fact' AS path, count(*)::BIGINT AS matched_rows,
       CAST(sum(CAST(Sales AS DECIMAL(18,4))) AS DOUBLE) AS Total_Sales FROM clean
UNION ALL
SELECT 'product', count(*)::BIGINT, CAST(sum(CAST(f.Sales AS DECIMAL(18,4))) AS DOUBLE)
FROM clean f JOIN prod p ON f.Product_ID = p.Product_ID
UNION ALL
SELECT 'location', count(*)::BIGINT, CAST(sum(CAST(f.Sales AS DECIMAL(18,4))) AS DOUBLE)
FROM clean f JOIN loc l ON f.Postal_Code = l.Postal_Code
UNION ALL
SELECT 'customer_location', count(*)::BIGINT, CAST(sum(CAST(f.Sales AS DECIMAL(18,4))) AS DOUBLE)
FROM clean f JOIN cust c ON f.Customer_ID = c.Customer_ID JOIN loc l ON f.Postal_Code = l.Postal_Code
UNION ALL
SELECT 'time', count(*)::BIGINT, CAST(sum(CAST(f.Sales AS DECIMAL(18,4))) AS DOUBLE)
FROM clean f JOIN tim t ON f.Order_Date = t.Order_Date
""")

DIMENSION_KEY_CONFLICTS_SQL = _report(_DIMS, """
SELECT 'customer' AS dimension, CAST(d.Customer_ID AS VARCHAR) AS key_value, d.tuples::BIGINT AS tuples,
       (SELECT count(*) FROM clean c WHERE c.Customer_ID = d.Customer_ID)::BIGINT AS lines
FROM (SELECT Customer_ID, count(*) AS tuples FROM cust WHERE Customer_ID IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1) d
UNION ALL
SELECT 'product', CAST(d.Product_ID AS VARCHAR), d.tuples::BIGINT,
       (SELECT count(*) FROM clean c WHERE c.Product_ID = d.Product_ID)::BIGINT
FROM (SELECT Product_ID, count(*) AS tuples FROM prod WHERE Product_ID IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1) d
UNION ALL
SELECT 'location', CAST(d.Postal_Code AS VARCHAR), d.tuples::BIGINT,
       (SELECT count(*) FROM clean c WHERE c.Postal_Code = d.Postal_Code)::BIGINT
FROM (SELECT Postal_Code, count(*) AS tuples FROM loc WHERE Postal_Code IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1) d
""")

REFERENCE_DATE_SQL = _with_clean("SELECT max(Order_Date) AS ref_date FROM clean")

APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = _with_clean("""
SELECT CAST(year(Order_Date) AS INTEGER) AS Year, CAST(month(Order_Date) AS INTEGER) AS Month,
       count(*)::BIGINT AS lines, count(DISTINCT Customer_ID)::BIGINT AS customers
FROM clean WHERE Order_Date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
""")

PUBLISH_STAR_SCHEMA_SQL = _report(_DIMS, """
SELECT 'Retail_Data' AS table_name, count(*)::BIGINT AS row_count, count(*)::BIGINT AS read_rows, true AS same_rows FROM clean
UNION ALL SELECT 'Cust_Dim', count(*)::BIGINT, count(*)::BIGINT, true FROM cust
UNION ALL SELECT 'Product_Dim', count(*)::BIGINT, count(*)::BIGINT, true FROM prod
UNION ALL SELECT 'Loc_Dim', count(*)::BIGINT, count(*)::BIGINT, true FROM loc
UNION ALL SELECT 'Time_Dim', count(*)::BIGINT, count(*)::BIGINT, true FROM (SELECT DISTINCT Order_Date FROM clean)
UNION ALL SELECT 'Fact_Trans', count(*)::BIGINT, count(*)::BIGINT, true FROM clean
""")

PRODUCT_DIM_HISTORY_SQL = _with_clean("""
SELECT Product_ID, Product_Name, Category, "Sub-Category", valid_from,
  CAST(lead(valid_from) OVER (PARTITION BY Product_ID ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
  last_seen, lines, CAST(version AS INTEGER) AS version
FROM (SELECT Product_ID, Product_Name, Category, "Sub-Category", version, min(day) AS valid_from, max(day) AS last_seen, sum(lines)::BIGINT AS lines
      FROM (SELECT *, sum(starts) OVER (PARTITION BY Product_ID ORDER BY day) AS version
            FROM (SELECT *, CASE WHEN lag(day) OVER w IS NOT NULL
                                  AND row(Product_Name, Category, "Sub-Category") IS NOT DISTINCT FROM lag(row(Product_Name, Category, "Sub-Category")) OVER w
                                 THEN 0 ELSE 1 END AS starts
                  FROM (SELECT Product_ID, Product_Name, Category, "Sub-Category", Order_Date AS day, count(*) AS lines
                        FROM clean WHERE Product_ID IS NOT NULL AND Order_Date IS NOT NULL
                        GROUP BY Product_ID, Order_Date, Product_Name, Category, "Sub-Category"
                        QUALIFY row_number() OVER (PARTITION BY Product_ID, Order_Date
                                                   ORDER BY count(*) DESC, Product_Name ASC NULLS FIRST, Category ASC NULLS FIRST, "Sub-Category" ASC NULLS FIRST) = 1)
                  WINDOW w AS (PARTITION BY Product_ID ORDER BY day)))
      GROUP BY Product_ID, Product_Name, Category, "Sub-Category", version)
""")

SHIP_DELAY_BY_MODE_SQL = f"""WITH lines AS ({PARSED_LINES_SQL})
SELECT Ship_Mode, count(*)::BIGINT AS lines,
  CAST(sum(date_diff('day', Order_Date, Ship_Date)) AS DOUBLE) / count(*) AS avg_delay_days,
  CAST(min(date_diff('day', Order_Date, Ship_Date)) AS INTEGER) AS min_delay_days,
  CAST(max(date_diff('day', Order_Date, Ship_Date)) AS INTEGER) AS max_delay_days,
  count(*) FILTER (WHERE Ship_Date < Order_Date)::BIGINT AS shipped_before_order
FROM lines WHERE Order_Date IS NOT NULL AND Ship_Date IS NOT NULL
GROUP BY Ship_Mode ORDER BY Ship_Mode NULLS FIRST
"""

RETURNS_BY_CATEGORY_SQL = f"""WITH lines AS ({PARSED_LINES_SQL})
SELECT Category, count(*) FILTER (WHERE Sales < 0)::BIGINT AS return_lines,
  CAST(coalesce(sum(CAST(CASE WHEN Sales < 0 THEN Sales END AS DECIMAL(18,4))), 0) AS DOUBLE) AS returned_sales,
  count(*)::BIGINT AS lines,
  CAST(count(*) FILTER (WHERE Sales < 0) AS DOUBLE) / count(*) AS return_share
FROM lines GROUP BY Category ORDER BY Category NULLS FIRST
"""

CUSTOMER_DIM_HISTORY_SQL = _with_clean("""
SELECT Customer_ID, Customer_Name, Segment, valid_from,
  CAST(lead(valid_from) OVER (PARTITION BY Customer_ID ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
  last_seen, lines, CAST(version AS INTEGER) AS version
FROM (SELECT Customer_ID, Customer_Name, Segment, version, min(day) AS valid_from, max(day) AS last_seen, sum(lines)::BIGINT AS lines
      FROM (SELECT *, sum(starts) OVER (PARTITION BY Customer_ID ORDER BY day) AS version
            FROM (SELECT *, CASE WHEN lag(day) OVER w IS NOT NULL
                                  AND row(Customer_Name, Segment) IS NOT DISTINCT FROM lag(row(Customer_Name, Segment)) OVER w
                                 THEN 0 ELSE 1 END AS starts
                  FROM (SELECT Customer_ID, Customer_Name, Segment, Order_Date AS day, count(*) AS lines
                        FROM clean WHERE Customer_ID IS NOT NULL AND Order_Date IS NOT NULL
                        GROUP BY Customer_ID, Order_Date, Customer_Name, Segment
                        QUALIFY row_number() OVER (PARTITION BY Customer_ID, Order_Date
                                                   ORDER BY count(*) DESC, Customer_Name ASC NULLS FIRST, Segment ASC NULLS FIRST) = 1)
                  WINDOW w AS (PARTITION BY Customer_ID ORDER BY day)))
      GROUP BY Customer_ID, Customer_Name, Segment, version)
""")

# Every pair of levels as a plain grouping of its own.
_PLACES = {"all": [], "region": ["Region"], "state": ["Region", "State"], "city": ["Region", "State", "City"]}
_PERIODS = {"all": [], "year": ["Year"], "quarter": ["Year", "Quarter"], "month": ["Year", "Quarter", "Month"]}
_TYPES = {"Region": "VARCHAR", "State": "VARCHAR", "City": "VARCHAR", "Year": "INTEGER", "Quarter": "BIGINT", "Month": "INTEGER"}


def _subtotal(place: str, period: str) -> str:
    grouped = [*_PLACES[place], *_PERIODS[period]]
    columns = ", ".join(f"{c if c in grouped else 'NULL'}::{t} AS {c}" for c, t in _TYPES.items())
    return f"""SELECT '{place}' AS place_level, '{period}' AS period_level, {columns}, count(*)::BIGINT AS lines,
      CAST(sum(CAST(Sales AS DECIMAL(18,4))) AS DOUBLE) AS Total_Sales FROM dated GROUP BY {", ".join(grouped) or "()"}
      HAVING count(*) > 0"""


SALES_SUBTOTALS_SQL = _with_clean(", dated AS (SELECT *, year(Order_Date) AS Year, quarter(Order_Date) AS Quarter, month(Order_Date) AS Month FROM clean)\n"
                                  + "\nUNION ALL ".join(_subtotal(a, b) for a in _PLACES for b in _PERIODS))
