"""Reference SQL (DuckDB dialect) for the CSV export jobs, used to test them.

The tokenizer is written for RE2, which has no possessive quantifiers: a quoted
field's closing quote may not be followed by another quote, which makes the
match unambiguous in the same way.
"""

from storeledger.functions.columns import CLEAN_COLUMNS, EXPORT_HEADER_LINE
from storeledger.plans.sales_sql import CLEAN_SALES_SQL, OUTLIER_REPORT_SQL, PARSED_LINES_SQL

_F = '"(?:[^"]|"")*"(?:[^",][^,]*)?|[^,"][^,]*|'
_TYPES = ["BIGINT"] + ["VARCHAR"] * 10 + ["INTEGER"] + ["VARCHAR"] * 5 + ["DOUBLE"]
_NAMES = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
          "customer_name", "segment", "country", "city", "state", "postal_code", "region",
          "product_id", "category", "sub_category", "product_name", "sales"]

# Every line prepared, split and classified as header, empty, data or malformed.
CLASSIFIED_EXPORT_LINES_SQL = f"""
WITH prep AS (
  SELECT *, regexp_replace(regexp_replace(text, '^\\x{{FEFF}}', ''), '\\r$', '') AS t FROM export_lines),
cls AS (
  SELECT *, regexp_full_match(t, '(?:{_F})(?:,(?:{_F}))*') AS closed,
    list_transform(regexp_extract_all(t || ',', '({_F}),', 1), lambda x:
      CASE WHEN x = '' THEN NULL
           WHEN starts_with(x, '"') THEN nullif(replace(regexp_extract(x, '^"((?:[^"]|"")*)"', 1), '""', '"')
                                              || regexp_extract(x, '^"(?:[^"]|"")*"(.*)$', 1), '')
           ELSE x END) AS fl
  FROM prep)
SELECT *,
  CASE WHEN t = '' THEN 'empty'
       WHEN t = '{EXPORT_HEADER_LINE}' THEN 'header'
       WHEN NOT closed THEN 'malformed'
       WHEN len(fl) <> 18 THEN 'malformed'
       WHEN NOT (regexp_full_match(fl[1], '[+-]?[0-9]+') AND TRY_CAST(fl[1] AS BIGINT) IS NOT NULL) THEN 'malformed'
       WHEN NOT (fl[12] IS NULL OR (regexp_full_match(fl[12], '[+-]?[0-9]+') AND TRY_CAST(fl[12] AS INTEGER) IS NOT NULL)) THEN 'malformed'
       WHEN NOT (fl[18] IS NULL OR fl[18] = 'NaN' OR regexp_full_match(fl[18], '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?')) THEN 'malformed'
       ELSE 'data' END AS kind,
  CASE WHEN NOT closed THEN 'unclosed_quote' WHEN len(fl) <> 18 THEN 'field_count' ELSE 'bad_value' END AS reason
FROM cls
"""

_TYPED = ", ".join(
    f"CAST(fl[{i + 1}] AS {t}) AS {n}" for i, (n, t) in enumerate(zip(_NAMES, _TYPES)))

PARSE_CSV_EXPORTS_SQL = f"""
SELECT {_TYPED}, file_name, line_number FROM ({CLASSIFIED_EXPORT_LINES_SQL}) WHERE kind = 'data'
"""

CSV_MALFORMED_LINES_SQL = f"""
SELECT line_id, file_name, line_number, reason, text FROM ({CLASSIFIED_EXPORT_LINES_SQL})
WHERE kind = 'malformed'
"""

EXPORT_FILE_VALIDATION_SQL = f"""
SELECT file_name, min(landed_at) AS landed_at, count(*)::BIGINT AS total_lines,
  count(*) FILTER (WHERE kind = 'header')::BIGINT AS header_lines,
  count(*) FILTER (WHERE kind = 'empty')::BIGINT AS empty_lines,
  count(*) FILTER (WHERE kind = 'data')::BIGINT AS data_lines,
  count(*) FILTER (WHERE kind = 'malformed')::BIGINT AS malformed_lines,
  coalesce(bool_or(line_number = 1 AND kind = 'header'), false) AS header_first
FROM ({CLASSIFIED_EXPORT_LINES_SQL}) GROUP BY file_name
"""

# The cleaning SQL reads a view named retail_lines; here it is the parsed records.
MONTHLY_SALES_FROM_RAW_SQL = f"""
WITH retail_lines AS (SELECT {", ".join(_NAMES)} FROM ({PARSE_CSV_EXPORTS_SQL})),
clean AS ({CLEAN_SALES_SQL})
SELECT CAST(year(Order_Date) AS INTEGER) AS Year, CAST(month(Order_Date) AS INTEGER) AS Month,
       CAST(sum(CAST(Sales AS DECIMAL(18,4))) AS DOUBLE) AS Total_Sales
FROM clean WHERE Order_Date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

_RECORD_COLUMNS = ", ".join(_NAMES)

# Distinct parsed records with the earliest landing time of the lines giving them.
STREAM_INGEST_EXPORTS_SQL = f"""
SELECT {_RECORD_COLUMNS}, min(landed_at) AS first_landed_at
FROM (SELECT {_TYPED}, landed_at FROM ({CLASSIFIED_EXPORT_LINES_SQL}) WHERE kind = 'data')
GROUP BY ALL
"""

STREAM_MONTHLY_SALES_SQL = f"""
WITH r AS (SELECT DISTINCT {_RECORD_COLUMNS}
           FROM (SELECT {_TYPED} FROM ({CLASSIFIED_EXPORT_LINES_SQL}) WHERE kind = 'data')),
d AS (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS od FROM r)
SELECT CAST(year(od) AS INTEGER) AS Year, CAST(month(od) AS INTEGER) AS Month,
       count(*)::BIGINT AS lines, CAST(sum(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS Total_Sales
FROM d WHERE od IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales)
GROUP BY 1, 2 ORDER BY 1, 2
"""

# The cleaned sales table built from the landed CSV lines.
CSV_TO_CLEAN_SALES_SQL = f"""
WITH retail_lines AS (SELECT {_RECORD_COLUMNS} FROM ({PARSE_CSV_EXPORTS_SQL}))
SELECT * FROM ({CLEAN_SALES_SQL})
"""

_COUNTED = ", ".join(f'count(*) FILTER (WHERE "{name}" IS NULL) AS "{name}"' for name in CLEAN_COLUMNS)

# Audit figures of the cleaning job over the landed CSV lines.
RETAIL_CLEANING_JOB_SQL = f"""
WITH retail_lines AS (SELECT {_RECORD_COLUMNS} FROM ({PARSE_CSV_EXPORTS_SQL})),
parsed AS ({PARSED_LINES_SQL}), outliers AS ({OUTLIER_REPORT_SQL}),
before_filling AS (UNPIVOT (SELECT {_COUNTED} FROM parsed) ON COLUMNS(*) INTO NAME column_name VALUE rows),
figures AS (SELECT 'read_rows' AS figure, (SELECT count(*) FROM retail_lines) AS rows
  UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM retail_lines) - (SELECT count(*) FROM parsed)
  UNION ALL SELECT 'outlier_rows', outlier_rows FROM outliers
  UNION ALL SELECT 'reported_clean_rows', reported_clean_rows FROM outliers
  UNION ALL SELECT 'written_rows', (SELECT count(*) FROM ({CLEAN_SALES_SQL})))
SELECT figure, '*' AS column_name, rows FROM figures
UNION ALL SELECT 'missing_before', column_name, rows FROM before_filling
UNION ALL SELECT 'missing_after', column_name,
  CASE WHEN column_name = 'Postal_Code' AND rows < (SELECT count(*) FROM parsed) THEN 0 ELSE rows END FROM before_filling
"""

# A week closes 21 days after its Monday; records that land later only count as late.
STREAM_WEEKLY_CLOSING_SQL = f"""
WITH r AS ({STREAM_INGEST_EXPORTS_SQL}),
d AS (SELECT *, CAST(date_trunc('week', CASE WHEN regexp_full_match(order_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                                        THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END) AS DATE) AS week_start FROM r),
t AS (SELECT *, first_landed_at >= CAST(week_start + 21 AS TIMESTAMP) AS late FROM d
      WHERE week_start IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales))
SELECT week_start, count(*) FILTER (WHERE NOT late)::BIGINT AS lines,
       coalesce(CAST(sum(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE NOT late) AS DOUBLE), 0.0) AS Total_Sales,
       count(*) FILTER (WHERE late)::BIGINT AS late_lines
FROM t GROUP BY week_start ORDER BY week_start
"""
