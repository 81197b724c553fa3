"""Column names and types of the sales export and of the cleaned sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Header of the sales export, as the exporting system spells it, in file order.
EXPORT_HEADER = (
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country", "City", "State", "Postal Code",
    "Region", "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
)

EXPORT_HEADER_LINE = ",".join(EXPORT_HEADER)


def clean_name(header: str) -> str:
    """Cleaned column name: each space becomes an underscore; case and hyphens stay."""
    return header.replace(" ", "_")


def raw_name(header: str) -> str:
    """Name of a header in a line table: lower case, words joined by underscores."""
    return header.lower().replace(" ", "_").replace("-", "_")


CLEAN_COLUMNS = tuple(clean_name(h) for h in EXPORT_HEADER)
RAW_COLUMNS = tuple(raw_name(h) for h in EXPORT_HEADER)
RAW_TO_CLEAN = dict(zip(RAW_COLUMNS, CLEAN_COLUMNS))

_RAW_TYPES = {"row_id": T.LongType(), "postal_code": T.IntegerType(), "sales": T.DoubleType()}

# Declared schema of a sales line table (dates still text).
RETAIL_LINES_SCHEMA = T.StructType(
    [T.StructField(c, _RAW_TYPES.get(c, T.StringType()), True) for c in RAW_COLUMNS]
)

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.IntegerType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("text", T.StringType(), True),
])

LINE_CORRECTIONS_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType(), True),
    T.StructField("row_id", T.LongType(), True),
    T.StructField("change_type", T.StringType(), True),
    T.StructField("sales", T.DoubleType(), True),
    T.StructField("postal_code", T.IntegerType(), True),
    T.StructField("changed_at", T.TimestampNTZType(), True),
    T.StructField("source", T.StringType(), True),
])

FACT_COLUMNS = ("Order_ID", "Customer_ID", "Product_ID", "Postal_Code", "Order_Date", "Sales")


def to_clean_names(df: DataFrame) -> DataFrame:
    """Rename line-table or export-header columns to the cleaned names.

    Known columns take their cleaned spelling (``sub_category`` and
    ``Sub-Category`` both become ``Sub-Category``); any other column only has
    its spaces turned into underscores, so extra columns pass through.
    """
    names = []
    for c in df.columns:
        if c in RAW_TO_CLEAN:
            names.append(RAW_TO_CLEAN[c])
        else:
            names.append(clean_name(c))
    return df.toDF(*names)
