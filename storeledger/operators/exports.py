"""Reading landed CSV export lines into typed sales records, with a quarantine.

The input is one row per physical text line (``line_id``, ``file_name``,
``line_number``, ``landed_at``, ``text``), as files land in the drop folder.
Every step is a column expression, so a line is classified and split inside
whole-stage generated code without leaving the JVM:

* a leading byte-order mark and one trailing carriage return are removed;
* empty lines and header lines (anywhere in a file) are skipped;
* a field that starts with a double quote runs to its closing quote, a
  doubled quote inside standing for one; other fields are taken as they are;
* a line is well-formed when it has no unclosed quote, exactly 18 fields,
  an integer row id, an integer or empty postal code and a number, ``NaN``
  or empty as the amount. Other lines go to the quarantine with a reason.

The declared schema is fixed (:data:`RETAIL_LINES_SCHEMA`): nothing is
inferred per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import EXPORT_HEADER_LINE, RAW_COLUMNS, RETAIL_LINES_SCHEMA

# One CSV field: quoted, with anything up to the next comma after the closing
# quote, or unquoted. The quoted body is matched possessively, so a doubled quote
# is never re-read as the closing one, and by runs, so long fields need no deep
# backtracking stack.
_FIELD = r'"(?:[^"]++|"")*+"[^,]*|[^,"][^,]*|'
_CLOSED_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_FIELD_AND_COMMA = rf"({_FIELD}),"
_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
FIELD_COUNT = len(RAW_COLUMNS)


def prepared_text(text: Column) -> Column:
    """The line without a leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(text, r"^\x{FEFF}", "")
    return F.regexp_replace(no_bom, r"\r\z", "")


def _unquote(field: Column) -> Column:
    quoted_body = F.regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)"', 1)
    after_quote = F.regexp_extract(field, r'(?s)^"(?:[^"]++|"")*+"(.*)\z', 1)
    return F.when(field.startswith('"'),
                  F.concat(F.replace(quoted_body, F.lit('""'), F.lit('"')), after_quote)
                  ).otherwise(field)


def _empty_to_null(value: Column) -> Column:
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator, an optimizer barrier.

    Filters and projections above see plain attributes, so Catalyst cannot
    inline (and so repeat) an expensive expression into every place that uses
    it, such as a filter pushed below the projection.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def classify_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``_kind`` (header, empty, data or malformed), ``_reason`` and the parsed fields."""
    df = _computed_once(lines, _t=prepared_text(F.col(text_col)))
    t = F.col("_t")
    raw = F.regexp_extract_all(F.concat(t, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)
    df = _computed_once(df, _fields=F.transform(F.transform(raw, _unquote), _empty_to_null),
                        _closed=t.rlike(_CLOSED_LINE))
    f = F.col("_fields")

    def field(i: int) -> Column:
        return F.element_at(f, i + 1)

    row_id, postal, sales = field(0), field(11), field(17)
    row_id_ok = row_id.rlike(_INTEGER) & F.expr("try_cast(element_at(_fields, 1) AS BIGINT)").isNotNull()
    postal_ok = postal.isNull() | (postal.rlike(_INTEGER)
                                  & F.expr("try_cast(element_at(_fields, 12) AS INT)").isNotNull())
    sales_ok = sales.isNull() | (sales == "NaN") | sales.rlike(_NUMBER)
    closed = F.col("_closed")
    kind = (F.when(t == "", F.lit("empty"))
             .when(t == EXPORT_HEADER_LINE, F.lit("header"))
             .when(~closed, F.lit("malformed"))
             .when(F.size(f) != FIELD_COUNT, F.lit("malformed"))
             .when(~(row_id_ok & postal_ok & sales_ok), F.lit("malformed"))
             .otherwise(F.lit("data")))
    df = _computed_once(df, _kind=kind)
    reason = (F.when(F.col("_kind") != "malformed", F.lit(None).cast("string"))
               .when(~closed, F.lit("unclosed_quote"))
               .when(F.size(f) != FIELD_COUNT, F.lit("field_count"))
               .otherwise(F.lit("bad_value")))
    return df.withColumn("_reason", reason).drop("_closed")


def typed_fields() -> list[Column]:
    """The 18 declared columns from ``_fields`` of a well-formed line."""
    out = []
    for i, fld in enumerate(RETAIL_LINES_SCHEMA.fields):
        v = F.element_at(F.col("_fields"), i + 1)
        out.append(v.cast(fld.dataType).alias(fld.name))
    return out


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed sales records of the well-formed lines, with file name and line number."""
    c = classify_lines(lines)
    return c.where(F.col("_kind") == "data").select(*typed_fields(), "file_name", "line_number")


def parse_export_records(lines: DataFrame) -> DataFrame:
    """As :func:`parse_export_lines`, keeping ``landed_at`` too (for streaming jobs)."""
    c = classify_lines(lines)
    return c.where(F.col("_kind") == "data").select(
        *typed_fields(), "file_name", "line_number", "landed_at")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither empty, a header nor a well-formed record, with the reason."""
    c = classify_lines(lines)
    return c.where(F.col("_kind") == "malformed").select(
        "line_id", "file_name", "line_number", F.col("_reason").alias("reason"), "text")


def export_file_validation(lines: DataFrame) -> DataFrame:
    """One health row per file: counts of header, empty, data and malformed lines."""
    c = classify_lines(lines)
    k = F.col("_kind")
    return c.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(k == "header").alias("header_lines"),
        F.count_if(k == "empty").alias("empty_lines"),
        F.count_if(k == "data").alias("data_lines"),
        F.count_if(k == "malformed").alias("malformed_lines"),
        F.coalesce(F.max(F.when(F.col("line_number") == 1, k == "header")), F.lit(False))
         .alias("header_first"),
    )
