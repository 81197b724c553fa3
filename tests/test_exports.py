"""CSV export lines: tokenizing, typing, quarantine reasons and file health."""

from __future__ import annotations

import datetime as dt

import pytest

from storeledger.functions.columns import EXPORT_HEADER_LINE
from storeledger.operators import exports

T0 = dt.datetime(2021, 5, 4, 6, 0, 0)

# Made-up export lines; the malformed ones are damaged on purpose.
GOOD = '7,SO-1,03/05/2021,05/05/2021,Standard,ZV-1,"Ann ""AJ"" Lee",Consumer,Estavia,Kor,Vel,00501,East,P-1,Tech,Phones,"Phone, 6"" screen",12.50'
LINES = [
    ("﻿" + EXPORT_HEADER_LINE, "header"),
    (GOOD + "\r", "data"),
    (GOOD.replace(",12.50", ",NaN"), "data"),
    (GOOD.replace(",00501,", ",,").replace(",12.50", ","), "data"),
    ("", "empty"),
    (EXPORT_HEADER_LINE, "header"),
    (GOOD[:60], "malformed"),
    (GOOD.replace('"Phone, 6"" screen"', '"Phone, 6 screen'), "malformed"),
    (GOOD + ",", "malformed"),
    (GOOD.replace("7,SO-1", "x7,SO-1"), "malformed"),
    (GOOD.replace(",00501,", ",5O1,"), "malformed"),
    (GOOD.replace(",12.50", ",12,5"), "malformed"),
    ("   ", "malformed"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i + 1, "exports/2021/05/sales_20210503.csv", i + 1, T0, t) for i, (t, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_number int, "
                                       "landed_at timestamp_ntz, text string")


def test_kinds(lines):
    got = [r["_kind"] for r in exports.classify_lines(lines).orderBy("line_id").collect()]
    assert got == [k for _, k in LINES]


def test_parsed_values(lines):
    rows = exports.parse_export_lines(lines).orderBy("line_number").collect()
    first = rows[0]
    assert first.row_id == 7 and first.customer_name == 'Ann "AJ" Lee'
    assert first.product_name == 'Phone, 6" screen' and first.postal_code == 501
    assert first.sales == 12.5 and first.order_date == "03/05/2021"
    assert rows[1].sales != rows[1].sales
    assert rows[2].postal_code is None and rows[2].sales is None


def test_malformed_reasons(lines):
    got = [r.reason for r in exports.malformed_lines(lines).orderBy("line_id").collect()]
    assert got == ["field_count", "unclosed_quote", "field_count", "bad_value", "bad_value",
                   "field_count", "field_count"]


def test_file_validation_adds_up(lines):
    r = exports.export_file_validation(lines).first()
    assert r.total_lines == len(LINES)
    assert (r.header_lines, r.empty_lines, r.data_lines, r.malformed_lines) == (2, 1, 3, 7)
    assert r.header_first is True


def test_long_quoted_field_does_not_overflow(spark):
    long_name = '"' + ('ab""c, ' * 3000) + '"'
    text = GOOD.replace('"Phone, 6"" screen"', long_name)
    df = spark.createDataFrame([(1, "f", 1, T0, text)], "line_id bigint, file_name string, "
                               "line_number int, landed_at timestamp_ntz, text string")
    row = exports.parse_export_lines(df).first()
    assert row.product_name == 'ab"c, ' * 3000


def test_reference_sql_on_real_lines(spark, small_dir):
    from conftest import canonical, duck_for
    from storeledger.plans import exports as plans
    from storeledger.plans import exports_sql
    con = duck_for(small_dir)
    for fn, sql in ((plans.parse_csv_exports, exports_sql.PARSE_CSV_EXPORTS_SQL),
                    (plans.csv_malformed_lines, exports_sql.CSV_MALFORMED_LINES_SQL),
                    (plans.export_file_validation, exports_sql.EXPORT_FILE_VALIDATION_SQL)):
        assert canonical(fn(spark, small_dir).collect()) == canonical(con.execute(sql).fetchall())


def test_read_export_files_from_a_drop_folder(spark, tmp_path):
    from storeledger.sources.exports import read_export_files
    folder = tmp_path / "drop" / "2021" / "05"
    folder.mkdir(parents=True)
    # Made-up export file: BOM, CRLF endings and an empty last line.
    body = "﻿" + EXPORT_HEADER_LINE + "\r\n" + GOOD + "\r\n" + GOOD.replace("7,SO-1", "8,SO-1") + "\r\n"
    (folder / "sales_20210503.csv").write_bytes(body.encode("utf-8"))
    (folder / "notes.txt").write_text("not an export")
    lines = read_export_files(spark, str(tmp_path / "drop"))
    rows = lines.orderBy("line_number").collect()
    assert [r.line_number for r in rows] == [1, 2, 3, 4]
    assert rows[3].text == "" and rows[1].text.endswith("\r")
    assert rows[0].file_name.endswith("sales_20210503.csv")
    parsed = exports.parse_export_lines(lines).collect()
    assert sorted(r.row_id for r in parsed) == [7, 8]
    health = exports.export_file_validation(lines).first()
    assert (health.header_lines, health.data_lines, health.empty_lines) == (1, 2, 1)
