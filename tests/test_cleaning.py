"""Cleaning operators on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from storeledger.functions.columns import EXPORT_HEADER
from storeledger.operators import cleaning
from storeledger.sources.files import read_csv

# A made-up nine-line sales export: one duplicate, an escaped quote, a missing
# postal code, a missing amount, an outlier, a product with two names and two
# ISO-week boundaries.
GOLDEN_CSV = """Order ID,Order Date,Ship Date,Customer ID,Customer Name,Segment,Country,Region,State,City,Postal Code,Product ID,Product Name,Category,Sub-Category,Sales
O1,30/12/2019,02/01/2020,C1,Ani,Consumer,X,West,S1,Alpha,100,P1,"Desk, 48"" wide",Furniture,Tables,10.0
O1,30/12/2019,02/01/2020,C1,Ani,Consumer,X,West,S1,Alpha,100,P2,Pen,Office,Art,20.0
O1,30/12/2019,02/01/2020,C1,Ani,Consumer,X,West,S1,Alpha,100,P2,Pen,Office,Art,20.0
O2,15/03/2020,18/03/2020,C1,Ani,Consumer,X,West,S1,Alpha,100,P2,Pen,Office,Art,30.0
O3,01/04/2020,05/04/2020,C2,Budi,Corporate,X,East,S2,Beta,200,P2,Pen v2,Office,Art,40.0
O4,01/01/2021,04/01/2021,C3,Citra,Consumer,X,East,S3,Gamma,,P3,Phone,Tech,Phones,50.0
O5,10/06/2021,12/06/2021,C4,Dewi,Home,X,South,S4,Delta,300,P3,Phone,Tech,Phones,60.0
O6,01/12/2021,03/12/2021,C5,Eka,Home,X,South,S4,Delta,300,P3,Phone,Tech,Phones,1000.0
O7,02/12/2021,04/12/2021,C2,Budi,Corporate,X,East,S2,Beta,200,P1,"Desk, 48"" wide",Furniture,Tables,
"""


@pytest.fixture(scope="module")
def golden_raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "sales.csv"
    path.write_text(GOLDEN_CSV)
    return read_csv(spark, str(path))


def test_read_csv_unescapes_doubled_quotes(golden_raw):
    names = {r[0] for r in golden_raw.select("Product Name").collect()}
    assert 'Desk, 48" wide' in names
    assert dict(golden_raw.dtypes)["Postal Code"] == "int"


def test_read_csv_drops_leading_zeros(spark, tmp_path):
    p = tmp_path / "zip.csv"
    p.write_text("Postal Code,Sales\n05401,1.5\n")
    assert read_csv(spark, str(p)).first()[0] == 5401


def test_duplicate_report_golden(golden_raw):
    r = cleaning.duplicate_report(golden_raw).first()
    assert (r.total_rows, r.distinct_rows, r.duplicate_rows) == (9, 8, 1)


def test_drop_duplicates_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None)], "x string, y double")
    assert cleaning.drop_duplicates(df).count() == 1


def test_normalize_columns_keeps_case_and_hyphen(golden_raw):
    names = cleaning.normalize_columns(golden_raw).columns
    assert "Sub-Category" in names and "Order_ID" in names and "Postal_Code" in names


def test_parse_dates_is_strict(spark):
    df = spark.createDataFrame([("01/02/2020",), ("31/02/2020",), ("junk",), ("1/2/2020",),
                                ("2020-02-01",), ("",), (" ",), (None,)], "Order_Date string")
    got = [r[0] for r in cleaning.parse_dates(df, ["Order_Date"]).collect()]
    assert got == [dt.date(2020, 2, 1)] + [None] * 7


def test_parse_dates_passes_date_columns(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 2),)], "Order_Date date")
    assert cleaning.parse_dates(df, ["Order_Date"]).first()[0] == dt.date(2020, 1, 2)


def test_null_counts_ignore_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "Sales double")
    assert cleaning.null_counts(df).first()[0] == 1


def test_quartiles_and_fences_are_not_interpolated(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 8)], "Sales double")
    f = cleaning.iqr_bounds(df, "Sales")
    assert (f.q1, f.q3) == (1.0, 4.0)
    assert (f.lower, f.upper) == (1 - 4.5, 4 + 4.5)


def test_median_skips_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (float("nan"),), (float("nan"),), (None,)],
                               "Postal_Code double")
    filled = cleaning.impute_median(df, "Postal_Code").collect()
    assert sorted(r[0] for r in filled) == [1.0, 2.0, 2.0, 2.0, 2.0, 3.0]


def test_impute_all_null_column_is_unchanged(spark):
    df = spark.createDataFrame([(None,), (None,)], "Postal_Code int")
    assert [r[0] for r in cleaning.impute_median(df, "Postal_Code").collect()] == [None, None]


def test_fences_keep_both_ends(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 7)], "Sales double")
    f = cleaning.iqr_bounds(df, "Sales")
    assert f.upper == 7.0
    assert cleaning.remove_outliers(df, f).count() == 5


def test_clean_sales_golden(golden_raw):
    clean = cleaning.clean_sales(golden_raw)
    rows = clean.collect()
    assert len(rows) == 6
    assert math.isclose(sum(r.Sales for r in rows), 210.0)
    gamma = [r for r in rows if r.City == "Gamma"][0]
    assert gamma.Postal_Code == 200
    assert dict(clean.dtypes)["Order_Date"] == "date"


def test_outlier_report_golden(golden_raw):
    deduped = cleaning.parse_dates(cleaning.normalize_columns(cleaning.drop_duplicates(golden_raw)))
    fences = cleaning.iqr_bounds(deduped, "Sales")
    assert (fences.q1, fences.q3, fences.lower, fences.upper) == (20.0, 60.0, -40.0, 120.0)
    r = cleaning.outlier_report(deduped, fences).first()
    assert (r.total_rows, r.outlier_rows, r.reported_clean_rows, r.kept_rows) == (8, 1, 7, 6)


def test_outlier_report_counts_nan_as_outlier(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (float("nan"),), (None,)], "Sales double")
    f = cleaning.iqr_bounds(df)
    r = cleaning.outlier_report(df, f).first()
    assert (r.outlier_rows, r.kept_rows, r.reported_clean_rows) == (1, 3, 4)


def test_export_header_is_complete():
    assert len(EXPORT_HEADER) == 18 and EXPORT_HEADER[0] == "Row ID"


def test_date_parse_failures_lists_each_bad_text(spark):
    df = spark.createDataFrame(
        [(1, "01/01/2020", "3/1/2020"), (2, "31/02/2022", "N/A"), (3, None, "02/01/2020")],
        "row_id bigint, order_date string, ship_date string")
    got = sorted(tuple(r) for r in cleaning.date_parse_failures(df).collect())
    assert got == [(1, "Ship_Date", "3/1/2020"), (2, "Order_Date", "31/02/2022"), (2, "Ship_Date", "N/A")]


def test_clean_sales_is_whole_on_real_table(spark, small_dir):
    from storeledger.sources.tables import read_table
    raw = read_table(spark, small_dir, "retail_lines")
    clean = cleaning.clean_sales(raw)
    assert clean.where(F.col("Postal_Code").isNull()).count() == 0
    assert clean.count() <= raw.dropDuplicates().count()


def test_drop_duplicates_shuffles_no_row_that_occurs_once(spark, capsys):
    rows = [(1, None, "a", 0.0), (1, None, "a", -0.0), (1, "a", None, 0.0), (2, "b", "A", float("nan")), (2, "b", "A", float("nan")),
            (2, "b", "a", float("nan"))]
    once = cleaning.drop_duplicates(spark.createDataFrame(rows, "n int, `b c` string, d string, e double"))
    once.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "LeftAnti" in plan
    assert once.columns == ["n", "b c", "d", "e"]
    assert sorted(str(tuple(r)[:3]) for r in once.collect()) == [
        "(1, 'a', None)", "(1, None, 'a')", "(2, 'b', 'A')", "(2, 'b', 'a')"]


def test_many_repeats_do_not_shuffle_the_other_rows(spark, capsys):
    rows = spark.range(20_000).select(F.col("id"), F.repeat(F.lit("x"), 50).alias("text"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
        once = cleaning.drop_duplicates(rows.union(rows.where("id % 2 = 0")))
        once.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
        assert once.count() == once.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
