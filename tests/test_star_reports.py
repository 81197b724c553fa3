"""Star schema and sales reports on the golden export, plus ordering on real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeledger.operators import cleaning, reports, star
from storeledger.plans import sales
from storeledger.sources.files import read_csv

from test_cleaning import GOLDEN_CSV


@pytest.fixture(scope="module")
def golden_star(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden-star") / "sales.csv"
    path.write_text(GOLDEN_CSV)
    return star.build_star(cleaning.clean_sales(read_csv(spark, str(path))))


def as_map(df, n_keys):
    return {tuple(r[:n_keys]): r[n_keys] for r in df.collect()}


def test_dimension_sizes(golden_star):
    assert golden_star.customer.count() == 4
    assert golden_star.product.count() == 4
    assert golden_star.product.select("Product_ID").distinct().count() == 3
    assert golden_star.location.count() == 4
    assert golden_star.time.count() == 5


def test_time_dim_uses_iso_week_beside_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2019, 12, 30),), (dt.date(2021, 1, 1),), (None,)],
                               "Order_Date date")
    rows = {r.Order_Date: r for r in star.time_dim(df).collect()}
    assert (rows[dt.date(2019, 12, 30)].Year, rows[dt.date(2019, 12, 30)].Week) == (2019, 1)
    assert (rows[dt.date(2021, 1, 1)].Year, rows[dt.date(2021, 1, 1)].Week) == (2021, 53)
    assert rows[None].Year is None and len(rows) == 3
    assert dict(star.time_dim(df).dtypes)["Quarter"] == "bigint"


def test_category_report_counts_each_description(golden_star):
    got = as_map(reports.sales_by_category_product(golden_star), 2)
    assert got == {("Furniture", 'Desk, 48" wide'): 10.0, ("Office", "Pen"): 90.0,
                   ("Office", "Pen v2"): 90.0, ("Tech", "Phone"): 110.0}


def test_location_segment_report(golden_star):
    got = {(r.City, r.Segment): r.Total_Sales for r in reports.sales_by_location_segment(golden_star).collect()}
    assert got == {("Alpha", "Consumer"): 60.0, ("Delta", "Home"): 60.0, ("Beta", "Consumer"): 50.0,
                   ("Gamma", "Consumer"): 50.0, ("Beta", "Corporate"): 40.0, ("Gamma", "Corporate"): 40.0}


def test_period_reports(golden_star):
    assert as_map(reports.monthly_sales(golden_star), 2) == {
        (2019, 12): 30.0, (2020, 3): 30.0, (2020, 4): 40.0, (2021, 1): 50.0, (2021, 6): 60.0}
    assert as_map(reports.quarterly_sales(golden_star), 2) == {
        (2019, 4): 30.0, (2020, 1): 30.0, (2020, 2): 40.0, (2021, 1): 50.0, (2021, 2): 60.0}
    assert as_map(reports.yearly_sales(golden_star), 1) == {(2019,): 30.0, (2020,): 70.0, (2021,): 110.0}


def test_location_report(golden_star):
    got = {r.City: r.Total_Sales for r in reports.sales_by_location(golden_star).collect()}
    assert got == {"Beta": 90.0, "Gamma": 90.0, "Alpha": 60.0, "Delta": 60.0}


def test_unique_keys_count_every_sale_once(spark, tmp_path):
    p = tmp_path / "s.csv"
    p.write_text(GOLDEN_CSV)
    clean = cleaning.clean_sales(read_csv(spark, str(p)))
    s = star.build_star(clean, unique_keys=True)
    total = sum(r.Total_Sales for r in reports.sales_by_category_product(s).collect())
    assert total == 210.0
    prod = {r.Product_ID: r.Product_Name for r in s.product.collect()}
    assert prod["P2"] == "Pen"


def test_commonest_tuple_breaks_ties_to_smallest_with_null_first(spark):
    df = spark.createDataFrame([("k", "b"), ("k", None), ("k", "a"), ("k", "b"), ("k", None)],
                               "key string, v string")
    assert star.commonest_tuple(df, "key", ("v",)).first().v is None


def test_report_join_totals_golden(golden_star):
    got = {r.path: (r.matched_rows, r.Total_Sales) for r in reports.report_join_totals(golden_star).collect()}
    assert got["fact"] == (6, 210.0)
    assert got["product"] == (9, 300.0)
    assert got["location"] == (8, 300.0)
    assert got["time"] == (6, 210.0)


def test_report_orders(spark, small_dir):
    rows = sales.sales_by_category_product(spark, small_dir).collect()
    keys = [((r.Category is not None, r.Category or ""), -r.Total_Sales) for r in rows]
    assert keys == sorted(keys)
    loc = [r.Total_Sales for r in sales.sales_by_location(spark, small_dir).collect()]
    assert loc == sorted(loc, reverse=True)
    months = [(r.Year, r.Month) for r in sales.monthly_sales(spark, small_dir).collect()]
    assert months == sorted(months)


def test_period_totals_agree(spark, small_dir):
    m = sales.monthly_sales(spark, small_dir).groupBy("Year").agg(F.sum("Total_Sales").alias("t"))
    y = {r.Year: r.Total_Sales for r in sales.yearly_sales(spark, small_dir).collect()}
    for r in m.collect():
        assert abs(r.t - y[r.Year]) < 1e-6


def test_top_rows_and_best_sellers(spark, small_dir):
    top = sales.top_report_rows(spark, small_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) <= 20
    best = sales.best_sellers_per_category(spark, small_dir).collect()
    by_cat = {}
    for r in best:
        by_cat.setdefault(r.Category, []).append((r["rank"], r.Total_Sales))
    for ranks in by_cat.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        totals = [t for _, t in ranks]
        assert totals == sorted(totals, reverse=True)


def test_top_k_per_group_handles_one_hot_group(spark):
    rows = [("hot", f"p{i}", float(i)) for i in range(500)] + [("cold", "q", 1.0)]
    df = spark.createDataFrame(rows, "g string, name string, v double")
    out = reports.top_k_per_group(df, ["g"], [F.desc("v"), F.asc("name")], 3, salt_on="name")
    got = sorted((r.g, r["rank"], r.v) for r in out.collect())
    assert got == [("cold", 1, 1.0), ("hot", 1, 499.0), ("hot", 2, 498.0), ("hot", 3, 497.0)]


def test_report_plan_prunes_columns_and_pushes_fences(spark, small_dir):
    plan = sales.monthly_sales(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans, plan
    for scan in scans:
        assert "ReadSchema: struct<Order_Date:date,Sales:double>" in scan
        assert "GreaterThanOrEqual(Sales," in scan and "LessThanOrEqual(Sales," in scan
    assert "partial_sum" in plan


def test_returns_count_outlying_amounts(spark):
    from storeledger.operators import history

    lines = spark.createDataFrame([("Tools", -90000.0), ("Tools", 5.0), ("Tools", None)], "Category string, Sales double")
    row = history.returns_by_category(lines).first()
    assert (row.return_lines, row.returned_sales, row.lines) == (1, -90000.0, 3)


def test_dated_dimension_ignores_stray_spellings_and_keeps_returns(spark):
    from datetime import date
    from storeledger.operators import history
    # Made-up names: a stray spelling on a day of better ones, then a new name, then the old one again.
    sold = [(1, "Pen"), (1, "Pen"), (2, "Pen"), (2, "Pen"), (2, "pen "), (3, "Pen v2"), (5, "Pen")]
    lines = spark.createDataFrame([("P", name, "Art", "Pens", date(2021, 5, day)) for day, name in sold],
                                  "Product_ID string, Product_Name string, Category string, `Sub-Category` string, "
                                  "Order_Date date")
    got = history.product_dim_history(lines).orderBy("version").collect()
    assert [(r.Product_Name, r.valid_from.day, r.valid_to and r.valid_to.day, r.lines) for r in got] == [
        ("Pen", 1, 2, 4), ("Pen v2", 3, 4, 1), ("Pen", 5, None, 1)]
