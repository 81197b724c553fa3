"""Baskets, ABC classes, cohorts, similar accounts and forecasts, on lines made up for the test."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from storeledger.operators import baskets, customers, forecast, history, ranking
from storeledger.operators.publishing import row_changes
from storeledger.plans import sales

DAY = datetime.date(2024, 1, 1)


def orders(rows):
    """Customer, order and days since the first day as lines."""
    return [(c, o, None if d is None else DAY + datetime.timedelta(d)) for c, o, d in rows]


@pytest.mark.parametrize("block", [2, 7, 500])
def test_large_baskets_are_paired_block_by_block(spark, monkeypatch, block):
    rng = random.Random(1)
    held = {f"o{i}": {f"p{rng.randrange(60):02d}" for _ in range(rng.choice([1, 2, 5, 40]))} for i in range(30)}
    rows = [(o, p) for o, products in held.items() for p in products] * 2 + [(None, "p01"), ("o1", None), (None, None)]
    items = baskets.baskets(spark.createDataFrame(rows, "Order_ID string, Product_ID string"))
    sizes = items.groupBy("Order_ID").agg(F.count("*").alias("products"))
    found = {(r.Product_A, r.Product_B): r.orders for r in baskets.product_pairs(items, sizes, block).collect()}
    assert found == Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))


def test_confidence_and_lift(spark):
    rows = [("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("3", "a"), ("4", "c")]
    found = baskets.products_bought_together(spark.createDataFrame(rows, "Order_ID string, Product_ID string")).collect()
    assert [tuple(r) for r in found] == [("a", "b", 2, 2 / 3, 1.0, 2 * 4 / (3 * 2))]


def test_ranks_run_on_over_the_ranges(spark):
    values = [(i, Decimal(i % 7)) for i in range(500)]
    rows = spark.createDataFrame(values, "id int, value decimal(38,4)").repartition(5)
    found = ranking.rank_and_running_total(rows, [F.desc("value"), F.asc("id")], "value").orderBy("rank").collect()
    total, expected = Decimal(0), []
    for rank, (i, value) in enumerate(sorted(values, key=lambda v: (-v[1], v[0])), 1):
        total += value
        expected.append((i, value, rank, total))
    assert [tuple(r) for r in found] == expected


def test_abc_class_goes_by_where_a_share_begins(spark):
    sales = {"a": 79.0, "b": 2.0, "c": 14.5, "d": 4.5, "e": 0.0, "f": -5.0}
    fact = spark.createDataFrame([*sales.items(), (None, 9.0)], "Product_ID string, Sales double")
    found = ranking.product_abc_classes(fact).orderBy("rank").collect()
    assert [(r.Product_ID, r.abc_class) for r in found] == [("a", "A"), ("c", "A"), ("d", "B"), ("b", "C"), ("e", "C"), ("f", "C")]
    assert found[-1].cumulative_share == found[3].cumulative_share == 1.0
    none = ranking.product_abc_classes(fact.where("Sales <= 0")).collect()
    assert {(r.cumulative_share, r.abc_class) for r in none} == {(None, "C")}
    assert ranking.product_abc_classes(fact.limit(0)).collect() == []


def test_cohorts(spark):
    rows = orders([("x", "1", 0), ("x", "1", 0), ("x", "2", 40), ("y", "3", 20), ("z", "4", 45), (None, "5", 3), ("w", "6", None)])
    found = customers.retention_cohorts(spark.createDataFrame(rows, "Customer_ID string, Order_ID string, Order_Date date"))
    assert [tuple(r)[1:] for r in found.collect()] == [(0, 2, 2, 1.0), (1, 2, 1, 0.5), (0, 1, 1, 1.0)]


@pytest.mark.parametrize("rows", [[], [("x", "1", 0)], [("x", "1", 0), ("y", "2", 150), (None, "3", 900)]])
def test_repurchase_of_few_customers(spark, rows):
    lines = spark.createDataFrame(orders(rows), "Customer_ID string, Order_ID string, Order_Date date")
    found = {r.Customer_ID: r for r in customers.repurchase_prediction(lines).collect()}
    assert found.keys() == {c for c, _, _ in rows if c}
    assert all(0 < r.next_probability < 1 for r in found.values())


def test_a_sale_takes_the_description_of_its_day(spark):
    rows = [("p", "old", 0, 1.0), ("p", "old", 5, 2.0), ("p", "new", 9, 4.0), ("p", "new", 20, 8.0), ("p", "stray", 20, 16.0),
            ("p", "new", 20, 32.0), (None, "old", 3, 64.0), ("p", "old", None, 128.0)]
    clean = spark.createDataFrame([(p, n, "c", "s", None if d is None else DAY + datetime.timedelta(d), s) for p, n, d, s in rows],
                                  "Product_ID string, Product_Name string, Category string, `Sub-Category` string, Order_Date date, Sales double")
    found = {r.Product_Name: (r.lines, r.Total_Sales) for r in history.sales_by_description_of_day(clean).collect()}
    assert found == {"old": (2, 3.0), "new": (4, 60.0), None: (2, 192.0)}


def edits_between(a, b):
    """The plain edit distance, letter by letter."""
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_forecast_beats_last_year(spark, data_root):
    clean = sales.cleaned(spark, f"{data_root}/sf0.01")
    rows = forecast.monthly_sales_forecast(clean).collect()
    known = {(r[0], r[1]): float(r[2]) for r in clean.where("Order_Date IS NOT NULL")
             .groupBy("Category", F.trunc("Order_Date", "month")).agg(F.sum("Sales")).collect()}
    last = max(month for _, month in known)
    checked = [r for r in rows if r.Month <= last]
    assert len(checked) * 2 == len(rows) and all(r.Total_Sales is None for r in rows if r.Month > last)
    assert all(abs(r.Total_Sales - known.get((r.Category, r.Month), 0.0)) < 1e-3 for r in checked)
    last_year = sum(abs(known.get((r.Category, r.Month.replace(year=r.Month.year - 1)), 0.0) - r.Total_Sales) for r in checked)
    assert sum(abs(r.forecast - r.Total_Sales) for r in checked) < last_year


def test_forecast_of_short_and_broken_histories(spark):
    sold = [("new", 2024, 6, 10.0), (None, 2024, 5, 4.0), (None, 2023, 5, 2.0), ("gone", 2020, 1, 9.0), ("gone", None, 1, 9.0)]
    clean = spark.createDataFrame([(c, datetime.date(y, m, 3) if y else None, s) for c, y, m, s in sold],
                                  "Category string, Order_Date date, Sales double")
    found = {(r.Category, r.Month.year, r.Month.month): r for r in forecast.monthly_sales_forecast(clean).collect()}
    assert len(found) == 3 * 24 and all(0 <= r.forecast < 20 for r in found.values())
    assert found["new", 2024, 6].Total_Sales == 10 and found["new", 2024, 6].forecast == 0 and found["new", 2025, 1].forecast == 10
    assert found[None, 2025, 5].forecast > found[None, 2025, 4].forecast and found["gone", 2025, 1].forecast == 0
    assert forecast.monthly_sales_forecast(clean.limit(0)).collect() == []


def test_equal_rows_cancel_out_one_by_one(spark):
    before, after = ([(1, None), (1, None), (2, "x"), (3, "y")], [(1, None), (3, "y"), (3, "y"), (3, "Y")])
    assert row_changes(*(spark.createDataFrame(rows, "a int, `b c` string") for rows in (before, after))) == (4, 4, 2, 2)
