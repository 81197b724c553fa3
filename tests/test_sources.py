"""Sources and sinks: CSV with a declared schema, Parquet round trip, SQL views, top rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeledger.functions.columns import EXPORT_HEADER
from storeledger.operators import cleaning, reports, star
from storeledger.sources.files import read_csv, read_parquet, write_parquet

from test_cleaning import GOLDEN_CSV


def test_read_csv_with_declared_schema(spark, tmp_path):
    p = tmp_path / "s.csv"
    p.write_text(GOLDEN_CSV)
    ddl = ", ".join(f"`{h}` {'double' if h == 'Sales' else 'int' if h == 'Postal Code' else 'string'}"
                    for h in GOLDEN_CSV.splitlines()[0].split(","))
    df = read_csv(spark, str(p), ddl)
    assert dict(df.dtypes)["Order Date"] == "string" and df.count() == 9
    assert set(EXPORT_HEADER) - set(df.columns) == {"Row ID", "Ship Mode"}


def test_parquet_round_trip_keeps_rows_and_types(spark, tmp_path):
    p = tmp_path / "s.csv"
    p.write_text(GOLDEN_CSV)
    clean = cleaning.clean_sales(read_csv(spark, str(p)))
    out = str(tmp_path / "clean")
    write_parquet(clean, out)
    back = read_parquet(spark, out)
    assert back.dtypes == clean.dtypes
    assert back.exceptAll(clean).isEmpty() and clean.exceptAll(back).isEmpty()


def test_sql_over_registered_views(spark, tmp_path):
    p = tmp_path / "s.csv"
    p.write_text(GOLDEN_CSV)
    s = star.build_star(cleaning.clean_sales(read_csv(spark, str(p))))
    star.register_views(s)
    counted = spark.sql("SELECT Segment, count(*) FROM cust_dim LEFT SEMI JOIN fact_trans USING (Customer_ID) "
                        "GROUP BY Segment").collect()
    bought = s.customer.join(s.fact.select("Customer_ID").distinct(), "Customer_ID").groupBy("Segment").count()
    assert counted and sorted(map(tuple, counted)) == sorted(map(tuple, bought.collect()))


def test_top_rows_break_ties_by_keys(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0), (None, 5.0)], "k string, v double")
    got = reports.top_rows(df, 3, [F.desc("v"), F.asc_nulls_first("k")]).collect()
    assert [(r["rank"], r.k) for r in got] == [(1, "c"), (2, None), (3, "a")]


def test_cluster_settings_scale_with_input():
    from storeledger.sources.settings import cluster_settings
    small = cluster_settings(1 << 30, 16)
    big = cluster_settings(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "32"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
