"""Fact profile against pandas, and the RFM segmentation rules and laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeledger.operators import cleaning, profiling, segmentation, star
from storeledger.sources.files import read_csv

from test_cleaning import GOLDEN_CSV


@pytest.fixture(scope="module")
def golden_clean(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden-prof") / "sales.csv"
    path.write_text(GOLDEN_CSV)
    return cleaning.clean_sales(read_csv(spark, str(path)))


def test_describe_numeric_matches_pandas(spark, golden_clean):
    fact = star.sales_fact(golden_clean)
    got = {r.column_name: r for r in profiling.describe_numeric(fact).collect()}
    pdf = fact.toPandas()
    for c in ("Postal_Code", "Sales"):
        d = pdf[c].astype(float).describe()
        r = got[c]
        assert r["count"] == d["count"]
        for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"),
                             ("p50", "50%"), ("p75", "75%"), ("max", "max")):
            assert math.isclose(r[ours], d[theirs], rel_tol=1e-9), (c, ours)


def test_describe_numeric_sales_golden(golden_clean):
    r = [x for x in profiling.describe_numeric(star.sales_fact(golden_clean)).collect()
         if x.column_name == "Sales"][0]
    assert (r["count"], r["mean"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == \
        (6, 35.0, 10.0, 22.5, 35.0, 47.5, 60.0)
    assert math.isclose(r["std"], 18.708286933869708)


def test_describe_categorical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "Order_ID string")
    r = profiling.describe_categorical(df, ("Order_ID",)).first()
    assert (r["count"], r["unique"], r["top"], r["freq"]) == (4, 2, "a", 2)


def test_describe_categorical_empty_column(spark):
    df = spark.createDataFrame([(None,)], "Order_ID string")
    r = profiling.describe_categorical(df, ("Order_ID",)).first()
    assert (r["count"], r["unique"], r["top"], r["freq"]) == (0, 0, None, None)


def test_missing_report_counts_nan_for_floats(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, None), (float("nan"), "b")], "Sales double, x string")
    got = {r.column_name: (r.missing, r.percentage) for r in profiling.missing_report(df).collect()}
    assert got["Sales"][0] == 2 and math.isclose(got["Sales"][1], 200 / 3)
    assert got["x"][0] == 1


def test_column_info_types(golden_clean):
    rows = {r.column_name: r for r in profiling.column_info(star.sales_fact(golden_clean)).collect()}
    assert [rows[c].data_type for c in ("Order_ID", "Postal_Code", "Order_Date", "Sales")] == \
        ["string", "int", "date", "double"]
    assert rows["Sales"].total_rows == 6


def test_rfm_golden_both_bases(golden_clean):
    pairs = {r.Customer_ID: (r.Recency, r.Frequency, r.Monetary)
             for r in segmentation.rfm(golden_clean).collect()}
    assert pairs == {"C1": (452, 9, 180.0), "C2": (435, 1, 40.0), "C3": (160, 1, 50.0), "C4": (0, 1, 60.0)}
    lines = {r.Customer_ID: (r.Frequency, r.Monetary)
             for r in segmentation.rfm(golden_clean, basis="lines").collect()}
    assert lines["C1"] == (3, 60.0)


def test_rfm_pairs_equal_a_real_self_join(spark, small_dir):
    from storeledger.plans.sales import cleaned
    clean = cleaned(spark, small_dir)
    a, b = clean.alias("a"), clean.alias("b")
    joined = (a.join(b, F.col("a.Customer_ID") == F.col("b.Customer_ID"))
               .groupBy(F.col("a.Customer_ID").alias("Customer_ID"))
               .agg(F.count(F.lit(1)).alias("f"), F.sum(F.col("a.Sales").cast("decimal(18,4)")).alias("m")))
    expect = {r.Customer_ID: (r.f, float(r.m)) for r in joined.collect()}
    got = {r.Customer_ID: (r.Frequency, r.Monetary) for r in segmentation.rfm(clean).collect()}
    assert got == expect


def test_rfm_skips_null_customers_but_their_dates_count(spark):
    df = spark.createDataFrame([(None, dt.date(2021, 1, 10), 1.0), ("c", dt.date(2021, 1, 1), 2.0)],
                               "Customer_ID string, Order_Date date, Sales double")
    rows = segmentation.rfm(df).collect()
    assert [(r.Customer_ID, r.Recency) for r in rows] == [("c", 9)]


def test_standardize_constant_feature_is_zero(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a int, b int")
    got = sorted((r.a_z, r.b_z) for r in segmentation.standardize(df, ("a", "b")).collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_three_points_give_three_clusters(spark):
    df = spark.createDataFrame(
        [("a", 1, 1, 1.0), ("b", 100, 1, 1.0), ("c", 1, 100, 500.0)],
        "Customer_ID string, Recency int, Frequency bigint, Monetary double")
    seg, clustering = segmentation.cluster_customers(df, k=4)
    assert seg.select("Segment").distinct().count() == 3
    assert sum(clustering.counts.values()) == 3


def test_strategy_rule_boundaries(spark):
    rows = [(0, 99.0, 51.0), (1, 99.0, 50.0), (2, 199.0, 50.0), (3, 300.0, 1.0),
            (4, 100.0, 51.0), (5, 200.0, 1.0), (6, 299.0, 99.0)]
    df = spark.createDataFrame(rows, "Segment int, Avg_Recency double, Avg_Frequency double")
    got = {r.Segment: r.Strategy for r in segmentation.segment_strategy(df).collect()}
    assert got == {0: "loyalty", 1: "discount", 2: "discount", 3: "reactivation",
                   4: None, 5: None, 6: None}


def test_kmeans_segments_are_a_fixed_point(spark, small_dir):
    from storeledger.plans import analysis
    seg = analysis.rfm_kmeans_segments(spark, small_dir).toPandas()
    z = analysis.rfm_standardized(spark, small_dir).toPandas()
    scores = analysis.rfm_scores(spark, small_dir).toPandas()
    assert len(seg) == len(z) == seg.Customer_ID.nunique()
    assert set(seg.Segment) <= {0, 1, 2, 3}
    m = seg.merge(z, on="Customer_ID").merge(scores, on="Customer_ID", suffixes=("", "_s"))
    assert (m.Recency == m.Recency_s).all() and (m.Frequency == m.Frequency_s).all()
    Z = m[["Recency_z", "Frequency_z", "Monetary_z"]].to_numpy()
    ids = sorted(m.Segment.unique())
    C = np.array([Z[m.Segment.to_numpy() == s].mean(axis=0) for s in ids])
    d = np.sqrt(((Z[:, None, :] - C[None]) ** 2).sum(-1))
    own = d[np.arange(len(Z)), [ids.index(s) for s in m.Segment]]
    assert (own <= d.min(axis=1) + 1e-6).all()


def test_cluster_centres_are_group_means(spark, small_dir):
    from storeledger.plans import analysis
    cc = analysis.rfm_cluster_centers(spark, small_dir).toPandas()
    z = analysis.rfm_standardized(spark, small_dir).toPandas()
    C = cc[["center_recency_z", "center_frequency_z", "center_monetary_z"]].to_numpy()
    Z = z[["Recency_z", "Frequency_z", "Monetary_z"]].to_numpy()
    nearest = np.argmin(((Z[:, None, :] - C[None]) ** 2).sum(-1), axis=1)
    assert cc.Customer_Count.sum() == len(z)
    for i, row in cc.iterrows():
        members = Z[nearest == i]
        assert len(members) == row.Customer_Count
        assert np.allclose(members.mean(axis=0), C[i], atol=1e-6)
    summary = analysis.rfm_segmentation(spark, small_dir).toPandas()
    assert summary.Customer_Count.sum() == len(z)
    assert list(summary.Segment) == sorted(summary.Segment)


def test_ml_scaler_agrees_with_z_columns(spark, small_dir):
    from pyspark.ml.functions import vector_to_array
    from storeledger.plans import analysis
    scores = analysis.rfm_scores(spark, small_dir).where(F.col("Recency").isNotNull())
    ml = {r.Customer_ID: r.z for r in segmentation.scale_features(scores)
          .select("Customer_ID", vector_to_array("scaled_features").alias("z")).collect()}
    ours = {r.Customer_ID: (r.Recency_z, r.Frequency_z, r.Monetary_z)
            for r in segmentation.rfm_standardized(analysis.rfm_scores(spark, small_dir)).collect()}
    assert set(ml) == set(ours)
    for cid, z in ours.items():
        assert np.allclose(ml[cid], z, atol=1e-9)
