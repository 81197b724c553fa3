"""Exact quantiles against a brute-force sort, including the narrowing search."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storeledger.functions.quantiles import exact_quantiles, select_ranks


def brute_disc(values, p):
    v = sorted(values)
    return v[max(1, math.ceil(p * len(v))) - 1]


def brute_linear(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    lo = math.floor(h)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def test_quantiles_of_four_values(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 8)], "x double")
    _, disc = exact_quantiles(df, {"x": [0.25, 0.5, 0.75]})["x"]
    _, lin = exact_quantiles(df, {"x": [0.25, 0.5, 0.75]}, interpolate=True)["x"]
    assert [disc[p] for p in (0.25, 0.5, 0.75)] == [1.0, 2.0, 4.0]
    assert [lin[p] for p in (0.25, 0.5, 0.75)] == [1.75, 3.0, 5.0]


def test_empty_column_gives_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    n, q = exact_quantiles(df, {"x": [0.5]})["x"]
    assert n == 0 and q[0.5] is None


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=300),
       st.sampled_from([0.01, 0.25, 0.5, 0.75, 0.99]))
def test_matches_sort_with_many_ties(spark, values, p):
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(3)
    _, disc = exact_quantiles(df, {"x": [p]})["x"]
    _, lin = exact_quantiles(df, {"x": [p]}, interpolate=True)["x"]
    assert disc[p] == brute_disc(values, p)
    assert math.isclose(lin[p], brute_linear(values, p), rel_tol=1e-12, abs_tol=1e-12)


def test_search_takes_many_rounds_with_few_cells(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(100, 30, 20_000).round(4)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
    n = len(values)
    ranks = [1, 137, n // 2, n - 5, n]
    s = np.sort(values)
    got = select_ranks(df, {"x": (s[0], s[-1], ranks)}, cells=4)["x"]
    assert got == {k: float(s[k - 1]) for k in ranks}


def test_few_cells_through_the_quantile_api(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1_000_000, 5_000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    _, q = exact_quantiles(df, {"x": [0.25, 0.5, 0.75]}, cells=2)["x"]
    assert q == {p: brute_disc(list(values), p) for p in (0.25, 0.5, 0.75)}


def test_narrowing_search_with_one_value_holding_many_rows(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([np.full(4000, 42.0), rng.normal(0, 50, 6000).round(2)])
    rng.shuffle(values)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
    n = len(values)
    ranks = [1, n // 3, n // 2, (2 * n) // 3, n]
    s = np.sort(values)
    got = select_ranks(df, {"x": (s[0], s[-1], ranks)}, cells=4)["x"]
    assert got == {k: float(s[k - 1]) for k in ranks}


def test_heavy_value_through_the_quantile_api(spark):
    values = [7.0] * 3000 + [float(i) for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    _, q = exact_quantiles(df, {"x": [0.25, 0.5, 0.75]}, cells=2)["x"]
    assert q == {p: brute_disc(values, p) for p in (0.25, 0.5, 0.75)}


def test_infinite_and_extreme_values(spark):
    values = [-math.inf, -1.7e308, -1.0, 0.0, 5e-324, 2.0, 3.0, 1.7e308, math.inf]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (math.nan,)], "x double")
    found = select_ranks(df, {"x": (-math.inf, math.inf, list(range(1, 10)))})["x"]
    assert [found[k] for k in range(1, 10)] == values
