"""Every query with reference SQL agrees with it in DuckDB on the small table folders."""

from __future__ import annotations

import os

import pytest

from conftest import duck_for
from storeledger.plans import (
                                sales, sales_sql)


def folders(root):
    return [os.path.join(root, f) for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, f))]


def test_approx_quantiles_within_rank_error(spark, small_dir):
    import math
    import numpy as np
    vals = np.array([r[0] for r in spark.read.parquet(f"{small_dir}/retail_lines.parquet")
                     .dropDuplicates().select("sales").collect() if r[0] is not None and not math.isnan(r[0])])
    vals.sort()
    n = len(vals)
    for r in sales.approx_sales_quantiles(spark, small_dir).collect():
        assert r.n == n
        lo = vals[max(1, math.ceil((r.probability - 0.001) * n)) - 1]
        hi = vals[min(n, math.ceil((r.probability + 0.001) * n)) - 1]
        assert lo <= r.value <= hi and r.value in set(vals)


def test_approx_distinct_customers_close_to_exact(spark, small_dir):
    con = duck_for(small_dir)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(sales_sql.APPROX_DISTINCT_CUSTOMERS_EXACT_SQL).fetchall()}
    got = {(r.Year, r.Month): (r.lines, r.customers)
           for r in sales.approx_distinct_customers_monthly(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, (lines, est) in got.items():
        assert lines == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.1 * exact[k][1]
