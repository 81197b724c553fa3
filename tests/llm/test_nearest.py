"""Nearest neighbours against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from storeledger.llm.nearest import nearest_vectors

COLUMNS = "vec_id bigint, embedding array<double>, rank int"


def plain_nearest(rows, asked, wanted):
    """Every query's nearest rows by comparing it with all of them."""
    width = max(len(v) for _, v in rows)
    ids = np.array([i for i, _ in rows])
    all_rows = np.array([list(v) + [0.0] * (width - len(v)) for _, v in rows])
    found = {}
    for query in asked:
        distance = np.sqrt(((all_rows - all_rows[ids == query][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:wanted]
        found[query] = [(int(ids[i]), float(distance[i])) for i in order]
    return found


@pytest.mark.parametrize("wanted", [1, 10])
def test_nearest_match_brute_force(spark, wanted):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((500, 9)) * rng.choice([1e-3, 1, 50], (500, 1)))]
    rows += [(i, rows[0][1]) for i in range(500, 900)]  # many copies of one vector
    rows += [(i, [float(i % 3 + 1)]) for i in range(900, 960)]  # shorter ones, all tied
    odd = [(2000, None), (2001, [0.0] * 9), (2002, [float("nan")] * 9), (2003, [None, 1.0]), (2004, []),
           (2005, [float("inf"), 1.0]), (None, [1.0])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd + rows[:5]], COLUMNS)
    found = {}
    for r in nearest_vectors(table.where("vec_id % 100 = 0"), table, wanted).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found == plain_nearest(rows, range(0, 960, 100), wanted)


def test_fewer_candidates_than_wanted(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0)], COLUMNS)
    assert [tuple(r) for r in nearest_vectors(table, table).orderBy("query_id").collect()] == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    assert nearest_vectors(table.limit(0), table).collect() == nearest_vectors(table, table.limit(0)).collect() == []
