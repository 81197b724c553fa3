"""Correction merging: pure rule, stored table merges, idempotence and late arrivals."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from storeledger.functions.columns import RAW_COLUMNS
from storeledger.operators.corrections import LineTable, apply_changes, orphan_changes
from storeledger.operators.matching import split_by_keys

CHANGE_SCHEMA = ("change_id bigint, row_id bigint, change_type string, sales double, "
                 "postal_code int, changed_at timestamp_ntz, source string")


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


@pytest.fixture(scope="module")
def lines(spark):
    base = {c: None for c in RAW_COLUMNS}
    rows = []
    for rid in (1, 2, 3, 4, 5):
        r = dict(base, row_id=rid, order_id=f"SO-{rid}", sales=10.0 * rid, postal_code=100 + rid)
        rows.append(tuple(r[c] for c in RAW_COLUMNS))
    schema = ", ".join(f"{c} {'bigint' if c == 'row_id' else 'int' if c == 'postal_code' else 'double' if c == 'sales' else 'string'}"
                       for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)


# Made-up correction feed: a late arrival, a repeat delivery, mixed-case types,
# an update that sets nothing, a delete, an unknown type and an orphan.
CHANGES = [
    (1, 1, "update", 11.0, None, ts(2), "store"),
    (2, 1, "update", 12.0, None, ts(5), "store"),
    (3, 1, " Update", 99.0, None, ts(3), "audit"),      # made earlier than change 2, arrives later
    (3, 1, " Update", 99.0, None, ts(3), "audit"),      # repeated delivery
    (4, 2, "UPDATE", None, 777, ts(4), "backoffice"),
    (5, 2, "update", None, None, ts(6), "store"),       # sets nothing
    (6, 3, "delete", None, None, ts(1), "store"),
    (7, 3, "update", 5.0, None, ts(9), "store"),        # line is deleted anyway
    (8, 4, "merge", 1.0, 1, ts(1), "store"),            # unknown type, ignored
    (9, 42, "update", 1.0, None, ts(1), "store"),       # no such line
    (10, 5, "update", 50.5, None, ts(7), "store"),
    (11, 5, "update", 60.5, None, ts(7), "store"),      # same time, larger id wins
]


def expected():
    return {1: (12.0, 101), 2: (20.0, 777), 4: (40.0, 104), 5: (60.5, 105)}


def as_map(df):
    return {r.row_id: (r.sales, r.postal_code) for r in df.collect()}


def test_apply_changes_rule(spark, lines):
    changes = spark.createDataFrame(CHANGES, CHANGE_SCHEMA)
    assert as_map(apply_changes(lines, changes)) == expected()


def test_orphans_are_distinct_and_unchanged(spark, lines):
    changes = spark.createDataFrame(CHANGES, CHANGE_SCHEMA)
    got = orphan_changes(lines, changes).collect()
    assert [(r.change_id, r.row_id, r.change_type) for r in got] == [(9, 42, "update")]


def _table(spark):
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    base = f"{d}/test-line-table-{uuid.uuid4().hex}"
    return LineTable(spark, f"{base}/lines", f"{base}/quarantine", buckets=4)


def test_stored_table_any_batch_order_and_replay(spark, lines):
    table = _table(spark)
    table.create(lines)
    late_first = sorted(CHANGES, key=lambda c: -c[0])
    batches = [late_first[:4], late_first[4:8], late_first[8:]]
    for i, b in enumerate(batches):
        table.merge(spark.createDataFrame(b, CHANGE_SCHEMA), i)
    assert as_map(table.current()) == expected()
    table.merge(spark.createDataFrame(batches[1], CHANGE_SCHEMA), 1)
    table.merge(spark.createDataFrame(CHANGES, CHANGE_SCHEMA), 3)
    assert as_map(table.current()) == expected()
    assert [r.change_id for r in table.quarantine().collect()] == [9]


def test_reopened_table_keeps_its_bucket_layout(spark, lines):
    table = _table(spark)
    table.create(lines)
    again = LineTable(spark, table.path, table.quarantine_path)
    again.merge(spark.createDataFrame(CHANGES, CHANGE_SCHEMA), 0)
    assert again.buckets == 4
    assert as_map(again.current()) == expected()
    assert table.stored().columns[-1] == "_bucket"


def test_a_stop_before_the_last_step_loses_no_line(spark, lines, monkeypatch):
    table = _table(spark)
    table.create(lines)
    before = as_map(table.current())
    changes = spark.createDataFrame(CHANGES, CHANGE_SCHEMA)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(table, "_make_current", stop)
        with pytest.raises(InterruptedError):
            table.merge(changes, 0)
    assert as_map(table.current()) == before and len(before) == 5
    table.merge(changes, 0)
    assert as_map(table.current()) == expected()


def test_quarantine_without_orphans_is_empty(spark, lines):
    table = _table(spark)
    table.create(lines)
    table.merge(spark.createDataFrame(CHANGES[:2], CHANGE_SCHEMA), 0)
    assert table.quarantine().isEmpty()


def test_a_batch_writes_no_line_again(spark, lines):
    table = _table(spark)
    table.create(lines)
    files = set(spark.read.parquet(f"{table.path}/lines/*").inputFiles())
    table.merge(spark.createDataFrame(CHANGES, CHANGE_SCHEMA), 0)
    assert set(spark.read.parquet(f"{table.path}/lines/*").inputFiles()) == files
    table.create(table.current())
    assert as_map(table.current()) == expected()


def test_lines_without_changes_are_not_shuffled(spark, lines, capsys):
    table = _table(spark)
    table.create(lines)
    table.merge(spark.createDataFrame(CHANGES, CHANGE_SCHEMA), 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        current = table.current()
        current.explain()
        assert "LeftAnti, BuildRight" in capsys.readouterr().out
        assert as_map(current) == expected()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("most_keys", [10, 10_000])
def test_split_by_keys_loses_no_match(spark, most_keys):
    rows, keys = spark.range(10_000), spark.range(0, 10_000, 10)
    maybe, never = split_by_keys(rows, "id", keys.union(keys), most_keys)
    found = {r.id for r in maybe.collect()}
    assert found >= set(range(0, 10_000, 10)) and found.isdisjoint(r.id for r in never.collect())
    assert maybe.count() + never.count() == 10_000
    assert most_keys == 10 or len(found) < 1_200
    narrow, _ = split_by_keys(rows.select(rows.id.cast("int")), "id", keys, most_keys)
    assert narrow.join(keys, "id").count() == 1_000
