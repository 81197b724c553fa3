"""Streaming jobs on a small made-up landing folder, with a restart between arrivals."""

from __future__ import annotations

import datetime as dt
import uuid


from storeledger.functions.columns import EXPORT_HEADER_LINE
from storeledger.streaming import exports as stream

LINE_SCHEMA = "line_id bigint, file_name string, line_number int, landed_at timestamp_ntz, text string"


def record(row_id, order_date, sales, name="Pen"):
    return (f"{row_id},SO-{row_id},{order_date},{order_date},Standard,C-1,Ann,Consumer,X,Kor,Vel,"
            f"00501,East,P-1,Office,Art,{name},{sales}")


# Made-up landed files: the second repeats one line of the first and the third
# is a re-delivery of the first; one line is cut short.
FILES = [
    ("a.csv", dt.datetime(2021, 5, 4), [EXPORT_HEADER_LINE, record(1, "03/05/2021", "10.5"),
                                        record(2, "01/02/2021", "NaN"), record(3, "30/04/2021", "4")]),
    ("b.csv", dt.datetime(2021, 5, 11), [EXPORT_HEADER_LINE, record(4, "10/05/2021", "2.25"),
                                         record(1, "03/05/2021", "10.5"), record(5, "10/05/2021", "1")[:20]]),
    ("a_r1.csv", dt.datetime(2021, 5, 20), [EXPORT_HEADER_LINE, record(1, "03/05/2021", "10.5"),
                                            record(2, "01/02/2021", "NaN"), record(3, "30/04/2021", "4")]),
]


def land(spark, landing, i):
    name, at, texts = FILES[i]
    rows = [(i * 100 + n, name, n + 1, at, t) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival-{i}")


def test_ingest_survives_restarts_and_repeats(spark):
    base = f"{spark.sparkContext.getCheckpointDir()}/test-stream-{uuid.uuid4().hex}"
    landing = f"{base}/landing"
    for i in range(len(FILES)):
        land(spark, landing, i)
        stream.start_export_ingest(spark, f"{landing}/*", f"{base}/records", f"{base}/quarantine",
                                   f"{base}/ckpt", f"{base}/months").awaitTermination()
    recs = stream.ingested_records(spark, f"{base}/records").collect()
    assert sorted(r.row_id for r in recs) == [1, 2, 3, 4]
    first = {r.row_id: r.first_landed_at for r in recs}
    assert first[1] == dt.datetime(2021, 5, 4) and first[4] == dt.datetime(2021, 5, 11)
    months = {(r.Year, r.Month): (r.lines, r.Total_Sales)
              for r in stream.running_month_totals(spark, f"{base}/months").collect()}
    assert months == {(2021, 5): (2, 12.75), (2021, 4): (1, 4.0)}
    bad = stream.quarantined_lines(spark, f"{base}/quarantine").collect()
    assert [(r.file_name, r.reason) for r in bad] == [("b.csv", "field_count")]


def test_late_line_counts_static_equals_stream(spark):
    base = f"{spark.sparkContext.getCheckpointDir()}/test-late-{uuid.uuid4().hex}"
    landing = f"{base}/landing"
    for i in range(len(FILES)):
        land(spark, landing, i)
        stream.start_late_line_counts(spark, f"{landing}/*", f"{base}/out", f"{base}/ckpt",
                                      late_after_days=14).awaitTermination()
    got = {r.landing_day: (r.lines, r.late_lines) for r in stream.latest_version(spark, f"{base}/out").collect()}
    static = stream.late_line_counts(spark.read.parquet(f"{landing}/*"), 14)
    assert got == {r.landing_day: (r.lines, r.late_lines) for r in static.collect()}
    assert got[dt.date(2021, 5, 4)] == (3, 1)
    assert got[dt.date(2021, 5, 20)] == (3, 3)


def test_ingest_from_landing_csv_files(spark, tmp_path):
    import os
    base = f"{spark.sparkContext.getCheckpointDir()}/test-csv-stream-{uuid.uuid4().hex}"
    drop = tmp_path / "drop"
    drop.mkdir()
    for i, (name, at, texts) in enumerate(FILES):
        path = drop / name
        path.write_text("\n".join(texts))
        os.utime(path, (at.timestamp(), at.timestamp()))
        stream.start_export_ingest(spark, str(drop), f"{base}/records", f"{base}/quarantine",
                                   f"{base}/ckpt", csv_files=True).awaitTermination()
    recs = stream.ingested_records(spark, f"{base}/records").collect()
    assert sorted(r.row_id for r in recs) == [1, 2, 3, 4]


def test_replayed_batch_changes_nothing(spark):
    base = f"{spark.sparkContext.getCheckpointDir()}/test-replay-{uuid.uuid4().hex}"
    job = stream.ExportIngest(spark, f"{base}/records", f"{base}/quarantine", f"{base}/months")
    batches = []
    for i in range(len(FILES)):
        name, at, texts = FILES[i]
        rows = [(i * 100 + n, name, n + 1, at, t) for n, t in enumerate(texts)]
        batches.append(spark.createDataFrame(rows, LINE_SCHEMA))
    for i, b in enumerate(batches):
        job.process(b, i)
    from conftest import canonical
    before = canonical(stream.ingested_records(spark, f"{base}/records").collect())
    months = canonical(stream.running_month_totals(spark, f"{base}/months").collect())
    assert len(before) == 4
    job.process(batches[1], 1)
    job.process(batches[2], 2)
    assert canonical(stream.ingested_records(spark, f"{base}/records").collect()) == before
    assert canonical(stream.running_month_totals(spark, f"{base}/months").collect()) == months


def test_late_line_flags_stream(spark):
    base = f"{spark.sparkContext.getCheckpointDir()}/test-flags-{uuid.uuid4().hex}"
    landing = f"{base}/landing"
    for i in range(len(FILES)):
        land(spark, landing, i)
        stream.start_late_line_flags(spark, f"{landing}/*", f"{base}/flags", f"{base}/ckpt",
                                     late_after_days=14).awaitTermination()
    got = sorted((r.file_name, r.line_number, r.delay_days)
                 for r in spark.read.parquet(f"{base}/flags").collect())
    static = sorted((r.file_name, r.line_number, r.delay_days)
                    for r in stream.late_lines(spark.read.parquet(f"{landing}/*")).collect())
    assert got == static and ("a.csv", 3, 92) in got


def test_exact_record_comparison_is_an_equi_join(spark, small_dir):
    from storeledger.streaming.exports import _same_record
    a = spark.read.parquet(f"{small_dir}/retail_lines.parquet")
    b = spark.read.parquet(f"{small_dir}/retail_lines.parquet").alias("b")
    plan = a.join(b, _same_record(a, b), "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert any(j in plan for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin"))


def test_first_batches_without_records_dates_or_malformed_lines(spark):
    base = f"{spark.sparkContext.getCheckpointDir()}/test-first-{uuid.uuid4().hex}"
    job = stream.ExportIngest(spark, f"{base}/records", f"{base}/quarantine", f"{base}/months")
    # Made-up deliveries: a header alone, a line without a date, and an amount beyond the decimal type.
    deliveries = [[EXPORT_HEADER_LINE], [record(1, "N/A", "3")],
                  [record(2, "03/05/2021", "1000000000000000"), record(3, "04/05/2021", "2.5")]]
    for i, texts in enumerate(deliveries):
        rows = [(i * 100 + n, f"{i}.csv", n + 1, dt.datetime(2021, 5, 4 + i), t) for n, t in enumerate(texts)]
        job.process(spark.createDataFrame(rows, LINE_SCHEMA), i)
        assert stream.quarantined_lines(spark, f"{base}/quarantine").isEmpty()
        assert stream.ingested_records(spark, f"{base}/records").count() == [0, 1, 3][i]
    months = stream.running_month_totals(spark, f"{base}/months").collect()
    assert [tuple(m) for m in months] == [(2021, 5, 2, 1e15 + 2.5)]


def test_closed_weeks_do_not_change(spark, monkeypatch):
    base = f"{spark.sparkContext.getCheckpointDir()}/test-weeks-{uuid.uuid4().hex}"
    # Made-up files: the second lands the moment the week of 3 May closes, and repeats a line of the first.
    files = [("a.csv", dt.datetime(2021, 5, 23, 23, 59), [record(1, "03/05/2021", "10.5"), record(2, "09/05/2021", "1")]),
             ("b.csv", dt.datetime(2021, 5, 24), [record(1, "03/05/2021", "10.5"), record(3, "09/05/2021", "4"),
                                                  record(4, "10/05/2021", "2"), record(5, "10/05/2021", "NaN"), record(6, "", "3")])]
    monkeypatch.setattr(f"{__name__}.FILES", files)
    for i in range(len(files)):
        land(spark, f"{base}/landing", i)
        stream.start_export_ingest(spark, f"{base}/landing/*", f"{base}/records", f"{base}/quarantine", f"{base}/ckpt",
                                   weekly_path=f"{base}/weeks", late_path=f"{base}/late").awaitTermination()
    assert [tuple(r) for r in stream.weekly_closing(spark, f"{base}/weeks").collect()] == [
        (dt.date(2021, 5, 3), 2, 11.5, 1), (dt.date(2021, 5, 10), 1, 2.0, 0)]
    assert [(r.row_id, r.sales) for r in stream.late_records(spark, f"{base}/late").collect()] == [(3, 4.0)]
