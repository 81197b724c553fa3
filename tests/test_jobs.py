"""End-to-end jobs: the analysis run agrees with the individual queries."""

from __future__ import annotations

from storeledger.plans import jobs, sales


def test_analysis_run_outputs_agree(spark, small_dir):
    summary = {r.output: r.rows for r in jobs.retail_analysis_job(spark, small_dir).collect()}
    clean_rows = sales.clean_sales(spark, small_dir).count()
    assert summary["serving/Retail_Data"] == clean_rows == summary["serving/Fact_Trans"]
    assert summary["serving/Cust_Dim"] == sales.customer_dim(spark, small_dir).count()
    assert summary["monthly_sales"] == sales.monthly_sales(spark, small_dir).count()
    assert summary["sales_by_location"] == sales.sales_by_location(spark, small_dir).count()
    assert summary["column_info"] == 6 and summary["describe_numeric"] == 2
    assert 1 <= summary["rfm_segmentation"] <= 4


def test_read_back_check_notices_one_altered_row(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F
    from storeledger.operators.publishing import ParquetStore, publish_star
    from storeledger.plans.sales import cleaned

    class Altering(ParquetStore):
        def read(self, name):
            back = super().read(name)
            least = back.agg(F.min("Row_ID")).first()[0] if name == "Retail_Data" else None
            return back if least is None else back.withColumn(
                "Sales", F.when(F.col("Row_ID") == least, F.col("Sales") + 1).otherwise(F.col("Sales")))

    checked = publish_star(cleaned(spark, small_dir), Altering(spark, str(tmp_path / "store"))).collect()
    assert [r.table_name for r in checked if not r.same_rows] == ["Retail_Data"]


def test_read_back_check_shuffles_no_hashes_and_counts_repeats(spark, capsys):
    from storeledger.operators.publishing import table_totals

    def totals(*rows):
        df = spark.createDataFrame(rows, "a int, `b c` string")
        checked = df.agg(*table_totals(df))
        checked.explain()
        return checked.first()

    assert totals((1, None), (2, "x"), (2, "x")) == totals((2, "x"), (1, None), (2, "x"))
    assert totals((1, None), (2, "x"), (2, "x")) != totals((1, None), (1, None), (2, "x"))
    assert totals((1, None), (1, None)) != totals((2, "x"), (2, "x")) and totals() == totals()
    assert "hashpartitioning" not in capsys.readouterr().out
