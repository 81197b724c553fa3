"""Cleaning of raw sales lines.

The cleaning job runs, in this order: drop exact repeats, normalise column
names, parse the two dates strictly, fill missing postal codes with the lower
median code, and drop sales outside the interquartile fences. The statistics
(median and quartiles) are exact and are computed once, after deduplication,
on a working copy of the deduplicated table, so the shuffle that removes
repeats runs a single time however many passes follow.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.columns import to_clean_names
from storeledger.functions.dates import DAY_FIRST, strict_date
from storeledger.functions.quantiles import exact_quantiles, first_pass_aggregates
from storeledger.operators.matching import split_by_keys
from storeledger.sources.scratch import materialize

DATE_COLUMNS = ("Order_Date", "Ship_Date")
IQR_FACTOR = 1.5
ROW_HASH = "_row_hash"


def duplicate_report(df: DataFrame) -> DataFrame:
    """One row: total rows, distinct rows (NULL = NULL, NaN = NaN) and surplus copies."""
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    return total.crossJoin(drop_duplicates(df).agg(F.count(F.lit(1)).alias("distinct_rows"))).select(
        "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each row; NULLs compare equal and text compares exactly.

    Only hashes of the rows are grouped to find those that occur more than
    once. Rows that may have such a hash are then compared in full; all others
    are distinct for certain and are neither shuffled nor held in memory,
    however many repeats there are. ``df`` is read several times, so write it
    down first if it is costly to compute.
    """
    rows = df.withColumn(ROW_HASH, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    repeated = materialize(rows.groupBy(ROW_HASH).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
                           .select(ROW_HASH), "repeated-hashes")
    copies, single = split_by_keys(rows, ROW_HASH, repeated)
    return single.union(copies.dropDuplicates()).drop(ROW_HASH)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Cleaned column names (spaces to underscores; known line-table names mapped)."""
    return to_clean_names(df)


def parse_dates(df: DataFrame, columns=DATE_COLUMNS, fmt: str = DAY_FIRST) -> DataFrame:
    """Parse day-first text columns in place; a column that is already a date passes."""
    out = {}
    for c in columns:
        if c not in df.columns:
            continue
        if isinstance(df.schema[c].dataType, T.DateType):
            continue
        out[c] = strict_date(c, fmt)
    return df.withColumns(out) if out else df


def null_counts(df: DataFrame) -> DataFrame:
    """One row with, for every column, the number of NULLs (NaN is not NULL)."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def date_parse_failures(deduped_raw: DataFrame, fmt: str = DAY_FIRST) -> DataFrame:
    """Date texts that strict parsing turns into NULL, one row per (line, column).

    Input is the deduplicated line table with its raw names; NULL texts are
    not failures. Both date columns are examined in one pass over the lines.
    """
    df = normalize_columns(deduped_raw)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in DATE_COLUMNS
    ])).alias("_d")
    return (df.select(F.col("Row_ID"), pairs)
              .select("Row_ID", "_d.column_name", "_d.raw_value")
              .where(F.col("raw_value").isNotNull() & strict_date("raw_value", fmt).isNull()))


@dataclass(frozen=True)
class Fences:
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None
    n: int


def fences_from_quartiles(q1, q3, n: int, k: float = IQR_FACTOR) -> Fences:
    if q1 is None or q3 is None:
        return Fences(None, None, None, None, n)
    iqr = q3 - q1
    return Fences(q1, q3, q1 - k * iqr, q3 + k * iqr, n)


def iqr_bounds(df: DataFrame, column: str = "Sales", k: float = IQR_FACTOR) -> Fences:
    """Global fences ``q1 - k IQR`` and ``q3 + k IQR`` from exact, non-interpolated quartiles."""
    n, q = exact_quantiles(df, {column: [0.25, 0.75]})[column]
    return fences_from_quartiles(q[0.25], q[0.75], n, k)


def fences_frame(spark, fences: Fences) -> DataFrame:
    schema = "q1 double, q3 double, lower double, upper double"
    return spark.createDataFrame([(fences.q1, fences.q3, fences.lower, fences.upper)], schema)


def outlier_report(df: DataFrame, fences: Fences, column: str = "Sales") -> DataFrame:
    """Outlier, printed-clean and kept counts for the given fences, in one aggregate.

    NaN is greater than every number in Spark, so NaN amounts are outliers; a
    NULL amount is neither an outlier nor kept.
    """
    c = F.col(column)
    if fences.lower is None:
        outlier = F.lit(False)
        kept = F.lit(False)
    else:
        outlier = (c < F.lit(fences.lower)) | (c > F.lit(fences.upper))
        kept = c.between(F.lit(fences.lower), F.lit(fences.upper))
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(outlier).alias("outlier_rows"),
        F.count_if(kept).alias("kept_rows"),
    ).select(
        "total_rows", "outlier_rows",
        (F.col("total_rows") - F.col("outlier_rows")).alias("reported_clean_rows"),
        "kept_rows",
    )


def remove_outliers(df: DataFrame, fences: Fences, column: str = "Sales") -> DataFrame:
    """Keep rows inside the fences, both ends included; NULL and NaN rows go too."""
    if fences.lower is None:
        return df.where(F.lit(False))
    return df.where(F.col(column).between(F.lit(fences.lower), F.lit(fences.upper)))


def fill_value(df: DataFrame, column: str, value):
    """Fill NULL (and NaN for floating columns) with ``value``, keeping the type."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    filled = F.coalesce(c, F.lit(value).cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        filled = F.when(F.isnan(c), F.lit(value).cast(dtype)).otherwise(filled)
    return df.withColumn(column, filled)


def impute_median(df: DataFrame, column: str = "Postal_Code", median=None) -> DataFrame:
    """Fill missing values with the lower median; an all-missing column stays as it is."""
    if median is None:
        _, q = exact_quantiles(df, {column: [0.5]})[column]
        median = q[0.5]
    if median is None:
        return df
    return fill_value(df, column, median)


@dataclass(frozen=True)
class CleaningStats:
    postal_median: float | None
    postal_n: int
    fences: Fences


STATS_SPEC = {"Postal_Code": [0.5], "Sales": [0.25, 0.75]}


def cleaning_stats(deduped: DataFrame, first_pass: dict | None = None,
                   k: float = IQR_FACTOR) -> CleaningStats:
    """Median postal code and sales fences of the deduplicated table, in shared passes."""
    q = exact_quantiles(deduped, STATS_SPEC, first_pass=first_pass)
    pn, pq = q["Postal_Code"]
    sn, sq = q["Sales"]
    return CleaningStats(pq[0.5], pn, fences_from_quartiles(sq[0.25], sq[0.75], sn, k))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """All distinct lines, renamed and date-parsed, outlying and missing amounts included."""
    return parse_dates(normalize_columns(drop_duplicates(raw)))


def deduplicated_columns(raw: DataFrame, *columns: str) -> DataFrame:
    """Some columns of all distinct lines, written once as a working table."""
    return materialize(distinct_lines(raw).select(*columns), "deduplicated-columns")


def deduplicated_lines_with_probe(raw: DataFrame) -> tuple[DataFrame, dict]:
    """Distinct lines written once as a working table, and what the write observed of them.

    The counts and extremes that the cleaning statistics start from are
    aggregated while the working table is written, so they cost no separate scan.
    """
    df = distinct_lines(raw)
    probe = Observation(f"cleaning_stats_{uuid.uuid4().hex}")
    written = materialize(df.observe(probe, *first_pass_aggregates(df, list(STATS_SPEC))), "deduplicated-lines")
    return written, probe.get


def clean_from_deduplicated(deduped: DataFrame, stats: CleaningStats | None = None) -> DataFrame:
    """Imputation and outlier removal over already deduplicated, parsed lines."""
    if stats is None:
        stats = cleaning_stats(deduped)
    df = impute_median(deduped, "Postal_Code", stats.postal_median) \
        if stats.postal_median is not None else deduped
    return remove_outliers(df, stats.fences, "Sales")


def clean_sales(raw: DataFrame) -> DataFrame:
    """The full cleaning job: dedupe, rename, parse dates, impute postal codes, drop outliers."""
    deduped, probe = deduplicated_lines_with_probe(raw)
    return clean_from_deduplicated(deduped, cleaning_stats(deduped, probe))


def exact_quantiles_report(deduped: DataFrame) -> DataFrame:
    """The cleaning quantiles as rows: postal median and sales quartiles."""
    spec = {"Postal_Code": [0.5], "Sales": [0.25, 0.5, 0.75]}
    q = exact_quantiles(deduped, spec)
    rows = []
    for c, probs in spec.items():
        n, vals = q[c]
        for p in probs:
            v = vals[p]
            rows.append((c, float(p), int(n), None if v is None else float(v)))
    return deduped.sparkSession.createDataFrame(
        rows, "column_name string, probability double, n bigint, value double"
    )
