"""Customer segmentation by recency, frequency and monetary value (RFM).

Scores come from one grouped aggregate per customer; the anchor date is a
scalar subquery (the latest order date of all cleaned lines), so nothing is
collected to compute them. With ``basis="pairs"`` the scores are those of a
self-join of each customer's lines on the customer id, in closed form:
``n`` lines give Frequency ``n * n`` and Monetary ``n * spend``. With
``basis="lines"`` they are the line count and the real spend.

Clustering standardises the three scores to z-scores and runs Spark ML
k-means (k = 4, seed 1, 20 iterations, tolerance 1e-4). A few Lloyd rounds
then bring the labelling to a fixed point, so that every customer sits in
the cluster whose mean is nearest, and the reported centres are the cluster
means.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.money import amount
from storeledger.sources.scratch import materialize

RFM_COLUMNS = ("Recency", "Frequency", "Monetary")
Z_COLUMNS = ("Recency_z", "Frequency_z", "Monetary_z")


def reference_date(clean: DataFrame) -> DataFrame:
    """One row: the latest non-NULL order date of all cleaned lines."""
    return clean.agg(F.max("Order_Date").alias("ref_date"))


def rfm(clean: DataFrame, basis: str = "pairs") -> DataFrame:
    """Recency, Frequency and Monetary per non-NULL customer id."""
    if basis not in ("pairs", "lines"):
        raise ValueError("basis must be 'pairs' or 'lines'")
    ref = clean.agg(F.max("Order_Date")).scalar()
    per = (clean.where(F.col("Customer_ID").isNotNull())
                .groupBy("Customer_ID")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.max("Order_Date").alias("_last"),
                     F.sum(amount("Sales")).alias("_spend")))
    n = F.col("_n")
    if basis == "pairs":
        freq = n * n
        money = (n.cast("decimal(20,0)") * F.col("_spend")).cast("double")
    else:
        freq = n
        money = F.col("_spend").cast("double")
    return per.select(
        "Customer_ID",
        F.datediff(ref, F.col("_last")).cast("int").alias("Recency"),
        freq.cast("bigint").alias("Frequency"),
        money.alias("Monetary"),
    )


def rfm_features(scores: DataFrame) -> DataFrame:
    """Customers with a Recency, with ``features = [Recency, Frequency, Monetary]`` as doubles."""
    return scores.where(F.col("Recency").isNotNull()).select(
        "Customer_ID", F.array(*[F.col(c).cast("double") for c in RFM_COLUMNS]).alias("features"))


def assemble_features(df: DataFrame, columns=RFM_COLUMNS, output: str = "features") -> DataFrame:
    """Pack columns into one ML vector, in the order given."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def standardize(df: DataFrame, columns=RFM_COLUMNS, suffix: str = "_z") -> DataFrame:
    """Add z-scores ``(x - mean) / s`` with the sample deviation; 0 when ``s`` is 0 or m is 1.

    The means and deviations are scalar subqueries over ``df``, which the
    optimizer merges into a single aggregate.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("_m"),
        *[F.avg(F.col(c).cast("double")).alias(f"_mean{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_sd{i}") for i, c in enumerate(columns)],
    )
    m = stats.select("_m").scalar()
    out = {}
    for i, c in enumerate(columns):
        mean = stats.select(f"_mean{i}").scalar()
        sd = stats.select(f"_sd{i}").scalar()
        z = (F.col(c).cast("double") - mean) / sd
        out[f"{c}{suffix}"] = F.when((m > 1) & (sd > 0), z).otherwise(F.lit(0.0))
    return df.withColumns(out)


def scale_features(df: DataFrame, columns=RFM_COLUMNS, output: str = "scaled_features") -> DataFrame:
    """Spark ML form of :func:`standardize`: assembled features z-scored into one vector.

    ``StandardScaler`` with mean and standard deviation (divisor ``m - 1``);
    a constant feature scales to 0. The fitted scaler is applied to ``df``.
    """
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(columns), outputCol="_features"),
        StandardScaler(inputCol="_features", outputCol=output, withMean=True, withStd=True),
    ])
    return pipeline.fit(df).transform(df).drop("_features")


def rfm_standardized(scores: DataFrame) -> DataFrame:
    """z-scores of the three features for the customers that have a Recency."""
    feats = scores.where(F.col("Recency").isNotNull())
    return standardize(feats).select("Customer_ID", *Z_COLUMNS)


def _nearest(centres: dict[int, tuple[float, float, float]], cols=Z_COLUMNS):
    """Expression for the id of the nearest centre (ties to the smallest id)."""
    dists = []
    for cid, c in sorted(centres.items()):
        d = sum((F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v)))
                for col, v in zip(cols, c))
        dists.append(F.struct(d.alias("d"), F.lit(cid).alias("id")))
    return (F.least(*dists) if len(dists) > 1 else dists[0]).getField("id")


def _cluster_means(data: DataFrame, centres: dict[int, tuple[float, float, float]]):
    """One Lloyd step: sizes and z-means of the groups nearest to each centre.

    With k centres this is a single global aggregate of k conditional counts
    and 3k conditional sums, merged from one partial row per task: no shuffle.
    """
    labelled = data.select(_nearest(centres).alias("_seg"), *Z_COLUMNS)
    aggs = []
    for cid in centres:
        member = F.col("_seg") == F.lit(cid)
        aggs.append(F.count_if(member).alias(f"n{cid}"))
        aggs += [F.sum(F.when(member, F.col(c))).alias(f"s{cid}_{j}") for j, c in enumerate(Z_COLUMNS)]
    row = labelled.agg(*aggs).first()
    means, counts = {}, {}
    for cid in centres:
        n = row[f"n{cid}"]
        if n:
            counts[cid] = int(n)
            means[cid] = tuple(row[f"s{cid}_{j}"] / n for j in range(len(Z_COLUMNS)))
    return means, counts


@dataclass
class Clustering:
    centres: dict[int, tuple[float, float, float]]
    counts: dict[int, int]
    iterations: int


def fit_segments(z: DataFrame, k: int = 4, seed: int = 1, max_iter: int = 20,
                 tol: float = 1e-4, partitions: int | None = None) -> Clustering:
    """Fit k-means on the z-score columns of ``z`` and bring it to a fixed point.

    Rounds go on until no customer changes segment, which always happens:
    every round lowers the total distance, and there are finitely many ways to
    divide the customers.

    The input is hash-partitioned on the customer id into ``partitions``
    partitions (by default the session's shuffle partition count) and sorted
    within each, so a given input and configuration give the same model from
    run to run.
    """
    if partitions is None:
        partitions = int(z.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = z.repartition(partitions, "Customer_ID").sortWithinPartitions("Customer_ID")
    data = assemble_features(laid_out, Z_COLUMNS, "_zvec").persist()
    try:
        if data.isEmpty():
            return Clustering({}, {}, 0)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_zvec",
                       predictionCol="_seg").fit(data)
        centres = {i: tuple(float(x) for x in c) for i, c in enumerate(model.clusterCenters())}
        counts: dict[int, int] = {}
        rounds = 0
        settled = False
        while not settled:
            new, counts = _cluster_means(data, centres)
            settled = data.where(_nearest(new) != _nearest(centres)).isEmpty()
            centres = new
            rounds += 1
        return Clustering(centres, counts, rounds)
    finally:
        data.unpersist()


def assign_segments(z: DataFrame, clustering: Clustering) -> DataFrame:
    """Label each row of ``z`` with the id of its nearest centre as ``Segment``."""
    if not clustering.centres:
        return z.withColumn("Segment", F.lit(None).cast("int"))
    return z.withColumn("Segment", _nearest(clustering.centres).cast("int"))


def cluster_customers(scores: DataFrame, k: int = 4, seed: int = 1) -> tuple[DataFrame, Clustering]:
    """Segments of the customers with a Recency, with their unscaled scores."""
    feats = scores.where(F.col("Recency").isNotNull())
    z = materialize(standardize(feats).select("Customer_ID", *RFM_COLUMNS, *Z_COLUMNS), "rfm-z")
    clustering = fit_segments(z, k=k, seed=seed)
    out = assign_segments(z, clustering).select("Customer_ID", *RFM_COLUMNS, "Segment")
    return out, clustering


def cluster_centres(spark, clustering: Clustering) -> DataFrame:
    rows = [(int(cid), *[float(x) for x in c], int(clustering.counts.get(cid, 0)))
            for cid, c in sorted(clustering.centres.items())]
    return spark.createDataFrame(rows, "Segment int, center_recency_z double, "
                                       "center_frequency_z double, center_monetary_z double, "
                                       "Customer_Count bigint")


def segment_summary(segments: DataFrame) -> DataFrame:
    """Mean unscaled scores and size of every segment, by segment id."""
    return (segments.groupBy("Segment")
                    .agg((F.sum(F.col("Recency").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("Avg_Recency"),
                         (F.sum(F.col("Frequency").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))).alias("Avg_Frequency"),
                         (F.sum(F.col("Monetary").cast("decimal(38,4)")).cast("double") / F.count(F.lit(1))).alias("Avg_Monetary"),
                         F.count(F.lit(1)).alias("Customer_Count"))
                    .orderBy("Segment"))


@dataclass(frozen=True)
class StrategyRule:
    """Thresholds of the marketing advice; first match wins, a gap gives NULL."""
    loyal_recency: float = 100
    loyal_frequency: float = 50
    discount_recency: float = 200
    reactivate_recency: float = 300


def segment_strategy(summary: DataFrame, rule: StrategyRule = StrategyRule()) -> DataFrame:
    r, f = F.col("Avg_Recency"), F.col("Avg_Frequency")
    strategy = (F.when((r < rule.loyal_recency) & (f > rule.loyal_frequency), F.lit("loyalty"))
                 .when((r < rule.discount_recency) & (f <= rule.loyal_frequency), F.lit("discount"))
                 .when(r >= rule.reactivate_recency, F.lit("reactivation")))
    return summary.withColumn("Strategy", strategy)


def recency_band_segments(scores: DataFrame, width: int = 100, bands: int = 4) -> DataFrame:
    """Deterministic segments: ``min(floor(Recency / width), bands - 1)``."""
    return scores.where(F.col("Recency").isNotNull()).withColumn(
        "Segment", F.least(F.floor(F.col("Recency") / width), F.lit(bands - 1)).cast("int"))
