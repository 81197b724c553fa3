"""Nearest neighbours of query vectors by a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task. It codes all vectors as int8 and multiplies the codes tile by tile. The
products give the distance between two coded vectors; how far each lies from
its original is known, so the true distance has a lower and an upper bound.
Only pairs that may be among a query's nearest are computed again in double
precision, and a heap per query keeps the best. No near vector is lost.

Null, empty and zero vectors and those with null or non-finite components take
no part. Vectors of different length are compared as if the shorter one ended
in zeros. Repeated rows count once. Of many equal vectors only those with the
smallest ids can be among the nearest, so the others are left out beforehand.
Of several vectors under one id the smallest asks, and all can be found.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeledger.sources.tables import read_table

QUERY_BLOCK = 32_768
TILE_ROWS = 128
PAIRS_AT_ONCE = 1 << 16
FOUND = "query_id bigint, vec_id bigint, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of ``(vec_id, embedding)`` whose vector has a direction."""
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(
        """vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))
           AND exists(embedding, x -> x <> 0)""")


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles, filled up with zeros to ``width``."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


class Coded:
    """Vectors with their int8 codes; ``slack`` is how far a coded vector may lie from its original."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.scale = np.abs(rows).max(axis=1) / 127
        self.codes = np.rint(rows / self.scale[:, None]).astype(np.int8)
        coded = self.codes * self.scale[:, None]
        self.squares = (coded ** 2).sum(axis=1)
        # The last term covers what rounding adds to the bounds.
        self.slack = np.sqrt(((rows - coded) ** 2).sum(axis=1)) + 1e-6 * np.sqrt(self.squares)


class NearestOf:
    """The nearest candidates of a block of queries, kept in a heap each while candidates stream by."""

    def __init__(self, queries: Coded, wanted: int):
        self.queries, self.wanted = queries, wanted
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.worst = np.full(len(queries.ids), np.inf)

    def add(self, others: Coded) -> None:
        # Products of int8 codes are whole numbers; single precision holds them exactly up to 2 ** 24.
        exact = np.float32 if others.codes.shape[1] * 127 ** 2 < 1 << 24 else np.float64
        right = others.codes.T.astype(exact)
        for start in range(0, len(self.heaps), TILE_ROWS):
            tile = slice(start, start + TILE_ROWS)
            products = (self.queries.codes[tile].astype(exact) @ right).astype(np.float64)
            products *= -2 * self.queries.scale[tile, None] * others.scale
            products += self.queries.squares[tile, None] + others.squares
            distance = np.sqrt(np.maximum(products, 0))
            distance[self.queries.ids[tile, None] == others.ids] = np.inf
            slack = self.queries.slack[tile, None] + others.slack
            limit = self.worst[tile]
            if len(others.ids) >= self.wanted:
                highest = np.partition(distance + slack, self.wanted - 1, axis=1)[:, self.wanted - 1]
                limit = np.minimum(limit, highest)
            row, column = np.nonzero((distance - slack <= limit[:, None]) & (distance < np.inf))
            for at in range(0, len(row), PAIRS_AT_ONCE):
                self._measure(start + row[at:at + PAIRS_AT_ONCE], column[at:at + PAIRS_AT_ONCE], others)

    def _measure(self, row: np.ndarray, column: np.ndarray, others: Coded) -> None:
        score = np.sqrt(((self.queries.rows[row] - others.rows[column]) ** 2).sum(axis=1))
        near = score <= self.worst[row]
        for query, distance, other in zip(row[near].tolist(), score[near].tolist(), others.ids[column[near]].tolist()):
            heap = self.heaps[query]
            if len(heap) < self.wanted:
                heappush(heap, (-distance, -other))
            else:
                heappushpop(heap, (-distance, -other))
            if len(heap) == self.wanted:
                self.worst[query] = -heap[0][0]

    def found(self) -> pa.RecordBatch:
        rows = [(query, -other, -distance) for query, heap in zip(self.queries.ids.tolist(), self.heaps)
                for distance, other in heap]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])


def nearest_vectors(queries: DataFrame, candidates: DataFrame, wanted: int = 10) -> DataFrame:
    """The ``wanted`` nearest candidates of every query by Euclidean distance.

    Both tables are ``(vec_id, embedding)``; a candidate with the query's own id
    is not counted. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the distance; ties go to the smaller id.
    """
    spark = candidates.sparkSession
    asking = usable_vectors(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    # One more than wanted, since one of them may be the query itself.
    offered = (usable_vectors(candidates).distinct().withColumn("copy", F.row_number().over(copies))
               .where(F.col("copy") <= wanted + 1).drop("copy"))
    asked, width = asking.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 1, usable_vectors(candidates).agg(F.max(F.size("embedding"))).first()[0] or 1)
    blocks = max(1, ceil(asked / QUERY_BLOCK))
    strips = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, nearest = [], None
        for batch in batches:
            ids, rows = batch.column(1).to_numpy(), matrix(batch.column(2), width)
            first = int(np.searchsorted(batch.column(0).to_numpy(), 1))
            if first:
                waiting.append((ids[:first], rows[:first]))
            if first < len(ids) and (waiting or nearest):
                if nearest is None:
                    nearest = NearestOf(Coded(*map(np.concatenate, zip(*waiting))), wanted)
                    waiting = []
                nearest.add(Coded(ids[first:], rows[first:]))
        if nearest is not None:
            yield nearest.found()

    # Every task gets one block of queries (side 0), then streams one strip of the candidates (side 1).
    block, strip = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(strips))
    left = asking.select(F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("strip"), block.alias("block"),
                         F.lit(0).alias("side"), "vec_id", "embedding")
    right = offered.select(strip.alias("strip"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.lit(1).alias("side"), "vec_id", "embedding")
    tasks = left.union(right).repartitionById(blocks * strips, (F.col("block") * strips + F.col("strip")).cast("int"))
    found = tasks.sortWithinPartitions("side").select("side", "vec_id", "embedding").mapInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors)
