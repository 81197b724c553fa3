"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest neighbours. Vectors whose signs on
random directions agree are compared block by block to start the lists; then,
round by round, the neighbours of each vector are compared with one another,
since a neighbour's neighbour is likely a neighbour. A list that is full of
links is saturated and may grow with every round.

Whatever links a comparison finds ties its vectors into a group, also where the
lists are too short for them, so a dense group costs no more than other
vectors. When the groups are settled, the vectors of each group are compared
with one another in blocks, and only the number of links of each is kept.

Recall is measured after each round: a sample of vectors is compared with all
others, and those whose links all lie in their group count as found. Vectors
with few links and those of dense groups are measured apart, and the sample
grows until it holds enough of the former.

Equal vectors are joined first and compared once. Vectors that are null, zero,
or hold null or non-finite components link with nothing. Vectors of different
length are compared as if the shorter one ended in zeros. Rows without an id
link with nothing. An id with several vectors has the links of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeledger.llm.components import connected_components
from storeledger.sources.scratch import materialize
from storeledger.sources.tables import read_table

THRESHOLD = 0.9
SIGNS = 30
BLOCK = 256
COUNTED_BLOCK = 2048
# Vectors with at most this many links are those with few; a sample holds this many of them, if it can.
FEW = 8
FEW_AUDITED = 100
LEAST_SAMPLE, LARGEST_SAMPLE = 2_000, 32_000
PAIRS = "a bigint, b bigint, cosine double, tied boolean"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of unit vectors stored as bytes."""
    joined = b"".join(vectors.to_pylist())
    return np.frombuffer(joined, np.float64).reshape(len(vectors), -1)


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest row that links lead to."""
    least = np.arange(len(linked))
    while True:
        near = np.where(linked, least, len(linked)).min(axis=1, initial=len(linked))
        now = np.minimum(least, near)
        now = now[now]
        if np.array_equal(now, least):
            return least
        least = now


def _best_pairs(nodes: np.ndarray, vectors: np.ndarray, keep: int, least: float) -> pa.RecordBatch:
    """The ``keep`` nearest others of each row, larger node first, and pairs that tie linked rows together."""
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2.0)
    cosines[nodes[:, None] == nodes] = -2.0
    rank = min(keep, len(nodes) - 1)
    good = np.zeros(cosines.shape, bool)
    if rank > 0:
        np.put_along_axis(good, np.argpartition(-cosines, rank - 1, axis=1)[:, :rank], True, axis=1)
    tied = np.zeros(cosines.shape, bool)
    linked = cosines >= least
    if linked.any():
        tied[np.arange(len(nodes)), _smallest_reachable(linked | linked.T)] = True
    i, j = np.nonzero(np.tril(good | good.T | tied | tied.T, -1))
    a, b = np.maximum(nodes[i], nodes[j]), np.minimum(nodes[i], nodes[j])
    apart = a != b
    return pa.RecordBatch.from_arrays(
        [pa.array(a[apart]), pa.array(b[apart]), pa.array(cosines[i, j][apart]), pa.array(tied[i, j][apart])],
        ["a", "b", "cosine", "tied"])


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors of ``(vec_id, embedding)``, once each: ``node``, ``copies``, ``unit``."""
    usable = vectors.where("""vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x)
                              AND abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)""")
    grouped = usable.groupBy("embedding").agg(F.min("vec_id").cast("bigint").alias("node"), F.count("*").alias("copies"))
    length = usable.agg(F.max(F.size("embedding"))).first()[0] or 1

    def unit(values: pa.Array) -> pa.Array:
        rows = []
        for value in values:
            row = np.zeros(length)
            row[:len(value.values)] = value.values.to_numpy(zero_copy_only=False)
            row /= np.abs(row).max()
            rows.append((row / np.sqrt(row @ row)).tobytes())
        return pa.array(rows, pa.binary())

    return materialize(grouped.select("node", "copies", F.arrow_udf(unit, "binary")("embedding").alias("unit")), "vectors")


def _first_lists(nodes: DataFrame, table: int, keep: int, least: float) -> DataFrame:
    """Compare vectors with those of like signs on random directions, in blocks of bounded size."""

    def signs(units: pa.Array) -> pa.Array:
        rows = _matrix(units) if len(units) else np.zeros((0, 1))
        directions = np.random.default_rng(table).standard_normal((rows.shape[1], SIGNS))
        return pa.array(((rows @ directions > 0) @ (1 << np.arange(SIGNS))).astype(np.int64))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                yield _best_pairs(part.column(0).to_numpy(), _matrix(part.column(1)), keep, least)

    ordered = (nodes.select("node", "unit", F.arrow_udf(signs, "bigint")("unit").alias("signs"))
               .repartitionByRange("signs", "node").sortWithinPartitions("signs", "node"))
    return ordered.select("node", "unit").mapInArrow(compare, PAIRS)


def _trimmed(pairs: DataFrame, keep: int, saturated: int, least: float) -> DataFrame:
    """The pairs among the best ``keep`` of either side, or ``saturated`` where they are links."""
    sides = (pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
             .select(F.explode(F.array("a", "b")).alias("node"), "a", "b", "cosine"))
    ranked = sides.withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("cosine"), "a", "b")))
    room = F.when(F.col("cosine") >= least, saturated).otherwise(keep)
    return ranked.where(F.col("rank") <= room).select("a", "b", "cosine").distinct()


def _neighbours_of_neighbours(nodes: DataFrame, pairs: DataFrame, keep: int, least: float) -> DataFrame:
    """Compare the neighbours of every vector with one another; long lists in blocks dealt at random."""
    sides = pairs.select("a", "b").union(pairs.select("b", "a")).toDF("centre", "node")
    sizes = sides.groupBy("centre").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    dealt = (sides.join(sizes, "centre").select("centre", "node", F.pmod(F.xxhash64("centre", "node"), "blocks")
                                                .alias("block")).join(nodes.select("node", "unit"), "node"))
    gathered = dealt.groupBy("centre", "block").agg(F.collect_list(F.struct("node", "unit")).alias("near"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for near in batch.column(0):
                ids, units = near.values.flatten()
                if len(ids) > 1:
                    found.append(_best_pairs(ids.to_numpy(), _matrix(units), 3, least))
            if found:
                table = pa.Table.from_batches(found).group_by(["a", "b"]).aggregate([("cosine", "max"), ("tied", "max")])
                yield from table.select(["a", "b", "cosine_max", "tied_max"]).rename_columns(
                    ["a", "b", "cosine", "tied"]).to_batches()

    return gathered.select("near").mapInArrow(compare, PAIRS)


def _shares_found(grouped: DataFrame, least: float, size: int) -> tuple[int, float]:
    """Compare ``size`` vectors of ``(node, unit, component)`` with all others.

    Returns how many have few links, and the share of linked vectors whose links
    all lie in their own group: the lower one of those with few links and the others.
    """
    sample = grouped.orderBy(F.xxhash64("node"), "node").limit(size).collect()
    ids, groups = (np.array([r[name] for r in sample], np.int64) for name in ("node", "component"))
    units = np.frombuffer(b"".join(bytes(r.unit) for r in sample), np.float64).reshape(len(ids), -1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, inside = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                linked = _matrix(part.column(1)) @ units.T >= least
                linked &= part.column(0).to_numpy()[:, None] != ids
                links += linked.sum(axis=0)
                inside += (linked & (part.column(2).to_numpy()[:, None] == groups)).sum(axis=0)
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(inside[some])],
                                         ["node", "links", "inside"])

    counted = (grouped.select("node", "unit", "component").mapInArrow(compare, "node bigint, links bigint, inside bigint")
               .groupBy("node").agg(F.sum("links").alias("links"), F.sum("inside").alias("inside")))
    shares = {r.few: r for r in counted.groupBy((F.col("links") <= FEW).alias("few")).agg(
        F.count("*").alias("n"), F.avg((F.col("inside") == F.col("links")).cast("int")).alias("share")).collect()}
    return shares[True].n if True in shares else 0, min((r.share for r in shares.values()), default=1.0)


def link_groups(nodes: DataFrame, least: float = THRESHOLD, neighbours: int = 8, tables: int = 6,
                recall: float = 0.98) -> DataFrame:
    """Distinct vectors with the smallest node that links lead to, as ``component``.

    Rounds end when ``recall`` of the sampled vectors have all their links in
    their group and the groups gain hardly any vector, a group counting for at
    most ``FEW`` of them.
    """
    total = nodes.count()
    if not total:
        return nodes.withColumn("component", F.col("node"))
    pairs = reduce(DataFrame.union, [_first_lists(nodes, table, neighbours, least) for table in range(tables)])
    lists = ties = None
    size, before, step = LEAST_SAMPLE, -1, 0
    while True:
        pairs = materialize(pairs, "pairs")
        found = pairs.where("tied").select("a", "b")
        ties = materialize(connected_components(found if ties is None else found.union(ties)), "ties")
        grouped = nodes.join(ties, "node", "left").select("node", "copies", "unit",
                                                          F.coalesce("component", "node").alias("component"))
        few, share = _shares_found(grouped, least, size)
        while few < FEW_AUDITED and size < min(total, LARGEST_SAMPLE):
            size *= 2
            few, share = _shares_found(grouped, least, size)
        sizes = ties.groupBy("component").count()
        grown = sizes.agg(F.sum(F.least("count", F.lit(FEW)))).first()[0] or 0
        if share >= recall and grown <= 1.01 * before:
            return grouped
        before, step = grown, step + 1
        pairs = pairs.select("a", "b", "cosine")
        lists = materialize(_trimmed(pairs if lists is None else pairs.union(lists), neighbours,
                                     neighbours * (step + 1), least), "lists")
        # Lists alone can get stuck short of the recall; other directions start them anew.
        first = tables + 3 * (step - 1)
        pairs = reduce(DataFrame.union, [_first_lists(nodes, table, 3, least) for table in range(first, first + 3)],
                       _neighbours_of_neighbours(nodes, lists, neighbours, least))


def count_links(grouped: DataFrame, least: float = THRESHOLD) -> DataFrame:
    """The number of linked vectors, copies included, of every node of a group, as ``(node, near)``.

    A group is dealt into blocks and each pair of its blocks is compared on its own.
    """
    sizes = (grouped.groupBy("component").agg(F.count("*").alias("members")).where("members > 1")
             .select("component", F.ceil(F.col("members") / COUNTED_BLOCK).alias("blocks")))
    dealt = grouped.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    tasks = (dealt.select("component", "block", other.alias("other"), "node", "copies", "unit")
             .select("component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                     (F.col("block") > F.col("other")).alias("second"), "node", "copies", "unit"))
    keys = ["component", "left", "right"]

    def count(left: pa.Table, right: pa.Table | None) -> Iterator[pa.RecordBatch]:
        sides = [t.combine_chunks() for t in (left, left if right is None else right)]
        (ids, copies, rows), (other_ids, other_copies, others) = (
            (t["node"].to_numpy(), t["copies"].to_numpy(), _matrix(t["unit"])) for t in sides)
        near, other_near = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
        for at in range(0, len(ids), BLOCK):
            part = slice(at, at + BLOCK)
            linked = (rows[part] @ others.T >= least) & (ids[part, None] != other_ids)
            near[part] = linked @ other_copies
            other_near += copies[part] @ linked
        for nodes, counts in [(ids, near)] + ([] if right is None else [(other_ids, other_near)]):
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(counts)], ["node", "near"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, current = [], None

        def counted() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting)
            second = table["second"]
            if current[1] == current[2]:
                yield from count(table, None)
            else:
                yield from count(table.filter(pc.invert(second)), table.filter(second))

        for batch in batches:
            columns = np.stack([batch.column(k).to_numpy() for k in range(3)])
            starts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *starts.tolist()], [*starts.tolist(), len(batch)]):
                if start == end:
                    continue
                key = tuple(columns[:, start].tolist())
                if key != current and waiting:
                    yield from counted()
                    waiting.clear()
                current = key
                waiting.append(batch.slice(start, end - start))
        if waiting:
            yield from counted()

    counts = tasks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "node bigint, near bigint")
    return counts.groupBy("node").agg(F.sum("near").alias("near"))


def near_vectors(vectors: DataFrame, least: float = THRESHOLD) -> DataFrame:
    """Links and component of every vector of ``(vec_id, embedding)``."""
    grouped = materialize(link_groups(distinct_vectors(vectors), least), "groups")
    known = (grouped.groupBy("node", "component").agg(F.sum(F.col("copies") - 1).alias("equal"))
             .join(count_links(grouped, least), "node", "left")
             .select("node", (F.col("equal") + F.coalesce("near", F.lit(0))).alias("n_links"), "component"))
    named = vectors.where("vec_id IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").cast("bigint").alias("node"))
    copies = vectors.select("vec_id", "embedding").join(named, "embedding", "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.col("node")).alias("node"))
    found = copies.join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce(F.col("component").cast(dict(vectors.dtypes)["vec_id"]), "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links of all embeddings."""
    return near_vectors(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))
