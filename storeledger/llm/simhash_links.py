"""Near copies of documents: SimHash fingerprints linked through Golay codewords.

Two fingerprints of 64 bits that differ in at most 4 bits must be found
without comparing all pairs. A fingerprint is cut into five blocks. Four
errors leave at least one block without an error; the other four blocks form
two segments, of which one has at most 2 errors. The binary Golay code puts
each 23-bit segment within 3 errors of exactly one of its 4096 codewords. All
codewords within 4 errors of a segment, one or six, are its fuzzy keys: two
segments that differ in at most 2 bits always share one. The error-free block
and such a codeword together are the join key, and every pair that meets is
checked on all 64 bits.

Equal fingerprints are joined first, so a text copied a million times enters
the search once.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.components import connected_components
from storeledger.llm.fingerprints import simhash_column
from storeledger.sources.scratch import materialize
from storeledger.sources.tables import read_table

MAX_BITS = 4
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # First bit and width.
SEGMENT = 23
GENERATOR = 0b101011100011  # Of the binary Golay code, as a polynomial of degree 11.


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator: zero for codewords."""
    left = words.astype(np.int64).copy()
    for bit in range(SEGMENT - 1, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def error_patterns() -> np.ndarray:
    """For every remainder the errors of at most 4 bits that explain it: 2048 rows of 6, repeated to fill."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(SEGMENT), n)])
    rows: list[list[int]] = [[] for _ in range(2048)]
    for remainder, error in zip(_remainders(errors).tolist(), errors.tolist()):
        rows[remainder].append(error)
    return np.array([(row * 6)[:6] for row in rows], np.int64)


def _families() -> list[tuple[int, int, int, tuple[int, ...]]]:
    """Each choice of an error-free block and a segment: number, block, and the segment's two blocks."""
    found = []
    for block in range(len(BLOCKS)):
        rest = [b for b in range(len(BLOCKS)) if b != block]
        found += [(len(found), block, 0, tuple(rest[:2])), (len(found) + 1, block, 1, tuple(rest[2:]))]
    return found


FAMILIES = _families()


def _segment_bits(blocks: tuple[int, ...]) -> list[tuple[int, int]]:
    """First bit and width of the parts of a segment: 23 bits of its two blocks."""
    (first, width), (second, _) = (BLOCKS[b] for b in blocks)
    return [(first, min(width, 12)), (second, 11)]


def fuzzy_keys(fingerprints: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """All join keys of each fingerprint, as rows with repetitions."""
    bits = fingerprints.view(np.uint64)

    def part(first: int, width: int) -> np.ndarray:
        return (bits >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)

    keys = []
    for number, block, _, blocks in FAMILIES:
        (first, low), (second, high) = _segment_bits(blocks)
        segment = part(first, low) | part(second, high) << low
        codewords = segment[:, None] ^ patterns[_remainders(segment)]
        keys.append((number << 13 | part(*BLOCKS[block]))[:, None] << 12 | codewords >> 11)
    return np.concatenate(keys, axis=1) if len(bits) else np.zeros((0, 60), np.int64)


def _mask(parts: list[tuple[int, int]]) -> Column:
    value = sum(((1 << width) - 1) << first for first, width in parts)
    return F.lit(value - (1 << 64) if value >> 63 else value)


def _first_family(difference: Column) -> Column:
    """The first family in which two fingerprints are sure to share a key."""
    chain = reduce(lambda c, f: c.when(
        (difference.bitwiseAND(_mask([BLOCKS[f[1]]])) == 0)
        & (F.bit_count(difference.bitwiseAND(_mask(_segment_bits(f[3])))) <= 2), f[0]), FAMILIES, F)
    return chain


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of rows of ``(node, fingerprint)`` whose fingerprints differ in 1 to ``max_bits`` bits.

    Fingerprints must be distinct. ``max_bits`` may be 4 at most.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    patterns = error_patterns()

    def keys(fingerprints: pa.Array) -> pa.Array:
        rows = np.sort(fuzzy_keys(fingerprints.to_numpy(zero_copy_only=False).astype(np.int64), patterns), axis=1)
        fresh = np.ones(rows.shape, bool)
        fresh[:, 1:] = rows[:, 1:] != rows[:, :-1]
        offsets = np.concatenate([[0], np.cumsum(fresh.sum(axis=1))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows[fresh], pa.int64()))

    keyed = nodes.select("node", "fingerprint", F.explode(F.arrow_udf(keys, "array<bigint>")("fingerprint"))
                         .alias("key"))
    # Spark sizes the keys like the fingerprints they come from, some 50 times too small, and would broadcast them.
    left, right = keyed.alias("l"), keyed.hint("merge").alias("r")
    difference = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    return (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.node") < F.col("r.node"))
                      & (F.bit_count(difference) <= max_bits)
                      & (_first_family(difference) == F.shiftright(F.col("l.key"), 25)))
            .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document, as ``(key, fingerprint, component_id)``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    a group's id is its smallest key. Texts that are null, empty or without
    words share fingerprint zero. A repeated key stays repeated.
    """
    prints = materialize(documents.select(F.col(key).alias("doc"), simhash_column(text, shingle_words)
                                          .alias("fingerprint")), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc").alias("node")), "nodes")
    groups = connected_components(fingerprint_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("doc").alias(key), "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = near_copies(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
