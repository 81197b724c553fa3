"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers, a byte-level BPE and a SentencePiece BPE, cut a space and the
text into tokens. Where a token of each ends at the same byte, the text can be
cut for both: the ends are kept as dictionaries from byte to token number, and
their common keys, in order, slice both id lists into groups. Within a group,
tokens that share a byte are linked. Over all documents, the count of an id
pair tells which id of one vocabulary stands for which of the other.

No token holds a space after another character, so texts are aligned word by
word, and a word that comes again soon is not aligned again.

Null and empty texts, and those whose tokens don't spell the text exactly, have
no tokens. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import base64
import gc
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storeledger.llm.packing import SPLIT
from storeledger.sources.scratch import materialize
from storeledger.sources.tables import read_table

SPACE_SIGN = "▁"
WORD_START = re.compile(r"(?<=\S)(?= +\S)")
# Texts are aligned some at a time, and words are kept until they hold so many characters.
CHARACTERS_AT_ONCE, CHARACTERS_KEPT = 1 << 21, 1 << 21
# So many id pairs at most are sent to every executor, 17 bytes each.
FREQUENT_PAIRS = 1 << 19
# Links per row that goes through Python, so that a batch of rows is small however long the documents are.
SLICE = 256
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, n_links bigint, links array<array<bigint>>"


class Aligned(NamedTuple):
    """Groups as ``a1,a2|b1;a3|b2``, and links, each ``a * 2**32 + b``, as 64-bit numbers."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def linked(ids_a: list[int], ends_a: list[int], ids_b: list[int], ends_b: list[int]) -> Iterator[int]:
    """The pairs of tokens that share a byte; both lists cover the same bytes."""
    a = b = 0
    while a < len(ids_a) and b < len(ids_b):
        yield ids_a[a] << 32 | ids_b[b]
        end_a, end_b = ends_a[a], ends_b[b]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)


def align_ids(ids_a: list[int], lengths_a: Iterable[int], ids_b: list[int], lengths_b: Iterable[int]) -> Aligned:
    """Cut two tokenisations of the same bytes, given as ids and byte lengths, into groups."""
    ends_a, ends_b = list(accumulate(lengths_a)), list(accumulate(lengths_b))
    if ends_a == ends_b:  # Every token is a group of its own.
        groups = ";".join([f"{a}|{b}" for a, b in zip(ids_a, ids_b)])
        return Aligned(len(ids_a), len(ids_b), len(ids_a), groups, array("q", [a << 32 | b for a, b in zip(ids_a, ids_b)]).tobytes())
    index_a, index_b = dict(zip(ends_a, count(1))), dict(zip(ends_b, count(1)))
    groups, links, a, b = [], [], 0, 0
    for end in sorted(index_a.keys() & index_b.keys()):
        to_a, to_b = index_a[end], index_b[end]
        groups.append(",".join(map(str, ids_a[a:to_a])) + "|" + ",".join(map(str, ids_b[b:to_b])))
        if to_a - a == 1 or to_b - b == 1:
            links += [first << 32 | second for first in ids_a[a:to_a] for second in ids_b[b:to_b]]
        else:
            links += linked(ids_a[a:to_a], ends_a[a:to_a], ids_b[b:to_b], ends_b[b:to_b])
        a, b = to_a, to_b
    return Aligned(len(ids_a), len(ids_b), len(groups), ";".join(groups), array("q", links).tobytes())


class Aligner:
    """Aligns the tokens of a byte-level BPE (``ranks``) and of a SentencePiece model."""

    def __init__(self, ranks: bytes, model: bytes):
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.bytes_a = {rank: token for token, rank in vocabulary.items()}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else
                        name.replace(SPACE_SIGN, " ").encode() for i, name in enumerate(names)]
        self.by_word = not any(re.search(f"[^{SPACE_SIGN}]{SPACE_SIGN}", name) for name in names)
        self.known: dict[str, Aligned | None] = {}

    def _learn(self, words: list[str]) -> None:
        """Align words, each with a space before it; those whose tokens don't spell them are None."""
        encode, bytes_a, bytes_b = self.bpe.encode_ordinary, self.bytes_a, self.bytes_b
        for word, ids_b in zip(words, self.pieces.encode([word[1:] for word in words], num_threads=1)):
            ids_a = encode(word)
            tokens_a, tokens_b = [bytes_a[i] for i in ids_a], [bytes_b[i] for i in ids_b]
            spelt = b"".join(tokens_a) == b"".join(tokens_b) == word.encode()
            self.known[word] = align_ids(ids_a, map(len, tokens_a), ids_b, map(len, tokens_b)) if spelt else None

    def __call__(self, texts: list[str | None]) -> list[Aligned]:
        split = [[] if not text else WORD_START.split(" " + text) if self.by_word else [" " + text] for text in texts]
        self._learn(list(set(chain.from_iterable(split)) - self.known.keys()))
        aligned = []
        for words in split:
            parts = list(map(self.known.__getitem__, words))
            if not parts or None in parts:
                aligned.append(Aligned(0, 0, 0, "", b""))
                continue
            n_a, n_b, n_groups, groups, links = zip(*parts)
            aligned.append(Aligned(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)))
        if sum(map(len, self.known)) > CHARACTERS_KEPT:
            self.known = {}
        return aligned


def align_tokens(documents: DataFrame, ranks_file: str, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The aligned tokens of every document: the key, token counts, ``groups`` and ``links``.

    ``ranks_file`` holds a byte-level BPE vocabulary, a base64 token and its id
    per line, ``model_file`` a SentencePiece model that adds a space in front.
    Both are read here and sent to the executors. ``groups`` lists the ids of
    both sides as ``a1,a2|b1;a3|b2``; a link is ``a * 2**32 + b``, and links
    come in lists of at most ``SLICE``.
    """
    with open(ranks_file, "rb") as ranks, open(model_file, "rb") as model:
        files = documents.sparkSession.sparkContext.broadcast((ranks.read(), model.read()))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([texts.schema["key"], *StructType.fromDDL(ALIGNED)])
    arrow_schema = to_arrow_schema(schema)

    def align_batch(aligner: Aligner, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # Whole texts, as many as hold about CHARACTERS_AT_ONCE.
        volume = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(volume // CHARACTERS_AT_ONCE)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            part = batch.slice(start, end - start)
            *figures, links = zip(*aligner(part.column(1).to_pylist())) if end > start else [()] * 5
            sizes = np.array([len(part) // 8 for part in links], np.int64)
            slices = np.concatenate(([0], np.cumsum(-(-sizes // SLICE))))
            starts = [np.arange(end - size, end, SLICE) for size, end in zip(sizes, np.cumsum(sizes))]
            pairs = pa.ListArray.from_arrays(pa.array(np.concatenate([*starts, [sizes.sum()]]), pa.int32()),
                                             pa.array(np.frombuffer(b"".join(links), np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *map(pa.array, figures, arrow_schema.types[1:-2]), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(slices, pa.int32()), pairs)], names=arrow_schema.names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        # Nothing here makes cycles, and the collector would go through all known words again and again.
        gc.disable()
        try:
            for batch in batches:
                yield from align_batch(aligner, batch)
        finally:
            gc.enable()

    return texts.mapInArrow(align, schema).withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links (``links``) hold each id pair, and whether no other pair of its second id has more (``best``)."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, counts = np.unique(batch.column(1).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "links"])

    counted = (aligned.select("row", F.explode("links").alias("links")).mapInArrow(count_pairs, "link bigint, links bigint").groupBy("link")
               .agg(F.sum("links").alias("links")).withColumn("id_b", F.col("link").bitwiseAND((1 << 32) - 1)))
    highest = counted.groupBy("id_b").agg(F.max("links").alias("highest"))
    return counted.join(highest, "id_b").select("link", "links", (F.col("links") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row`` of ``(row, links)`` with links: ``n_best`` and ``count_sum`` of these.

    Most links are of pairs that make up a large share of all links. There can
    be ``FREQUENT_PAIRS`` of these at most, and they are looked up in a table
    sent to the executors; the links of all other pairs are joined with their
    counts.
    """
    total = counts.agg(F.sum("links")).first()[0] or 0
    is_frequent = F.col("links") * FREQUENT_PAIRS >= total
    frequent = counts.where(is_frequent).toArrow().sort_by("link")
    known = counts.sparkSession.sparkContext.broadcast(
        tuple(frequent[c].to_numpy().astype(np.int64) for c in ("link", "best", "links")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A last entry that no link equals keeps every position valid.
        pairs, *figures = (np.append(column, last) for column, last in zip(known.value, (-1, 0, 0)))
        for batch in batches:
            column = batch.column(1)
            links = column.flatten().to_numpy()
            starts = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy())))
            at = np.searchsorted(pairs[:-1], links)
            found = pairs[at] == links
            at[~found] = len(pairs) - 1
            sums = [np.add.reduceat(values[at], starts[:-1]) if len(links) else links for values in figures]
            rare = np.concatenate(([0], np.cumsum(~found)))[starts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(rare), pa.array(links[~found]))],
                ["row", "n_best", "count_sum", "rare"])

    schema = "row bigint, n_best bigint, count_sum bigint, rare array<bigint>"
    scored = materialize(aligned.select("row", F.explode("links").alias("links")).mapInArrow(look_up, schema), "scored-links")
    rest = (scored.select("row", F.explode("rare").alias("link")).join(counts.where(~is_frequent), "link")
            .select("row", F.col("best").cast("bigint").alias("n_best"), F.col("links").alias("count_sum")))
    return (scored.select("row", "n_best", "count_sum").union(rest).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def alignment_report(documents: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Per document the size of its alignment, a digest of its groups, and how usual its links are."""
    aligned = align_tokens(documents, ranks_file, model_file).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
        "n_links",
        F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256"), "links")
    aligned = materialize(aligned, "aligned-tokens")
    scores = score_links(aligned, materialize(pair_counts(aligned), "pair-counts"))
    return aligned.drop("links").join(scores, "row", "left").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two public vocabularies over all documents; their files lie in the folder ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_report(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                            os.path.join(folder, "piece_bpe_32k.model"))
