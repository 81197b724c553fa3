"""Packing of tokenised documents into sequences of equal length.

Documents are cut where a sequence is full; the pieces are dealt at random
into groups of bounded size, and each group is packed on its own by first-fit
decreasing: longest piece first, each into the first sequence with room. A
tournament tree over the room left in the sequences finds it in logarithmic
time. Groups are large enough that their last, partly filled sequences hardly
count.

Null and empty texts are documents of the end token alone. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import zlib
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.scratch import materialize
from storeledger.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TOKEN = 0
PIECE_TYPE = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item; no item is longer than ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        at = 1
        while at < leaves:
            at *= 2
            if room[at] < length:
                at += 1
        bins[item], offsets[item] = at - leaves, capacity - room[at]
        room[at] -= length
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return bins, offsets


def token_pieces(documents: DataFrame, ranks_file: str, capacity: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``capacity`` tokens.

    ``ranks_file`` holds a byte-level BPE vocabulary, a base64 token and its
    id per line; it is read here and sent to the executors. Strings that name
    special tokens count as ordinary text.
    """
    with open(ranks_file, "rb") as lines:
        vocabulary = documents.sparkSession.sparkContext.broadcast(lines.read())
    encoders: list[tiktoken.Encoding] = []

    def cut(texts: pa.Array) -> pa.Array:
        if not encoders:
            ranks = {base64.b64decode(token): int(rank) for token, rank in
                     (line.split() for line in vocabulary.value.splitlines() if line)}
            encoders.append(tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))
        rows = []
        for value in texts:
            ids = np.array(encoders[0].encode_ordinary(value.as_py() or "") + [END_TOKEN], "<u4")
            rows.append([{"start": at, "length": len(piece := ids[at:at + capacity]),
                          "ids_crc32": zlib.crc32(piece.tobytes()), "doc_tokens": len(ids)}
                         for at in range(0, len(ids), capacity)])
        kind = pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens")])
        return pa.array(rows, pa.list_(kind))

    return documents.select(key, F.inline(F.arrow_udf(cut, PIECE_TYPE)(text)))


def pack_documents(documents: DataFrame, ranks_file: str, capacity: int = 1024, group_pieces: int = 20_000,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack documents into sequences; one row per piece with its ``sequence_id`` and ``offset``.

    Full pieces are a sequence each. About ``group_pieces`` pieces share a
    group; equal ones are dealt out by their place in the working table.
    """
    pieces = materialize(token_pieces(documents, ranks_file, capacity, key, text), "pieces")
    groups = max(1, ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    columns = [*pieces.columns, "sequence_id", "offset"]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["ids_crc32", "start", "doc_tokens"], kind="stable")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["group"] * (1 << 32) + bins, offset=offsets)[columns]

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    return dealt.groupBy("group").applyInPandas(pack, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document; the vocabulary lies in the folder ``TOKENIZER_DIR`` names."""
    return pack_documents(read_table(spark, sf_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
