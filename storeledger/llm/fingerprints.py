"""SimHash fingerprints of texts: 64 bits that differ little between near copies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 hashes of a text's word shingles.

    ``A-Z`` is lower-cased and words are separated by ASCII white space. A
    text shorter than a shingle counts as one shingle; one without words,
    null or empty, has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())),
                         np.uint64, len(words) - size + 1)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash_column(text: Column | str, shingle_words: int) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(compute, "bigint")(text)
