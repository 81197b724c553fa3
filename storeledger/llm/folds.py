"""Hash folds of documents: which rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(key: Column | str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % F.lit(folds)
