"""Finding the few rows of a large table that a set of keys concerns, without a shuffle.

A join with keys that are too many to broadcast shuffles all rows of the large
table, however few have a match. Here 16 bits of a hash stand for each key,
which takes some three bytes in all, so that millions of keys can still be
broadcast. Rows that these rule out need no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.scratch import materialize

KEYS_PER_GROUP = 64
MOST_KEYS = 30_000_000


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame, most_keys: int = MOST_KEYS) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be among ``keys``, and those where it certainly is not.

    The first part holds every row with a match and about one in a thousand of
    the others, so it still has to be joined. ``keys`` has the same column and
    may repeat values; it is read twice. Beyond ``most_keys`` keys, which bounds
    the memory, the first part is the whole table, and also where the types of
    the columns differ, since their hashes would.
    """
    count = keys.count()
    if count > most_keys or rows.schema[column].dataType != keys.schema[column].dataType:
        return rows, rows.where(F.lit(False))
    digest = F.xxhash64(column)
    group, tag = F.pmod(digest, F.lit(count // KEYS_PER_GROUP + 1)), F.shiftright(digest, 48).cast("smallint")
    tags = materialize(keys.groupBy(group.alias("_group")).agg(F.collect_set(tag).alias("_tags")), "key-tags")
    among = (group == F.col("_group")) & F.array_contains("_tags", tag)
    return tuple(rows.join(F.broadcast(tags), among, how) for how in ("left_semi", "left_anti"))
