"""Benchmark passages in training documents, found by winnowing.

A window of 10 consecutive words shared by a document and a benchmark item
must be found without looking up every window. Winnowing hashes every 5 words
in a row (a gram) and keeps the smallest hash of each window of grams, here 6
words long. The benchmark keeps one for every such window. Of a document,
windows 5 words apart are enough: any 10 words hold one of them whole, and its
smallest gram is among those the benchmark kept. Kept grams are joined, and
each hit is extended to the words around it to find the shared windows.

Items of fewer than 10 words, but not none, are a single window; they are
joined on all their words.

Everything is expressed with SQL functions. Documents keep to their rows: a
hit carries the words around it, so no text is read or shuffled again. Where
Spark knows the benchmark's grams to be small it broadcasts them; otherwise
both sides are shuffled by gram.

Words are ``0-9``, ``a-z`` (``A-Z`` lower-cased) and characters beyond ASCII,
compared by their 64-bit hashes. A null or empty text has no word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.scratch import materialize
from storeledger.sources.tables import read_table

WINDOW = 10
GRAM = 5
SPAN = 6  # Words of a window of grams.
PLACE_BITS = 28  # A text may have 268 million words.
REACH = WINDOW - GRAM  # Words that a window may hold on either side of a gram.


def word_hashes(text: Column | str) -> Column:
    """The 64-bit hashes of a text's words, in order."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def word_count(text: Column | str) -> Column:
    """How many words a text has; case does not matter here."""
    words = F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    return F.when(F.col(text).isNull() if isinstance(text, str) else text.isNull(), 0).otherwise(F.size(words)).cast("bigint")


def evaluated_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that later functions can refer to without computing it again.

    The optimizer merges plain projections, which would repeat the expression
    for every element of an array that looks at it; it never merges a generator.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))


def _places(size: Column, span: int) -> Column:
    """Positions, from 0, at which ``span`` elements in a row begin."""
    return F.when(size >= span, F.sequence(F.lit(0), size - span)).otherwise(F.array().cast("array<int>"))


def kept_grams(texts: DataFrame, hop: int) -> DataFrame:
    """Winnow texts given by a column ``words`` of hashes; other columns are kept.

    Keeps the smallest gram of every window of ``SPAN`` words, each window
    ``hop`` words behind the one before it. Returns a row per kept gram:
    ``gram`` (its hash), ``at`` (its first word) and ``around`` (the hashes of
    the words in its reach, null outside the text). A gram's hash gives up its
    last bits to its position, so that the smallest also tells where it is.
    """
    keys = [c for c in texts.columns if c != "words"]
    place = (1 << PLACE_BITS) - 1

    def gram(at: Column) -> Column:
        return (F.xxhash64(*[F.get("words", at + k) for k in range(GRAM)])
                .bitwiseAND(F.lit(~place)).bitwiseOR(at.cast("bigint")))

    starts = F.sequence(F.lit(0), F.size("words") - SPAN, F.lit(hop))
    found = evaluated_once(texts.where(F.size("words") >= WINDOW), "kept", F.array_distinct(F.transform(
        starts, lambda i: F.least(*[gram(i + k) for k in range(SPAN - GRAM + 1)]))))

    def details(gram: Column) -> Column:
        at = gram.bitwiseAND(F.lit(place)).cast("int")
        return F.struct(F.shiftright(gram, PLACE_BITS).alias("gram"), at.alias("at"),
                        F.array(*[F.get("words", at + k) for k in range(-REACH, WINDOW)]).alias("around"))

    return found.select(*keys, F.inline(F.transform("kept", details)))


def shared_windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """All windows of items in documents, as ``(doc, item_id, start, length)``.

    ``documents`` is ``(doc, words)`` and ``items`` is ``(item_id, words)``. A
    window may be returned more than once.
    """
    long_items = kept_grams(items, 1).select(
        "item_id", "gram", F.col("around").alias("item_around"))
    hits = kept_grams(documents, WINDOW - SPAN + 1).join(materialize(long_items.distinct(), "grams"), "gram")

    def same(shift: Column) -> Column:
        ours = F.slice("around", REACH - shift + 1, WINDOW)
        return (ours == F.slice("item_around", REACH - shift + 1, WINDOW)) & ~F.exists(ours, lambda w: w.isNull())

    shifts = F.filter(F.sequence(F.lit(0), F.lit(REACH)), same)
    windows = hits.select("doc", "item_id", F.explode(F.transform(shifts, lambda s: F.col("at") - s)).alias("start"),
                          F.lit(WINDOW).alias("length"))
    short_items = items.where((F.size("words") > 0) & (F.size("words") < WINDOW))
    lengths = sorted(r[0] for r in short_items.select(F.size("words")).distinct().collect())  # 9 at most.
    for length in lengths:
        runs = documents.select("doc", F.inline(F.transform(_places(F.size("words"), length), lambda i: F.struct(
            i.alias("start"), F.slice("words", i + 1, length).alias("words")))))
        windows = windows.union(runs.join(short_items.where(F.size("words") == length).distinct(), "words")
                                .select("doc", "item_id", "start", F.lit(length)))
    return windows


def covered_words(windows: Column) -> Column:
    """How many words an array of ``(start, length)`` covers, overlaps counted once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(so_far: Column, window: Column) -> Column:
        end = F.greatest(so_far["end"], window["start"] + window["length"])
        return F.struct(end.alias("end"),
                        (so_far["n"] + end - F.greatest(so_far["end"], F.least(window["start"], end))).alias("n"))

    return F.aggregate(F.array_sort(windows), start, add, lambda s: s["n"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What each document shares with a benchmark of ``(item_id, text)``.

    Returns for every document row its key, ``n_words``, ``n_hit`` (words
    inside a shared window) and ``items`` (ids of the items found, as sorted
    distinct strings; an item without an id counts for ``n_hit`` only).
    Repeated rows stay repeated, and rows that repeat a key with another text
    are told apart.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text"))
    hashed = documents.select(doc.alias("doc"), F.explode(F.array(word_hashes(text))).alias("words"))
    items = materialize(benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                                         word_hashes("text").alias("words")).distinct(), "items")
    per_document = (shared_windows(hashed, items).groupBy("doc")
                    .agg(F.collect_set(F.struct("start", "length")).alias("windows"),
                         F.sort_array(F.collect_set("item_id")).alias("items"))
                    .select("doc", covered_words(F.col("windows")).alias("n_hit"), "items"))
    sizes = documents.select(doc.alias("doc"), word_count(text).alias("n_words"))
    return (sizes.join(per_document, "doc", "left")
            .select(F.col("doc.key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    hits = benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
