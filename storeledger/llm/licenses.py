"""License notices in documents by an exact set-similarity join.

Notice templates are joined with the text blocks of all documents on their
word sets. A block is any run of consecutive words as long as the template;
it matches if it holds at least the template's threshold share of the
template's distinct words. The words of every template are ordered by how many
documents hold them, rarest first, which gives the join its filters:

* prefix: with ``k`` of ``n`` words required, a matching block holds one of
  the ``n - k + 1`` rarest, so only blocks around such a word are looked at;
* length: a document, or a stretch around such words, with fewer than ``k``
  words cannot match;
* position: from one such word the block reaches at most a template length
  to either side.

A template marked ``exact`` then needs its words in order and side by side.
The templates are few and fixed, so each task joins its documents with all of
them; only word frequencies are gathered from the whole table.

Words are ``0-9``, ``a-z`` (``A-Z`` lower-cased) and characters beyond ASCII.
A null or empty text has no word, no notice and score 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, and the share of distinct words a block needs."""

    label: str
    text: str
    threshold: float = 0.8
    exact: bool = False


# Short phrases that name a license, and the opening words of common notices.
TEMPLATES = (
    Template("mit", "under the mit license", 1.0, exact=True),
    Template("apache-2", "apache license version 2", 1.0, exact=True),
    Template("cc-by-nc", "cc by nc", 1.0, exact=True),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", 1.0),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("apache-2", "licensed under the apache license version 2 0 you may not use this file except in "
                         "compliance with the license"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
                    "fee is hereby granted"),
)
# Every byte of UTF-8 text as the word byte it stands for, or a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split(b" ") if text else []


def split_words(text: str | None) -> list[bytes]:
    return [w for w in words_of(text) if w]


def document_frequencies(documents: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many of all documents each of the given words occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in found], "n": list(found.values())},
                                         pa.schema([("word", pa.string()), ("n", pa.int64())]))

    counted = documents.select("text").mapInArrow(count, "word string, n bigint")
    return {r.word.encode(): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class Matcher:
    """The templates, ready to be joined with documents."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int]):
        self.templates = []
        self.rare: dict[bytes, list[int]] = {}
        for number, template in enumerate(templates):
            sequence = split_words(template.text)
            ordered = sorted(set(sequence), key=lambda w: (frequency.get(w, 0), w))
            needed = ceil(template.threshold * len(ordered) - 1e-9)
            self.templates.append((template, sequence, frozenset(ordered), needed))
            for word in ordered[:len(ordered) - needed + 1]:
                self.rare.setdefault(word, []).append(number)

    def __call__(self, text: str | None) -> tuple[int, list[int], set[str], set[str], float]:
        """Words of a text, places of exact phrases, their labels, all labels, and the best share."""
        words = split_words(text)
        places: list[int] = []
        exact, labels, best = set(), set(), 0.0
        near: dict[int, list[int]] = {}
        if not self.rare.keys().isdisjoint(words):
            for at, word in enumerate(words):
                if word in self.rare:
                    for number in self.rare[word]:
                        near.setdefault(number, []).append(at)
        for number, anchors in near.items():
            template, sequence, wanted, needed = self.templates[number]
            length = len(sequence)
            if len(words) < needed:
                continue
            if template.exact:
                shift = [i for i, w in enumerate(sequence) if number in self.rare.get(w, ())]
                starts = {at - i for at in anchors for i in shift if at >= i}
                hits = [s for s in starts if words[s:s + length] == sequence]
                places += hits
                share = float(bool(hits))
                if hits:
                    exact.add(template.label)
            else:
                share = max(self._shares(words, anchors, length, wanted)) / len(wanted)
            if share * len(wanted) >= needed - 1e-9:
                labels.add(template.label)
                best = max(best, share)
        return len(words), places, exact, labels | exact, best

    @staticmethod
    def _shares(words: list[bytes], anchors: list[int], length: int, wanted: frozenset[bytes]) -> Iterator[int]:
        """Distinct wanted words in every block that holds an anchor, sliding word by word."""
        held: Counter = Counter()
        low = high = 0
        for at in anchors:
            first, last = max(0, at - length + 1), min(len(words), at + length)
            if first > high or not held and low == high:
                held.clear()
                low = high = first
            while high < last:
                word = words[high]
                high += 1
                if word in wanted:
                    held[word] += 1
                if high - low > length:
                    gone = words[low]
                    low += 1
                    if gone in wanted:
                        held[gone] -= 1
                        if not held[gone]:
                            del held[gone]
                yield len(held)
        yield len(held)


def license_columns(documents: DataFrame, text: Column | str = "text",
                    templates: tuple[Template, ...] = TEMPLATES) -> Column:
    """What the notices of a text are, as a struct column; word frequencies come from ``documents``."""
    matcher = Matcher(templates, document_frequencies(
        documents, {w for t in templates for w in split_words(t.text)}))
    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                      ("score", pa.float64())])

    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n, places, exact, labels, score = matcher(text.as_py())
            rows.append((n, len(places), min(places, default=None), max(places, default=None),
                         ",".join(sorted(exact)), ",".join(sorted(labels)), score))
        return pa.array([dict(zip(kind.names, r)) for r in rows], kind)

    return F.arrow_udf(find, "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                             "base_labels string, labels string, score double")(text)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    documents = read_table(spark, sf_dir, "documents")
    return documents.select("doc_id", license_columns(documents).alias("found")).select("doc_id", "found.*")
