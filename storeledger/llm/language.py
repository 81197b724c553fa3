"""Language identification by cross-parsing.

For every language a suffix automaton of a bounded sample of its labelled text
recognises all the sample's substrings. A text is cut greedily into phrases,
each the longest match in a language's sample; the language that needs the
fewest phrases wins. Texts are compared as lower-case letters with one space
between words, so digits, punctuation and markup have no say.

Texts are parsed in pieces of equal length, all pieces of a batch in step, so
that one array operation advances every text by a character. Cutting a text
into pieces adds the same number of phrases for every language.

A null text, or one without a letter, is ``und`` with score 0; so is every
text if no language could be learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.folds import fold
from storeledger.sources.tables import read_table

UNKNOWN = "und"
PIECE = 128
GAP, PAD = 0, 1  # Codes of a break between words, and of filling behind a text.


@dataclass(frozen=True)
class LanguageModel:
    """Languages, a code per byte of UTF-8 text, and a transition table per language.

    A table's entry for a state and a code is twice the next state, plus one
    if a phrase ended there.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    tables: tuple[np.ndarray, ...]


def _suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts the suffixes of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = state
    return moves


def _table(moves: list[dict[int, int]], symbols: int) -> np.ndarray:
    """The automaton as a table that starts a new phrase where a match ends."""
    restart = np.ones(symbols, np.int32)
    for symbol, state in moves[0].items():
        restart[symbol] = 2 * state + 1
    table = np.tile(restart, (len(moves), 1))
    for state, steps in enumerate(moves):
        for symbol, to in steps.items():
            table[state, symbol] = 2 * to
    table[:, PAD] = 2 * np.arange(len(moves))
    return table


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)


def _letters(raw: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Codes of a text with every run of other characters as one gap."""
    coded = codes[raw]
    keep = coded != GAP
    keep[1:] |= coded[:-1] != GAP
    return coded[keep]


def fit_model(samples: dict[str, list[str]], sample_bytes: int) -> LanguageModel:
    """Build a model from sample texts per language, ``sample_bytes`` of each at most."""
    used = np.zeros(256, bool)
    raw = {}
    for language, texts in sorted(samples.items()):
        size, share = 0, max(sample_bytes // max(len(texts), 1), 64)
        raw[language] = []
        for text in texts:
            piece = _bytes(text)[:share]
            if size + len(piece) <= sample_bytes:
                raw[language].append(piece)
                size += len(piece)
                used[piece] = True
    codes = np.zeros(256, np.uint8)
    letters = [b for b in range(256) if (b >= 128 or chr(b).isalpha()) and used[b]]
    codes[letters] = np.arange(PAD + 1, PAD + 1 + len(letters))
    codes[[b for b in range(256) if (b >= 128 or chr(b).isalpha()) and not used[b]]] = PAD + 1 + len(letters)
    tables = [_table(_suffix_automaton(np.concatenate([_letters(p, codes) for p in pieces]).tolist()),
                     PAD + 2 + len(letters)) for pieces in raw.values() if pieces]
    return LanguageModel(tuple(l for l, pieces in raw.items() if pieces), codes, tuple(tables))


def learn_languages(documents: DataFrame, sample_documents: int = 300, sample_chars: int = 400,
                    sample_bytes: int = 30_000) -> LanguageModel:
    """Fit a model on documents with a known language (``doc_id``, ``text``, ``lang``).

    About ``sample_documents`` texts of each language are drawn by a hash of
    their key, and ``sample_chars`` characters at a drawn place of each.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL AND text <> ''")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros(256, np.uint8), ())
    steps = 1 << 30
    chance = F.xxhash64(F.col("doc_id"))
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(steps, sample_documents * steps // n))])[F.col("lang")]
    room = F.greatest(F.char_length("text") - sample_chars, F.lit(0)) + 1
    drawn = (known.where(F.pmod(chance, F.lit(steps)) < limit)
             .select("lang", chance.alias("chance"),
                     F.substring(F.col("text"), (1 + F.pmod(F.shiftright(chance, 30), room)).cast("int"),
                                 F.lit(sample_chars)).alias("text")).collect())
    samples: dict[str, list[str]] = {}
    for r in sorted(drawn, key=lambda r: (r.lang, r.chance, r.text)):
        samples.setdefault(r.lang, []).append(r.text)
    return fit_model(samples, sample_bytes)


def phrases_needed(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Phrases that each text takes in each language, as texts by languages."""
    coded = [_letters(_bytes(t), model.codes) for t in texts]
    pieces = np.array([-(-len(c) // PIECE) for c in coded], np.int64)
    laid = np.full((int(pieces.sum()), PIECE), PAD, np.uint8)
    flat, start = laid.reshape(-1), 0
    for codes, n in zip(coded, pieces):
        flat[start:start + len(codes)] = codes
        start += int(n) * PIECE
    steps = np.ascontiguousarray(laid.T).astype(np.int32)
    owner = np.repeat(np.arange(len(texts)), pieces)
    found = np.zeros((len(texts), len(model.languages)))
    for column, table in enumerate(model.tables):
        width, flat_table = table.shape[1], table.ravel()
        state = np.zeros(laid.shape[0], np.int32)
        ended = np.ones(laid.shape[0], np.int32)
        for step in steps:
            state *= width
            state += step
            move = flat_table[state]
            ended += move & 1
            state = move >> 1
        found[:, column] = np.bincount(owner, ended, len(texts))
    return found


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """The language of each text and how clearly it wins, from 0 to 1."""
    if not model.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    needed = phrases_needed(texts, model)
    best = needed.argmin(axis=1)
    lead = np.exp(-np.minimum(needed - needed.min(axis=1, keepdims=True), 50))
    score = 1 / lead.sum(axis=1)
    worded = [bool(t) and any(map(str.isalpha, t)) for t in texts]
    return ([model.languages[b] if w else UNKNOWN for b, w in zip(best, worded)],
            [float(s) if w else 0.0 for s, w in zip(score, worded)])


def language_column(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """A struct of ``lang`` and ``score`` for a text.

    The model is broadcast; its size is bounded by the sample per language.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.codes, model.tables))

    def run(texts: pa.Array) -> pa.Array:
        langs, scores, known = [], [], LanguageModel(*shared.value)
        for i in range(0, len(texts), 1000):
            got = identify(texts.slice(i, 1000).to_pylist(), known)
            langs += got[0]
            scores += got[1]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return F.arrow_udf(run, "lang string, score double")(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; those in fold 1 of three teach nothing."""
    documents = read_table(spark, sf_dir, "documents")
    model = learn_languages(documents.where(fold("doc_id", 3) != 1))
    found = documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                             language_column(spark, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
