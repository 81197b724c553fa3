"""Toxicity of documents by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the
words of toxic texts that are telling: a likelihood ratio test finds them more
often in toxic than in ordinary texts. Whole toxic texts are mostly ordinary
words and make a worse dictionary. How telling a word must be is chosen by the
scores of labelled documents held out for that. A window (one white-space separated word) that the toxic dictionary
compresses better than the ordinary one reads like toxic text. Each window is
compressed between a fixed opening and closing that both dictionaries hold, so
that even a short window is written as a match and differences of a single
byte show. A document is judged by how many of its windows gain how much, in
bytes and against their length; the thresholds on these counts are calibrated
by a logistic regression on the labelled documents.

Training reads a bounded sample of the labelled documents (``sample_size``
per class); scoring reads every text whole. A null or empty text has no
window and gets the score of a document without any sign of toxicity.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.folds import fold
from storeledger.sources.tables import read_table

OPENING = b"<a window of text opens here> "
CLOSING = b" <and closes here>"
GAIN_KINDS = 16
STEM_BYTES = (5, 6, 7)
REMEMBERED_WINDOWS = 300_000
# Likelihood ratios from which a word can count as telling.
LEAST_RATIOS = (15.0, 30.0, 60.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary texts, and the logistic weights on the counts of window gains."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def windows(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split() if text else []


def gain_kind(saved: int, size: int) -> int:
    """The kind of a window, 0 to 15: by the bytes saved, and by how many bytes stay unsaved."""
    if saved < 2:
        return 0
    return 1 + 3 * min(saved - 2, 4) + min(max(size - saved - 1, 0), 2)


class WindowGains(dict):
    """How much better the toxic dictionary does on a window, computed once per distinct window."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        self._ordinary = _compressor(ordinary + CLOSING + OPENING)
        self._both = _compressor(ordinary + toxic + CLOSING + OPENING)

    def __missing__(self, window: bytes) -> int:
        framed = OPENING + window + CLOSING
        saved = len(self._ordinary.compress(framed)) - len(self._both.compress(framed))
        gain = gain_kind(saved, len(window))
        if len(self) < REMEMBERED_WINDOWS:
            self[window] = gain
        return gain


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=1)
    return zstandard.ZstdCompressor(level=1, dict_data=dictionary, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def gain_counts(documents: list[list[bytes]], gains: WindowGains) -> np.ndarray:
    """One row per document: a constant, its log length, and log counts of windows by kind."""
    rows = np.zeros((len(documents), GAIN_KINDS + 1))
    for row, words in zip(rows, documents):
        if words:
            found = np.bincount(np.fromiter(map(gains.__getitem__, words), np.int64, len(words)),
                                minlength=GAIN_KINDS)
            row[2:] = np.log1p(found[1:])
            row[1] = math.log1p(len(words)) / 10
    rows[:, 0] = 1.0
    return rows


def stems(word: bytes) -> set[bytes]:
    """A word and its beginnings, so that a family of inflected words counts together."""
    return {word, *(word[:n] + b"-" for n in STEM_BYTES if len(word) > n)}


def telling_stems(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> dict[bytes, float]:
    """Stems in a larger share of toxic than of ordinary documents, with their likelihood ratio."""
    in_toxic, in_ordinary = (Counter(s for words in documents for s in {s for w in set(words) for s in stems(w)})
                             for documents in (toxic, ordinary))
    n, m = len(toxic), len(ordinary)

    def fit(k: int, of: int, share: float) -> float:
        return (k * math.log(share) if k else 0.0) + ((of - k) * math.log(1 - share) if of > k else 0.0)

    telling = {}
    for word, k in in_toxic.items():
        j = in_ordinary[word]
        if k * m > j * n:
            share = (k + j) / (n + m)
            ratio = fit(k, n, k / n) + fit(j, m, j / m) - fit(k, n, share) - fit(j, m, share)
            telling[word] = 2 * ratio
    return telling


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves when they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton's method, both classes weighted as they occur."""
    weights = np.zeros(rows.shape[1])
    ridge = np.full(rows.shape[1], penalty)
    ridge[0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + ridge * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _models(ordinary: list[list[bytes]], toxic: list[list[bytes]], dictionary_size: int,
            least_ratios: tuple[float, ...]) -> Iterator[ToxicityModel]:
    """A model for each ratio from which a word of a toxic text enters the toxic dictionary."""
    ratios = telling_stems(toxic, ordinary)
    ordinary_samples = [b" ".join(words[i:i + 8]) for words in ordinary for i in range(0, len(words), 64)]
    ordinary_dictionary = _dictionary(ordinary_samples, 4 * dictionary_size)
    labels = np.repeat([0.0, 1.0], [len(ordinary), len(toxic)])
    for least in least_ratios:
        telling = {stem for stem, ratio in ratios.items() if ratio >= least}
        toxic_samples = [b" " + b" ".join(kept) + b" " for words in toxic
                         if (kept := [w for w in words if not telling.isdisjoint(stems(w))])]
        toxic_dictionary = _dictionary(toxic_samples, dictionary_size)
        rows = gain_counts(ordinary + toxic, WindowGains(ordinary_dictionary, toxic_dictionary))
        yield ToxicityModel(ordinary_dictionary, toxic_dictionary, tuple(_logistic(rows, labels)))


def _loss(model: ToxicityModel, ordinary: list[list[bytes]], toxic: list[list[bytes]]) -> float:
    """The mean log loss of a model's scores."""
    rows = gain_counts(ordinary + toxic, WindowGains(model.ordinary, model.toxic))
    signs = np.repeat([1.0, -1.0], [len(ordinary), len(toxic)])
    return float(np.logaddexp(0, signs * (rows @ np.array(model.weights))).mean())


def fit_model(labelled: list[tuple[str | None, int]], dictionary_size: int = 2048,
              least_ratios: tuple[float, ...] = LEAST_RATIOS) -> ToxicityModel:
    """Train the dictionaries and calibrate the thresholds on labelled texts.

    Every fifth text is first held out to choose among ``least_ratios``; the
    model is then trained on all. Without documents of both labels there is
    nothing to tell apart: every document then scores the share of the label
    that occurs, or 0 without any.
    """
    distinct = {text: label for text, label in labelled if text}
    ordinary, toxic = ([windows(text) for text, label in sorted(distinct.items()) if label == wanted]
                       for wanted in (0, 1))
    if not toxic or not ordinary:
        known = list(distinct.values())
        return ToxicityModel(b"", b"", (4.0 if known and min(known) == 1 else -4.0,))
    least = least_ratios[-1]
    if len(least_ratios) > 1 and min(len(toxic), len(ordinary)) >= 5:
        taught = ([words for i, words in enumerate(documents) if i % 5] for documents in (ordinary, toxic))
        losses = [_loss(model, ordinary[::5], toxic[::5])
                  for model in _models(*taught, dictionary_size, least_ratios)]
        least = least_ratios[int(np.argmin(losses))]
    return next(_models(ordinary, toxic, dictionary_size, (least,)))


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample_size: int = 4000,
                   sample_chars: int = 20_000) -> ToxicityModel:
    """Fit a model on labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``).

    At most ``sample_size`` labels of each kind are drawn by a hash of their
    key; that bounds what is broadcast to find their documents, and of a text longer than ``sample_chars`` characters one
    stretch of that length at a place chosen by the same hash. The scores hold
    for the shares of the two kinds among all ``labels``, not among those drawn.
    """
    chance = F.xxhash64(F.col("doc_id"))
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), chance.alias("chance"))
    drawn = reduce(DataFrame.union, [labelled.where(F.col("toxic") == label).orderBy("chance", "doc_id")
                                     .limit(sample_size) for label in (0, 1)])
    room = F.greatest(F.char_length("text") - sample_chars, F.lit(0)) + 1
    taken = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
             .select("toxic", F.substring(F.col("text"), (1 + F.pmod("chance", room)).cast("int"),
                                          F.lit(sample_chars)).alias("text")).collect())
    model = fit_model([(r.text, r.toxic) for r in taken])
    if len(model.weights) == 1:
        return model
    sizes = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    ordinary, toxic = (min(1.0, sample_size / sizes[label]) for label in (0, 1))
    return replace(model, weights=(model.weights[0] + math.log(ordinary / toxic), *model.weights[1:]))


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """The chance, 0 to 1, that a text is toxic, as a column expression."""
    weights = np.array(model.weights)
    gains_of_task: list[WindowGains] = []

    def score(texts: pa.Array) -> pa.Array:
        if len(weights) == 1:
            return pa.array(np.full(len(texts), 1 / (1 + math.exp(-weights[0]))))
        if not gains_of_task:
            gains_of_task.append(WindowGains(model.ordinary, model.toxic))
        rows = np.concatenate([np.zeros((0, len(weights)))] + [
            gain_counts([windows(t) for t in texts.slice(i, 500).to_pylist()], gains_of_task[0])
            for i in range(0, len(texts), 500)])
        return pa.array(1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))))

    return F.arrow_udf(score, "double")(text)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels teach only where the document's fold of five is not 0."""
    documents = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = learn_toxicity(*(table.where(fold("doc_id", 5) != 0) for table in (documents, labels)))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                              toxicity_score(model, "text").alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
