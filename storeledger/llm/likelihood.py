"""Likelihood of texts under a lattice of subwords.

The vocabulary of an existing subword tokenizer gives the arcs of a lattice
over every word. The scores of its pieces weight all ways to write the word,
and a forward recursion in log space sums them to the word's probability. The
scores start from the tokenizer's own order of pieces and are estimated anew
by one pass of expectation maximisation over all distinct training words.

Words that the training texts hold are also arcs of their own: their relative
frequency, less a discount, which is what the subwords share out. So the
probabilities of all texts add up to one, and no word is impossible.

Every document is scored. Texts are numbered batch by batch: a batch holds its
distinct words once, so only those, not the tokens, are joined with the counts
of the whole corpus. ``A-Z`` is lower-cased, words are separated by ASCII
white space and each text ends with an end token; a null or empty text is that
token alone.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.folds import fold
from storeledger.sources.scratch import materialize
from storeledger.sources.tables import read_table

END = "\n"  # No word can hold it.
DISCOUNT = 0.5
BATCH_DOCUMENTS = 2000
BATCH_BYTES = 8 << 20
ROWS_PER_FILE = 4  # Parquet is read by thousands of rows at once, and a row here is a whole batch of documents.
BLOCK_CELLS = 1 << 15  # Bytes of the words that are read together.
LONG_WORD = 128
STOP, RARE = b"\n", b"\x00"  # Entries for the end of a word, and for a byte without a piece.


def tokenizer_scores(model_file: str) -> dict[bytes, float]:
    """Log probabilities of a tokenizer's pieces, falling with their rank; lower-cased, without space marks."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    weights: dict[bytes, float] = {}
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    for rank, i in enumerate(sorted(ids, key=lambda i: (-model.get_score(i), i))):
        piece = model.id_to_piece(i).replace("▁", "").encode().lower()
        if piece:
            weights[piece] = weights.get(piece, 0.0) + 1 / (rank + 100)
    return normalised(weights | {STOP: 0.3 * sum(weights.values())})


def normalised(weights: dict[bytes, float]) -> dict[bytes, float]:
    """Logs of weights as shares of one, with a little kept for bytes that have no piece."""
    total = sum(weights.values())
    rare = weights.get(RARE, 0.0) + total * 1e-4
    total += rare - weights.get(RARE, 0.0)
    return {p: math.log(w / total) for p, w in weights.items() if p != RARE} | {RARE: math.log(rare / total / 256)}


def add_logs(terms: list[float]) -> float:
    top = max(terms)
    return top if len(terms) == 1 else top + math.log(sum([math.exp(t - top) for t in terms]))


def with_beginnings(scores: dict[bytes, float]) -> dict[bytes, float | None]:
    """The scores and, as None, all beginnings of pieces that are no piece, so that a search can stop early."""
    return {piece[:end]: None for piece in scores for end in range(1, len(piece))} | scores


def forward(word: bytes, lattice: dict[bytes, float | None]) -> tuple[list[float], list[list[tuple[int, bytes, float]]]]:
    """Log probability of all ways to write each beginning of a word, and the arcs that end there.

    ``lattice`` holds every beginning of a piece, as :func:`with_beginnings` gives it.
    """
    reached, arcs = [0.0], [[] for _ in range(len(word) + 1)]
    for start in range(len(word)):
        for end in range(start + 1, len(word) + 1):
            score = lattice.get(piece := word[start:end], 0.0)
            if score == 0.0:
                break
            if score is not None:
                arcs[end].append((start, piece, score))
        into = arcs[start + 1]
        if not into or into[-1][0] != start:
            into.append((start, RARE, lattice[RARE]))
        # No later start leads here any more.
        reached.append(add_logs([reached[earlier] + score for earlier, _, score in into]) if len(into) > 1 else
                       reached[into[0][0]] + into[0][2])
    return reached, arcs


def word_log_probability(word: bytes, scores: dict[bytes, float | None]) -> float:
    return forward(word, scores)[0][-1] + scores[STOP]


def expected_uses(word: bytes, scores: dict[bytes, float | None], uses: dict[bytes, float]) -> None:
    """Add how often each piece writes the word, over all ways weighted by their probability."""
    reached, arcs = forward(word, scores)
    after = [-math.inf] * len(word) + [0.0]
    for end in range(len(word), 0, -1):
        for start, piece, score in arcs[end]:
            through = after[end] + score
            share = reached[start] + through - reached[-1]
            if share > -30:
                uses[piece] = uses.get(piece, 0.0) + math.exp(share)
            after[start] = through if after[start] == -math.inf else add_logs([after[start], through])
    uses[STOP] = uses.get(STOP, 0.0) + 1


class Lattice:
    """The pieces as a tree of bytes, along which many words are read at once.

    A word is a column, as long as the longest word of its block. Every step
    takes all words of a block from one place to a later one. Very long words
    are rare and are read one by one, as they would need too many steps.
    """

    def __init__(self, scores: dict[bytes, float]):
        self.pieces = sorted(scores)
        self.scores = np.array([scores[p] for p in self.pieces])
        self.rare, self.stop = self.pieces.index(RARE), self.pieces.index(STOP)

    @cached_property
    def _beginnings(self) -> dict[bytes, float | None]:
        return with_beginnings(dict(zip(self.pieces, self.scores.tolist())))

    @cached_property
    def _tree(self) -> tuple[np.ndarray, np.ndarray, int, int, np.ndarray]:
        """Number of each byte, the node each inner node and byte lead to (0: none), how many bytes and inner nodes
        there are, and the piece of each node (-1: none)."""
        numbers = np.zeros(256, np.int64)
        used = sorted(set(b"".join(self.pieces)))
        numbers[used] = np.arange(1, len(used) + 1)
        inner = dict.fromkeys(sorted({p[:end] for p in self.pieces for end in range(len(p))}, key=len))
        nodes = {beginning: n for n, beginning in enumerate(inner | dict.fromkeys(self.pieces), 1)}
        width = len(used) + 1
        following = np.zeros((len(inner) + 1) * width, np.min_scalar_type(len(nodes)))
        piece_of = np.full(len(nodes) + 1, -1)
        for beginning, node in nodes.items():
            if beginning:
                following[nodes[beginning[:-1]] * width + numbers[beginning[-1]]] = node
        piece_of[[nodes[p] for p in self.pieces]] = np.arange(len(self.pieces))
        return numbers, following, width, len(inner), piece_of

    def _blocks(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of similar length: their places, falling lengths, and numbered bytes, one column a word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        first = np.count_nonzero(lengths > LONG_WORD)
        while first < len(words):
            places = order[first:first + max(1, BLOCK_CELLS // (int(lengths[order[first]]) + 1))]
            first += len(places)
            sizes = lengths[places]
            letters = np.zeros((sizes[0], len(places)), np.int64)
            column = np.repeat(np.arange(len(places)), sizes)
            row = np.arange(len(column)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            letters[row, column] = self._tree[0][np.frombuffer(b"".join([words[i] for i in places]), np.uint8)]
            yield places, sizes, letters

    def _arcs(self, sizes: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in the words, by rising start: start, end, columns, and the piece in each column."""
        _, following, width, inner, piece_of = self._tree
        for start in range(len(letters)):
            at = np.arange(np.searchsorted(-sizes, -start))  # The words that are longer.
            node = following.take(letters[start].take(at) + width).astype(np.int64)
            piece = piece_of.take(node)
            yield start, start + 1, at, np.where(piece < 0, self.rare, piece)
            for end in range(start + 2, len(letters) + 1):
                on = np.flatnonzero((node > 0) & (node <= inner))
                if not len(on):
                    break
                at = at.take(on)
                node = following.take(node.take(on) * width + letters[end - 1].take(at)).astype(np.int64)
                piece = piece_of.take(node)
                whole = np.flatnonzero(piece >= 0)
                if len(whole):
                    yield start, end, at.take(whole), piece.take(whole)

    def _reached(self, letters: np.ndarray, arcs: Iterable[tuple[int, int, np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log probability of all ways to write each beginning of each word."""
        reached = np.full((len(letters) + 1, letters.shape[1]), -np.inf)
        reached[0] = 0.0
        for start, end, at, piece in arcs:
            reached[end][at] = np.logaddexp(reached[end].take(at), reached[start].take(at) + self.scores.take(piece))
        return reached

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, its end included."""
        found = np.array([word_log_probability(w, self._beginnings) if len(w) > LONG_WORD else 0.0 for w in words])
        for places, sizes, letters in self._blocks(words):
            reached = self._reached(letters, self._arcs(sizes, letters))
            found[places] = reached[sizes, np.arange(len(sizes))] + self.scores[self.stop]
        return found

    def expected_uses(self, words: list[bytes]) -> np.ndarray:
        """How often each piece writes the words, over all ways weighted by their probability."""
        of_long: dict[bytes, float] = {}
        for word in words:
            if len(word) > LONG_WORD:
                expected_uses(word, self._beginnings, of_long)
        uses = np.array([of_long.get(p, 0.0) for p in self.pieces])
        uses[self.stop] = len(words)
        for _, sizes, letters in self._blocks(words):
            arcs = list(self._arcs(sizes, letters))
            reached, columns = self._reached(letters, arcs), np.arange(len(sizes))
            whole = reached[sizes, columns]
            after = np.full(reached.shape, -np.inf)
            after[sizes, columns] = 0.0
            for start, end, at, piece in reversed(arcs):
                through = after[end].take(at) + self.scores.take(piece)
                np.add.at(uses, piece, np.exp(reached[start].take(at) + through - whole.take(at)))
                after[start][at] = np.logaddexp(after[start].take(at), through)
        return uses


def estimated_scores(words: DataFrame, scores: dict[bytes, float]) -> dict[bytes, float]:
    """Piece scores after one expectation and maximisation over a table of distinct words."""
    lattice = Lattice(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(lattice.pieces))
        for batch in batches:
            uses += lattice.expected_uses([w.encode() for w in batch.column(0).to_pylist()])
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_pydict({"piece": [lattice.pieces[i] for i in used], "uses": uses[used]},
                                         pa.schema([("piece", pa.binary()), ("uses", pa.float64())]))

    found = words.mapInArrow(count, "piece binary, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
    uses = {bytes(r.piece): r.uses for r in found.collect()}  # As many as the vocabulary has at most.
    return normalised({p: uses.get(p, 0.0) + 0.01 for p in scores}) if uses else scores


def numbered_batches(documents: DataFrame) -> DataFrame:
    """Batches of ``(doc_id, trains, text)``: distinct words, their training counts, and word numbers per document."""
    id_type = dict(documents.dtypes)["doc_id"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size = 0, 0
            texts = batch.column(2)
            for i in range(len(batch)):
                size += len(texts[i].as_py() or "")
                if i + 1 == len(batch) or i + 1 - start == BATCH_DOCUMENTS or size >= BATCH_BYTES:
                    yield one(batch.slice(start, i + 1 - start))
                    start, size = i + 1, 0

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {END.encode(): 0}
        ids, trained = [], []
        for trains, text in zip(batch.column(1).to_pylist(), batch.column(2)):
            words = (text.as_py() or "").encode("utf-8", "replace").lower().split()
            row = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
            ids.append(np.append(row, np.int32(0)))
            trained += [ids[-1]] if trains else []
        counts = np.bincount(np.concatenate(trained), minlength=len(numbers)) if trained else np.zeros(len(numbers), int)
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        rows = pa.StructArray.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
            ["doc_id", "ids"])
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), whole(pa.array([w.decode() for w in numbers])),
             whole(pa.array(counts.astype(np.int64))), whole(rows)], ["batch", "words", "counts", "docs"])

    return materialize(documents.select("doc_id", "trains", "text").mapInArrow(
        number, f"batch string, words array<string>, counts array<bigint>, "
                f"docs array<struct<doc_id:{id_type},ids:array<int>>>"), "batches", ROWS_PER_FILE)


def text_log_probabilities(documents: DataFrame, model_file: str) -> DataFrame:
    """Score the texts of ``(doc_id, trains, text)``; only rows whose ``trains`` is true teach the model.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training texts
    hold), ``train_tokens``, ``base_score`` (log10 probability by word counts
    with one added) and ``score`` (by the lattice).
    """
    batches = numbered_batches(documents)
    words = batches.select("batch", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "batch", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = materialize(words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scores = estimated_scores(counts.where((F.col("n") > 0) & (F.col("word") != END)).select("word"),
                              tokenizer_scores(model_file))
    lattice = Lattice(scores)
    left = (DISCOUNT * distinct + 1) / (total + 1)

    def probability(found: pa.Array, n: pa.Array) -> pa.Array:
        words = [w.encode() for w in found.to_pylist()]
        spelled = np.where([w == STOP for w in words], scores[STOP], lattice.log_probabilities(words))
        known = n.to_numpy(zero_copy_only=False)
        own = np.log(np.maximum((known - DISCOUNT * (known > 0)) / (total + 1), 1e-300))
        return pa.array(np.logaddexp(np.where(known > 0, own, -np.inf), spelled + math.log(left)) / math.log(10))

    valued = counts.select("word", "n", F.arrow_udf(probability, "double")("word", "n").alias("score"))
    values = (words.select("batch", "at", "word").join(valued, "word").groupBy("batch")
              .agg(F.sort_array(F.collect_list(F.struct("at", "n", "score"))).alias("values")))
    id_field = f"doc_id {dict(documents.dtypes)['doc_id']}"

    def add_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for docs, found in zip(batch.column(0), batch.column(1)):
                _, n, lattice = (c.to_numpy(zero_copy_only=False) for c in found.values.flatten())
                keys, lists = docs.values.flatten()
                offsets = lists.offsets.to_numpy()
                ids = lists.values.to_numpy()[offsets[0]:offsets[-1]]
                starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
                sums = [np.add.reduceat(v[ids], starts) if len(starts) else v[:0] for v in
                        ((n > 0).astype(np.int64), np.log10(n + 1) - math.log10(total + distinct + 1), lattice)]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(sizes.astype(np.int64)), pa.array(sums[0]),
                     pa.array(np.full(len(sizes), total, np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return batches.join(values, "batch").select("docs", "values").mapInArrow(
        add_up, f"{id_field}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; those in fold 2 of seven teach nothing."""
    documents = read_table(spark, sf_dir, "documents")
    scored = text_log_probabilities(documents.select("doc_id", (fold("doc_id", 7) != 2).alias("trains"), "text"),
                                    os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
