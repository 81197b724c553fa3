"""Operators that compare documents, against brute force; and all operators on empty tables. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storeledger.llm import (decontamination, extraction, language, licenses, likelihood, neighbours, packing,
                             simhash_links, toxicity)
from storeledger.llm.components import connected_components
from storeledger.sources.scratch import materialize

TABLES = {"documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
          "labels": "doc_id bigint, quality int, toxic int", "benchmark": "item_id bigint, text string",
          "pages": "page_id bigint, url string, html string",
          "embeddings": "vec_id bigint, embedding array<float>, label int"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [
    extraction.page_texts, neighbours.embedding_near_copies, simhash_links.document_near_copies,
    decontamination.document_contamination, toxicity.toxicity_scores, packing.packed_documents,
    language.document_languages, likelihood.document_likelihoods, licenses.document_licenses])
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_fuzzy_keys_meet_within_four_bits():
    rng = np.random.default_rng(4)
    left = rng.integers(-2 ** 63, 2 ** 63 - 1, 3000)
    right = left.copy()
    for i in range(len(right)):
        for bit in rng.choice(64, 4, replace=False):
            right[i] ^= np.array(1 << int(bit), np.uint64).astype(np.int64)
    patterns = simhash_links.error_patterns()
    keys = [simhash_links.fuzzy_keys(side, patterns).tolist() for side in (left, right)]
    assert all(set(a) & set(b) for a, b in zip(*keys))


def test_fuzzy_keys_are_not_broadcast(spark, capsys):
    nodes = materialize(spark.createDataFrame([(1, 0), (2, 15), (3, -1)], "node bigint, fingerprint bigint"), "few")
    links = simhash_links.fingerprint_links(nodes)
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in links.collect()] == [(1, 2)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(7, 7), (101, 100)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_contamination_matches_brute_force(spark):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices("abcdefgh", k=n))) for i, n in enumerate([30, 25, 12, 3, 1, 0])] + [(6, None)]
    texts = [" ".join(rng.choices("abcdefghij", k=40)) for _ in range(30)]
    texts = [f"{t} {items[i % 3][1][rng.randrange(0, 9):]}".upper() if i % 2 else t for i, t in enumerate(texts)]
    rows = [(i, t) for i, t in enumerate([*texts, None, ""])]
    found = decontamination.benchmark_hits(spark.createDataFrame(rows, "doc_id int, text string"),
                                           spark.createDataFrame(items, "item_id int, text string"))
    found = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in found.collect()}
    for i, text in rows:
        words, hit, ids = (text or "").lower().split(), set(), set()
        for item, told in items:
            told = (told or "").split()
            size = min(10, len(told))
            windows = {tuple(told[j:j + size]) for j in range(len(told) - size + 1)} if size else set()
            for at in range(len(words) - size + 1) if size else ():
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    ids.add(str(item))
        assert found[i] == (len(words), len(hit), sorted(ids))


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 12))
    rows = np.repeat(centres, 8, axis=0) + 0.25 * rng.standard_normal((320, 12))
    rows[5] = rows[4]
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    expected = (units @ units.T >= 0.9).sum(axis=1) - 1
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [])]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id int, embedding array<double>")
    found = {r.vec_id: r for r in neighbours.near_vectors(table).collect()}
    assert np.mean([found[i].n_links == n for i, n in enumerate(expected)]) >= 0.9
    assert all(found[i].n_links <= n for i, n in enumerate(expected))
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_pairs_beside_a_dense_group_are_found(spark, monkeypatch):
    """One group of near-equal vectors holds nearly all links; its blocks are compared apart."""
    monkeypatch.setattr(neighbours, "COUNTED_BLOCK", 300)
    rng = np.random.default_rng(8)
    dense = rng.standard_normal(32) + 0.2 * rng.standard_normal((1500, 32))
    single = rng.standard_normal((700, 32))
    rows = np.concatenate([dense, single, single + 0.3 * rng.standard_normal((700, 32))])
    rows = rows[rng.permutation(len(rows))]
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = units @ units.T >= 0.9
    component = np.arange(len(rows))
    while not np.array_equal(component, least := np.where(linked, component, len(rows)).min(axis=1)):
        component = least
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in neighbours.near_vectors(table).collect()}
    right = np.array([found[i].n_links == linked[i].sum() - 1 and found[i].component_id == component[i]
                      for i in range(len(rows))])
    few = (linked.sum(axis=1) > 1) & (linked.sum(axis=1) < 9)
    assert few.sum() > 500 and right[few].mean() >= 0.95 and right.mean() >= 0.97


def test_vectors_without_an_id_or_with_a_shared_one(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0]), (None, [1.0, 0.0]), (4, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.near_vectors(table).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(None, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 1, 1, False),
                                         (3, 1, 1, False), (4, 0, 4, True)]


def test_word_probability_sums_over_all_ways_to_write_it():
    scores = likelihood.normalised({b"a": 3.0, b"b": 2.0, b"ab": 1.0, likelihood.STOP: 2.0})
    p = {piece: np.exp(score) for piece, score in scores.items()}
    expected = (p[b"a"] * p[b"b"] + p[b"ab"]) * p[b"a"] * p[likelihood.STOP]
    assert np.isclose(np.exp(likelihood.word_log_probability(b"aba", scores)), expected)


def test_words_read_together_score_like_single_words():
    scores = likelihood.normalised({b"a": 3.0, b"b": 2.0, b"ab": 1.0, b"abba": 1.0, likelihood.STOP: 2.0})
    lattice, beginnings = likelihood.Lattice(scores), likelihood.with_beginnings(scores)
    words = [b"aba", b"x", b"abbabba", b"abb", "aéb".encode(), b"ab" * likelihood.LONG_WORD, b"abbax"]
    assert np.allclose(lattice.log_probabilities(words), [likelihood.word_log_probability(w, beginnings) for w in words])
    uses: dict[bytes, float] = {}
    for word in words:
        likelihood.expected_uses(word, beginnings, uses)
    assert np.allclose(lattice.expected_uses(words), [uses.get(p, 0.0) for p in lattice.pieces])


def test_few_batches_of_numbered_documents_share_a_file(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "BATCH_DOCUMENTS", 2)
    documents = spark.range(40).selectExpr("id AS doc_id", "true AS trains", "concat('word ', id) AS text").coalesce(1)
    batches = likelihood.numbered_batches(documents)
    assert batches.count() == 20
    assert batches.groupBy("_metadata.file_path").count().agg({"count": "max"}).first()[0] <= likelihood.ROWS_PER_FILE


def test_toxicity_scores_do_not_depend_on_how_many_labels_are_drawn(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=30)), int(i % 10 == 0)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    for size in (100, 1500):
        model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), size)
        score = table.select(toxicity.toxicity_score(model, "text").alias("s")).agg({"s": "avg"}).first()[0]
        assert 0.05 < score < 0.2
