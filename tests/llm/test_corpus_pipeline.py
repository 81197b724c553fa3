"""Stages of the corpus pipeline. All texts here are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeledger.llm import packing
from storeledger.llm.simhash_links import fingerprint_links
from storeledger.sources.scratch import materialize

COLUMNS = "doc_id bigint, text string, lang string"


def test_clean_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "a clean text", None), (2, "Ещё один", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    kept = corpus_pipeline.drop_unknown_language(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(9)
    one, two, three = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(3))
    rows = [(1, one, "en")] * 3 + [(2, one, "en"), (3, two, "en"), (3, two, "en"), (3, three, "en"), (None, three, "en")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(r.text for r in kept.collect()) == sorted([one, two, three])


def test_keys_of_rows_with_an_id_and_a_text_are_not_broadcast(spark, capsys):
    rows, key = corpus_pipeline.with_row_key(spark.createDataFrame([(1, "a", "en"), (1, "b", "en")], COLUMNS))
    nodes = materialize(rows.select(F.col(key).alias("node"), F.ascii("text").cast("bigint").alias("fingerprint")), "few")
    links = fingerprint_links(nodes)
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out and links.distinct().count() == 1


@pytest.fixture
def folder(spark, tmp_path):
    """A data folder with one benchmark item, and labels that are all toxic."""
    spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(9)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


PASSAGE = "which of these twelve words will be found again in some other text"


def test_contaminated_rows_go_by_their_text_and_all_columns_stay(spark, folder):
    rows = [(1, f"so: {PASSAGE}", "a", 1), (1, "a clean text", "b", 2), (None, PASSAGE, "c", 3), (None, "clean", "d", 4),
            (2, None, "e", 5), (2, None, "e", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string, ROW_KEY_0 int")
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == ["b", "d", "e", "e"]
    copies = corpus_pipeline.drop_near_copies(spark, docs.where("text IS NOT NULL"), folder)
    assert copies.columns == docs.columns and {r.row for r in copies.collect()} >= {"b", "d"}


def test_documents_stay_when_all_labels_are_toxic(spark, folder):
    docs = spark.createDataFrame([(i, f"text {i}", "en") for i in range(9)] + [(None, None, None)], COLUMNS)
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == 10


def test_packed_documents_keep_every_token(spark, folder):
    docs = spark.createDataFrame([(1, "one two", "en"), (1, "one two", "en"), (2, None, "en"), (3, "word " * 3000, "en")], COLUMNS)
    found = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {r.doc_id: r.doc_tokens for r in found}[2] == 1
    assert sorted(r.length for r in found if r.doc_id == 3)[-1] == 1024
    assert sum(r.length for r in found if r.doc_id == 3) == max(r.doc_tokens for r in found)
    assert len([r for r in found if r.doc_id == 1]) == 2


def test_copies_of_one_row_are_packed_in_several_groups(spark):
    docs = spark.createDataFrame([(1, "the same few words", "en")] * 400, COLUMNS)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = packing.pack_documents(docs, ranks, 64, group_pieces=50).collect()
    sizes = [sum(r.sequence_id >> 32 == group for r in found) for group in {r.sequence_id >> 32 for r in found}]
    assert sum(sizes) == 400 and len(sizes) == 8 and max(sizes) < 100
    assert len({(r.sequence_id, r.offset) for r in found}) == 400
