"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack documents.

Each stage takes the documents its predecessor kept, as ``(spark, docs, sf_dir)``
with the data folder for labels and benchmark, and returns a DataFrame. All
but the last return the columns of the documents. Between stages the rows are
written to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.decontamination import benchmark_hits
from storeledger.llm.folds import fold
from storeledger.llm.language import UNKNOWN, language_column, learn_languages
from storeledger.llm.packing import pack_documents
from storeledger.llm.simhash_links import near_copies
from storeledger.llm.toxicity import learn_toxicity, toxicity_score
from storeledger.sources.scratch import materialize
from storeledger.sources.tables import read_table


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that tells rows apart by id and text, and its name, which no other column has."""
    taken = {name.lower() for name in docs.columns}
    name = next(n for n in (f"row_key_{i}" for i in count()) if n not in taken)
    return docs.withColumn(name, F.struct("doc_id", F.xxhash64("text").alias("digest"))), name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely toxic than not.

    Null and empty texts are scored like any other, and repeated rows share
    their fate. If the labels are all of one kind, nothing tells toxic texts
    apart and all documents stay.
    """
    labels = read_table(spark, sf_dir, "labels")
    model = learn_toxicity(*(table.where(fold("doc_id", 5) != 0) for table in (docs, labels)))
    if not model.toxic:
        return docs
    return docs.where(toxicity_score(model, "text") < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language.

    If no document tells its language, all texts with a letter stay.
    """
    model = learn_languages(docs.where(fold("doc_id", 3) != 1))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_column(spark, model, "text")["lang"] != UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id.

    Rows are told apart by id and text, so a repeated row stays once, and
    another text under the same id is a document of its own.
    """
    rows, key = with_row_key(docs)
    surplus = near_copies(rows, key).where(F.col(key) != F.col("component_id")).select(key).distinct()
    return rows.join(surplus, key, "left_anti").dropDuplicates([key]).drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Rows go by their own text: a clean row stays although another row under
    its id is dropped, and a row without an id is dropped like any other. Null
    texts hold no passage.
    """
    rows, key = with_row_key(docs)
    hit = benchmark_hits(rows, read_table(spark, sf_dir, "benchmark"), key).where("n_hit > 0").select(key).distinct()
    return rows.join(hit, key, "left_anti").drop(key)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens.

    Null texts count as empty; repeated rows are packed as often as they occur.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
