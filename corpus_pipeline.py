"""Prepare a corpus for training: clean it, then encode it.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs,
data_dir)`` that takes what the step before it kept and returns the documents
that it keeps, with their columns; the last returns their token ids.  ``run``
applies them to the ``documents`` table and writes each step's result to the
cluster's shared folder, so a lost executor repeats at most one step.

Ids may be null or stand on several rows, so the first step gives each row a key
of its own, ``row_key``, by which all steps decide and remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm import bpe, decontaminate, exact, quality, simhash
from mobiflow.llm.texts import documents, written
from mobiflow.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a stored key for each row, in the order of their ids.

    Steps that keep the smallest id of a group thus keep the smallest key.
    """
    if "row_key" in docs.columns:
        return docs
    ordered = docs.withColumn("row_key", F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), "row_key")
    return written(ordered.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def _by_key(docs: DataFrame) -> DataFrame:
    """The documents with their row keys as ids."""
    return docs.withColumn("doc_id", F.col("row_key"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row key is not among the dropped ids."""
    keys = dropped.select(F.col("doc_id").alias("row_key")).distinct()
    return docs.join(keys, "row_key", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    docs = _keyed(docs)
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, quality.score_quality(_by_key(docs), model).where("not kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    docs = _keyed(docs)
    return _without(docs, exact.group_copies(_by_key(docs)).where("not kept"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    docs = _keyed(docs)
    return _without(docs, simhash.group_near_copies(_by_key(docs)).where("doc_id <> component_id"))


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    docs = _keyed(docs)
    return _without(docs, decontaminate.find_leaks(_by_key(docs), read_table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining documents."""
    ids = bpe.encode_texts(docs, bpe.tokenizer_file(None, "word_bpe_49k.json"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", keep_one_copy),
    ("near-duplicate removal", keep_one_near_copy),
    ("benchmark decontamination", keep_unleaked),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
