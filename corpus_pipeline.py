"""Prepare the ``documents`` table for training: five stages, each written
before the next reads it.

Toxic documents go, one document of each group of near copies stays,
documents that hold benchmark items go, credentials are blotted out, and what
remains is packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm import credentials, decontamination, jaccard, packing, toxicity
from sensorframe.llm.tables import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.5 by a lexicon learned from ``labels``."""
    examples = toxicity.training_rows(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    whole = docs.select(F.struct("*").alias("row"), "text")
    scored = toxicity.score_documents(whole, toxicity.learn_lexicon(examples))
    return scored.where("predicted = 0").select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Each ``row`` of ``docs`` with its id and text, and a ``number`` for each pair
    of them, as ids can be null or repeated. Other columns keep their names."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("number"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    The smallest ``doc_id`` stays; a document without one stays if no other of
    its group has one. Rows that repeat both id and text count as copies.
    """
    known = numbered(docs)
    groups = jaccard.near_duplicates(known.select(F.col("number").alias("doc_id"), "text"), words=5, percent=80)
    rows = known.groupBy("number").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    smallest = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "number", "copies"))
    first = written(
        groups.select(F.col("doc_id").alias("number"), "component_id")
        .distinct()
        .join(rows, "number")
        .groupBy("component_id")
        .agg(smallest.alias("first"))
        .select("first.number", "first.copies"),
        "first",
    )
    repeated = written(first.where("copies > 1"), "repeated")
    once = known.join(first.where("copies = 1"), "number", "left_semi")
    again = known.join(repeated, "number", "left_semi").dropDuplicates(["number"])
    return once.union(again).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    known = numbered(docs)
    leaks = decontamination.find_leaks(
        known.select(F.col("number").alias("doc_id"), "text"), read(spark, sf_dir, "benchmark")
    )
    leaking = written(leaks.select(F.col("doc_id").alias("number")).distinct(), "leaks")
    return known.join(leaking, "number", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, credentials in their texts replaced by a mark."""
    examples, ordinary = credentials.labelled_credentials(docs), credentials.ordinary_text(docs)
    finder = credentials.SecretFinder(examples, ordinary)
    clean = credentials.redact(docs, finder)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus; each stage reads what the one before has written."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
