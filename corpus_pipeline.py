"""From raw documents to packed training batches, one written table after each stage.

Each stage takes the documents that its predecessor kept and returns what it keeps, with the columns
of ``documents``; packing, the last one, returns batches. Run it with :func:`run`.

Rows with the same doc_id are one document, of which one row is left after the near-duplicates. A
row without a doc_id is left out by the first stage, for no batch could name it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcspark.llm import language, packing, passages, quality, simhash
from ohlcspark.session import shared_dir

MIN_LANGUAGE_SCORE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or read unlike the trusted ones."""
    verdicts = quality.judge_quality(docs, quality.trusted_documents(spark, sf_dir))
    return docs.join(verdicts.filter("kept").select("doc_id"), "doc_id", "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no language clearly fits; ``lang`` becomes the one found."""
    found = language.identify(docs, language.train(docs))
    clear = found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    best = clear.groupBy("doc_id").agg(F.max(F.struct("score", "lang_pred"))["lang_pred"].alias("lang"))
    return docs.drop("lang").join(best, "doc_id").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id, in one row."""
    groups = simhash.near_duplicates(docs)
    kept = docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64(*docs.columns))
    return kept.withColumn("_row", F.row_number().over(order)).filter("_row = 1").select(docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; a text that was nothing else stays, empty."""
    return passages.without_repeats(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batch of every document, by its length in bytes."""
    return packing.pack(packing.byte_lengths(docs), "n_tokens")


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the tables between them go to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_dir(spark, "ohlcspark", "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
