"""From collected documents to packed training sequences, in five stages.

Every stage takes the documents that the stage before left, as a Parquet table, and
returns its own; the last one returns token pieces with their sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import exact_dedup, mixing, packing, simhash, site_quality
from tillsight.session import checkpoint_root
from tillsight.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that their text and their source speak for.

    Nulls are judged like other values; an empty table stays empty.
    """
    model = site_quality.fit_text_model(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    # In a struct, so that no column of theirs is taken for a result.
    held = docs.select(F.struct(*docs.columns).alias("document"), "text", "source", "lang")
    return site_quality.judge(held, model, held["source"], held["lang"]).where("accepted").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text; null texts count as empty ones."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates; texts without words are one group."""
    return simhash.drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return mixing.training_order(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("mixing sources to target weights", mixed_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the documents under ``root``, each written to the shared folder and read again."""
    docs = read_table(spark, root, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
