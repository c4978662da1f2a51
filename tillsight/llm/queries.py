"""The document jobs over a folder of tables, with their usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    alignment,
    chat,
    divergence,
    exact_dedup,
    language,
    line_cleaning,
    ngram_join,
    packing,
    sentence_spans,
    shards,
    simhash,
    site_quality,
)
from tillsight.sources.tables import read_table


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every maximal conversation, in chat markup."""
    return chat.format_conversations(read_table(spark, root, "conversations"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as training shards in the shared folder; one row per slot."""
    return shards.write_shards(read_table(spark, root, "documents"), shards.new_folder(spark, "training-shards"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language.language_dictionaries(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = language.identify(docs, dictionaries).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with its source as host and the source's languages as paths."""
    docs = read_table(spark, root, "documents")
    model = site_quality.fit_text_model(docs, read_table(spark, root, "labels"))
    judged = site_quality.judge(docs, model, docs["source"], docs["lang"])
    return judged.select("doc_id", "text_quality", "host_quality", "site_quality", "quality", F.col("accepted").alias("kept"))


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it survives line cleaning."""
    cleaned = line_cleaning.clean_lines(read_table(spark, root, "documents"))
    return cleaned.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that stand in an earlier one."""
    cleaned = sentence_spans.remove_repeated_passages(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", F.col("clean_text").alias("text"), "n_removed")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    marked = exact_dedup.mark_copies(read_table(spark, root, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How every document's tokens of two vocabularies go together, and how common their links are."""
    return alignment.align_tokenizers(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of word shingles and the smallest id among those that share nearly all of them."""
    return ngram_join.similar_groups(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def source_wording(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them off."""
    return divergence.audit_sources(read_table(spark, root, "documents"))
