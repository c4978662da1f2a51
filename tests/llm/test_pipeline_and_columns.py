"""The corpus pipeline from end to end, and documents with columns named like results."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from rows_for_tests import documents, sentence

from tillsight.llm import exact_dedup, line_cleaning, sentence_spans, site_quality

RESULTS = {
    "exact copies": ("keep_id", "group_size", "kept", "text_sha256"),
    "cleaned lines": ("n_words", "lost_share", "kept", "clean_text"),
    "passages": ("clean_text", "n_removed"),
    "quality": ("text_quality", "quality", "accepted"),
}


def many_documents(spark):
    texts = [" ".join(sentence(30 * n + k) for k in range(8)) for n in range(40)]
    texts += [texts[0], texts[1] + " end", None, "", "# $ % " * 40]
    return documents(spark, texts, sources=["web" if n % 3 else "books" for n in range(len(texts))])


def labels(spark):
    return spark.createDataFrame([(n, int(n < 40), 0) for n in range(20, 45)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("job", RESULTS)
def test_results_win_over_columns_of_the_same_name(spark, job):
    docs = many_documents(spark)
    named = docs.select("*", *[F.lit("the caller's").alias(c) for c in RESULTS[job]])
    run = {
        "exact copies": exact_dedup.mark_copies,
        "cleaned lines": line_cleaning.clean_lines,
        "passages": sentence_spans.remove_repeated_passages,
        "quality": lambda d: site_quality.judge(d, site_quality.fit_text_model(docs, labels(spark)), d["source"], d["lang"]),
    }[job]
    got, plain = run(named), run(docs)
    assert sorted(got.columns) == sorted(plain.columns)
    assert got.select(plain.columns).exceptAll(plain).count() == 0


def test_pipeline_runs_all_stages(spark, scratch):
    docs = many_documents(spark).withColumn("quality", F.lit("own quality")).withColumn("kept", F.lit("own kept"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels(spark).write.parquet(f"{scratch}/labels.parquet")
    left = docs
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, left, scratch)
        assert after.columns == docs.columns, name
        after.write.parquet(f"{scratch}/stage-{number}")
        left = spark.read.parquet(f"{scratch}/stage-{number}")
    packed = corpus_pipeline.run(spark, scratch)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.select("doc_id").distinct().count() == left.select("doc_id").distinct().count() > 0
    assert sequences.where("n != end OR n > 2048").count() == 0
