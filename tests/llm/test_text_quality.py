"""Language, line cleaning and site quality on made-up texts and held-out documents."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rows_for_tests import documents, sentence

from tillsight.llm import language, line_cleaning, queries, site_quality


def test_language_of_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.document_languages(spark, root)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95
    assert found.where("score < 0 OR score > 1 OR lang_pred IS NULL").count() == 0


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [None, "", "12 %%", "the house and the garden", "das Haus und der Garten"], langs=[None, "en", "en", "en", "de"])
    rows = language.identify(docs, language.language_dictionaries(docs)).orderBy("id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", "en", "de"]
    assert language.identify(docs, {}).where("lang_pred != 'und'").count() == 0


def test_every_labelled_language_is_learned(spark):
    # Made-up languages, each with words of its own.
    words = random.Random(3)
    texts = [" ".join("".join(words.choices(string.ascii_lowercase, k=7)) for _ in range(12)) for _ in range(80)]
    langs = [f"l{n:02}" for n in range(80)]
    docs = documents(spark, texts, langs=langs)
    found = language.identify(docs, language.language_dictionaries(docs)).orderBy("id").collect()
    assert [r["lang_pred"] for r in found] == langs


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


PROSE = "\n".join(sentence(n) for n in range(8))
CASES = [
    None, "", "  \n\t", "one two", "a b a b a b", "x " * 60, PROSE, PROSE + "\nHome | News | Sport | More", "no end\n" * 30 + PROSE,
    PROSE + "\n" + PROSE, " a　b # * c\n\n#\n#", ("We use cookies. " + sentence(9)) + "\n" + PROSE,
]


def test_line_measures_match_brute_force(spark):
    rows = line_cleaning.clean_lines(documents(spark, CASES)).orderBy("doc_id").collect()
    for text, row in zip(CASES, rows):
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == brute_measures(text)
        assert row["base_failed"] == (row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])


def test_failing_lines_go_and_heavy_losses_reject(spark):
    rows = line_cleaning.clean_lines(documents(spark, CASES)).orderBy("doc_id").collect()
    assert rows[6]["kept"] and rows[6]["clean_text"] == PROSE
    assert rows[7]["kept"] and rows[7]["clean_text"] == PROSE
    assert rows[11]["kept"] and rows[11]["clean_text"] == PROSE
    unpunctuated = "\n".join(sentence(n)[:-1] for n in range(8))
    assert not line_cleaning.clean_lines(documents(spark, [unpunctuated])).first()["kept"]


def test_quotations_and_dotted_words_are_no_menus(spark):
    prose = [
        "Il a dit « je viendrai demain matin » puis « je ne sais pas encore », avant de partir.",
        "La col·lecció del museu és una il·lustració de la vida al poble.",
        "COL·LECCIÓ IL·LUSTRADA.",
        "Les étudiant·e·s sont venu·e·s.",
        "»Ja«, sagte er, »aber nicht heute«, und ging.",
        "Han sade »ja» och sedan »nej» till alla.",
        "The first part of this line is about one thing | and the middle goes on for much longer than any label would | and then it ends.",
    ]
    menus = ["Home | News | Sport.", "Home > Shops > All the shoes that we have in our shop this year.", "Start » Bücher » Romane.", "Home·News·Sport.", "« Back | 1 | 2 | Next ».", "a | " * 5000 + "b."]
    lines = spark.createDataFrame([(n, line) for n, line in enumerate(prose + menus)], "n int, line string")
    passed = lines.select("n", line_cleaning.line_passes(lines["line"], line_cleaning.F.array()).alias("ok")).orderBy("n").collect()
    assert [r["ok"] for r in passed] == [True] * len(prose) + [False] * len(menus)


def test_sentences_of_other_scripts_are_prose(spark):
    lines = ["यह एक वाक्य है।", "هل هذا سؤال؟", "یہ ایک جملہ ہے۔", "Սա նախադասություն է։", "ይህ ዓረፍተ ነገር ነው።", "यह एक शीर्षक"]
    rows = spark.createDataFrame(list(enumerate(lines)), "n int, line string")
    passed = rows.select("n", line_cleaning.line_passes(rows["line"], line_cleaning.F.array()).alias("ok")).orderBy("n").collect()
    assert [r["ok"] for r in passed] == [True] * 5 + [False]


def test_sparse_sites_stay_near_their_priors(spark):
    rows = [("good", "a", 0.95)] * 200 + [("good", "a", 0.85)] * 200 + [("bad", "b", 0.1)] * 200 + [("bad", "b", 0.2)] * 200 + [("new", "c", 0.05), (None, None, 0.9)]
    sites, mean = site_quality.site_quality(spark.createDataFrame(rows, "host string, path string, p double"))
    found = {r["host"]: r["site_quality"] for r in sites.collect()}
    assert found["good"] > 0.85 and found["bad"] < 0.2
    assert 0.05 < found["new"] < mean and None in found


@pytest.mark.parametrize("rows", [0, 3])
def test_documents_are_judged_without_labels(spark, rows):
    docs = documents(spark, [PROSE, None, ""]).limit(rows)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = site_quality.judge(docs, site_quality.fit_text_model(docs, labels), docs["source"], docs["lang"])
    assert judged.where("accepted").count() == rows


def test_held_out_labels_are_found_again(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    model = site_quality.fit_text_model(docs, labels.where("doc_id % 2 = 0"))
    judged = site_quality.judge(docs, model, docs["source"], docs["lang"]).join(labels.where("doc_id % 2 = 1").withColumnRenamed("quality", "label"), "doc_id")
    assert judged.agg(F.avg((F.col("accepted") == (F.col("label") == 1)).cast("int"))).first()[0] > 0.98


def test_words_tell_quality_where_length_and_symbols_do_not(spark):
    # Made-up texts: both kinds have words of the same lengths and no symbols.
    chance = random.Random(5)
    good, bad = ("river", "stone", "garden", "window", "letter"), ("bonus", "prize", "casino", "winner", "jackpt")
    texts = [" ".join(chance.choices(good if n % 2 else bad, k=30) + chance.choices(good + bad, k=20)) for n in range(400)]
    docs = documents(spark, texts)
    first = docs.agg(F.min("doc_id")).first()[0]
    parity = {r["doc_id"]: (r["text"].split()[0] in good) for r in docs.collect()}
    labels = spark.createDataFrame([(k, int(v)) for k, v in parity.items()], "doc_id long, quality int")
    model = site_quality.fit_text_model(docs, labels.where(F.col("doc_id") < first + 200))
    held_out = model.score(docs.where(F.col("doc_id") >= first + 200), "text").collect()
    assert len(held_out) == 200
    assert sum((r["p"] > 0.5) == parity[r["doc_id"]] for r in held_out) >= 190


def test_site_estimates_leave_the_document_out(spark):
    texts = [PROSE, "BUY!! NOW!! $$$", sentence(1), sentence(2) + " ###", None, "", PROSE, sentence(3)]
    docs = documents(spark, texts).select("doc_id", "text", F.expr("if(doc_id % 3 = 0, null, 'h' || doc_id % 3)").alias("host"), F.expr("'p' || doc_id % 2").alias("path"))
    labels = docs.select("doc_id", F.when(F.coalesce("text", F.lit("")).rlike("[$#]"), 0).otherwise(1).alias("quality"))
    rows = site_quality.judge(docs, site_quality.fit_text_model(docs, labels), docs["host"], docs["path"]).collect()
    scored = spark.createDataFrame([(r["host"], r["path"], r["text_quality"]) for r in rows], "host string, path string, p double")
    sites, _ = site_quality.site_quality(scored)
    sums = {(s["host"], s["path"]): s for s in sites.collect()}
    for row in rows:
        s = sums[row["host"], row["path"]]
        prior = s["host_total"] - sum(r["text_quality"] for r in rows if r["host"] == row["host"])
        weight = s["host_n"] - sum(r["host"] == row["host"] for r in rows)
        others = [r for r in rows if r["host"] == row["host"] and r["doc_id"] != row["doc_id"]]
        host = (prior + sum(r["text_quality"] for r in others)) / (weight + len(others))
        near = [r["text_quality"] for r in others if r["path"] == row["path"]]
        assert row["host_quality"] == pytest.approx(host)
        assert row["site_quality"] == pytest.approx((sum(near) + s["of_host"] * host) / (len(near) + s["of_host"]))


def test_sites_of_web_addresses(spark):
    urls = ["https://www.Example.org:80/blog/2024/a.html?x=/b/", "http://user@m.example.net/a", "HTTP://example.com", "example.com/a/b", None]
    rows = spark.createDataFrame([(n, u) for n, u in enumerate(urls)], "n int, url string").orderBy("n")
    found = [tuple(r) for r in rows.select(site_quality.host_of(rows["url"]), site_quality.folder_of(rows["url"])).collect()]
    assert found == [("example.org", "blog"), ("m.example.net", ""), ("example.com", ""), (None, ""), (None, None)]
