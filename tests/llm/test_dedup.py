"""Exact copies, SimHash groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap

import numpy as np
import pytest
import xxhash
from rows_for_tests import documents, sentence

from tillsight.llm import exact_dedup, sentence_spans, simhash
from tillsight.llm.components import connected_components

TEXTS = ["a b c", "a b c", "a b  c", "", None, "x" * 300_000, "x" * 300_000, "A b c", "a b c", "é", "é"]


def test_exact_copies_match_brute_force(spark):
    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(documents(spark, TEXTS)).collect()}
    for n, text in enumerate(TEXTS):
        same = [k for k, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert (got[n]["keep_id"], got[n]["group_size"], got[n]["kept"]) == (max(same), len(same), n == max(same))
        assert got[n]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert got[n]["row"] == "own row"


def test_dropping_copies_leaves_one_of_each_text(spark):
    docs = documents(spark, TEXTS)
    left = exact_dedup.drop_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 4, 6, 7, 8, 9, 10]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_texts_that_occur_once_are_left_where_they_are(spark):
    texts = [sentence(n) for n in range(400)] + [sentence(n) for n in range(0, 400, 40)] + [None, ""]
    once, others = exact_dedup.split_by_repeats(documents(spark, texts), "doc_id", "text")
    counts = {text: texts.count(text) for text in texts if text} | {"": 2}
    assert all(counts[r["text"]] == 1 for r in once.collect())
    assert once.count() > 350 and once.count() + others.count() == len(texts)


def test_filters_of_parts_merge_to_the_filter_of_the_whole(spark):
    random.seed(5)
    values = [random.randrange(-(2**63), 2**63) for _ in range(500)]
    rows = values + values[:40] + values[:10]
    got = exact_dedup.repeated_fingerprints(spark.createDataFrame([(v,) for v in rows], "v long").repartition(7), quotient_bits=3)
    assert sorted(r[0] for r in got.collect()) == sorted(values[:40])


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["one", "One two", "a b a b a b a b", "É é ÀB c d\n e", " ".join(sentence(n) for n in range(20))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def _components(values):
    found = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= 2 and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


@pytest.mark.parametrize("crowded", [2, 32])
def test_near_links_connect_exactly_what_is_in_range(spark, crowded):
    random.seed(7)
    values = set()
    for _ in range(12):
        value = random.getrandbits(64)
        for _ in range(8):  # a chain, each a bit or three from the one before
            values.add(value)
            for bit in random.sample(range(64), random.choice([1, 2, 3])):
                value ^= 1 << bit
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.near_links(prints, crowded=crowded)
    assert all(bin((a ^ b) & (2**64 - 1)).count("1") <= 2 for a, b in links.collect())
    got = dict(connected_components(links).collect())
    assert {v: got.get(v, v) for v in values} == _components(values)


def test_thresholds_add_up_and_cost_the_least():
    cost, chosen = simhash.share_thresholds([[5, 50, 500], [1, 3, 400], [9, 90, 900]], 2)
    assert (cost, chosen) == (8, [0, 1, -1])


def test_groups_of_near_duplicates(spark):
    long = " ".join(sentence(n) for n in range(300))
    texts = [long, "other words here", None, long.lower(), "", long + " end", "one"]
    got = {r["id"]: r["component_id"] for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got[3] == 0 and got[2] == got[4] == 2 and got[1] == 1 and got[6] == 6
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0
    left = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(got.values()))


def test_components_of_long_chains(spark):
    links = [(n, n + 1) for n in range(60)] + [(100, 101), (101, 100), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{n: 0 for n in range(61)}, 100: 100, 101: 100}


def test_passages_go_from_all_documents_but_the_first(spark):
    passage = " ".join(sentence(n) for n in range(5))
    texts = [f"{sentence(20)} {passage}\n{sentence(21)}", f"{sentence(22)}\n{passage} {sentence(23)}", passage, sentence(24), None, ""]
    got = {r["doc_id"]: r for r in sentence_spans.remove_repeated_passages(documents(spark, texts)).collect()}
    assert got[0]["clean_text"] == texts[0] and got[0]["n_removed"] == 0
    assert got[1]["clean_text"] == f"{sentence(22)}\n{sentence(23)}" and got[1]["n_removed"] == 5
    assert got[2]["clean_text"] == ""
    assert [got[n]["clean_text"] for n in (3, 4, 5)] == [texts[3], None, ""]


def cleaned(spark, texts, **options):
    return [r["clean_text"] for r in sentence_spans.remove_repeated_passages(documents(spark, texts), **options).orderBy("doc_id").collect()]


def test_short_passages_go_up_to_their_ends(spark):
    passages = [[12, 12], [41, 19, 20], [41, 20], [20, 41]]
    texts = []
    for n, lengths in enumerate(passages):
        passage = " ".join(sentence(100 * n + k, words) for k, words in enumerate(lengths))
        texts += [f"{sentence(100 * n + k)} {passage} {sentence(100 * n + k + 1)}" for k in (10, 20)]
    left = cleaned(spark, texts)
    assert left[::2] == texts[::2]
    assert left[1::2] == [f"{sentence(100 * n + 20)} {sentence(100 * n + 21)}" for n in range(len(passages))]


def test_passages_of_very_short_lines_go_whole(spark):
    names = "\n".join(f"name{n}" for n in range(30)) + "\n"
    uneven = f"{sentence(1, 10)}\n{sentence(2, 3)}\n{sentence(3, 2)}\n"
    texts = [f"{sentence(20)}\n{names}{sentence(21)}\n{uneven}{sentence(22)}", f"{sentence(30)}\n{names}{sentence(31)}\n{uneven}{sentence(32)}"]
    assert cleaned(spark, texts, min_words=8) == [texts[0], "\n".join(sentence(n) for n in (30, 31, 32))]


def test_stock_sentences_stay(spark):
    # Made up for the test: a greeting that two letters share.
    greeting = "Thank you for reading. See you next week."
    texts = [f"{sentence(1)} {greeting}", f"{sentence(2)} {greeting}"]
    assert cleaned(spark, texts) == texts


def test_line_breaks_and_blank_lines_do_not_hide_a_passage(spark):
    passage = " ".join(sentence(n) for n in range(4))
    wrapped = textwrap.fill(passage, 50)
    texts = [f"{sentence(20)} {passage} {sentence(21)}", f"A title\n{wrapped}\n{sentence(31)}", f"{sentence(40)}\n\n" + passage.replace(". ", ".\n\n") + f"\n\n{sentence(41)}"]
    assert cleaned(spark, texts) == [texts[0], f"A title\n{sentence(31)}", f"{sentence(40)}\n\n\n{sentence(41)}"]


def test_sentences_give_the_text_again():
    for text in ["", "\n\n", "a. b.c! \t d?\n\n e", " lead.  two  \n", "no end", "。x！ y\r\nz."]:
        assert "".join(sentence_spans.split_sentences(text)) == text
