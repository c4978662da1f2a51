"""Tokenizer alignment, the shingle join and the wording of sources, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from rows_for_tests import documents
from tokenizers import Tokenizer

from tillsight.llm import alignment, divergence, ngram_join
from tillsight.llm.tokenizing import read_definition

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD_TEXTS = [None, "", " ", "  a", "a  b", "a \n b", "x▁y", "<s> <|endoftext|> </s>", "é́ ﬁ ½ Ａ", "a\x00b\tc\r\n d", "it's 12,345", "中文 aaaaa", "\xa0 x", "a b"]


def linked(text, a, b, bytes_a, bytes_b):
    """Sizes, links and the groups' digest of one text, by comparing all byte ranges."""
    ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    ends = [[sum(len(table[t]) for t in side[: n + 1]) for n in range(len(side))] for side, table in zip(ids, (bytes_a, bytes_b))]
    whole = f" {text}".encode()
    if not text or any(b"".join(table[t] for t in side) != whole for side, table in zip(ids, (bytes_a, bytes_b))):
        return (0, 0, 0), [], ""
    starts = [[0, *e[:-1]] for e in ends]
    links = [(x, y) for x, s, e in zip(ids[0], starts[0], ends[0]) for y, u, v in zip(ids[1], starts[1], ends[1]) if max(s, u) < min(e, v)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = ["|".join(",".join(str(t) for t, e in zip(ids[k], ends[k]) if low < e <= high) for k in (0, 1)) for low, high in zip([0, *cuts], cuts)]
    return (len(ids[0]), len(ids[1]), len(groups)), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("frequent", [3, 200_000])
def test_aligned_tokens_match_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    path_a, path_b = alignment.default_tokenizers()
    with open(path_b, "rb") as f:
        own = alignment.Aligner(read_definition(path_a), f.read())
    texts = [*ODD_TEXTS, *ODD_TEXTS[4:9], "Some invented words wordily reworded, over and over"]
    rows = [linked(t, own.a, own.b, own.bytes_a, own.bytes_b) for t in texts]
    held = Counter(link for _, links, _ in rows for link in set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    got = {r["id"]: r for r in alignment.align_tokenizers(documents(spark, texts)).collect()}
    for n, (sizes, links, digest) in enumerate(rows):
        r = got[n]
        assert (r["n_a"], r["n_b"], r["n_groups"]) == sizes and r["groups_sha256"] == digest
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links))
    assert alignment.align_tokenizers(documents(spark, texts).limit(0)).count() == 0


def test_long_texts_align_in_blocks_as_at_once(monkeypatch):
    path_a, path_b = alignment.default_tokenizers()
    with open(path_b, "rb") as f:
        own = alignment.Aligner(read_definition(path_a), f.read())
    text = " ".join(t for t in ODD_TEXTS if t and "▁" not in t) * 3
    whole = own.align(text)
    monkeypatch.setattr(alignment, "BLOCK", 7)
    parts = own.align(text)
    assert parts[:2] == whole[:2] and parts[2].tolist() == whole[2].tolist() and parts[3].tolist() == whole[3].tolist()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def similar_by_pairs(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for n, a in enumerate(sets):
        for k in range(n):
            if a and sets[k] and 100 * len(a & sets[k]) >= 90 * len(a | sets[k]):
                low, high = sorted((root[k], root[n]))
                root = [low if r == high else r for r in root]
    return [(n, len(s), root[n]) for n, s in enumerate(sets)]


@pytest.mark.parametrize("cells", [64, 1 << 16])
def test_similar_groups_match_all_pairs(spark, cells):
    random.seed(4)
    words = [f"w{k}" for k in range(50)]
    texts = [None, "", " \n", "a", "A", "a b", "a b c", "a B c d"]
    for _ in range(5):
        base = [random.choice(words) for _ in range(random.choice([40, 120]))]
        for _ in range(25):
            changed = list(base)
            for _ in range(random.choice([0, 1, 1, 2, 3, 5])):
                changed[random.randrange(len(changed))] = random.choice([*words, f"new{random.random()}"])
            texts.append(" ".join(changed))
    random.shuffle(texts)
    got = ngram_join.similar_groups(documents(spark, texts), cells=cells)
    assert sorted((r["id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == similar_by_pairs(texts)
    assert ngram_join.similar_groups(documents(spark, texts).limit(0), cells=cells).count() == 0


def test_only_close_sets_are_compared_whole(spark):
    """Sets that share a rare phrase only are given up on by their sketches, similar ones never are."""
    random.seed(7)
    base = [f"w{k}" for k in range(300)]
    texts = [base, [*base[:296], *"abcd"], [*base, *"efghijkl"], [*base[:9], *(f"v{k}" for k in range(400))], [*base[:250], *(f"u{k}" for k in range(50))]]
    sets = [ngram_join.ShingleSet(ngram_join.word_hashes(" ".join(t)), 3) for t in texts]
    for a in sets:
        for b in sets:
            assert ngram_join.sketch_distance(a.sketch(), b.sketch()) <= len(set(a.shingles.tolist()) ^ set(b.shingles.tolist()))
    table = spark.createDataFrame([(n, len(s.shingles), bytearray(s.sketch())) for n, s in enumerate(sets)], "node long, n long, sketch binary")
    pairs = spark.createDataFrame([(a, 0) for a in range(1, 5)], "a long, b long")
    assert {r["a"] for r in ngram_join.close_pairs(pairs, table, 90).collect()} == {1, 2}


def wording(rows, least, top):
    """The audit by its definition, with every kept term in every group."""
    groups, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    distance, result = lambda p, q: (p - q) ** 2 // (p + q), set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in found[lang].items() if n >= least]
        own = {s: {t: c[t] for t in kept} for (g, s), c in groups.items() if g == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in kept}
        share = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept} for s, c in own.items()}
        every = share.pop(None)
        for s, p in share.items():
            pairs = sorted((-sum(distance(p[t], q[t]) for t in kept), o.encode()) for o, q in share.items() if o != s)
            terms = sorted((-distance(p[t], every[t]), t.encode()) for t in kept if own[s][t] and p[t] > every[t])[:top]
            result |= {(lang, s, part, i.decode(), -v, n + 1) for part, items in (("pair", pairs), ("term", terms)) for n, (v, i) in enumerate(items)}
    return result


def test_wording_matches_its_definition(spark):
    random.seed(6)
    terms = ["Alpha", "beta", "GAMMA", "délta", "ÉPSILON", "naïve", "x9y", "中文", "it's", "a_b"]
    rows = [(" ".join(random.choices(terms, range(1, 11), k=30)), random.choice(["en", "fr", None]), random.choice(["s1", "s2", "s3", None])) for _ in range(80)]
    rows += [(None, "en", "silent"), ("", "xx", "a"), ("once", "xx", "b")]
    docs = documents(spark, [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows])
    got = divergence.audit_sources(docs, min_documents=4, top_terms=3)
    assert {tuple(r) for r in got.collect()} == wording(rows, 4, 3)
    assert divergence.audit_sources(docs.limit(0)).count() == 0
