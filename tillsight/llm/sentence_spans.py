"""Remove passages that documents have in common, by hashing runs of sentences.

A run is two sentences in a row, and more where those hold less than ``min_words``
words; a sentence of ``long_run`` words is a run of its own. Runs are taken from
every sentence on and up to every sentence, so those of a passage cover all of it.
A passage found in two documents consists of the same runs in both. All occurrences
of a run but the first, by document id and place, are removed: every sentence that
such a repeated run covers goes, and the rest of the text keeps its characters.

Line breaks are read both ways. A line may be a sentence, as in lists and verse, or
go on in the next one until a closing mark, as in text broken to a fixed width.

Runs travel as hashes. They are counted with partial sums, and only the runs that
repeat are looked up again, so a passage found everywhere burdens no single task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import boxed, unboxed

SENTENCES = 2
LONG_RUN_WORDS = 40
# Runs of fewer words say too little to call a repetition copied: greetings, bylines
# and other stock sentences stay.
MIN_WORDS = 24

CLOSING_MARKS = ".!?。！？"
# A sentence with the white space behind it. It ends after closing punctuation that
# white space follows, or with its line.
SENTENCE = re.compile(rf"[^\n]*?[{CLOSING_MARKS}](?=\s)[^\S\n]*\n?|[^\n]*\n|[^\n]+")
# Odd, and 3 modulo 8: its powers differ in all but a few low bits.
HASH_BASE = 0x9E3779B97F4A7C13
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)
BYTE_VALUES = np.random.RandomState(1).randint(0, 2**64, 256, np.uint64)


def split_sentences(text: str) -> list[str]:
    """The text in pieces that give the text again when joined."""
    return SENTENCE.findall(text)


@lru_cache
def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2 to the 64th."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def runs_between(starts: np.ndarray, ends: np.ndarray, words: np.ndarray, sentences: int, long_run: int, min_words: int) -> list[np.ndarray]:
    """Shortest runs from every start on, and up to every end, as rows (start, end).

    ``ends`` are the places where sentences end, ascending; ``words`` counts the
    words before each place.
    """
    held = words[ends]
    following = np.searchsorted(ends, starts, "right")
    last = np.maximum(following + sentences - 1, np.searchsorted(held, words[starts] + min_words))
    fits = last < len(ends)
    found = [np.stack([starts[fits], ends[last[fits]]], 1)]
    long = words[ends[following]] - words[starts] >= long_run
    found.append(np.stack([starts[long], ends[following[long]]], 1))
    begins = np.concatenate([[0], ends[:-1]])
    first = np.minimum(np.arange(len(ends)) - sentences + 1, np.searchsorted(words[begins], held - min_words, "right") - 1)
    found.append(np.stack([begins[first[first >= 0]], ends[first >= 0]], 1))
    return found


def sentence_runs(text: str, sentences: int = SENTENCES, long_run: int = LONG_RUN_WORDS, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of a text as (at, size, hash), ``at`` counting sentences with words from 0.

    White space does not count: only the words and their order do.
    """
    parts = [p for p in (" ".join(s.split()) + " " for s in split_sentences(text)) if p != " "]
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    words = np.cumsum([0, *(p.count(" ") for p in parts)])
    places = np.arange(len(parts) + 1)
    closed = np.array([p[-2] in CLOSING_MARKS for p in parts])
    closed[-1] = True
    found = runs_between(places[:-1], places[1:], words, sentences, long_run, min_words)
    if not closed.all():
        found += runs_between(places[:-1], places[1:][closed], words, sentences, long_run, min_words)
    start, end = np.divmod(np.unique(np.concatenate(found) @ [len(places), 1]), len(places))
    # A run's hash is the polynomial of its characters, from sums over the whole text.
    data = [p.encode() for p in parts]
    before = np.cumsum([0, *map(len, data)])
    sums = BYTE_VALUES[np.frombuffer(b"".join(data), np.uint8)]
    tables = 1 << len(sums).bit_length()
    sums *= powers(HASH_BASE, tables)[: len(sums)]
    sums = np.append(np.cumsum(sums, out=sums), np.uint64(0))  # the last is found at place -1
    hashes = (sums[before[end] - 1] - sums[before[start] - 1]) * powers(HASH_BASE_INVERSE, tables)[before[start]]
    return start, end - start, hashes.view(np.int64)


def repeated_sentences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """(id, repeated): the sentences of each document that a non-first repeated run covers."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sentence_runs(text.as_py() or "", **options) for text in batch.column(1)]
            row = np.repeat(np.arange(len(found)), [len(at) for at, _, _ in found])
            at, size, digest = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*found) if found else ((),) * 3))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(digest)],
                ["id", "at", "size", "hash"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    runs = docs.where(docs[id_column].isNotNull()).select(id_column, text_column).mapInArrow(hashed, f"id {id_type}, at int, size int, hash long")
    first = runs.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at")).alias("first")).where("n > 1").select("hash", "first")
    return (
        runs.join(first, "hash")
        .where(F.struct("id", "at") != F.col("first"))
        .groupBy("id")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1)))).alias("repeated"))
    )


def without_sentences(text: str | None, places: np.ndarray | None) -> str | None:
    """The text without the sentences at the given places, and without blank lines between two of them."""
    if text is None or places is None:
        return text
    gone, kept, blank, k = {-1, *places.tolist()}, [], "", 0
    for piece in split_sentences(text):
        if piece.isspace():
            blank += piece
            continue
        if not {k - 1, k} <= gone:
            kept.append(blank)
        if k not in gone:
            kept.append(piece)
        blank, k = "", k + 1
    return "".join(kept) + ("" if k - 1 in gone else blank)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with clean_text and n_removed, the sentences removed, behind its own columns.

    Rows that repeat an id are one document and lose the same sentences. Null
    texts give a null clean_text; rows with a null id are left as they are.
    """
    repeated = repeated_sentences(docs, id_column, text_column, **options)

    @F.pandas_udf("string")
    def clean(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series(map(without_sentences, texts, places), dtype=object)

    rows = boxed(docs, id=docs[id_column], text=docs[text_column]).join(repeated, "id", "left")
    return unboxed(
        rows.withColumn("clean_text", clean("text", "repeated")).withColumn("n_removed", F.coalesce(F.array_size("repeated"), F.lit(0))),
        "clean_text",
        "n_removed",
    )
