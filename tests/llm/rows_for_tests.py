"""Small tables that the tests build, and texts made up for them."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string, hash string"


def documents(spark, texts, langs=None, sources=None):
    """Documents numbered from 0, with extra columns whose names the jobs use themselves."""
    rows = [
        (n, text, (langs or ["en"] * len(texts))[n], (sources or ["web"] * len(texts))[n], len(text or ""), "own id", "own row", "own hash")
        for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(n: int, words: int = 12) -> str:
    """A made-up sentence of its own for every n."""
    return " ".join(f"w{n}x{k}" for k in range(words)).capitalize() + "."
