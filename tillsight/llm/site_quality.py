"""Judge documents by their text and by the sites they come from.

Evidence from a text is a probability of good quality. It comes from hashed n-grams:
words, pairs of words, and stretches of the text's shape, in which runs of letters
count as one. Shapes tell shouting, tables and stray symbols in words never seen before.

Evidence from its surroundings is what the same model found on the site's other pages,
in a hierarchy: all documents, hosts, and paths within a host. Each level is a prior
for the next. A host with few documents keeps close to the corpus, and a path with few
keeps close to its host; how close follows from how much hosts, and paths, differ in
the corpus (an empirical Bayes estimate by moments). A document is left out of the
estimates of its own site, so nothing counts twice.

Only grouped sums are shuffled. The model is fitted on a bounded sample of labelled
documents; the site estimates use every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import boxed, measured, staged, unboxed

# Labelled documents used for fitting, chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 10_000
# Probability of good quality under which a document is rejected.
THRESHOLD = 0.5
# A text's own evidence, in log odds, counts up to this much; a site's up to half of it.
STRONGEST = 8.0
FIT_TASKS = 4
# Words and shapes are hashed to numbers of so many bits.
WORD_BITS = 16
SHAPE_BITS = 12
# Bytes of a text looked at at once; the arrays for them take some forty times as much.
SLICE_BYTES = 1 << 19

# What a byte is in a text's shape: small letters (and all beyond ASCII), capitals, digits, blanks, or itself.
KINDS = np.array([ord("a" if b > 127 or chr(b).islower() else "A" if chr(b).isupper() else "0" if chr(b).isdigit() else " " if chr(b) in " \t\n\v\f\r" else chr(b)) for b in range(256)], np.uint8)
# Odd factors that make a word's hash depend on the order of its letters.
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def host_of(url: Column) -> Column:
    """The host of a web address in lower case, without port and leading ``www.``; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", F.regexp_replace(host, r"^www\.", ""))


def folder_of(url: Column) -> Column:
    """The first folder of a web address's path; pages at the top have an empty one."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^/?#]+)/", 1)


def hashed_terms(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words and pairs of words in a text, and of all stretches of its shape."""
    data = data.lstrip()
    if not data:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer(data.lower(), np.uint8)
    inside = KINDS[letters] != ord(" ")
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    words = np.add.reduceat(letters * inside * POWERS[place % len(POWERS)], starts)
    terms = np.concatenate([words, words[:-1] * POWERS[1] + words[1:] * POWERS[2]])
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    shape = kinds[np.concatenate([[True], kinds[1:] != kinds[:-1]])].astype(np.uint64)
    stretches = sum((shape[k : len(shape) - 3 + k] << np.uint64(8 * k) for k in range(4)), np.uint64(0)) if len(shape) > 3 else shape[:0]
    number = lambda hashes, bits: ((hashes * POWERS[1]) >> np.uint64(64 - bits)).astype(np.int64)
    return number(terms, WORD_BITS), number(stretches, SHAPE_BITS)


def count_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """How often each number of ``hashed_terms`` occurs, slice by slice for long texts."""
    data, counts = (text or "").encode(), (np.zeros(1 << WORD_BITS), np.zeros(1 << SHAPE_BITS))
    for at in range(0, len(data), SLICE_BYTES):
        for total, terms in zip(counts, hashed_terms(data[at : at + SLICE_BYTES])):
            total += np.bincount(terms, minlength=len(total))
    return counts


@dataclass(frozen=True)
class TextModel:
    """Log odds of each hashed term, and a logistic model over their means in a text, the last weight a constant."""

    terms: tuple[np.ndarray, np.ndarray]
    weights: tuple[float, float, float]

    def evidence(self, text: str | None) -> list[float]:
        """Mean log odds of the text's words and of its shape; 0 without any."""
        data, sums, numbers = (text or "").encode(), [0.0, 0.0], [0, 0]
        for at in range(0, len(data), SLICE_BYTES):
            for k, terms in enumerate(hashed_terms(data[at : at + SLICE_BYTES])):
                sums[k] += float(self.terms[k][terms].sum())
                numbers[k] += len(terms)
        return [total / max(n, 1) for total, n in zip(sums, numbers)]

    def score(self, docs: DataFrame, text_column: str) -> DataFrame:
        """``docs`` with a column ``p``, the probability of good quality of each text."""

        # Arrow hands over one text at a time; pandas would hold all of a batch as objects.
        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            found = np.array([[*self.evidence(t.as_py()), 1.0] for t in texts]).reshape(-1, 3)
            return pa.array(1 / (1 + np.exp(-np.clip(found @ np.array(self.weights), -STRONGEST, STRONGEST))))

        return docs.withColumn("p", probability(docs[text_column]))


def fit_text_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample: int = SAMPLE_DOCUMENTS,
) -> TextModel:
    """Fit on at most ``sample`` labelled documents. Without both labels the model passes everything.

    One half gives the terms' log odds. The other, which has not shaped them, tells
    how far words and shapes are to be trusted.
    """
    chosen = (
        labels.where(labels[id_column].isNotNull() & labels[label_column].isNotNull())
        .select(labels[id_column].alias("id"), labels[label_column].cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample)
    )
    # The sample's size is fixed, so it can go to every task.
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(F.broadcast(chosen), "id")
    texts = staged(texts.select("label", "text", (F.xxhash64("id", F.lit("half")) % 2 == 0).alias("first")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {good: (np.zeros(1 << WORD_BITS), np.zeros(1 << SHAPE_BITS)) for good in (False, True)}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for total, counts in zip(sums[label > 0], count_terms(text.as_py())):
                    total += counts
        yield pa.RecordBatch.from_pydict({"good": list(sums), "words": [w.tobytes() for w, _ in sums.values()], "shapes": [s.tobytes() for _, s in sums.values()]})

    # A few tasks are enough for the sample, and each sends one table of counts.
    counted = texts.where("first").select("label", "text").coalesce(FIT_TASKS).mapInArrow(add_up, "good boolean, words binary, shapes binary").collect()
    terms = []
    for column, bits in (("words", WORD_BITS), ("shapes", SHAPE_BITS)):
        bad, good = (sum((np.frombuffer(r[column]) for r in counted if r["good"] == kind), np.ones(1 << bits)) for kind in (False, True))
        terms.append(np.log(good / good.sum()) - np.log(bad / bad.sum()))
    model = TextModel((terms[0], terms[1]), (0.0, 0.0, STRONGEST))

    @F.arrow_udf("array<double>")
    def evidence(values: pa.Array) -> pa.Array:
        return pa.array([model.evidence(v.as_py()) for v in values], pa.list_(pa.float64()))

    rows = texts.where("NOT first").select("label", evidence("text")).collect()
    good, found = np.array([r[0] > 0 for r in rows], float), np.array([[*r[1], 1.0] for r in rows]).reshape(-1, 3)
    if len(np.unique(good)) < 2:
        return model
    weights = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(found @ weights, -30, 30)))
        slope = found.T @ (good - p) - 0.01 * weights
        curve = (found * (p * (1 - p) + 1e-6)[:, None]).T @ found + 0.01 * np.eye(3)
        weights += np.linalg.solve(curve, slope)
    return TextModel(model.terms, tuple(map(float, weights)))


def prior_strength(groups: DataFrame, mean: Column) -> float:
    """How many documents a level's prior is worth.

    ``groups`` has n, the sum and the sum of squares of probabilities per group.
    Groups that differ no more than their documents do give a strong prior.
    """
    row = groups.agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)).alias("between"),
        F.sum(F.greatest(F.col("squares") - F.pow("total", 2) / F.col("n"), F.lit(0.0))).alias("within"),
        F.sum(F.pow(F.col("n").cast("double"), 2)).alias("n_squares"),
    ).first()
    if not row["n"] or row["groups"] < 2 or row["n"] <= row["groups"]:
        return 100.0
    spread = row["within"] / (row["n"] - row["groups"])
    common = row["n"] - row["n_squares"] / row["n"]
    apart = (row["between"] - (row["groups"] - 1) * spread) / common if common > 0 else 0.0
    return min(max(spread / apart, 1.0), 10_000.0) if apart > 0 else 10_000.0


def site_quality(scored: DataFrame) -> tuple[DataFrame, float]:
    """Estimates per (host, path) and the corpus mean, from rows of host, path and p.

    Beside host_quality and site_quality stand the sums they are made of: n and total
    of the path, host_n and host_total, each host's prior counted in.
    """
    # One row per path from here on; the texts are read once.
    paths = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") * F.col("p")).alias("squares"))
    paths = staged(paths)
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    every = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = min(max(every if every is not None else 0.5, 0.001), 0.999)
    of_corpus = prior_strength(hosts, F.lit(mean))
    hosts = hosts.select("host", (F.col("n") + of_corpus).alias("host_n"), (F.col("total") + of_corpus * mean).alias("host_total"))
    hosts = hosts.withColumn("host_quality", F.col("host_total") / F.col("host_n"))
    paths = paths.join(hosts.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h"))).drop("h")
    of_host = prior_strength(paths, F.col("host_quality"))
    site = (F.col("total") + of_host * F.col("host_quality")) / (F.col("n") + of_host)
    sums = ["n", "total", "host_n", "host_total", F.lit(of_host).alias("of_host")]
    return paths.select("host", "path", "host_quality", site.alias("site_quality"), *sums), mean


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge(docs: DataFrame, model: TextModel, host: Column, path: Column, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with text_quality, host_quality, site_quality, quality and accepted behind its own columns.

    host_quality and site_quality are estimates from the site's other documents.
    ``quality`` joins the text's evidence with how far its site is from the
    average. Null hosts and paths are sites of their own. Null and empty texts
    have the model's base rate. An empty table gives an empty result.
    """
    rows = boxed(docs, host=host, path=path, text=docs[text_column])
    scored = model.score(rows, "text").drop("text")
    sites, mean = site_quality(scored.select("host", "path", "p"))
    sites = measured(sites.withColumnsRenamed({"host": "h", "path": "s"}))
    site = F.greatest(F.lit(-STRONGEST / 2), F.least(F.lit(STRONGEST / 2), _log_odds(F.col("site_quality")) - math.log(mean / (1 - mean))))
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("s")))
    joined = joined.withColumn("host_quality", (F.col("host_total") - F.col("p")) / (F.col("host_n") - 1))
    others = (F.col("total") - F.col("p") + F.col("of_host") * F.col("host_quality")) / (F.col("n") - 1 + F.col("of_host"))
    joined = joined.withColumn("site_quality", others)
    judged = joined.withColumn("quality", 1 / (1 + F.exp(-(_log_odds(F.col("p")) + site))))
    return unboxed(
        judged.withColumn("text_quality", F.col("p")).withColumn("accepted", F.col("quality") >= threshold),
        "text_quality",
        "host_quality",
        "site_quality",
        "quality",
        "accepted",
    )
