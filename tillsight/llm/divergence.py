"""How the wording of every source differs from the other sources of its language.

*Counting.* ``bytes.translate`` lowers letters and blanks everything that separates
terms in one pass, ``bytes.split`` cuts the terms, and one ``Counter`` per document
gives how often each occurs. A task adds its documents up per language and source,
so the shuffle moves one row per term and group of a task, however large the source.

*Comparing.* A group's share of a term is smoothed, so a term it never uses has a
share too. Terms are not filled in for every group: the sum over all kept terms is
made of those that both groups use, those that one uses, which depend on nothing but
their counts, and the number of the rest.

All arithmetic is on integers, so results do not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.rows import staged

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Parts of a whole: shares are counted in billionths.
SHARES = 1_000_000_000

# Letters in lower case and all bytes beyond ASCII stay; everything else is blank.
TERM_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))
# Bytes of a text split at once, and terms a task holds before it hands them on.
SLICE_BYTES = 1 << 20
HELD_TERMS = 400_000

COUNTS = "lang string, source string, term string, documents long, uses long"


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in one text."""
    clean, counts, start = text.translate(TERM_BYTES), Counter(), 0
    while start < len(clean):
        end = clean.find(b" ", start + SLICE_BYTES)
        end = len(clean) if end < 0 else end
        counts.update(clean[start:end].split())
        start = end
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of lang, source and text to counts per group; the row without a term counts all documents."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (documents, uses) in held.items():
            terms = list(documents)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([documents[t] for t in terms], pa.int64()),
                    pa.array([uses[t] for t in terms], pa.int64()),
                ],
                ["lang", "source", "term", "documents", "uses"],
            )
        held.clear()

    for batch in batches:
        groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        for group, text in zip(groups, batch.column(2).cast(pa.large_binary())):
            counts = term_counts(text.as_py())
            documents, uses = held.setdefault(group, (Counter(), Counter()))
            documents.update([None, *counts])
            uses.update(counts)
        if sum(len(documents) for documents, _ in held.values()) > HELD_TERMS:
            yield from hand_on()
    yield from hand_on()


def _share(uses: Column | int, total: Column) -> Column:
    """A smoothed share in billionths, at least 1; null without kept terms."""
    uses = F.lit(uses) if isinstance(uses, int) else uses
    scaled = (uses + 2).cast("decimal(20,0)") * F.lit(SHARES).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, F.when(total > 0, total).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    """Squared difference over sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit_sources(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets every source apart.

    Part ``pair`` has a row for each other source of the language, with the distance
    between both over all kept terms. Part ``term`` has the ``top_terms`` terms that
    the source uses more than its language does. A language keeps the terms that at
    least ``min_documents`` of its documents use. Equal values rank by item.

    Null texts, languages and sources count as empty ones. Sources without any term
    have pairs but no terms; a language without kept terms has distances of 0, and
    one with a single source has no pairs. Repeated rows count each time. An empty
    table gives an empty result.
    """
    rows = docs.select(*[F.coalesce(docs[f"`{c}`"].cast("string"), F.lit("")) for c in (lang_column, source_column, text_column)])
    counts = staged(rows.mapInArrow(_count, COUNTS).groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses")))
    kept = (
        counts.where("term IS NOT NULL")
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("uses").alias("lang_uses"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    totals = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), (F.sum("lang_uses") + 2 * F.count(F.lit(1))).alias("lang_total"))
    used = staged(counts.where("uses > 0").drop("documents").join(kept, ["lang", "term"]))
    sizes = used.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("own_terms"), F.sum("uses").alias("all_uses"))
    groups = (
        counts.where("term IS NULL")
        .select("lang", "source")
        .join(totals, "lang", "left")
        .join(sizes, ["lang", "source"], "left")
        .na.fill(0, ["terms", "own_terms", "all_uses"])
        .withColumn("total", F.col("all_uses") + 2 * F.col("terms"))
        .withColumn("unused", _share(0, F.col("total")))
    )
    groups = staged(groups.select("lang", "source", "terms", "own_terms", "total", "unused", "lang_total"))
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("uses"), F.col("total")))

    result = ["lang", "source", "part", "item", "value", "rank"]
    in_group = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = (
        shares.withColumn("lang_share", _share(F.col("lang_uses"), F.col("lang_total")))
        .where("share > lang_share")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("share"), F.col("lang_share")).alias("value"))
        .withColumn("rank", F.row_number().over(in_group))
        .where(F.col("rank") <= top_terms)
    )

    others = groups.select("lang", F.col("source").alias("item"), F.col("own_terms").alias("item_terms"), F.col("unused").alias("item_unused"))
    # Terms that one of two sources uses: all with the same count have the same share.
    alike = shares.groupBy("lang", "source", "unused", "share").agg(F.count(F.lit(1)).alias("n"))
    one_sided = (
        alike.join(others, "lang")
        .where("source != item")
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("n") * _distance(F.col("share"), F.col("item_unused"))).alias("value"))
    )
    # Terms of both: their distance in place of the two one-sided ones and one of the unused.
    left = shares.select("lang", "term", "source", "share", "unused")
    right = shares.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("item_share"), F.col("unused").alias("item_unused"))
    both = (
        left.join(right, ["lang", "term"])
        .where("source < item")
        .groupBy("lang", "source", "item")
        .agg(
            F.sum(
                _distance(F.col("share"), F.col("item_share"))
                - _distance(F.col("share"), F.col("item_unused"))
                - _distance(F.col("unused"), F.col("item_share"))
                + _distance(F.col("unused"), F.col("item_unused"))
            ).alias("value")
        )
    )
    neither = (
        groups.join(others, "lang")
        .where("source != item")
        .select("lang", "source", "item", ((F.col("terms") - F.col("own_terms") - F.col("item_terms")) * _distance(F.col("unused"), F.col("item_unused"))).alias("value"))
    )
    mirrored = [part.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value") for part in (one_sided, both)]
    parts = neither.unionByName(one_sided).unionByName(both).unionByName(mirrored[0]).unionByName(mirrored[1])
    pairs = (
        parts.groupBy("lang", "source", "item")
        .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(in_group))
    )
    return pairs.select(*result).unionByName(own.select(*result))
