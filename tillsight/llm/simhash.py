"""Group near-duplicate documents by SimHash fingerprints a few bits apart.

Searching fingerprints within ``max_bits`` follows the general pigeonhole
principle: cut the 64 bits into parts and give each part a threshold such that
thresholds plus one add up to ``max_bits + 1``. Two fingerprints in range then lie
within the threshold of at least one part. Parts and thresholds come from all
fingerprints of the table:

* correlated bits go into the same part, which leaves the parts independent;
* for every part, the pairs that share its value are counted, and dynamic
  programming gives out the thresholds that cost the fewest probes and candidates.

Each fingerprint probes the part values in its threshold and compares itself with
what it finds. A part value that many fingerprints share is *crowded*: comparing
all of its pairs would grow with the square. Fingerprints that meet one are linked
through midpoints instead. Two fingerprints differ in at most ``2 r`` bits exactly
if some value lies within ``r`` bits of both, so each one names all values that
near, and those that name the same value belong together. Both ways are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.rows import boxed, measured, staged, unboxed

SHINGLE_WORDS = 3
MAX_BITS = 2
BITS = 64
# Fingerprints that may share a part value and still be compared pair by pair.
CROWDED = 32


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text over its word shingles, repeats included."""
    import xxhash

    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(lengths) - 1
    begins = (ends + 1 - lengths).tolist()
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(begins, ends)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every document's whole text; the 64 bits are held in a long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(compute, f"id {id_type}, fingerprint long")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, as a 64 by 64 matrix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            rows = np.ascontiguousarray(batch.column(0).to_numpy()).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float64)
            total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"bit": pa.array(range(BITS), pa.int32()), "together": pa.array(total.tolist(), pa.list_(pa.float64()))})

    sums = prints.select("fingerprint").mapInArrow(count, "bit int, together array<double>")
    rows = sums.groupBy("bit").agg(*[F.sum(F.get("together", F.lit(j))) for j in range(BITS)]).collect()
    matrix = np.zeros((BITS, BITS))
    for row in rows:
        matrix[row[0]] = row[1:]
    return matrix


def correlated_parts(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of nearly equal size, correlated ones in the same group."""
    share = together.diagonal() / max(total, 1)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    correlation = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = -(-len(left) // (parts - k))
        group = [max(left, key=lambda b: correlation[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def share_thresholds(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """Thresholds (-1: part unused) of least total cost, where thresholds plus one add up to ``max_bits + 1``.

    ``costs[i][t]`` is the estimated cost of searching part i within t bits.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for given, (cost, chosen) in best.items():
            for more in range(max_bits + 2 - given):
                total = cost + (part[more - 1] if more else 0.0)
                if given + more not in step or total < step[given + more][0]:
                    step[given + more] = (total, [*chosen, more - 1])
        best = step
    return best[max_bits + 1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _near(bits: list[int], radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the bits."""
    return [_mask(c) for r in range(radius + 1) for c in combinations(bits, r)]


def plan_search(prints: DataFrame, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """The parts to search, each with its threshold, for these distinct fingerprints."""
    total = prints.count()
    together = bit_counts(prints)
    share = together.diagonal() / max(total, 1)
    differ = 2 * share * (1 - share)
    layouts = [correlated_parts(together, total, parts) for parts in range(2, max_bits + 2)]
    groups = [g for layout in layouts for g in layout]
    values = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(g))).alias("value")) for i, g in enumerate(groups)])
    shared = prints.select(F.explode(values).alias("v")).groupBy("v.part", "v.value").count()
    pairs = dict(shared.groupBy("part").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1))).collect())
    plans = []
    for layout in layouts:
        costs = []
        for group in layout:
            # Pairs at distance r, from those at distance 0 and the odds that single bits differ.
            odds = float(np.sum(differ[group] / np.clip(1 - differ[group], 1e-9, None)))
            row, probes, found = [], 0.0, 0.0
            for r in range(max_bits + 1):
                probes += total * comb(len(group), r)
                found += (pairs.get(groups.index(group), 0.0) + 1.0) * odds**r / max(1, r)
                row.append(probes + found)
            costs.append(row)
        cost, thresholds = share_thresholds(costs, max_bits)
        plans.append((cost, [(g, t) for g, t in zip(layout, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between distinct fingerprints such that those at most ``max_bits`` apart are connected.

    Every link joins two fingerprints in range. ``max_bits`` is even, so that
    midpoints are exact.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    plan = plan_search(prints, max_bits)
    entries = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(g))).alias("value")) for i, (g, _) in enumerate(plan)])
    first_ones = Window.partitionBy("part", "value").orderBy("member")
    buckets = (
        prints.select(F.col("fingerprint").alias("member"), F.explode(entries).alias("e"))
        .select("member", "e.part", "e.value")
        .withColumn("n", F.row_number().over(first_ones))
        .where(F.col("n") <= crowded + 1)
        .groupBy("part", "value")
        .agg(F.collect_list("member").alias("members"))
    )
    probes = F.array(
        *[
            F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(g))).bitwiseXOR(F.lit(m)).alias("value"))
            for i, (g, t) in enumerate(plan)
            for m in _near(g, t)
        ]
    )
    in_range = (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("member"))) <= max_bits) & (F.col("member") < F.col("fingerprint"))
    met = staged(
        prints.select("fingerprint", F.explode(probes).alias("p"))
        .select("fingerprint", "p.part", "p.value")
        .join(buckets, ["part", "value"])
        .select("fingerprint", F.when(F.size("members") <= crowded, F.col("members")).alias("members"))
        .select("fingerprint", F.explode_outer("members").alias("member"))
        .where(F.col("member").isNull() | in_range)
        .distinct()
    )
    near = [_mask(c) for r in range(max_bits // 2 + 1) for c in combinations(range(BITS), r)]
    midpoints = (
        met.where("member IS NULL")
        .select("fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in near])).alias("midpoint"))
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("b"), F.collect_set("fingerprint").alias("named"))  # at most as many as a midpoint has neighbours
        .where("size(named) > 1")
        .select(F.explode("named").alias("a"), "b")
        .where("a != b")
    )
    return met.where("member IS NOT NULL").select(F.col("fingerprint").alias("a"), F.col("member").alias("b")).union(midpoints)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    component_id is the smallest id that links lead to, the document's own
    included; fingerprints link at ``max_bits`` or fewer differing bits. Texts
    without words have fingerprint zero, which links like any other. Null ids
    are kept; a component of null ids alone has a null component_id.
    """
    prints = staged(fingerprints(docs, id_column, text_column, words))
    groups = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    components = connected_components(near_links(groups.select("fingerprint"), max_bits))
    members = groups.join(components.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = members.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id.

    Rows that repeat that id all stay, and so do rows with a null id, as nothing
    tells them apart.
    """
    groups = near_duplicates(docs, id_column, text_column, words, max_bits)
    dropped = measured(groups.where("id IS NOT NULL AND id != component_id").select("id").distinct())
    return unboxed(boxed(docs, id=docs[id_column]).join(dropped, "id", "left_anti"))
