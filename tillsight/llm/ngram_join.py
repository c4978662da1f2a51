"""Join documents whose sets of word shingles are nearly the same.

Two sets that are similar enough differ in few shingles. So if every set is sorted by
one order of all shingles, similar sets share one within their first few: their
*prefixes* meet. That holds under any order. Candidates are found by one order and must
then meet under several others, before whole sets are compared.

*Sketches.* A set's sketch has a bit for every few shingles, which tells whether an odd
number of them is there. Two sets differ in at least as many shingles as their sketches
differ in bits. So most pairs that only share a rare phrase are given up on before any
whole set moves, and no similar pair is.

*Orders.* Rare shingles come first, as few sets share them. How rare one is, is bounded
by the counts of its cell and its words' cells in a table of fixed size, which all tasks
hold. Orders have the same classes of rarity and sort each by a hash of their own.

*Candidates.* Copies are one set. Of the sets that meet in a shingle, the one that has
the fewest shingles before it is the centre, and the others are compared with it alone.
In a group of near copies this links nearly all. Only sets that are not connected then
are compared with the others they meet; so no link between components is lost, and a
group's pairs are never listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.rows import measured, staged
from tillsight.llm.tokenizing import small_batches

SHINGLE_WORDS = 3
SIMILARITY = 90  # per cent
ORDERS = 3
# Cells of the table of counts, and how many of them travel as one row.
CELLS = 1 << 20
BLOCK = 1 << 11
# Words whose hashes one process remembers, and bytes of a text cut at once.
REMEMBERED_WORDS = 300_000
SLICE_BYTES = 1 << 20

# Bits of the shortest sketch, a power of two.
LEAST_BITS = 64

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Odd factors that mix hashes: the golden ratio's bits, turned for every place.
MIX = np.array([0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 for k in range(64)], np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _scramble(values: np.ndarray, seed: int) -> np.ndarray:
    """Another hash of 64-bit hashes for every seed."""
    mixed = (values ^ (values >> np.uint64(31))) * MIX[seed]
    return (mixed ^ (mixed >> np.uint64(29))) * MIX[seed + 1]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of the whole text, with A to Z lowered."""
    raw, start, parts = (text or "").encode().lower(), 0, [np.empty(0, np.uint64)]
    while start < len(raw):
        cut = WHITE_SPACE.search(raw, start + SLICE_BYTES)
        end = cut.start() if cut else len(raw)
        words = raw[start:end].split()
        parts.append(np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)))
        start = end
    if len(_hashes) > REMEMBERED_WORDS:
        _hashes.clear()
    return np.concatenate(parts)


def shingle_hashes(hashes: np.ndarray, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every run of ``words`` words, in text order; fewer words are one run."""
    width = min(words, len(hashes))
    if not width:
        return hashes
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = _scramble(mixed, 2) + hashes[k : len(hashes) - width + 1 + k]
    return _scramble(mixed, 4)


def _cells(hashes: np.ndarray, seed: int, cells: int) -> np.ndarray:
    return (_scramble(hashes, seed) % np.uint64(cells)).astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in small_batches(batches):
        yield batch, [word_hashes(t.as_py()) for t in batch.column(1)]


def count_table(docs: DataFrame, id_column: str, text_column: str, words: int, cells: int) -> np.ndarray:
    """Counts of all documents' distinct words and shingles by cell, added up in tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for _, texts in _texts(batches):
            found = [np.concatenate([_cells(np.unique(h), 6, cells), _cells(np.unique(shingle_hashes(h, words)), 8, cells)]) for h in texts]
            total += np.bincount(np.concatenate(found), minlength=cells)
        blocks = total.reshape(-1, min(BLOCK, cells))
        used = np.flatnonzero(blocks.any(axis=1))
        for part in np.array_split(used, max(1, len(used) // 256)):
            yield pa.RecordBatch.from_pydict({"block": pa.array(part, pa.int64()), "counts": pa.array([blocks[k].tobytes() for k in part], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = np.frombuffer(counts, np.int64)
                sums[block] = sums[block] + values if block in sums else values
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int64()), "counts": pa.array([v.tobytes() for v in sums.values()], pa.binary())})

    rows = docs.select(id_column, text_column).mapInArrow(count, "block long, counts binary")
    table = np.zeros((cells // min(BLOCK, cells), min(BLOCK, cells)), np.int64)
    for block, counts in rows.repartition("block").mapInArrow(add, "block long, counts binary").collect():
        table[block] = np.frombuffer(counts, np.int64)
    # Classes of rarity: how many bits the count has.
    return np.ceil(np.log2(table.reshape(-1) + 1)).astype(np.uint8)


def prefix_length(size: int, percent: int) -> int:
    """Shingles of a set of ``size`` that include one of any set that is similar enough."""
    return size + (-size * percent) // 100 + 1


class ShingleSet:
    """The distinct shingles of one text, sorted by hash."""

    def __init__(self, hashes: np.ndarray, words: int):
        import xxhash

        self.shingles, self.places = np.unique(shingle_hashes(hashes, words), return_index=True)
        self.digest = xxhash.xxh3_128_digest(self.shingles.astype("<u8").tobytes())
        self.hashes, self.width = hashes, min(words, len(hashes))

    def rarity(self, classes: np.ndarray) -> np.ndarray:
        """Each shingle's class: the least of its own cell's and its words' cells'."""
        per_word = classes[_cells(self.hashes, 6, len(classes))]
        own = classes[_cells(self.shingles, 8, len(classes))]
        return np.minimum.reduce([own, *(per_word[self.places + k] for k in range(self.width))]).astype(np.uint64)

    def prefixes(self, classes: np.ndarray, orders: range, percent: int) -> list[np.ndarray]:
        """The first shingles under each of the orders, sorted by it."""
        if not self.width:
            return [self.shingles.view(np.int64) for _ in orders]
        take, rare, found = prefix_length(len(self.shingles), percent), self.rarity(classes), []
        for order in orders:
            key = rare << np.uint64(58) | _scramble(self.shingles, 10 + 2 * order) >> np.uint64(6)
            first = np.argpartition(key, take - 1)[:take]
            found.append(self.shingles[first[np.argsort(key[first])]].view(np.int64))
        return found

    def sketch(self) -> bytes:
        """For each of at least as many cells as shingles, whether it holds an odd number of them."""
        bits = max(LEAST_BITS, 1 << (len(self.shingles) - 1).bit_length()) if self.width else LEAST_BITS
        return np.packbits(np.bincount(_cells(self.shingles, 60, bits), minlength=bits).astype(np.uint8) & 1).tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ: never more than the shingles that only one of the sets has."""
    while len(a) != len(b):
        # Twice as many cells: those that are one in the shorter sketch lie half its length apart.
        a, b = (a, b) if len(a) > len(b) else (b, a)
        half = len(a) // 2
        a = (int.from_bytes(a[:half]) ^ int.from_bytes(a[half:])).to_bytes(half)
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


def shingle_prefixes(docs: DataFrame, rarity, id_column: str, text_column: str, words: int, percent: int) -> DataFrame:
    """(id, text_hash, digest, n_shingles, sketch, first): every document's prefix under the first order, sorted by it.

    ``rarity`` is the broadcast table of classes.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            sets = [ShingleSet(h, words) for h in texts]
            first = [s.prefixes(rarity.value, range(1), percent)[0] for s in sets]
            columns = [batch.column(0), batch.column(2), pa.array([s.digest for s in sets], pa.binary()), pa.array([len(s.shingles) for s in sets], pa.int64())]
            columns += [pa.array([s.sketch() for s in sets], pa.binary()), pa.array(first, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "digest", "n_shingles", "sketch", "first"])

    rows = docs.select(docs[id_column], docs[text_column], F.xxhash64(docs[text_column]))
    return rows.mapInArrow(compute, f"id {id_type}, text_hash long, digest binary, n_shingles long, sketch binary, first array<long>")


def _needed(size_a: Column, size_b: Column, percent: int) -> Column:
    """Shared shingles, times 100 + percent, that make two sets similar enough."""
    return (size_a + size_b) * percent


def _can_meet(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar whose first common shingle is this one."""
    size_a, size_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return left * (100 + percent) >= _needed(size_a, size_b, percent)


def close_pairs(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of ``candidates`` whose sketches allow them to be similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, sketches_a, sketches_b = (batch.column(k).to_pylist() for k in (2, 3, 4))
            # Similar sets differ in at most (100 - percent) / (100 + percent) of their sizes' sum.
            close = [sketch_distance(a, b) * (100 + percent) <= n * (100 - percent) for n, a, b in zip(both, sketches_a, sketches_b)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    own = sets.select("node", "n", "sketch")
    pairs = candidates.join(own.toDF("a", "n_a", "sketch_a"), "a").join(own.toDF("b", "n_b", "sketch_b"), "b")
    return pairs.select("a", "b", F.col("n_a") + F.col("n_b"), "sketch_a", "sketch_b").mapInArrow(compare, "a long, b long")


def similar_pairs(
    candidates: DataFrame, sets: DataFrame, docs: DataFrame, rarity, id_column: str, text_column: str, words: int, percent: int, orders: int
) -> DataFrame:
    """Those pairs (a, b) of ``candidates`` that meet under all other orders and are similar enough.

    Whole sets are computed again from the texts, and each goes straight to the sets it is compared with.
    """
    pairs = staged(close_pairs(candidates, sets, percent))
    partners = pairs.groupBy(F.col("a").alias("node")).agg(F.collect_list("b").alias("partners"))
    asked = pairs.select(F.col("b").alias("node")).distinct().withColumn("asked", F.lit(True))
    # A written table has a known size, so Spark moves the texts only if it is large.
    wanted = measured(partners.join(asked, "node", "full").join(sets.select("node", "home.*"), "node"))
    own = docs.select(docs[id_column].alias("own_id"), docs[text_column].alias("text"), F.xxhash64(docs[text_column]).alias("own_hash"))
    texts = own.join(wanted, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            found = [ShingleSet(h, words) for h in texts]
            others = [[p.tolist() for p in s.prefixes(rarity.value, range(1, orders), percent)] for s in found]
            columns = [batch.column(0), batch.column(2), pa.array(others, pa.list_(pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([s.shingles.view(np.int64) for s in found], pa.list_(pa.int64()))], ["node", "partners", "others", "shingles"])

    def whole(rows: DataFrame) -> DataFrame:
        return rows.select("node", "text", "partners").mapInArrow(compute, "node long, partners array<long>, others array<array<long>>, shingles array<long>")

    asking = whole(texts.where("partners IS NOT NULL")).select(F.col("node").alias("a"), F.explode("partners").alias("b"), F.col("others").alias("others_a"), F.col("shingles").alias("shingles_a"))
    both = asking.join(whole(texts.where("asked")).drop("partners").toDF("b", "others_b", "shingles_b"), "b")
    meet = F.forall(F.zip_with("others_a", "others_b", F.arrays_overlap), lambda met: met)
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = shared * (100 + percent) >= _needed(F.size("shingles_a"), F.size("shingles_b"), percent)
    return both.where(meet).where(similar).select("a", "b")


def similar_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY,
    orders: int = ORDERS,
    cells: int = CELLS,
) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Documents link if their sets of ``words``-word shingles share at least ``percent``
    per cent of their union; component_id is the smallest id that links lead to, the
    document's own included. A text with fewer words has them all as its one shingle.
    Texts without words, null ones too, link with nothing. Repeated rows are returned
    each time; null ids are kept, and a group of null ids alone has a null component_id.
    An empty table gives an empty result. Shingles are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    rarity = spark.sparkContext.broadcast(count_table(docs, id_column, text_column, words, cells))
    found = staged(shingle_prefixes(docs, rarity, id_column, text_column, words, percent))
    same = [F.first(c).alias(name) for c, name in (("n_shingles", "n"), ("sketch", "sketch"), ("first", "first"))]
    distinct = found.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id"), F.min(F.struct("id", "text_hash")).alias("home"), *same)
    sets = staged(distinct.withColumn("node", F.monotonically_increasing_id()))

    entries = sets.select("node", "n", F.posexplode("first").alias("place", "shingle"))
    centres = entries.groupBy("shingle").agg(F.min(F.struct("place", "n", "node")).alias("centre"), F.count(F.lit(1)).alias("met")).where("met > 1")
    entries = staged(entries.join(centres.drop("met"), "shingle"))
    near_centre = entries.select(F.struct("place", "n", "node").alias("own"), "centre").where("own.node != centre.node").where(_can_meet("own", "centre", percent))
    candidates = staged(near_centre.select(F.col("own.node").alias("a"), F.col("centre.node").alias("b")).distinct())
    rules = (rarity, id_column, text_column, words, percent, orders)
    links = staged(similar_pairs(candidates, sets, docs, *rules))

    # What is not connected by now is compared with all that it meets.
    part = connected_components(links).toDF("node", "part")
    placed = entries.join(part, "node", "left").withColumn("part", F.coalesce("part", "node"))
    apart = placed.groupBy("shingle").agg(F.min_by("part", F.struct("place", "n", "node")).alias("main"), F.min("part").alias("low"), F.max("part").alias("high"))
    placed = staged(placed.join(apart.where("low != high").drop("low", "high"), "shingle").select("shingle", "main", F.struct("place", "n", "node", "part").alias("own")))
    strays = placed.where("own.part != main").select("shingle", F.col("own").alias("stray"))
    once = (F.col("own.part") == F.col("main")) | (F.col("stray.node") < F.col("own.node"))
    more = strays.join(placed, "shingle").where(F.col("own.part") != F.col("stray.part")).where(once).where(_can_meet("stray", "own", percent))
    more = more.select(F.col("stray.node").alias("a"), F.col("own.node").alias("b")).distinct().join(candidates, ["a", "b"], "left_anti")
    links = links.union(similar_pairs(staged(more), sets, docs, *rules))

    members = sets.select("node", "digest", "id").join(connected_components(links).toDF("node", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    least = members.groupBy("part").agg(F.min("id").alias("component_id"))
    labels = members.join(least, "part").select("digest", "component_id")
    linked = found.where("n_shingles > 0").select("id", "n_shingles", "digest").join(labels, "digest").drop("digest")
    alone = found.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.union(alone)
