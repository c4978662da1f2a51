"""Find documents with equal texts, by counting fingerprints in quotient filters.

A counting quotient filter splits a 64-bit fingerprint into a quotient, its high
bits, and a remainder. The quotient says which run a remainder belongs to; a run
is a sorted array of remainders with their counts. Every partition builds such a
filter of its own texts. Filters merge without loss, run by run: remainders of
one quotient are brought together, and the counts of equal ones are added.

Fingerprints counted once belong to texts that occur once. Texts with a
fingerprint counted more often are grouped by their bytes, so two texts that
only share a fingerprint stay apart.

Only those texts are moved between tasks. Every task tells them from the others
with a map of bits, in which each repeated fingerprint sets one. A text that
meets another's bit by chance is grouped too and turns out to be alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import boxed, measured, unboxed

# Remainders that a merged run should hold on average, and fingerprints that a
# task gathers before it hands on a filter.
RUN_LENGTH = 4096
FILTER_SIZE = 1 << 20

# Bits of the map for each repeated fingerprint, and its largest size as a power of two:
# a map that is crowded lets more texts pass that occur once.
BITS_PER_FINGERPRINT = 32
LARGEST_MAP = 28

FILTER = "quotient long, remainders binary, counts binary"


def _runs(fingerprints: np.ndarray, counts: np.ndarray, remainder_bits: int) -> pa.RecordBatch:
    """A filter's runs, one row each, from sorted distinct fingerprints."""
    quotients = fingerprints >> np.uint64(remainder_bits)
    remainders = fingerprints & np.uint64((1 << remainder_bits) - 1)
    starts = np.flatnonzero(np.diff(quotients, prepend=quotients[:1] + np.uint64(1))) if len(quotients) else []
    ends = [*starts[1:], len(quotients)]
    return pa.RecordBatch.from_pydict(
        {
            "quotient": pa.array(quotients[starts].astype(np.int64) if len(quotients) else [], pa.int64()),
            "remainders": pa.array([remainders[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        }
    )


def merge_runs(remainders: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one quotient as one: distinct remainders, sorted, with summed counts."""
    merged, index = np.unique(np.frombuffer(b"".join(remainders), np.uint64), return_inverse=True)
    total = np.zeros(len(merged), np.int64)
    np.add.at(total, index, np.frombuffer(b"".join(counts), np.int64))
    return merged, total


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """The values that the one long column of ``fingerprints`` has more than once."""
    remainder_bits = 64 - quotient_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            if sum(map(len, held)) >= FILTER_SIZE:
                yield _runs(*np.unique(np.concatenate(held), return_counts=True), remainder_bits)
                held = []
        if held:
            yield _runs(*np.unique(np.concatenate(held), return_counts=True), remainder_bits)

    def merge(run: pa.Table) -> pa.Table:
        remainders, counts = merge_runs(run["remainders"].to_pylist(), run["counts"].to_pylist())
        high = np.uint64(run["quotient"][0].as_py()) << np.uint64(remainder_bits)
        return pa.table({"fingerprint": (remainders[counts > 1] | high).view(np.int64)})

    return fingerprints.mapInArrow(build, FILTER).groupBy("quotient").applyInArrow(merge, "fingerprint long")


def _place(fingerprint: Column, size: int) -> Column:
    """The bit of a fingerprint in a map of 2 ** ``size``."""
    return F.shiftrightunsigned(fingerprint, 64 - size)


def split_by_repeats(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """The rows of texts that occur once, and those of all texts that may occur more often.

    Both have the whole row in a struct ``row``, its id and its text, null as empty.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    # A run's expected length stays the same at every size of the table.
    quotient_bits = max(1, (docs.count() // RUN_LENGTH).bit_length())
    repeated = measured(repeated_fingerprints(docs.select(F.xxhash64(text)), quotient_bits))
    size = min(LARGEST_MAP, max(1, repeated.count() * BITS_PER_FINGERPRINT).bit_length())
    place = _place(F.col("fingerprint"), size)
    bits = repeated.groupBy(F.bitmap_bucket_number(place).alias("map_row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    place = _place(F.xxhash64("text"), size)
    rows = boxed(docs, id=docs[id_column], text=text).withColumn("map_row", F.bitmap_bucket_number(place))
    known = rows.join(F.broadcast(measured(bits)), "map_row", "left")
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return tuple(known.where(chosen).select("row", "id", "text") for chosen in (~found, found))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with keep_id, group_size, kept and text_sha256 behind its own columns.

    Texts are equal when their bytes are; a null text counts as empty. The row
    with the largest id of equal texts stays (null ids come last). Rows that
    repeat both text and id share their verdict; ``drop_copies`` leaves one.
    """
    once, others = split_by_repeats(docs, id_column, text_column)
    classes = measured(
        others.groupBy("text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    digest = F.sha2("text", 256).alias("text_sha256")
    alone = once.select("row", "id", digest, F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    marked = alone.unionByName(others.select("row", "id", digest).join(classes, "text_sha256"))
    marked = marked.withColumn("kept", (F.col("group_size") == 1) | F.col("id").eqNullSafe(F.col("keep_id")))
    return unboxed(marked, "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each text, that with the largest id."""
    once, others = split_by_repeats(docs, id_column, text_column)
    # In a struct, so that a null id still counts as one, the smallest.
    stay = others.groupBy(F.sha2("text", 256)).agg(F.max_by("row", F.struct("id")).alias("row"))
    return unboxed(once.select("row").unionByName(stay.select("row")))
