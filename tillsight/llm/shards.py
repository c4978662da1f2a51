"""Write token sequences in training order, as binary shards of fixed-size records.

A training run reads its data from front to back and must be able to go on from
any step. So the shuffling happens before, when the data are written:

* A keyed Feistel network permutes the numbers 0 to n - 1. It permutes a power of
  four; numbers that land at n or above walk on through the network until they come
  back below (cycle walking). Every sequence gets its own slot without a sort, and
  the same key gives the same order.
* Slots are dealt out by range: a shard holds ``records`` consecutive slots, sorted.
* Each record has the same number of bytes, so slot s begins in shard
  ``s // records`` at byte ``s % records * stride``.

Documents are joined to one stream of ids per task, an end mark after each, and cut
into sequences. Only the last sequence of a task is padded, with end marks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.rows import staged
from tillsight.llm.tokenizing import default_tokenizer, encoder, read_definition, small_batches
from tillsight.session import checkpoint_root

SEQUENCE_TOKENS = 2048
SHARD_RECORDS = 4096
END_ID = 0
# Every id fits 16 bits, little-endian.
ID_TYPE = np.dtype("<u2")
END_MARK = np.array([END_ID], ID_TYPE).tobytes()
ROUNDS = 6


def feistel_slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. count - 1 puts each of ``numbers``."""
    half = max(1, -(-max(count - 1, 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    keys = [np.uint64(int.from_bytes(uuid.uuid5(uuid.NAMESPACE_OID, f"{key}/{r}").bytes[:8], "little")) for r in range(ROUNDS)]
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = walking[out[walking] >= np.uint64(count)]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, id_column: str, text_column: str, tokenizer: str, length: int) -> DataFrame:
    """Sequences of ``length`` ids and an end mark.

    Columns: task, at (place in the task), first_doc, last_doc, n_tokens,
    ids_crc32 and ids, compressed and without the end mark.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    id_type = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, at = TaskContext.get().partitionId(), 0
        held, owners = np.empty(0, ID_TYPE), []  # ids not yet handed on; their documents and where each one's ids end

        def sequences(count: int, ids: np.ndarray) -> pa.RecordBatch:
            ends = np.array([e for _, e in owners])
            begin = np.arange(count) * length
            used = np.minimum(begin + length, ends[-1] if len(ends) else 0)
            names = [d for d, _ in owners]
            records = [ids[b : b + length].tobytes() for b in begin]
            first, last = np.searchsorted(ends, begin, "right"), np.searchsorted(ends, used - 1, "right")
            return pa.RecordBatch.from_pydict(
                {
                    "task": pa.array([task] * count, pa.int32()),
                    "at": pa.array(np.arange(at, at + count), pa.int64()),
                    "first_doc": pa.array([names[k] for k in first], batch_type),
                    "last_doc": pa.array([names[k] for k in last], batch_type),
                    "n_tokens": pa.array(used - begin, pa.int32()),
                    "ids_crc32": pa.array([zlib.crc32(r + END_MARK) for r in records], pa.int64()),
                    "ids": pa.array(map(compressor.compress, records), pa.binary()),
                }
            )

        batch_type, compressor = None, zstandard.ZstdCompressor(level=3)
        with encoder(definition.value) as words:
            for batch in small_batches(batches):
                batch_type = batch.schema.types[0]
                ids, bounds = words.encode_with_end(batch.column(1), END_ID)
                if len(ids) and ids.max() > np.iinfo(ID_TYPE).max:
                    raise ValueError("the tokenizer has ids of more than 16 bits")
                owners += zip(batch.column(0).to_pylist(), (len(held) + bounds[1:]).tolist())
                held = np.concatenate([held, ids.astype(ID_TYPE)])
                count = len(held) // length
                if count:
                    yield sequences(count, held)
                    at += count
                    held = held[count * length :]
                    owners = [(d, e - count * length) for d, e in owners if e > count * length]
        if len(held):
            yield sequences(1, np.concatenate([held, np.full(length - len(held), END_ID, ID_TYPE)]))

    schema = f"task int, at long, first_doc {id_type}, last_doc {id_type}, n_tokens int, ids_crc32 long, ids binary"
    return docs.select(id_column, text_column).mapInArrow(cut, schema)


def write_shards(
    docs: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
    key: int = 0,
    length: int = SEQUENCE_TOKENS,
    records: int = SHARD_RECORDS,
) -> DataFrame:
    """Write all documents as shards under ``path``, a new folder, and return what each slot holds.

    Shard k is the one file in ``path/shard=k``. Its records are ``length`` ids of
    two bytes; the last id of each is the end mark, which the writer puts behind
    every record. The result has one row per slot: slot, shard, byte_offset,
    n_tokens (the rest is padding), first_doc and last_doc (the documents at its
    ends) and ids_crc32 over the record's bytes. Null texts are written as an end
    mark. An empty table gives no shards.
    """
    sequences = staged(token_sequences(docs, id_column, text_column, tokenizer or default_tokenizer(), length - 1))
    # One number per task that cut sequences: how many came before its own.
    sizes = dict(sequences.groupBy("task").count().collect())
    starts = np.zeros(max(sizes, default=0) + 1, np.int64)
    total = 0
    for task in sorted(sizes):
        starts[task] = total
        total += sizes[task]

    @F.pandas_udf("long")
    def slot_of(task: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(feistel_slots(starts[task.to_numpy()] + at.to_numpy(), total, key))

    @F.pandas_udf("binary")
    def unpacked(ids: pd.Series) -> pd.Series:
        return ids.map(zstandard.ZstdDecompressor().decompress)

    placed = sequences.withColumn("slot", slot_of("task", "at")).withColumn("shard", F.expr(f"slot div {records}"))
    (
        placed.select("shard", "slot", "ids")
        .repartitionByRange(max(1, -(-total // records)), "shard")
        .select("shard", "slot", unpacked("ids").cast("string").alias("value"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "value")
        .write.partitionBy("shard")
        .option("lineSep", END_MARK.decode())
        .text(path)
    )
    offset = F.col("slot") % records * (length * ID_TYPE.itemsize)
    return placed.select("slot", "shard", offset.alias("byte_offset"), "n_tokens", "first_doc", "last_doc", "ids_crc32")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
