"""Pack documents into as few training sequences of a fixed length as possible.

Every text becomes its token ids and an end mark. Texts longer than a sequence
are cut into full sequences and a rest; nothing else is cut. How pieces share
sequences depends on their lengths alone, so the plan is made from a count of
pieces per length, which never has more rows than a sequence has tokens:

* *Bin completion.* The longest piece left must go somewhere; ``fillings`` lists
  all sets of other pieces that could complete its sequence and that no other
  set dominates, as they are asked for. A filling is used as often as its counts
  allow, then less often.
* *First plan.* Each sequence takes the filling that fits best and, of those, the one
  whose shortest piece is longest. The short pieces left at the end fill nearly
  every gap, so that most tables need no search.
* *Branch and bound.* If that plan has more sequences than ``fewest_sequences``, a
  search tries the other fillings, and a branch ends as soon as the tokens it has
  wasted rule out a better plan than the best so far. The search ends when
  nothing is left to try or the plan meets the bound.
  Finding the best plan can take longer than anyone can wait; after ``SEARCH_STEPS``
  the best plan found is used. It holds all pieces like any other.

The plan is a table of runs: the n-th piece of a length takes the n-th place
that the plan has for that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import staged
from tillsight.llm.tokenizing import default_tokenizer, encoder, read_definition, small_batches
from tillsight.operators.sequence import number_rows

SEQUENCE_TOKENS = 2048
END_ID = 0
# Sequence contents tried in the whole search.
SEARCH_STEPS = 20_000

Filling = tuple[int, ...]


def token_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32 and, if asked, ids.

    ``ids`` holds little-endian unsigned 32-bit ids; the checksum is over the
    same bytes. A null text counts as empty and gives one piece, its end mark.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer or default_tokenizer()))
    id_type = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(definition.value) as words:
            for batch in small_batches(batches):
                ids, bounds = words.encode_with_end(batch.column(1), END_ID)
                pieces = -(-np.diff(bounds) // max_tokens)
                doc = np.repeat(np.arange(batch.num_rows), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = bounds[doc] + piece * max_tokens
                end = np.minimum(begin + max_tokens, bounds[doc + 1])
                parts = [ids[a:b].tobytes() for a, b in zip(begin, end)]
                columns = [
                    batch.column(0).take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * max_tokens, pa.int64()),
                    pa.array(end - begin, pa.int64()),
                    pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(parts, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
        pa.default_memory_pool().release_unused()

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_column, text_column).mapInArrow(cut, schema + (", ids binary" if with_ids else ""))


def fillings(room: int, counts: dict[int, int]) -> Iterator[Filling]:
    """Every undominated set of the counted pieces for ``room`` free tokens, best fit first.

    A set is dominated if one piece outside it could take the place of some of its
    pieces, or of none, without wasting more: then a plan with that piece is no worse.
    """
    lengths = sorted(n for n, c in counts.items() if c > 0 and n <= room)
    # Sums that the k shortest lengths can make, as bits.
    sums = [1]
    for n in lengths:
        made, copies, step = sums[-1], min(counts[n], room // n), 1
        while copies > 0:
            made |= made << n * min(step, copies)
            copies -= step
            step *= 2
        sums.append(made & ((2 << room) - 1))

    def sets(k: int, total: int) -> Iterator[Filling]:
        if total == 0:
            yield ()
            return
        for j in range(bisect_right(lengths, total, 0, k) - 1, -1, -1):
            n = lengths[j]
            for copies in range(min(counts[n], total // n), 0, -1):
                if sums[j] >> total - copies * n & 1:
                    for rest in sets(j, total - copies * n):
                        yield (n,) * copies + rest
            if not sums[j] >> total & 1:
                return

    every = sum(1 << n for n in lengths)

    def dominated(chosen: Filling, waste: int) -> bool:
        one = several = 0
        for n in chosen:
            several |= several << n | one << n
            one |= 1 << n
        outside = every & ~sum(1 << n for n in set(chosen) if chosen.count(n) == counts[n])
        replaceable, reach = one | several | 1, several
        for more in range(1, waste + 1):
            reach |= replaceable << more
        return bool(reach & outside)

    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            for chosen in sets(len(lengths), total):
                if not dominated(chosen, room - total):
                    yield chosen


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can undercut.

    Pieces of over half a sequence never share one. Of the others, those of at least
    k tokens fit only beside pieces that leave k tokens free; the best k counts.
    """
    number = np.zeros(capacity + 1, np.int64)
    number[list(counts)] = list(counts.values())
    tokens = np.cumsum(number * np.arange(capacity + 1))
    number = np.cumsum(number)
    half = capacity // 2
    k = np.arange(1, half + 2)
    beside = number[capacity - k] - number[half] if half else 0
    free = beside * capacity - (tokens[capacity - k] - tokens[half])
    over = np.maximum(tokens[half] - tokens[k - 1] - free, 0)
    return int(np.max(number[-1] - number[half] - (-over // capacity)))


def longest_filling(room: int, lengths: list[int], counts: dict[int, int]) -> Filling:
    """Counted pieces that fill ``room`` tokens best and, of those, do without the shortest.

    ``lengths`` are the counted ones in order. Longer pieces are added until they can fill the room.
    """
    sums, tried = [1], []  # sums that the pieces tried so far can make, as bits
    for n in reversed(lengths[: bisect_right(lengths, room)]):
        made, copies, step = sums[-1], min(counts[n], room // n), 1
        while copies > 0:
            made |= made << n * min(step, copies)
            copies -= step
            step *= 2
        sums.append(made & ((2 << room) - 1))
        tried.append(n)
        if made >> room & 1:
            break
    total, chosen = sums[-1].bit_length() - 1, []
    for n, without in zip(reversed(tried), reversed(sums[:-1])):
        while not without >> total & 1:
            chosen.append(n)
            total -= n
    return tuple(reversed(chosen))


def first_plan(histogram: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """A plan that fills sequences from the longest piece down and keeps short pieces for last."""
    counts = dict(histogram)
    lengths, plan = sorted(counts), []
    while lengths:
        longest = lengths[-1]
        contents = (longest, *longest_filling(capacity - longest, lengths, counts | {longest: counts[longest] - 1}))
        times = min(counts[n] // contents.count(n) for n in set(contents))
        for n in contents:
            counts[n] -= times
        plan.append((contents, times))
        lengths = [n for n in lengths if counts[n]]
    return plan


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """Contents of sequences, and how many sequences have them, for pieces counted by length."""
    counts = {n: c for n, c in histogram.items() if c > 0}
    total, bound = sum(n * c for n, c in counts.items()), fewest_sequences(counts, capacity)
    best = first_plan(counts, capacity)
    fewest = sum(times for _, times in best)
    path: list[tuple[Filling, int]] = []
    seen: dict[int, int] = {}  # pieces left, and the sequences it took to leave them
    used = wasted = 0

    def options() -> Iterator[tuple[Filling, int]]:
        longest = max(counts)
        for filling in fillings(capacity - longest, counts | {longest: counts[longest] - 1}):
            contents = (longest, *filling)
            for times in range(min(counts[n] // contents.count(n) for n in set(contents)), 0, -1):
                yield contents, times

    def change(contents: Filling, times: int) -> None:
        for n in contents:
            counts[n] = counts.get(n, 0) + times
            if counts[n] == 0:
                del counts[n]

    levels = [options()] if counts else []
    while levels and fewest > bound and steps > 0:
        steps -= 1
        contents, times = next(levels[-1], ((), 0))
        waste = capacity - sum(contents)
        # Fillings come in order of waste, so the first that wastes too much ends its level.
        if not times or total + wasted + waste > (fewest - 1) * capacity:
            levels.pop()
            if path:
                contents, times = path.pop()
                change(contents, times)
                used -= times
                wasted -= (capacity - sum(contents)) * times
            continue
        path.append((contents, times))
        change(contents, -times)
        used += times
        wasted += waste * times
        if not counts and used < fewest:
            best, fewest = list(path), used
        left = hash(frozenset(counts.items()))
        again = seen.get(left, used + 1) <= used
        seen[left] = min(used, seen.get(left, used))
        levels.append(iter(()) if again or not counts else options())
    return best


def places(plan: list[tuple[Filling, int]]) -> tuple[np.ndarray, ...]:
    """The plan as runs sorted by (length, first place): length, first place, first sequence, offset."""
    runs, taken, sequence = [], {}, 0
    for contents, times in plan:
        offset = 0
        for length in contents:
            place = taken.get(length, 0)
            runs.append((length, place, sequence, offset))
            taken[length] = place + times
            offset += length
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return tuple(np.ascontiguousarray(table[:, k]) for k in range(4))


def pack(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have doc_id, piece and length.

    Every length is from 1 to ``max_tokens``. Equal input gives equal sequences
    however it is partitioned; rows that agree in all columns are
    interchangeable. An empty input gives an empty result.
    """
    # Numbering reads its input twice, to find ranges and to deal rows out by them.
    ranked = staged(number_rows(staged(pieces), ["length"], ["doc_id", "piece", "start", "ids_crc32"], name="place", number_type="long"))
    histogram = {r[0]: r[1] for r in ranked.groupBy("length").count().collect()}
    runs = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(histogram, max_tokens)))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = runs.value
        shift = np.int64(1) << 48  # more places than any length has
        keys = length * shift + first
        for batch in batches:
            place = batch.column("place").to_numpy() - 1
            run = np.searchsorted(keys, batch.column("length").to_numpy() * shift + place, "right") - 1
            columns = dict(zip(batch.schema.names, batch.columns))
            columns.pop("place")
            columns["sequence_id"] = pa.array(sequence[run] + place - first[run])
            columns["offset"] = pa.array(offset[run])
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, F.col("place")).mapInArrow(locate, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of all documents with their place in a training sequence.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. Only longer texts than ``max_tokens`` are cut; the offsets of a
    sequence have no gaps. Rows that repeat a document are packed as often as
    they occur; a null text is packed as its end mark.
    """
    return pack(token_pieces(docs, id_column, text_column, tokenizer, max_tokens), max_tokens)
