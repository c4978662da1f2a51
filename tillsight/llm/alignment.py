"""Align the tokens of two tokenizers over the same texts and count which go together.

Tokens of both tokenizers are laid over the bytes of a text, with a space in front.
Places where a token of each ends cut the text into groups. Most groups hold one
token of each, with the same bytes, so an array from every id of the first tokenizer
to the id of the second with the same bytes names the pair. Such pairs are counted in
one vector over the first vocabulary. Only the pairs of irregular groups are counted
by a shuffle.

Neither tokenizer has a token that goes on behind a single space between two visible
characters. Texts are cut there, and every distinct piece is aligned once and
remembered by the Python process, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import staged
from tillsight.llm.tokenizing import read_definition, small_batches
from tillsight.session import checkpoint_root

# Pieces that one process remembers, some 400 bytes each, and characters cut at once.
REMEMBERED_PIECES = 400_000
BLOCK = 1_000_000
# Irregular pairs whose counts every task holds, the most frequent ones, and distinct
# pairs that a task gathers before it hands them on.
FREQUENT_PAIRS = 200_000
HELD_PAIRS = 2_000_000

SPACE_MARK = "▁"
# A space between two characters that are neither white space nor space marks.
PIECE_START = re.compile(rf"(?<=[^\s{SPACE_MARK}]) (?=[^\s{SPACE_MARK}])")

_aligners: dict[int, Aligner] = {}


def byte_level_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or (161 <= b <= 255 and b != 173)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    """The bytes of one sentence-piece vocabulary entry."""
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(SPACE_MARK, " ").encode()


class Aligner:
    """Aligns texts with a byte-level (A) and a sentence-piece tokenizer (B)."""

    def __init__(self, definition_a: str, model_b: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        alphabet = byte_level_alphabet()
        self.size_a, self.size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        names = (self.a.id_to_token(n) or "" for n in range(self.size_a))
        self.bytes_a = [bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode() for t in names]
        self.bytes_b = [piece_bytes(self.b.id_to_piece(n), self.b.is_byte(n)) for n in range(self.size_b)]
        # Whole pieces come later and win over single bytes that read the same.
        order = sorted(range(self.size_b), key=lambda n: not self.b.is_byte(n))
        same = {self.bytes_b[n]: n for n in order if not (self.b.is_control(n) or self.b.is_unknown(n))}
        self.same_bytes = np.array([same.get(t, -1) for t in self.bytes_a], np.int64)
        self.lengths_a, self.lengths_b = [len(t) for t in self.bytes_a], [len(t) for t in self.bytes_b]
        self.names = [str(n) for n in range(max(self.size_a, self.size_b))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        # For each known piece: its groups as text, their number, its tokens and its links.
        self.groups: list[str] = []
        self.n_groups: list[int] = []
        self.n_a: list[int] = []
        self.n_b: list[int] = []
        self.links: list[bytes] = []

    def learn(self, pieces: list[str]) -> None:
        """Align pieces that are not known yet; each begins with a space."""
        in_a = self.a.encode_batch_fast(pieces, add_special_tokens=False)
        in_b = self.b.encode([p[1:] for p in pieces], num_threads=1)
        for piece, a, b in zip(pieces, in_a, in_b):
            a, whole = a.ids, piece.encode()
            given_back = b"".join([self.bytes_a[t] for t in a]) == whole == b"".join([self.bytes_b[t] for t in b])
            # No groups mark a text that cannot be aligned.
            written, links = self.walk(a, b) if given_back else ([], [])
            self.known[piece] = len(self.groups)
            self.groups.append(";".join(written))
            self.n_groups.append(len(written))
            self.n_a.append(len(a))
            self.n_b.append(len(b))
            self.links.append(array("q", links).tobytes())

    def walk(self, a: list[int], b: list[int]) -> tuple[list[str], list[int]]:
        """Groups and links of two covers of the same bytes, from the first tokens to the last."""
        lengths_a, lengths_b, names = self.lengths_a, self.lengths_b, self.names
        written, links, i, j, first_i, first_j = [], [], 0, 0, 0, 0
        end_a, end_b = lengths_a[a[0]], lengths_b[b[0]]
        while True:
            links.append(a[i] * self.size_b + b[j])
            if end_a < end_b:
                i += 1
                end_a += lengths_a[a[i]]
            elif end_b < end_a:
                j += 1
                end_b += lengths_b[b[j]]
            else:
                i, j = i + 1, j + 1
                written.append(f"{','.join([names[t] for t in a[first_i:i]])}|{','.join([names[t] for t in b[first_j:j]])}")
                if i == len(a):
                    return written, links
                first_i, first_j = i, j
                end_a += lengths_a[a[i]]
                end_b += lengths_b[b[j]]

    def blocks(self, text: str) -> Iterator[list[str]]:
        """The pieces of a space and ``text``, about ``BLOCK`` characters at a time."""
        text, start = f" {text}", 0
        while start < len(text):
            cut = PIECE_START.search(text, start + BLOCK)
            end = cut.start() if cut else len(text)
            first, *rest = PIECE_START.split(text[start:end] if start == 0 else text[start + 1 : end])
            yield [first if start == 0 else f" {first}", *[f" {p}" for p in rest]]
            start = end

    def align(self, text: str | None) -> tuple[tuple[int, int, int, int], str, np.ndarray, np.ndarray]:
        """(n_a, n_b, n_groups, n_links), the groups' digest, distinct links and how often each occurs.

        A link is ``a * size_b + b``.
        """
        nothing = (0, 0, 0, 0), "", np.empty(0, np.int64), np.empty(0, np.int64)
        if not text:
            return nothing
        n_a = n_b = n_groups = n_links = 0
        digest, links, times = hashlib.sha256(), [], []
        for n, pieces in enumerate(self.blocks(text)):
            if len(self.known) > REMEMBERED_PIECES:
                self.forget()
            new = [p for p in dict.fromkeys(pieces) if p not in self.known]
            if new:
                self.learn(new)
            at = [self.known[p] for p in pieces]
            written = [self.groups[k] for k in at]
            if not all(written):
                return nothing
            digest.update(f"{';' if n else ''}{';'.join(written)}".encode())
            n_a += sum([self.n_a[k] for k in at])
            n_b += sum([self.n_b[k] for k in at])
            n_groups += sum([self.n_groups[k] for k in at])
            linked = np.frombuffer(b"".join([self.links[k] for k in at]), np.int64)
            n_links += len(linked)
            found, counts = np.unique(linked, return_counts=True)
            links.append(found)
            times.append(counts)
        if len(links) > 1:
            distinct, index = np.unique(np.concatenate(links), return_inverse=True)
            links, times = [distinct], [np.bincount(index, np.concatenate(times)).astype(np.int64)]
        return (n_a, n_b, n_groups, n_links), digest.hexdigest(), links[0], times[0]


def aligner(definition_a: str, model_b: bytes) -> Aligner:
    """This process's aligner; one pair of tokenizers is held at a time."""
    key = hash((definition_a, model_b))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(definition_a, model_b)
    return _aligners[key]


def default_tokenizers() -> tuple[str, str]:
    """The byte-level and the sentence-piece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    """Arrays of integers as one Arrow column of lists."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same array<int>, same_times array<int>, a array<int>, b array<int>, times array<int>"


def align_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """Every document's tokens, groups and links between the two vocabularies.

    Links whose tokens have the same bytes are in ``same``, as ids of the first
    tokenizer; all others are in ``a`` and ``b``. Each link is listed once, with the
    number of its occurrences.
    """
    path_a, path_b = tokenizers or default_tokenizers()
    with open(path_b, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast((read_definition(path_a), f.read()))
    id_type = docs.schema[id_column].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        for batch in small_batches(batches):
            rows = [own.align(t.as_py()) for t in batch.column(1)]
            links = [np.divmod(r[2], own.size_b) for r in rows]
            regular = [own.same_bytes[a] == b for a, b in links]
            columns = [batch.column(0)]
            columns += [pa.array([r[0][k] for r in rows], pa.int64()) for k in range(4)]
            columns.append(pa.array([r[1] for r in rows], pa.string()))
            columns += [_lists([a[s] for (a, _), s in zip(links, regular)]), _lists([r[3][s] for r, s in zip(rows, regular)])]
            columns += [_lists([a[~s] for (a, _), s in zip(links, regular)]), _lists([b[~s] for (_, b), s in zip(links, regular)])]
            columns.append(_lists([r[3][~s] for r, s in zip(rows, regular)]))
            yield pa.RecordBatch.from_arrays(columns, ["id", *[c.split()[0] for c in ALIGNED.split(", ")]])

    return docs.select(id_column, text_column).mapInArrow(align, f"id {id_type}, {ALIGNED}")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per pair in one task: regular ones by vector (b is null), the others as sorted pairs."""
    regular, held, counts = np.zeros(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def rows(a: np.ndarray, b: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), b, pa.array(n.astype(np.int64))], ["a", "b", "n"])

    def irregular() -> pa.RecordBatch:
        return rows(held >> 32, pa.array((held & 0xFFFFFFFF).astype(np.int32)), counts)

    for batch in batches:
        same = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        found = np.bincount(same, minlength=len(regular))
        found[: len(regular)] += regular
        regular = found
        a, b = (batch.column(k).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for k in (1, 2))
        pairs, times = np.unique(a << 32 | b, return_counts=True)
        held, index = np.unique(np.concatenate([held, pairs]), return_inverse=True)
        counts = np.bincount(index, np.concatenate([counts, times]), len(held)).astype(np.int64)
        if len(held) > HELD_PAIRS:
            yield irregular()
            held, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    yield irregular()
    ids = np.flatnonzero(regular)
    yield rows(ids, pa.nulls(len(ids), pa.int32()), regular[ids])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n): how many documents link a with b; b is null for the id with the same bytes."""
    return aligned.select("same", "a", "b").mapInArrow(_count_pairs, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _dense(rows: list, size: int) -> np.ndarray:
    values = np.zeros(size, np.int64)
    for at, n in rows:
        values[at] = n
    return values


def score_documents(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum: links with their token's most frequent partner, and all links' counts.

    ``aligned`` has a column ``row`` that differs between rows. Counts of regular pairs
    and every token's highest count have one entry per vocabulary id, so tasks hold
    them, beside the most frequent irregular pairs. What documents have of the others
    is joined with the counts; no such pair is frequent enough to burden a task.
    """
    spark = aligned.sparkSession
    best = counts.groupBy("a").agg(F.max("n").alias("best"))
    highest = best.collect()
    size = max((r[0] for r in highest), default=-1) + 1
    frequent = counts.where("b IS NOT NULL").orderBy(F.desc("n"), "a", "b").limit(FREQUENT_PAIRS)
    pairs = np.array([(r[0] << 32 | r[1], r[2]) for r in frequent.collect()], np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0])]
    shared = spark.sparkContext.broadcast((_dense(highest, size), _dense(counts.where("b IS NULL").select("a", "n").collect(), size), pairs[:, 0].copy(), pairs[:, 1].copy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, regular, known, n_known = shared.value
        for batch in batches:
            rows = np.arange(batch.num_rows)
            n_best, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)

            def flat(name: str) -> np.ndarray:
                return batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)

            def owners(name: str) -> np.ndarray:
                return np.repeat(rows, batch.column(name).value_lengths().to_numpy(zero_copy_only=False))

            def add(row: np.ndarray, a: np.ndarray, n: np.ndarray, times: np.ndarray) -> None:
                np.add.at(total, row, n * times)
                np.add.at(n_best, row, times * (n == top[a]))

            same = flat("same")
            if len(same):
                add(owners("same"), same, regular[same], flat("same_times"))
            a, b, times, row = flat("a"), flat("b"), flat("times"), owners("a")
            at = np.minimum(np.searchsorted(known, a << 32 | b), max(len(known) - 1, 0))
            found = known[at] == (a << 32 | b) if len(known) else np.zeros(len(a), bool)
            add(row[found], a[found], n_known[at[found]], times[found])
            rest = np.split(np.flatnonzero(~found), np.searchsorted(row[~found], rows[1:])) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_best), pa.array(total), *[_lists([v[r] for r in rest]) for v in (a, b, times)]],
                ["row", "n_best", "count_sum", "a", "b", "times"],
            )

    scored = aligned.select("row", "same", "same_times", "a", "b", "times").mapInArrow(
        score, "row long, n_best long, count_sum long, a array<int>, b array<int>, times array<int>"
    )
    scored = staged(scored)
    rare = (
        scored.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link"))
        .select("row", "link.*")
        .join(counts.where("b IS NOT NULL"), ["a", "b"])
        .join(best, "a")
        .select("row", F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0).cast("long").alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    )
    sums = scored.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("same", "same_times", "a", "b", "times").join(sums, "row")


def align_tokenizers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

    ``groups_sha256`` is the digest of all groups, written as ``a1,a2|b1;a3|b2,b3``.
    A link is a pair of token occurrences whose bytes overlap; its count is the number
    of documents that hold the two ids linked. Null and empty texts, and those that one
    of the tokenizers does not give back byte by byte, have zeros and an empty digest.
    Repeated rows are counted and returned each time; null ids are kept. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/aligned-{uuid.uuid4().hex}"
    # Written with a number for each row, which stays the same whenever the table is read.
    align_texts(docs, id_column, text_column, tokenizers).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    return score_documents(aligned, staged(pair_counts(aligned))).drop("row")
