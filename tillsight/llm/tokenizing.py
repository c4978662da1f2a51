"""Token ids of whole texts, computed batch by batch inside Spark tasks.

A tokenizer whose pieces never span white space gives a text the ids of its
words, one after the other. Each task therefore encodes every distinct word of
a batch once and puts the texts together with array operations. A task remembers
the words it has met, up to a fixed number, and forgets them when it ends, so that
the Python process has its memory back for whatever it runs next.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words one task remembers, some 200 bytes each.
REMEMBERED_WORDS = 200_000
# Bytes of text encoded at once; the arrays for it take some twenty times as much.
TEXT_BYTES = 1_000_000

# The last letter of the block Latin Extended-A.
LAST_LATIN = "\u017f"


def _byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies have for each byte: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(0x100 + n) for n, b in enumerate(unseen)}


_BYTES = _byte_characters()
# Non-ASCII Latin letters as those characters.
BYTE_LETTERS = {c: "".join(_BYTES[b] for b in chr(c).encode()) for c in range(0x80, ord(LAST_LATIN) + 1)}

_encoders: dict[int, WordEncoder] = {}


def plain(word: str) -> bool:
    """Whether a word is of Latin letters that the tokenizer only lower-cases.

    These are letters of one code point each, except for the dotted capital I.
    """
    return word.isalpha() and (word.isascii() or max(word) <= LAST_LATIN and "\u0130" not in word)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_definition(path: str) -> str:
    """A tokenizer file's text, read once by the caller and shipped to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def small_batches(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``TEXT_BYTES`` in column number ``text``, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + TEXT_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


class WordEncoder:
    """Encodes Arrow arrays of text with one tokenizer, remembering words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.marks: dict[str, bytes] = {}

    def _ids_of_marks(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = array("I", self.tokenizer.encode(marks, add_special_tokens=False).ids).tobytes()
        return self.marks[marks]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Each word's ids. Most words are Latin letters, perhaps with ASCII marks behind:
        the merges of those letters are looked up without the rest of the tokenizer,
        and the ids of the marks are added."""
        known, found, others = self.known, {}, []
        ids_of = list(map(known.get, words))
        missing = [n for n, ids in enumerate(ids_of) if ids is None]
        tokenize = self.tokenizer.model.tokenize
        for n in missing:
            word = words[n]
            letters = word.rstrip(punctuation)
            if not plain(letters):
                others.append(word)
                continue
            lower = letters.lower()
            ids = known.get(lower) or found.get(lower)
            if ids is None:
                ids = array("I", [t.id for t in tokenize(lower if lower.isascii() else lower.translate(BYTE_LETTERS))]).tobytes()
                found[lower] = ids
            found[word] = ids if letters is word else ids + self._ids_of_marks(word[len(letters) :])
        for at in range(0, len(others), 20_000):
            part = others[at : at + 20_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            found.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, encoded))
        for n in missing:
            ids_of[n] = found[words[n]]
        if len(found) + len(known) <= REMEMBERED_WORDS:
            known.update(found)
        return ids_of

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        per_word = self._ids_of(words.dictionary.to_pylist())
        lengths = np.fromiter(map(len, per_word), np.int64, len(per_word)) // 4
        ids = np.frombuffer(b"".join(per_word), "<u4")
        begins = np.cumsum(lengths) - lengths
        index = words.indices.to_numpy(zero_copy_only=False)
        each = lengths[index]
        ends = np.concatenate([[0], np.cumsum(each)])
        take = np.arange(ends[-1]) + np.repeat(begins[index] - ends[:-1], each)
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        return ids[take], ends[np.concatenate([[0], np.cumsum(counts)])]

    def encode_with_end(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after each text."""
        ids, bounds = self.encode(texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@contextmanager
def encoder(definition: str) -> Iterator[WordEncoder]:
    """This process's encoder of a tokenizer, for one task; one definition is held at a time."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    try:
        yield _encoders[key]
    finally:
        _encoders[key].forget()
