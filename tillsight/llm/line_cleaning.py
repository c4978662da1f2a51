"""Clean web text line by line, then reject documents that lose too much of it.

Each line is judged alone: prose ends in punctuation, navigation strings short
labels together, and boilerplate says the same things everywhere. Lines that fail
are removed. A document of which too little remains is rejected, as is one that
is very short or mostly repeats itself.

Everything is made of Spark's own functions on the row at hand: no shuffle, and
no memory beyond one document.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import boxed, unboxed

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a text's word characters that its failing lines may hold.
MAX_LOST = 0.5
WINDOW_WORDS = 3

WHITE_SPACE = " \t\n\x0b\x0c\r"
# A line of prose ends in one of these, perhaps followed by closing quotes or brackets.
SENTENCE_ENDS = (".", "!", "?", "…", ":", ";", "。", "！", "？", "।", "॥", "؟", "۔", "։", "።")
CLOSING = "\"'”’»)]"
LABEL_CHARACTERS = 40
# Bars, arrows and bullets part the labels of menus and breadcrumbs. Dots inside words
# (col·lecció, étudiant·e·s) and guillemets around or against quoted words don't.
SEPARATOR = r"(?:[|>•]|(?!(?<=\p{Ll})·\p{Ll}|(?<=\p{Lu})·\p{Lu})·|(?<!\S)»(?!\S)|(?<=\p{L})»(?=\p{L}))"
QUOTED = r"«[^«»|>•]*+»|»(?=\S)[^«»|>•]*+(?<=\S)«"
TEXT = rf"(?:[^|>»•·«]++|{QUOTED}|(?!{SEPARATOR}).)*+"
SHORT_TEXT = rf"(?:[^|>»•·«]|{QUOTED}|(?!{SEPARATOR}).){{0,{LABEL_CHARACTERS}}}+"
# Two separators or more, with nothing but short labels between them.
SEPARATED = rf"(?s)\A{TEXT}{SEPARATOR}(?:{SHORT_TEXT}{SEPARATOR})++{TEXT}\z"
# A lone label.
LABEL = r"^[\x20\x09-\x0D]*(?:home|menu|next|previous|back|log ?in|sign (?:up|in)|search|share|read more|skip to content)[.!\x20\x09-\x0D]*$"
# Phrases of cookie banners, legal lines and calls to act, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "accept cookies",
    "enable javascript",
    "subscribe to our",
    "click here",
    "powered by",
    "lorem ipsum",
    "licensed under",
    "released under the",
)


def words_of(text: Column) -> Column:
    """The text's words, runs of characters other than ASCII white space."""
    bare = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def window_keys(words: Column, place_bits: Column, window: int) -> Column:
    """One number per window of words, sorted: the window's hash above its place.

    Sorting plain numbers brings equal windows together in memory that grows with
    the text. The place takes the low ``place_bits`` bits.
    """
    last = F.size(words) - window
    hashed = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)])
    key = lambda i: F.call_function("shiftleft", hashed(i), place_bits).bitwiseOR(i.cast("long"))
    return F.sort_array(F.transform(F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")), key))


def repeated_words(keys: Column, place_bits: Column, window: int) -> Column:
    """How many words lie in windows that occur twice or more, from ``window_keys``."""
    high = lambda k: F.call_function("shiftrightunsigned", k, place_bits)
    same = lambda a, b: F.coalesce(high(a) == high(b), F.lit(False))
    repeated = F.filter(keys, lambda k, i: same(k, F.get(keys, i + 1)) | same(k, F.get(keys, i - 1)))
    places = F.array_sort(F.transform(repeated, lambda k: k.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), place_bits) - 1)))
    start = F.struct(F.lit(-window).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
    add = lambda s, i: F.struct(i.alias("last"), (s["words"] + F.least(F.lit(window).cast("long"), i - s["last"])).alias("words"))
    return F.aggregate(places, start, add, lambda s: s["words"])


def line_passes(line: Column, phrases: Column) -> Column:
    """Whether one line is prose: it ends a sentence and is neither navigation nor boilerplate.

    ``phrases`` are the boilerplate phrases that occur anywhere in the line's text.
    """
    bare, lower = F.rtrim(line, F.lit(WHITE_SPACE + CLOSING)), F.lower(line)
    ends = reduce(or_, [F.endswith(bare, F.lit(e)) for e in SENTENCE_ENDS])
    boilerplate = (F.size(phrases) > 0) & F.exists(phrases, lambda p: F.contains(lower, p))
    return ends & ~line.rlike(SEPARATED) & ~boilerplate & ~((F.length(line) < LABEL_CHARACTERS) & lower.rlike(LABEL))


def clean_lines(docs: DataFrame, text_column: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with the measures, the verdict and the cleaned text behind its own columns.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    lost_share, kept and clean_text. A null text has no words and is rejected;
    its clean_text is empty. Lines without words are neither judged nor removed.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    # Every array is used more than once further on, so that Spark computes it
    # once per row instead of putting its expression into the loops over it.
    rows = boxed(docs, text=text, lower=F.lower(text), words=words_of(text), lines=F.split(text, "\n"))
    phrases = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(p)), F.lit(p)) for p in BOILERPLATE]))
    # Never null, and known to be: arrays that may hold nulls sort slowly.
    place_bits = F.coalesce(F.length(F.bin(F.size("words"))), F.lit(0))
    rows = rows.select("row", "text", "words", "lines", phrases.alias("phrases"), place_bits.alias("place_bits"))
    has_word = lambda line: F.trim(line, F.lit(WHITE_SPACE)) != ""
    characters = lambda t: F.length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", ""))
    parts = rows.select(
        "row",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "place_bits",
        window_keys(F.col("words"), F.col("place_bits"), WINDOW_WORDS).alias("keys"),
        F.filter("lines", has_word).alias("worded"),
        F.filter("lines", lambda line: has_word(line) & ~line_passes(line, F.col("phrases"))).alias("failing"),
        "lines",
    )
    measured = parts.select(
        "row",
        "n_words",
        "word_chars",
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("keys"), F.col("place_bits"), WINDOW_WORDS).alias("n_repeat_words"),
        (characters(F.array_join("failing", "")) / F.greatest(F.col("word_chars"), F.lit(1))).alias("lost_share"),
        F.when(F.size("failing") == 0, F.col("text"))
        .otherwise(F.array_join(F.filter("lines", lambda line: ~F.array_contains("failing", line)), "\n"))
        .alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    return unboxed(
        judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost)),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "lost_share", "kept", "clean_text"),
    )
