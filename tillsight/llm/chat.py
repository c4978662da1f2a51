"""Format logged conversations for training, without the snapshots that logging leaves.

A chat service often logs the whole conversation at every turn. The log then holds
one conversation many times: its first exchange, its first two, and so on. Each
such snapshot is a prefix of the longest one.

Every turn gets a hash of all turns up to it, a running sum of hashes that know
their place. A conversation whose last hash also occurs inside a longer one is a
prefix of it. Anti-joins on these hashes leave the maximal conversations, and only
their texts are rendered. Running sums and rendering work on turns, never on a
whole conversation at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import staged
from tillsight.operators.sequence import number_rows

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text_hash, position, prefix) with a hash of all turns up to each one.

    ``turns`` has conv_id, turn, role, text and their narrow form is all that moves.
    """
    narrow = turns.select("conv_id", "turn", "role", F.xxhash64("text").alias("text_hash")).distinct()
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text_hash")]
    placed = number_rows(narrow, ["conv_id"], order, name="position")
    # Hashes as decimals: their sums cannot overflow.
    hashed = placed.withColumn("hash", F.xxhash64("position", F.coalesce("role", F.lit("")), "text_hash").cast("decimal(20,0)"))
    again = number_rows(hashed, ["conv_id"], ["position"], value="hash", name="same_position")
    return again.withColumn("prefix", F.col("preceding_sum") + F.col("hash")).drop("preceding_sum", "same_position", "hash")


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """(conv_id, turns, copies) of the conversations that no other one continues.

    Of equal conversations the smallest id stays, and ``copies`` says how many there were.
    """
    sizes = prefixes.groupBy("conv_id").agg(F.max(F.struct("position", "prefix")).alias("last"))
    distinct = sizes.groupBy("last").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    lengths = sizes.select("conv_id", F.col("last.position").alias("turns"))
    inside = prefixes.join(lengths, "conv_id").where("position < turns").select(F.struct("position", "prefix").alias("last")).distinct()
    return distinct.join(inside, "last", "left_anti").select("conv_id", F.col("last.position").alias("turns"), "copies")


def without_marks(text: Column) -> Column:
    """Text whose turn marks are pulled apart by spaces, so that they neither end a turn nor begin one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def rendered(role: Column, text: Column) -> Column:
    """One turn in chat markup."""
    return F.concat(F.lit(TURN_START), without_marks(role), F.lit("\n"), without_marks(text), F.lit(TURN_END + "\n"))


def format_conversations(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rendered turns of all maximal conversations.

    One row per turn: conv_id, position (from 1), turns (of the conversation),
    copies, role, rendered and trained (whether the loss counts this turn). A
    conversation's training text is its ``rendered`` values in order of position.

    Repeated rows count once. Turns without a number come after the others; turns
    with the same number stand in order of role, then of a hash of their text. A
    null role or text is rendered as empty, and turn marks inside them as plain text
    (``<| im_end |>``). Rows without a conversation id belong to no conversation and
    are left out. An empty table gives an empty result.
    """
    turns = conversations.select(
        conversations[conversation].alias("conv_id"), conversations[turn].alias("turn"), conversations[role].alias("role"), conversations[text].alias("text")
    ).where("conv_id IS NOT NULL")
    prefixes = staged(turn_prefixes(turns))
    kept = prefixes.join(maximal_conversations(prefixes), "conv_id")
    # Any of the turns that agree in all four columns will do.
    texts = turns.select(F.col("conv_id").alias("c"), F.col("turn").alias("t"), F.col("role").alias("r"), "text", F.xxhash64("text").alias("h"))
    same = F.col("conv_id") == F.col("c")
    for mine, theirs in (("turn", "t"), ("role", "r"), ("text_hash", "h")):
        same = same & F.col(mine).eqNullSafe(F.col(theirs))
    return (
        kept.join(texts, same)
        .select("conv_id", "position", "turns", "copies", "role", rendered(F.col("role"), F.col("text")).alias("rendered"), F.col("role").eqNullSafe(TRAINED_ROLE).alias("trained"))
        .dropDuplicates(["conv_id", "position"])
    )
