"""Format reply trees as conversations for training a chat model.

A message names the one it answers, so the messages of a tree form many branches, each
running from the root to a message without replies. Three steps turn them into training texts:

1. Self-joins that double their reach each time (parents, then grandparents, then four up, ...)
   give every message its depth and the sum of scores above it, in as many rounds as the
   logarithm of the deepest tree.
2. The branches of each tree are ranked by their mean score. The same joins, walked back, list the
   messages of the best ones only.
3. Each chosen branch becomes one text in which control strings mark the turns.

Only ids and scores take part in the first two steps; texts are moved when the branches are known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.stored import stored

#: Control strings: before a role, between role and text, and after a text.
OPEN, MIDDLE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text without control strings: each ``<|`` gets a backslash inside, ``<\\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _above(nodes: DataFrame, others: DataFrame, how: str = "left") -> DataFrame:
    """Join every node to the one that ``up`` names in the same tree (columns ``next_*``)."""
    renamed = others.select(*[F.col(c).alias(f"next_{c}") for c in others.columns])
    return nodes.join(renamed, (F.col("up") == F.col("next_id"))
                      & F.col("tree").eqNullSafe(F.col("next_tree")), how)


def best_branches(links: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best branches of each tree: (tree_id, branch, score, place, message_id).

    ``links`` holds one row per message: (tree_id, message_id, parent_id, score). A message whose
    parent is null or not in its tree is a root, and a tree may have several. ``branch`` ranks
    by mean score, a null score counting as 0; ties go to the smaller id of the last message.
    ``place`` counts from 1 at the root. Messages that answer each other in a circle have no
    root and are left out, as are those below them and those without an id.
    """
    nodes = links.where("message_id is not null").select(
        F.col("tree_id").alias("tree"), F.col("message_id").alias("id"),
        F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("depth"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    level = stored(nodes, "replies")
    # A circle is the only thing that still has something above it after this many rounds.
    rounds = level.count().bit_length() + 1
    ended, jumps = [level.where("up is null")], []
    for _ in range(rounds):
        rising = level.where("up is not null")
        if rising.isEmpty():
            break
        jumps.append(rising.select("tree", "id", "up"))
        known = reduce(DataFrame.unionByName, ended, rising)
        level = stored(_above(rising, known).select(
            "tree", "id", F.col("next_up").alias("up"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("next_total", F.lit(0.0))).alias("total")), "replies")
        ended.append(level.where("up is null"))

    answered = nodes.where("up is not null").select("tree", "up").distinct()
    last = reduce(DataFrame.unionByName, ended).alias("n").join(
        answered.alias("a"), (F.col("n.id") == F.col("a.up"))
        & F.col("n.tree").eqNullSafe(F.col("a.tree")), "left_anti")
    best_first = Window.partitionBy("tree").orderBy(F.desc("score"), "id")
    members = (last.withColumn("score", F.col("total") / F.col("depth"))
               .withColumn("branch", F.row_number().over(best_first))
               .where(F.col("branch") <= branches)
               .select("tree", "branch", "score", F.col("depth").alias("place"), "id"))
    for reach, jump in reversed(list(enumerate(jumps))):
        # Each listed message adds the one 2**reach above it, so that none is listed twice.
        upper = jump.select(F.col("tree").alias("t"), F.col("id").alias("i"), "up")
        both = F.array(F.struct("place", "id"), F.struct(
            (F.col("place") - (1 << reach)).alias("place"), F.col("up").alias("id")))
        members = (members.join(upper, (F.col("id") == F.col("i"))
                                & F.col("tree").eqNullSafe(F.col("t")), "left")
                   .select("tree", "branch", "score", F.explode(both).alias("m"))
                   .select("tree", "branch", "score", "m.*").where("id is not null and place > 0"))
    return members.select(F.col("tree").alias("tree_id"), "branch", "score", "place",
                          F.col("id").alias("message_id"))


def format_branches(messages: DataFrame, chosen: DataFrame) -> DataFrame:
    """One text per chosen branch: (tree_id, branch, score, formatted, trained).

    ``messages`` holds (tree_id, message_id, role, text); ``chosen`` comes from
    :func:`best_branches`. Null roles and texts count as empty. ``trained`` is the loss mask: the
    spans of the assistant's texts in ``formatted``, as code points from 0. A message that is
    there several times appears as often, one after the other.
    """
    said = messages.select(
        F.col("tree_id").alias("tree"), F.col("message_id").alias("id"),
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = chosen.join(said, (F.col("message_id") == F.col("id"))
                        & F.col("tree_id").eqNullSafe(F.col("tree")))
    head = F.concat(F.lit(OPEN), "role", F.lit(MIDDLE))
    turn = F.concat(head, "text", F.lit(CLOSE))
    in_order = Window.partitionBy("tree_id", "branch").orderBy("place")
    end = F.sum(F.length(turn)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    begin = end - F.length(turn) + F.length(head)
    placed = turns.select("tree_id", "branch", "score", F.struct(
        end.alias("end"), turn.alias("turn"), F.when(F.col("role") == TRAINED_ROLE, F.struct(
            begin.alias("start"), (begin + F.length("text")).alias("end"))).alias("span"))
        .alias("t"))
    whole = placed.groupBy("tree_id", "branch").agg(
        F.first("score").alias("score"), F.sort_array(F.collect_list("t")).alias("turns"))
    return whole.select(
        "tree_id", "branch", "score",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull())
        .alias("trained"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before: array of (role, text)."""
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), lambda turn: F.struct(
        unescape(F.substring_index(turn, MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(turn, MIDDLE, -1), CLOSE, 1)).alias("text")))


def read_trained(formatted: Column, trained: Column) -> Column:
    """All text under the loss mask, as it was before, with nothing in between."""
    return F.array_join(F.transform(trained, lambda span: unescape(F.substring(
        formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))),
        "")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One text per conversation of (conv_id, turn, role, text), each turn answering the last.

    Turns without a number come last; different rows of one turn are ordered by role and a hash of
    their text. Rows that are equal in all four columns are the same message, said as often.
    """
    named = conversations.select(
        F.col("conv_id").alias("tree_id"), "turn", "role", "text",
        F.xxhash64("turn", "role", "text").alias("message_id"))
    in_order = Window.partitionBy("tree_id").orderBy(F.asc_nulls_last("turn"), "role", "message_id")
    links = (named.select("tree_id", "turn", "role", "message_id").distinct()
             .select("tree_id", "message_id", F.lag("message_id").over(in_order)
                     .alias("parent_id"), F.lit(0.0).alias("score")))
    return format_branches(named, best_branches(links))
