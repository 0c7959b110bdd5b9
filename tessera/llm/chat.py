"""Reply trees to training conversations.

Messages reply to one another, so each leaf of a tree ends one possible
conversation.  The best-scored branches of every tree are written out with turn
markers and a loss mask, and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.files import stored

#: The control strings of the format.  All start with ``<|``, which texts cannot contain once escaped.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without the start of any control string; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    # Escaped backslashes come in pairs, so one alone between "<" and "|" is the mark of an escape.
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def reply_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` best root-to-leaf paths of every reply tree, one row per message.

    ``messages``: ``tree``, ``id``, ``parent`` (null or unknown: a root), ``role``,
    ``text``, ``score``.  Other columns are ignored.  A branch scores the sum of its
    messages (null: 0); ties go to the smaller leaf id.  Of several rows with one
    (``tree``, ``id``) the smallest counts.  Messages whose replies run in a circle
    have no root and are left out.  Null trees and ids form trees and messages like
    any other value, except that nothing replies to a null id.

    Returns ``tree``, ``branch`` (1 is best), ``place`` (0 is the root), ``role``, ``text``.

    Each round of self-joins doubles how far up a message sees, so a thread of n
    messages takes log2(n) rounds; a path is then listed by halving steps, and no
    round makes more rows than the paths have messages.
    """
    nodes = (messages.groupBy("tree", "id")
             .agg(F.min(F.struct("parent", "role", "text", "score")).alias("m"))
             .select("tree", "id", "m.*"))
    known = nodes.where("id IS NOT NULL").select(F.col("tree").alias("t"), F.col("id").alias("i"))
    nodes = stored(
        nodes.join(known, F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("i")), "left")
        .select("tree", "id", "role", "text", F.col("i").alias("up0"),
                F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).alias("depth")))
    n, k = nodes.count(), 0
    while (1 << k) <= n and not nodes.where(f"up{k} IS NOT NULL").isEmpty():
        above = nodes.select(F.col("tree").alias("t"), F.col("id").alias("i"), F.col(f"up{k}").alias(f"up{k + 1}"),
                             F.col("total").alias("more"), F.col("depth").alias("higher"))
        # Only messages that do not see their root yet take part.
        further = (nodes.where(f"up{k} IS NOT NULL")
                   .join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col(f"up{k}") == F.col("i")))
                   .withColumn("total", F.col("total") + F.col("more"))
                   .withColumn("depth", F.col("depth") + F.col("higher")).drop("t", "i", "more", "higher"))
        nodes = stored(further.unionByName(nodes.where(f"up{k} IS NULL"), allowMissingColumns=True))
        k += 1
    rooted = nodes.where(f"up{k} IS NULL")
    parents = nodes.where("up0 IS NOT NULL").select(F.col("tree").alias("t"), F.col("up0").alias("i")).distinct()
    leaves = rooted.join(parents, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")), "left_anti")
    best = _best(leaves.select("tree", "id", "total"), keep)
    path = best.select("tree", "branch", "id")
    for step in reversed(range(k)):
        jump = nodes.select(F.col("tree").alias("t"), F.col("id").alias("i"), f"up{step}")
        path = (path.join(jump, F.col("tree").eqNullSafe(F.col("t")) & F.col("id").eqNullSafe(F.col("i")))
                .select("tree", "branch", F.col("id").alias("at"), F.col(f"up{step}").alias("up"))
                .select("tree", "branch", F.explode(F.when(F.col("up").isNull(), F.array("at"))
                                                    .otherwise(F.array("at", "up"))).alias("id")))
    full = nodes.select(F.col("tree").alias("t"), F.col("id").alias("i"), "role", "text", "depth")
    return (path.join(full, F.col("tree").eqNullSafe(F.col("t")) & F.col("id").eqNullSafe(F.col("i")))
            .select("tree", "branch", (F.col("depth") - 1).alias("place"), "role", "text"))


def _best(leaves: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best leaves per tree with their rank, best first.

    One aggregate per rank: it combines before the shuffle, so a tree with very
    many leaves needs no task of its own.
    """
    order = F.struct((-F.col("total")).alias("worse"), "id")
    found = leaves.groupBy("tree").agg(F.min(order).alias("b")).select("tree", "b.id", F.lit(1).alias("branch"))
    for rank in range(2, keep + 1):
        found = stored(found)
        taken = found.select(F.col("tree").alias("t"), F.col("id").alias("i"))
        rest = leaves.join(taken, F.col("tree").eqNullSafe(F.col("t")) & F.col("id").eqNullSafe(F.col("i")), "left_anti")
        found = found.unionByName(rest.groupBy("tree").agg(F.min(order).alias("b"))
                                  .select("tree", "b.id", F.lit(rank).alias("branch")))
    return found


def format_conversations(branches: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per branch: ``formatted``, and ``loss_spans``, the places (start and
    length in code points) of the texts whose role is ``learn_from``.

    Null roles and texts count as empty.
    """
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    before = Window.partitionBy("tree", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    turns = (branches.select("tree", "branch", "place", head.alias("head"), text.alias("body"),
                             (F.col("role") == learn_from).alias("learn"))
             .withColumn("piece", F.concat("head", "body", F.lit(END)))
             .withColumn("start", F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0))
                         + F.char_length("head"))
             .withColumn("span", F.when(F.col("learn"), F.struct("start", F.char_length("body").alias("length")))))
    listed = F.sort_array(F.collect_list(F.struct("place", "piece", "span")))
    return (turns.groupBy("tree", "branch").agg(listed.alias("turns"))
            .select("tree", "branch", F.array_join("turns.piece", "").alias("formatted"),
                    F.array_compact("turns.span").alias("loss_spans")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with what its text says: ``turns`` (role and text of each turn)
    and ``learned`` (the unescaped texts under the loss mask)."""
    parts = F.split("formatted", r"<\|turn\|>")
    pieces = F.slice(parts, 2, F.size(parts))
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.withColumns({"turns": turns, "learned": learned})


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Turn-by-turn conversations (``conv_id``, ``turn``, ``role``, ``text``) as the
    messages of ``reply_branches``: every row replies to the one before it.

    Rows of one turn follow each other by role and text.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(by_turn).alias("id"),
                                 "role", "text")
            .select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text",
                    F.lit(1.0).alias("score")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation of ``conversations`` its number of turns, digests of its turns
    and of the texts to learn from, and its formatted length.

    All columns are read back from the formatted text: ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role, line feed, text, line feed per turn), ``loss_chars``,
    ``loss_sha256``, ``formatted_chars``.
    """
    read = read_conversations(format_conversations(reply_branches(thread_messages(conversations))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length(learned).cast("long").alias("loss_chars"),
                       F.sha2(learned, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
