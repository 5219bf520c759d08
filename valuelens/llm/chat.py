"""Reply trees turned into training conversations, and back.

Messages name the message that they answer. Self-joins that double their reach
find every message's place and the score of the branch above it; the best
branches of each tree are then formatted as one conversation each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm.staging import stage

#: Marks around a turn: <|im_start|>role, line feed, text, <|im_end|>, line feed.
START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat formats, as their first character and the rest:
#: <s> </s> [INST] [/INST] <<SYS>> <</SYS>> <|im_start|> <|im_end|> <|endoftext|>
_FIRST, _REST = r"[<\[]", r"(?:/?s>|/?INST\]|/?SYS>>|\|im_start\|>|\|im_end\|>|\|endoftext\|>)"


def escape(text: Column) -> Column:
    """The text with a backslash inside every control string, also where some are there already."""
    return F.regexp_replace(text, rf"({_FIRST})(\\*{_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, rf"({_FIRST})\\(\\*{_REST})", "$1$2")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_chains(turns: DataFrame, conversation: str, turn: str) -> DataFrame:
    """Plain conversations as reply trees: every turn answers the one before it.

    Turns go by ``turn``, null first, then by role and text. Adds ``id``, ``parent`` and ``score``.
    """
    order = Window.partitionBy(conversation).orderBy(
        F.asc_nulls_first(turn), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    place = F.row_number().over(order).cast("long")
    return (turns.select(conversation, "role", "text", place.alias("id"))
            .withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)).withColumn("score", F.lit(0.0)))


def best_branches(messages: DataFrame, branches: int, tree: str) -> DataFrame:
    """The messages of each tree's best root-to-leaf paths: tree, ``branch`` (1 is best), ``place`` and ``id``.

    Branches go by their mean score, ties by the leaf's id.
    """
    links = (messages.groupBy(F.col(tree).alias("tree"), "id")
             .agg(F.min("parent").alias("parent"), F.max(F.coalesce("score", F.lit(0.0))).alias("score")))
    answers = links.select("tree", F.col("parent").alias("id")).where("id is not null").distinct()
    known = links.select("tree", F.col("id").alias("parent"), F.col("id").alias("up"))
    found = stage(links.join(known, ["tree", "parent"], "left").select(
        "tree", "id", "up", F.col("score").alias("total"), F.lit(1).cast("long").alias("length")), "replies")
    # Each pass doubles how far up a message sees; those that see the first message are done.
    done, reach = [found.where("up is null")], []
    climbing, most = found.where("up is not null"), found.count().bit_length()
    while climbing.take(1):
        reach.append(climbing.select("tree", "id", "up"))
        if len(reach) > most:
            raise ValueError("replies form a circle")
        above = reduce(DataFrame.unionAll, [climbing, *done]).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("t"), F.col("length").alias("l"))
        found = stage(climbing.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), F.col("total") + F.col("t"), F.col("length") + F.col("l"))
            .toDF("tree", "id", "up", "total", "length"), "replies")
        done.append(found.where("up is null"))
        climbing = found.where("up is not null")

    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "id")
    leaves = (reduce(DataFrame.unionAll, done).join(answers, ["tree", "id"], "left_anti")
              .withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches))
    path = stage(leaves.select("tree", "branch", "id", F.col("length").alias("place")), "branches")
    for distance, up in reversed([(2 ** k, up) for k, up in enumerate(reach)]):
        further = path.join(up, ["tree", "id"]).select("tree", "branch", F.col("up").alias("id"), F.col("place") - distance)
        path = path.unionAll(stage(further.toDF(*path.columns), "branches"))
    return path.withColumnRenamed("tree", tree)


def format_conversations(messages: DataFrame, branches: int = 1, tree: str = "tree",
                         learn: str = "assistant") -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each reply tree, each as one conversation.

    ``messages`` has the tree's id, ``id`` (unique in its tree), ``parent`` (the ``id``
    answered), ``role``, ``text`` and ``score``. A message whose parent is null or
    missing begins a path; null scores count 0, null roles and texts are empty.
    Repeated rows count once, rows without tree or ``id`` are left out. Replies that
    form a circle raise an error.

    Returns the tree's id, ``branch`` and ``pieces``: texts that joined give the
    formatted conversation, with ``loss`` true for those that a model learns to say
    (texts of the role ``learn``). One conversation must fit into one row.
    """
    messages = stage(messages.where(F.col(tree).isNotNull() & F.col("id").isNotNull())
                     .select(tree, "id", "parent", "role", "text", "score"), "messages")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.array(F.struct(F.concat(F.lit(START), _escape_role(role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                   F.struct(escape(text).alias("text"), (role == learn).alias("loss")),
                   F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    said = messages.select(tree, "id", turn.alias("turn"))
    return (best_branches(messages, branches, tree).join(said, [tree, "id"]).groupBy(tree, "branch")
            .agg(F.array_sort(F.collect_set(F.struct("place", "turn"))).alias("turns"))
            .select(tree, "branch", F.flatten("turns.turn").alias("pieces")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``formatted`` (the whole text), ``turns`` and ``learned``.

    ``turns`` are the roles and texts found between the marks; ``learned`` is all text
    under the loss, behind each other. Both are as they were before formatting.
    """
    whole = F.array_join("pieces.text", "")
    turns = F.transform(F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda x: x != ""), lambda x: F.struct(
        _unescape_role(F.substring_index(F.substr(x, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, "\n") + 1)).alias("text")))
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    return formatted.withColumn("formatted", whole).withColumn("turns", turns).withColumn("learned", learned)
