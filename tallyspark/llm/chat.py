"""Reply trees to training conversations, with DataFrame operations only.

Messages form trees: each names the message that it answers.  Self-joins
enumerate every path from a root to a leaf, the paths of a tree are ranked by
score, and each chosen path becomes one text with marked turns.  Inside texts,
anything that looks like a control string gets a backslash, which reading
takes off again, so a message can't end its own turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: What may follow the first character of a control string, of this template and of other common ones.
CONTROL = r"(?=\|im_start\||\|im_end\||/?s>|/?INST\]|<SYS>>|</SYS>>|\|endoftext\|)"


def escaped(text: Column) -> Column:
    """``text`` with a backslash after the first character of each control string; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def leaf_paths(messages: DataFrame) -> DataFrame:
    """(leaf, node, up): all messages on the path of each leaf; ``up`` counts the steps from the leaf.

    ``messages`` has ``node`` (unique) and ``parent`` (null at a root).  Round
    k joins the paths with the ancestors 2^k steps up, so the number of joins
    grows with the logarithm of the deepest tree.  A parent that doesn't exist
    makes its child a root.  Messages that answer each other in a circle have
    no leaf and give no path.
    """
    nodes = messages.select("node", "parent")
    known = nodes.select(F.col("node").alias("parent"))
    jumps = stored(nodes.join(known, "parent").select("node", F.col("parent").alias("above")), "replies")
    leaves = nodes.join(jumps.select(F.col("above").alias("node")), "node", "left_anti")
    paths = stored(leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")), "paths")
    step, most = 1, nodes.count()
    while step <= most and not jumps.isEmpty():
        higher = paths.join(jumps, "node").select("leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up"))
        paths = stored(paths.unionByName(higher), "paths")
        next_jump = jumps.select(F.col("node").alias("above"), F.col("above").alias("top"))
        jumps = stored(jumps.join(next_jump, "above").select("node", F.col("top").alias("above")), "replies")
        step *= 2
    return paths


def format_reply_trees(messages: DataFrame, paths_per_tree: int | None = None) -> DataFrame:
    """One row per chosen path: tree, path_rank, score, n_turns, formatted, loss_spans.

    ``messages`` has tree, node, parent, role, text and score.  Paths of a tree
    rank by the mean score of their messages (a null score is 0), then by leaf;
    ``paths_per_tree`` keeps the best ones, null all.  ``loss_spans`` holds
    (start, end) in code points of each assistant text within ``formatted``.  A
    null role or text is empty; line ends in a role become spaces.
    """
    paths = leaf_paths(messages)
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ")
    turns = messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"), role.alias("role"),
                            escaped(F.col("text")).alias("text"))
    head = F.concat(F.lit(OPEN), "role", F.lit("\n"))
    turns = turns.select("tree", "node", "score", (F.col("role") == "assistant").alias("learnt"),
                         F.length(head).alias("before"), F.length("text").alias("size"),
                         F.concat(head, "text", F.lit(CLOSE + "\n")).alias("piece"))
    tail = len(CLOSE) + 1
    rank = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = paths.join(turns.select("tree", "node", "score"), "node").groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    chosen = chosen.withColumn("path_rank", F.row_number().over(rank))
    if paths_per_tree is not None:
        chosen = chosen.where(F.col("path_rank") <= paths_per_tree)
    placed = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + t["before"] + t["size"] + tail).alias("at"),
            F.when(t["learnt"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + t["before"]).alias("start"), (acc["at"] + t["before"] + t["size"]).alias("end")))))
            .otherwise(acc["spans"]).alias("spans")))
    joined = (paths.join(turns.drop("score", "tree"), "node")
              .groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct(
                  (-F.col("up")).alias("order"), "learnt", "before", "size", "piece"))).alias("turns")))
    return (chosen.join(joined, "leaf")
            .select("tree", "path_rank", "score", F.size("turns").alias("n_turns"),
                    F.array_join("turns.piece", "").alias("formatted"), placed["spans"].alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        F.substring_index(F.substring(p, len(OPEN) + 1, 1 << 30), "\n", 1).alias("role"),
        unescaped(F.regexp_replace(p, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped, parts joined in order."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Turns without a number come first; equal numbers go by role and text, so
    repeated rows stay and follow each other.  Rows without ``conv_id`` form one tree.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = lambda n: F.struct("conv_id", n.alias("n"))
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    return numbered.select(F.struct("conv_id").alias("tree"), node(F.col("n")).alias("node"),
                           F.when(F.col("n") > 1, node(F.col("n") - 1)).alias("parent"),
                           "role", "text", F.lit(0.0).alias("score"))
