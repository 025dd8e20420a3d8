"""Chat formatting of reply trees.

Messages that answer one another form trees. Every path from a root to a leaf is
one possible conversation; the best-scored ones of each tree are written out as
training texts with a loss mask over the assistant's words.

Paths are found by self-joins that double their reach each time, so a chain of a
thousand turns takes ten joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import stored

# Control strings of the format. All begin with "<|"; inside roles and texts a
# backslash is put between the two characters, after any that are there already.
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations ``(conv_id, turn, role, text)``, each a reply to the one before.

    Rows with the same turn follow one another by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order))
    parent = F.when(F.col("node") > 1, F.col("node") - 1).alias("parent")
    return rows.select(F.col("conv_id").alias("tree"), "node", parent, "role", "text", F.lit(0.0).alias("score"))


def branch_paths(messages: DataFrame) -> DataFrame:
    """All messages of every root-to-leaf path: tree, leaf, node and height, the distance from the leaf.

    A way up that is longer than its tree leads into a circle and is no path.
    """
    nodes = messages.select("tree", "node", "parent")
    parents = nodes.where("parent is not null").select("tree", F.col("parent").alias("node"))
    leaves = nodes.join(parents, ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    # ``above`` lies ``reach`` steps over ``node``; a parent that is missing ends the path.
    jumps = nodes.join(nodes.select("tree", F.col("node").alias("parent")), ["tree", "parent"])
    jumps = stored(jumps.select("tree", "node", F.col("parent").alias("above")), "jumps-1")
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach <= largest and not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("height") + reach).alias("height")
        )
        paths = stored(paths.unionByName(further), f"paths-{reach}")
        upper = jumps.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        reach *= 2
        jumps = stored(
            jumps.join(upper, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")), f"jumps-{reach}"
        )
    endless = jumps.select("tree", F.col("node").alias("leaf"))
    return paths.join(endless, ["tree", "leaf"], "left_anti")


def formatted_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of every tree of ``messages(tree, node, parent, role, text, score)`` as texts.

    A path ranks by the mean score of its messages, then by length, then by its
    leaf. Returns tree, leaf, rank, formatted and learned: the places
    (start, end) of the assistant's words in formatted, in code points.

    Null roles and texts are empty, a null score is 0, a null tree is a tree like
    any other, and a message whose parent does not exist is a root. ``node`` must be
    unique in its tree. Messages in a circle and their replies belong to no path.
    Other columns are ignored.
    """
    # A structure is equal to another with the same null inside, so joins match it.
    messages = messages.withColumn("tree", F.struct("tree"))
    paths = branch_paths(messages)
    scored = paths.join(messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "node"])
    per_branch = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("turns"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("turns"), "leaf")
    chosen = per_branch.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    text = escaped(F.col("text"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY))
    turn = F.struct(
        (-F.col("height")).alias("at"),
        F.concat(head, text, F.lit(END)).alias("turn"),
        F.length(head).alias("head"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"),
    )
    gathered = (
        paths.join(chosen.select("tree", "leaf", "rank"), ["tree", "leaf"])
        .join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
        .groupBy("tree", "leaf", "rank")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    numbered = gathered.select("tree", "leaf", "rank", F.posexplode("turns").alias("n", "turn"), F.size("turns").alias("size"))
    before = Window.partitionBy("tree", "leaf").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("turn.turn")
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.col("turn.head")
    end = F.coalesce(F.sum(length).over(before), F.lit(0)) + length - len(END)
    placed = numbered.select("tree", "leaf", "rank", "n", "turn", start.alias("start"), end.alias("end"))
    part = F.struct("n", "turn.turn", "turn.learned", "start", "end")
    whole = placed.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(part)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"], t["end"]))
    return whole.select(
        "tree.tree", "leaf", "rank", F.concat_ws("", F.col("turns.turn")).alias("formatted"), spans.alias("learned")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Add to formatted texts the turns (role, text) and the learned text that they hold."""
    parts = F.split("formatted", r"<\|end\|>")
    turns = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda t: F.struct(
            unescaped(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), BODY, 1)).alias("role"),
            unescaped(F.substring_index(t, BODY, -1)).alias("text"),
        ),
    )
    spans = F.transform("learned", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return formatted.withColumns({"turns": turns, "learned_text": F.concat_ws("", spans)})


def formatting_digest(formatted: DataFrame) -> DataFrame:
    """One row for each formatted text with lengths and checksums of what ``read_back`` finds in it."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = F.sha2(F.concat_ws("", said).cast("binary"), 256)
    return read_back(formatted).select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        digest.alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
