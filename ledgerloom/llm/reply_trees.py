"""Chat formatting of reply trees.

A tree holds messages that answer one another; each path from its root to a
leaf is one conversation.  Paths are enumerated with self-joins that double
their reach each time: after k joins every leaf is linked to its nearest 2^k
ancestors, so a thread of a thousand messages takes ten joins, and no step
holds more rows than the finished paths have messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

# A turn is <|role|>, a line break, the text and the end mark.  Texts hold none of
# these, nor the marks of other templates, because their first characters are replaced.
END = "<|end|>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    """The text without the characters that begin a control string."""
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def escape_role(role: Column) -> Column:
    """The role, so that neither its end nor the end mark of a turn can be read in it."""
    safe = F.replace(escape(role), F.lit("|"), F.lit("&#124;"))
    return F.when(role == "end", "&#101;nd").otherwise(safe)


def unescape_role(role: Column) -> Column:
    """The role that :func:`escape_role` was given."""
    return F.when(role == "&#101;nd", "end").otherwise(unescape(F.replace(role, F.lit("&#124;"), F.lit("|"))))


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def _ancestors(links: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ... the ancestor 2^k steps above each message that has one.

    Ends when no message has an ancestor that far up, or when more steps were
    taken than there are messages, which only happens in circles of replies.
    """
    checkpoint_root(links.sparkSession)
    reach = [links.checkpoint()]
    messages = reach[0].count()
    while not reach[-1].isEmpty() and 1 << len(reach) <= 2 * messages:
        step = reach[-1]
        onward = step.select(F.col("tree").alias("_t"), F.col("node").alias("_n"), F.col("up").alias("_u"))
        reach.append(step.join(onward, _same("tree", "_t") & (F.col("up") == F.col("_n")))
                     .select("tree", "node", F.col("_u").alias("up")).checkpoint())
    return reach


def enumerate_paths(messages: DataFrame) -> DataFrame:
    """Every message of every path from a root to a leaf: tree, leaf, node and height above the leaf.

    ``messages`` has tree, node and parent; a message whose parent is null or
    not in the tree is a root.  Messages without a node id, and replies that
    lead into a circle instead of to a root, are on no path.  Repeated rows
    count once.
    """
    nodes = messages.where("node IS NOT NULL").select("tree", "node", "parent").distinct()
    known = nodes.select(F.col("tree").alias("_t"), F.col("node").alias("_n")).distinct()
    links = nodes.join(known, _same("tree", "_t") & (F.col("parent") == F.col("_n"))).select(
        "tree", "node", F.col("parent").alias("up"))
    reach = _ancestors(links)
    answered = links.select(F.col("tree").alias("_t"), F.col("up").alias("_n")).distinct()
    leaves = nodes.select("tree", "node").distinct().join(
        answered, _same("tree", "_t") & (F.col("node") == F.col("_n")), "left_anti")
    endless = reach.pop().select(F.col("tree").alias("_t"), F.col("node").alias("_n")).distinct()
    leaves = leaves.join(endless, _same("tree", "_t") & (F.col("node") == F.col("_n")), "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    for k, step in enumerate(reach):
        up = step.select(F.col("tree").alias("_t"), F.col("node").alias("_n"), "up")
        higher = paths.join(up, _same("tree", "_t") & (F.col("node") == F.col("_n"))).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("height") + (1 << k)).alias("height"))
        paths = paths.unionByName(higher).checkpoint()
    return paths


def format_trees(messages: DataFrame, branches: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen path of each reply tree.

    ``messages`` has tree, node, parent, role, text and score.  The paths of a
    tree are ranked by the mean score of their messages, ties by leaf, and the
    first ``branches`` are kept (all by default).  Returns tree, leaf,
    branch_rank, score, n_turns, formatted, and loss_spans: the start (from 1)
    and length, in characters, of each text of role ``learn_from`` in
    ``formatted``.  Null roles and texts are empty and null scores are 0; an
    empty table gives an empty result.
    """
    turn = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    content = messages.where("node IS NOT NULL").groupBy(F.col("tree").alias("_t"), F.col("node").alias("_n")).agg(
        F.min(turn).alias("turn"), F.max(F.coalesce("score", F.lit(0.0))).alias("_score"))
    turns = (enumerate_paths(messages)
             .join(content, _same("tree", "_t") & (F.col("node") == F.col("_n")))
             .groupBy("tree", "leaf")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("place"), "turn.role", "turn.text")))
                  .alias("turns"), F.avg("_score").alias("score")))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    turns = turns.withColumn("branch_rank", F.row_number().over(best))
    if branches is not None:
        turns = turns.where(F.col("branch_rank") <= branches)
    head = lambda t: F.concat(F.lit("<|"), escape_role(t.role), F.lit("|>\n"))
    parts = turns.withColumn("parts", F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), escape(t.text).alias("body"), (t.role == learn_from).alias("learn"))))
    # Walk over the turns with the number of characters so far, keeping the spans to learn from.
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,length:int>>)").alias("spans"))

    def walk(state: Column, part: Column) -> Column:
        begin = state.at + F.length(part.head)
        span = F.struct((begin + 1).alias("start"), F.length(part.body).alias("length"))
        return F.struct((begin + F.length(part.body) + len(END)).alias("at"),
                        F.when(part.learn, F.array_append(state.spans, span)).otherwise(state.spans).alias("spans"))

    return parts.select(
        "tree", "leaf", "branch_rank", "score", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", start, walk, lambda s: s.spans).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    pieces = F.split(formatted, r"<\|end\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape_role(F.regexp_extract(p, r"^<\|([^<]*?)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"^<\|[^<]*?\|>\n", "")).alias("text")))


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, without escapes."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s.start, s.length)))
