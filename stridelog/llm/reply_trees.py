"""Conversations from reply trees, formatted as chat text with a loss mask.

Messages name the message they reply to.  Repeated self-joins build tables that
jump 1, 2, 4, ... replies up; from every leaf these tables reach each ancestor
exactly once, so a thread of n replies takes about 2 log n joins and no more
rows than its paths hold.  Branches of a tree are ranked by score, and each
chosen path becomes one conversation.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ..session import stage

START, END = "<|im_start|>", "<|im_end|>"
NEWLINE = "<|n|>"  # stands for a line break in a role, whose end is a line break
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def thread_by_turn(turns: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Turns of plain conversations as messages (tree, node, parent, score,
    role, text), each a reply to the turn before it.  Null turns come last;
    equal turns follow each other by role and text."""
    order = Window.partitionBy(tree).orderBy(F.col(turn).asc_nulls_last(), "role", "text")
    return turns.select(F.col(tree).alias("tree"), F.row_number().over(order).alias("node"), "role", "text").select(
        "tree", "node", (F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def _up(paths: DataFrame, jumps: DataFrame) -> DataFrame:
    """``paths`` with its ``node`` replaced by the node that ``jumps`` leads to."""
    steps = jumps.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("above"))
    return paths.join(steps, paths.tree.eqNullSafe(steps.t) & (paths.node == steps.n)).drop("t", "n")


def root_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up) for every message on every path from a root to a
    leaf; ``up`` counts the replies between it and the leaf.

    Messages without a parent in the table are roots.  Messages whose parents
    run in a circle have no root and are on no path."""
    nodes = stage(messages.select("tree", "node", "parent"))
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n")).distinct()
    replies = stage(nodes.join(known, nodes.tree.eqNullSafe(known.t) & (nodes.parent == known.n)).select(
        "tree", "node", F.col("parent").alias("above")))
    jumps, left, before = [], replies.count(), -1
    step = replies
    while left and left != before:
        jumps.append(step)
        step = stage(_up(step.select("tree", F.col("node").alias("from"), F.col("above").alias("node")), step)
                     .select("tree", F.col("from").alias("node"), "above"))
        before, left = left, step.count()
    parents = replies.select(F.col("tree").alias("t"), F.col("above").alias("n"))
    paths = nodes.join(parents, nodes.tree.eqNullSafe(parents.t) & (nodes.node == parents.n), "left_anti")
    if left:
        circle = step.select(F.col("tree").alias("t"), F.col("node").alias("n"))
        paths = paths.join(circle, paths.tree.eqNullSafe(circle.t) & (paths.node == circle.n), "left_anti")
    paths = paths.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    for k, jump in reversed(list(enumerate(jumps))):
        paths = stage(paths.unionByName(_up(paths, jump).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("up") + 2 ** k).alias("up"))))
    return paths


def best_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """(tree, leaf, branch, score, turns) for the ``best`` branches of each tree
    by mean message score, then length, then leaf; turns lists (role, text)
    from the root on.  A node id must occur once in its tree."""
    paths = root_paths(messages)
    on = lambda m: paths.tree.eqNullSafe(m.t) & (paths.node == m.n)
    scores = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"), "score")
    order = Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), F.desc("length"), "leaf")
    chosen = stage(paths.join(scores, on(scores)).groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"), F.count(F.lit(1)).alias("length"))
        .withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= best))
    texts = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text")
    kept = chosen.select(F.col("tree").alias("kt"), F.col("leaf").alias("kl"), "branch", "score")
    return (paths.join(kept, paths.tree.eqNullSafe(kept.kt) & (paths.leaf == kept.kl)).join(texts, on(texts))
            .groupBy("tree", "leaf", "branch", "score")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))))


def escape(text: str) -> str:
    """Text in which no control string can start: ``<|`` becomes ``<\\|``, and so on."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """Chat text of (role, text) turns and the spans of it that are trained on:
    the assistant's texts.  Null roles and texts are empty."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role or '').replace('\n', NEWLINE)}\n"
        body = escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were before formatting."""
    out = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        out.append((unescape(role.replace(NEWLINE, "\n")), unescape(text[:text.index(END)])))
    return out


def chat_texts(turns: pd.Series) -> pd.DataFrame:
    """Formatted text and loss spans (code points, end exclusive) of each list of turns."""
    done = [format_turns([(t["role"], t["text"]) for t in one]) for one in turns]
    return pd.DataFrame({"formatted": [f for f, _ in done],
                         "loss_spans": [[{"start": a, "end": b} for a, b in s] for _, s in done]})


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """(tree, branch, formatted, loss_spans) for the best branches of each reply tree."""
    chat = F.pandas_udf(chat_texts, "formatted string, loss_spans array<struct<start: int, end: int>>")
    return best_conversations(messages, best).withColumn("chat", chat("turns")).select(
        "tree", "branch", "chat.formatted", "chat.loss_spans")
