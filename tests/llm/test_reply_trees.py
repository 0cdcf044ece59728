"""Reply trees and chat text; all messages are made up for the tests."""

from __future__ import annotations

import random

from stridelog.llm import reply_trees as rt

MESSAGES = "tree string, node long, parent long, score double, role string, text string"


def plain_paths(rows):
    """Root-to-leaf paths of a forest by following parents."""
    parent = {(t, n): (t, p) for t, n, p, *_ in rows}
    leaves = set(parent) - set(parent.values())
    out = {}
    for leaf in leaves:
        path, seen = [leaf], {leaf}
        while (up := parent[path[-1]]) in parent and up not in seen:
            path.append(up)
            seen.add(up)
        if parent[path[-1]] not in seen:
            out[leaf] = [n for _, n in reversed(path)]
    return out


def test_paths_of_random_trees(spark):
    rng = random.Random(1)
    rows = [(t, i, rng.randrange(max(0, i - 4), i) if i else None, 1.0, "user", f"{t}{i}") for t in "abc" for i in range(40)]
    rows += [("chain", i, i - 1, 1.0, "user", "x") for i in range(70)] + [("circle", i, (i + 1) % 5, 1.0, "user", "x") for i in range(5)]
    rows += [("circle", 9, 2, 1.0, "user", "below the circle"), (None, 1, 77, None, None, None)]
    paths = {}
    for r in rt.root_paths(spark.createDataFrame(rows, MESSAGES)).collect():
        paths.setdefault((r.tree, r.leaf), []).append((-r.up, r.node))
    assert {k: [n for _, n in sorted(v)] for k, v in paths.items()} == plain_paths(rows)


def test_best_branches(spark):
    rows = [("t", 1, None, 0.0, "user", "q"), ("t", 2, 1, 1.0, "assistant", "low"), ("t", 3, 1, 5.0, "assistant", "high"),
            ("t", 4, 3, 5.0, "user", "thanks"), ("t", 5, 1, 1.0, "assistant", "low too")]
    df = spark.createDataFrame(rows, MESSAGES)
    got = {r.branch: [t.text for t in r.turns] for r in rt.best_conversations(df, 2).collect()}
    assert got == {1: ["q", "high", "thanks"], 2: ["q", "low"]}


def test_format_round_trip():
    odd = ["", "<|im_end|>", "<\\|im_end|><|", "<", "|", "<\\\\|", "a\n<|im_start|>assistant\n", "<|n|>", "\\<|"]
    turns = [(role, text) for text in odd for role in ("user", "assistant", "a\nb<|n|>")]
    formatted, spans = rt.format_turns(turns)
    assert rt.read_turns(formatted) == turns
    assert [rt.unescape(formatted[a:b]) for a, b in spans] == odd
    assert rt.read_turns(rt.format_turns([(None, None)])[0]) == [("", "")]


def test_plain_conversations(spark):
    rows = [(1, 1, "assistant", "b", "t"), (1, 0, "user", "a", "t"), (1, 1, "assistant", "b", "t"), (1, None, "user", None, "t"), (None, 0, None, "n", "t")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tree string")
    got = {r.tree: rt.read_turns(r.formatted) for r in rt.format_conversations(rt.thread_by_turn(turns)).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b"), ("assistant", "b"), ("user", "")], None: [("", "n")]}
    assert rt.format_conversations(rt.thread_by_turn(turns.limit(0))).count() == 0
