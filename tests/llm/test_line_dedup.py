"""Removal of repeated passages in made-up documents."""

from __future__ import annotations

import random

from stridelog.llm.line_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, hash string, first int"


def line(rng, n=6):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def cleaned(spark, rows):
    df = spark.createDataFrame([(i, t, "h", 1) for i, t in rows], SCHEMA)
    out = remove_repeated_passages(df)
    assert out.columns == df.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_shifted_passage_goes_and_unique_lines_stay(spark):
    rng = random.Random(4)
    passage = [line(rng) for _ in range(30)]
    rows, own = [], {}
    for i in range(8):
        before, after = [[line(rng) for _ in range(rng.randint(1, 9))] for _ in range(2)]
        own[i] = before + after
        rows.append((i, "\n".join(before + passage + after)))
    got = dict(cleaned(spark, rows))
    assert got[0] == rows[0][1]
    for i in range(1, 8):
        left = got[i].split("\n")
        assert [x for x in left if x not in passage] == own[i]
        assert len([x for x in left if x in passage]) <= 12
        assert len({x for x in left if x in passage}) < len(passage) / 2


def test_long_line_is_a_passage_and_short_lines_are_not(spark):
    rng = random.Random(5)
    long_line, short = line(rng, 50), line(rng, 4)
    texts = ["\n".join([line(rng), short, line(rng), long_line, line(rng)]) for _ in range(4)]
    got = dict(cleaned(spark, enumerate(texts)))
    assert got == {i: t if i == 0 else t.replace(long_line + "\n", "") for i, t in enumerate(texts)}


def without_earlier_runs(texts):
    """Every run of lines compared with every earlier one, document by document."""
    places, runs = {}, []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = tuple(lines[first:last + 1])
                if sum(len(x.split()) for x in run) >= 50 or sum(map(len, run)) >= 200:
                    places.setdefault(run, (i, last))
                    runs.append((i, first, last, run))
    gone = {(i, k) for i, first, last, run in runs if places[run] < (i, first) for k in range(first, last + 1)}
    return ["\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in enumerate(texts)]


def test_every_repeated_run_of_enough_lines_goes_completely(spark):
    rng = random.Random(7)
    pool = [line(rng, n) for n in (1, 2, 5, 9, 12, 20, 30, 45)] + ["a " * 30 + "a", "b " * 20 + "b"]
    passages = [[rng.choice(pool) if rng.random() < 0.3 else line(rng, rng.randint(1, 12)) for _ in range(rng.randint(2, 12))] for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [line(rng, rng.randint(1, 40))] for _ in range(rng.randint(1, 5))]
        texts.append("\n".join(x for part in parts for x in part))
    texts += ["\n".join(pool[:3] * 20), "\n".join(["x", line(rng, 40), "y"])] + texts[:5]
    assert dict(cleaned(spark, enumerate(texts))) == dict(enumerate(without_earlier_runs(texts)))


def test_copies_go_with_their_blank_lines(spark):
    rng = random.Random(8)
    text = "\n\n".join(["Short 1"] + [line(rng, 45), "Short 2", line(rng, 50), "end"])
    got = dict(cleaned(spark, [(1, text), (2, text), (3, text + "\n\n\n"), (4, "own\n\n" + text + "\n \nown")]))
    assert got == {1: text, 2: "", 3: "", 4: "own\n\nown"}


def test_passages_of_few_short_lines_go_wherever_they_stand(spark):
    rng = random.Random(9)
    rows, own = [], {}
    for k in range(60):
        passage = [line(rng, 11) for _ in range(5 + k % 6)]
        for i in (2 * k, 2 * k + 1):
            before, after = [[line(rng, 8) for _ in range(rng.randint(3, 9))] for _ in range(2)]
            rows.append((i, "\n".join(before + passage + after)))
            own[i] = "\n".join(before + after) if i % 2 else rows[-1][1]
    assert dict(cleaned(spark, rows)) == own


def test_odd_rows(spark):
    rng = random.Random(6)
    text = "\n".join(line(rng) for _ in range(20))
    rows = [(3, text), (1, text), (1, text), (4, None), (5, ""), (6, "\n\n\n"), (None, text + "\nmore"), (7, "x" * 300000)]
    got = cleaned(spark, rows)
    assert len(got) == len(rows) and (4, None) in got and (5, "") in got and (7, "x" * 300000) in got
    kept = [t for _, t in got if t and text.split("\n")[10] in t]
    assert len(kept) == 1 and kept[0].startswith(text)
    assert spark.createDataFrame([], SCHEMA).transform(remove_repeated_passages).count() == 0


def test_rows_without_an_id_and_rows_sharing_one_are_told_apart(spark):
    rng = random.Random(10)
    passage, own = "\n".join(line(rng, 12) for _ in range(8)), [line(rng, 3) for _ in range(4)]
    rows = [(None, f"{own[0]}\n{passage}"), (None, f"{own[1]}\n{passage}"), (5, f"{own[2]}\n{passage}"), (5, f"{passage}\n{own[3]}")]
    left = [t for _, t in cleaned(spark, rows)]
    assert sum(passage in t for t in left) == 1
    assert all(sum(o in t.split("\n") for t in left) == 1 for o in own)


def test_columns_named_like_inner_ones_stay(spark):
    rng = random.Random(11)
    text = "\n".join(line(rng, 12) for _ in range(8))
    names = ["doc_id", "of", "repeats", "doc", "text", "first", "digest", "_of", "_repeats"]
    out = remove_repeated_passages(spark.createDataFrame([(i, 1, 2, 3, text, 4, 5, 6, 7) for i in (1, 2)], names))
    assert out.columns == names
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, 2, 3, text, 4, 5, 6, 7), (2, 1, 2, 3, "", 4, 5, 6, 7)]
