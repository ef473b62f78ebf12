"""Benchmark passages are found with their edits, and nothing else is."""

import random

import numpy as np

from starling.llm import decontaminate


def edit(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1:]
    return text


def test_planted_passages(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SEGMENT_CHARS", 3000)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioubcdfgklmnprst") for _ in range(rng.randint(2, 9)))
    words = [word() for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, prose(rng.randint(12, 60))) for i in range(30)] + [(90, None), (91, ""), (92, "short")]
    docs, planted = [(900, None), (901, ""), (902, "short")], {}
    for k in range(120):
        i, passage = items[k % 30]
        edits = rng.randint(0, int(0.08 * len(passage)))
        before, after = prose(rng.choice([0, 3, 900, 5000])), prose(rng.choice([0, 50]))
        text = edit(rng, passage, edits).upper().replace(" ", ",  ", 3)
        docs += [(k, f"{before}. {text}!\n{after}"), (1000 + k, prose(rng.choice([5, 100, 2000])))]
        planted[k] = (i, len(before) + 2, len(before) + 2 + len(text), edits)
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(frame, benchmark).collect()}
    assert set(found) == set(planted)
    for k, (i, start, stop, edits) in planted.items():
        r = found[k]
        assert r.item_id == i and r.edits <= edits + 1 and abs(r.start - start) <= 12 and abs(r.stop - stop) <= 12


def test_alignment_equals_full_edit_distance():
    rng = np.random.default_rng(8)
    for _ in range(150):
        item = rng.integers(0, 3, rng.integers(3, 12)).astype(np.uint32)
        text = rng.integers(0, 3, rng.integers(3, 25)).astype(np.uint32)
        row = np.zeros(len(text) + 1, int)
        for i, c in enumerate(item):
            new = [i + 1]
            for j, t in enumerate(text):
                new.append(min(row[j] + (c != t), row[j + 1] + 1, new[-1] + 1))
            row = np.array(new)
        got = decontaminate.align(item, text, -len(item), len(item) + len(text) + 1, len(item) - 1)
        assert (got[2] if got else len(item)) == min(row.min(), len(item))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a passage of some length that is long enough")], "item_id long, text string")
    some = spark.createDataFrame([(1, "a passage of some length that is long enough")], "doc_id long, text string")
    assert decontaminate.find_passages(none, items).count() == 0
    assert decontaminate.find_passages(some, items.where("false")).count() == 0
    assert [tuple(r) for r in decontaminate.find_passages(some.union(some), items).collect()] == [(1, 1, 0, 44, 0)] * 2
