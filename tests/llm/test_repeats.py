"""Texts without repeated passages equal those of comparing every window with every other."""

import random
import re

from starling.llm import repeats


def plain_cut(docs, window):
    order = lambda i: 2**63 if i is None else i
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, words in sorted(split, key=lambda d: order(d[0])):
        for j in range(len(words) - window + 1):
            first.setdefault(tuple(words[j:j + window]), order(i))
    rows = []
    for i, words in split:
        gone = {j + o for j in range(len(words) - window + 1) if first[tuple(words[j:j + window])] < order(i) for o in range(window)}
        rows.append((order(i), " ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)))
    return sorted(rows)


def got(spark, docs, window):
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, digest int")
    rows = repeats.without_repeats(df, window).collect()
    return sorted((2**63 if r.doc_id is None else r.doc_id, *r[1:]) for r in rows)


def corpus(rng):
    word = lambda: rng.choice(["the", "The", "été", "x\xa0y", "\x85"] + [f"w{i}" for i in range(300)])
    passages = [[word() for _ in range(rng.randint(10, 70))] for _ in range(8)]
    docs = []
    for i in range(120):
        words = [word() for _ in range(rng.randint(0, 60))]
        for passage in rng.sample(passages, rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = passage
        docs.append((rng.randrange(10**12), rng.choice(" \n\t").join(words)))
    same = "a " * 200
    docs += [(5, same), (6, same + "b"), (7, None), (8, ""), (9, " "), (None, docs[3][1]), (None, docs[3][1]), docs[4], (6, docs[5][1])]
    return docs + [(50 + i, " ".join(passages[0]) + f" end{i}") for i in range(40)]


def test_passages_are_cut(spark, monkeypatch):
    docs = corpus(random.Random(7))
    for window in (20, 3, 1):
        assert got(spark, docs, window) == plain_cut(docs, window)
    monkeypatch.setattr(repeats, "SPANS_AT_ONCE", 1)
    monkeypatch.setattr(repeats, "BYTES_AT_ONCE", 300)
    assert got(spark, docs, 20) == plain_cut(docs, 20)


def test_no_documents(spark):
    assert got(spark, [], 50) == []
    assert got(spark, [(1, None)], 50) == [(1, "", 0, 0)]
