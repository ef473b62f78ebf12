"""Toxicity and quality are judged on documents whose labels were not learned from."""

import random

from pyspark.sql import functions as F

from starling.llm import labelled, quality, toxicity
from starling.session import store


def test_maximal_segments_equal_a_recursive_definition():
    def plain(scores, low, high):
        """The best segment, then those to its left and right (shortest and leftmost among equals)."""
        best = None
        for a in range(low, high):
            for b in range(a + 1, high + 1):
                s = sum(scores[a:b])
                if s > 0 and (best is None or s > best[0]):
                    best = (s, a, b)
        return plain(scores, low, best[1]) + [(best[1], best[2] - 1, best[0])] + plain(scores, best[2], high) if best else []

    rng = random.Random(1)
    for _ in range(300):
        # Irregular positive scores leave no ties.
        scores = [rng.choice([-1.0, -1.0, rng.random() * 4]) for _ in range(rng.randint(0, 14))]
        places = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.maximal_segments(places, [scores[i] for i in places], 1.0)
        assert [(a, b, round(s, 6)) for a, b, s in got] == [(a, b, round(s, 6)) for a, b, s in plain(scores, 0, len(scores))]


def _rates(scored, labels, label, predicted):
    rows = scored.join(labels, "doc_id").where(labelled.held_out() & F.col(label).isNotNull()).select(label, predicted).collect()
    of = lambda value: [bool(r[1]) == bool(value) for r in rows if r[0] == value]
    return tuple(sum(of(v)) / len(of(v)) for v in (0, 1))


def test_toxic_documents_are_found(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, toxicity.learn(docs, labels.where(~labelled.held_out())))
    scored = store(scored.withColumn("bad", F.col("score") >= 0.5), "scored")
    for some in ("lang = 'en'", "lang <> 'en'"):
        clean, toxic = _rates(scored.join(docs.where(some).select("doc_id"), "doc_id"), labels, "toxic", "bad")
        assert clean > 0.99 and toxic > 0.9, (some, clean, toxic)
    r = scored.where("score > 0.9").join(docs.select("doc_id", "text"), "doc_id").first()
    assert all(0 <= p.start < p.stop <= len(r.text) for p in r.passages)


def test_poor_documents_are_found(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels.where(~labelled.held_out()))
    poor, good = _rates(scored, labels, "quality", "good")
    assert good > 0.99 and poor > 0.9, (poor, good)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0), (2, "", "s", "en", 0), (3, "x" * 100_000, None, "de", 0), (3, "a b", "s", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, toxic int")
    labels = spark.createDataFrame([(1, 1, None), (2, None, 1)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.where("false")):
        scores = toxicity.score_documents(docs, toxicity.learn(docs.drop("toxic"), some)).collect()
        assert len(scores) == 4 and all(0 <= r.score < 0.5 for r in scores)
        assert [r.score for r in quality.score_quality(docs, some).collect()] == [1.0] * 4
    none = docs.where("false")
    assert toxicity.score_documents(none, toxicity.learn(none, labels)).count() == 0
    assert quality.score_quality(none, labels).count() == 0
