"""Toxic passages as maximum-scoring segments of a document's words.

Words score the log-odds of their share of all words in toxic rather than clean documents, under a
Dirichlet prior and lowered by their uncertainty, less a constant that makes ordinary text score below
zero. The constant is small, so that toxic words spread thinly over a text add up. A linear-time scan then finds every maximal segment. Extreme-value statistics turn a segment's score
into the chance that clean text of the same length holds one as high, and a document's score
combines these chances.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import texts_of
from starling.llm.labelled import with_labels

BUCKETS = 1 << 18       # word features are hashed, so that a model has a fixed size
PRIOR = 0.5             # Dirichlet pseudo-count of every feature in either class
DOUBT = 1.5             # standard errors taken off a log-odds
LEAST = 1.0             # log-odds below which a word says nothing
DRIFT = 0.02            # taken off every word's score
SIGNIFICANCE = 0.01     # chance in clean text at which a document scores 0.5
LABELLED_ROWS = 100_000
REMEMBERED_WORDS = 400_000
WORD = re.compile(r"\w+")
COUNTS = ("clean_words", "toxic_words", "clean_documents", "toxic_documents")
PASSAGE = "struct<start:int,stop:int,score:double,chance:double>"


def buckets(word: str) -> tuple[int, int]:
    """The features of a lower-case word: itself and its first four letters, which inflections share."""
    return (zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS,
            zlib.crc32(b"^" + word[:4].encode("utf-8", "replace")) % BUCKETS)


class _Remember(dict):
    """Results of a function of one word; forgets all when full."""

    def __init__(self, f):
        super().__init__()
        self.f = f

    def __missing__(self, word):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = self.f(word)
        return value


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per bucket, 0 or at least LEAST
    decay: float         # chance of a segment scoring s or more starting at a word: exp(-decay * s)


def _class_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature and class, how often it occurs and in how many documents."""
    seen = _Remember(buckets)
    words, documents = np.zeros((2, BUCKETS), np.int64), np.zeros((2, BUCKETS), np.int64)
    for part in parts:
        for text, toxic in zip(texts_of(part.column(0)), part.column(1).to_pylist(), strict=True):
            times = Counter(WORD.findall(text.lower()))
            found = np.array([seen[word] for word in times], np.int64).reshape(-1, 2)
            np.add.at(words[toxic], found, np.fromiter(times.values(), np.int64, len(times))[:, None])
            documents[toxic, np.unique(found)] += 1
    used = np.flatnonzero(words.any(axis=0))
    yield pa.record_batch([pa.array(c) for c in (used, *words[:, used], *documents[:, used])], names=["bucket", *COUNTS])


def learn(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn word scores from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

    A sample of about `labelled_rows` labels is used; other labels and documents without one are
    ignored. Without labels of both kinds no word is toxic. At most BUCKETS rows reach the driver.
    """
    rows = with_labels(docs.select("doc_id", "text"), labels, "toxic", labelled_rows)
    table = (rows.select("text", "toxic")
             .mapInArrow(_class_counts, ", ".join(["bucket long", *(f"{c} long" for c in COUNTS)]))
             .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in COUNTS)).toArrow())
    counts = np.full((len(COUNTS), BUCKETS), PRIOR)
    used = table["bucket"].to_numpy()
    for k, name in enumerate(COUNTS):
        counts[k, used] += table[name].to_numpy()
    clean, toxic, clean_documents, toxic_documents = counts
    log_odds = np.log(toxic / (toxic.sum() - toxic)) - np.log(clean / (clean.sum() - clean))
    # One document may repeat a word many times, so certainty comes from the number of documents.
    weights = log_odds - DOUBT * np.sqrt(1 / toxic_documents + 1 / clean_documents)
    weights[weights < LEAST] = 0
    if toxic.sum() <= PRIOR * BUCKETS or clean.sum() <= PRIOR * BUCKETS:
        weights[:] = 0
    return ToxicityModel(weights.astype(np.float32), _decay(clean / clean.sum(), weights - DRIFT))


def _decay(share: np.ndarray, score: np.ndarray) -> float:
    """The positive root x of sum(share * exp(x * score)) = 1, the decay of segment scores in clean text."""
    if score.max() <= 0:
        return 1.0
    low, high = 0.0, 1.0
    mean = lambda x: float((share * np.exp(np.minimum(x * score, 700))).sum())
    while mean(high) < 1:
        high *= 2
    if share @ score >= 0:
        return 1e-3
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return max(low, 1e-3)


def maximal_segments(places: Sequence[int], scores: Sequence[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score), by the scan of Ruzzo and Tompa (1999).

    `places` are the positions of words with a positive score; every word between them scores -drift.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        before = total - drift * (place - last - 1)
        total, last = before + score, place
        first, left = place, before
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, left, total))
    return [(a, b, after - before) for a, b, before, after in found]


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and the significant toxic passages in it.

    Passages are character ranges with their score and their chance in clean text of that length. The
    n-th occurrence of a word in a text adds 1/n of its score, since clean texts repeat themselves too.
    Null, empty and wordless texts have no passage and the lowest score. Rows that repeat are scored
    each; other columns of `docs` are ignored.
    """
    weights, decay = model.weights, model.decay

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_of = _Remember(lambda word: float(max(weights[b] for b in buckets(word))))
        for part in parts:
            scores, passages = [], []
            for text in texts_of(part.column(1)):
                words = WORD.findall(text.lower())
                weight = np.fromiter(map(weight_of.__getitem__, words), np.float64, len(words))
                places, times = np.flatnonzero(weight > DRIFT), Counter()
                for place in places:
                    times[words[place]] += 1
                    weight[place] /= times[words[place]]
                places = places[weight[places] > DRIFT]
                evidence, found = 0.0, []
                if len(places):
                    spans = [m.span() for m in WORD.finditer(text)]
                    spans = spans if len(spans) == len(words) else [m.span() for m in WORD.finditer(text.lower())]
                    for first, last, s in maximal_segments(places, weight[places] - DRIFT, DRIFT):
                        surplus = decay * s - math.log(len(words))
                        if surplus > 0:
                            evidence += surplus
                            found.append({"start": spans[first][0], "stop": spans[last][1], "score": s,
                                          "chance": math.exp(-surplus)})
                scores.append(SIGNIFICANCE / (SIGNIFICANCE + math.exp(-evidence)))
                passages.append(found)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64()),
                                       ("chance", pa.float64())]))
            yield pa.record_batch([part.column(0), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                                  names=["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, passages array<{PASSAGE}>")
