"""Document quality by co-training a text classifier and a page-metadata classifier.

Each document has two descriptions: which words it uses and how, and what is known of the page that
carries it (source, language, length, layout and mix of characters). A logistic model is fitted to
each. In every round either model labels all documents it is sure about for the other; tasks only return
sums over their documents, from which the other model takes its next steps. At the end both are calibrated on labels that took no part in fitting, and their odds are combined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import texts_of
from starling.llm.labelled import held_out, with_labels
from starling.session import store

ROUNDS = 3
CONFIDENT = 0.95
LABELLED_ROWS = 20_000
STEPS = 6  # Newton steps in a round, from weights of zero; each reads all descriptions once
HASHED_WORDS = 96  # words are hashed into so many columns
NAMES = 16  # sources and languages are hashed into so many columns each
WORD_COLUMNS, PAGE_COLUMNS = 7 + HASHED_WORDS, 7 + 2 * NAMES
_CLASSES = np.zeros((256, 4))
_CLASSES[ord("A"):ord("Z") + 1, 0] = 1
_CLASSES[ord("0"):ord("9") + 1, 1] = 1
_CLASSES[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"], 2] = 1
_CLASSES[[ord(c) for c in "!\"'(),-.:;?"], 3] = 1


def word_view(text: str) -> list[float]:
    """How words are used (variety, immediate repeats, length), and how often which ones, by hash."""
    words = text.split()
    n = len(words) or 1
    different = Counter(words)
    hashed = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % HASHED_WORDS for w in different],
                         list(different.values()), HASHED_WORDS)
    repeats = sum(map(str.__eq__, words, words[1:]))
    short = sum(len(w) for w in different) / (len(different) or 1)
    return [len(different) / n, np.log1p(len(different)) / np.log1p(n), repeats / n, float(repeats > n / 20),
            len(text) / n / 10, short / 10, float(not words), *np.sqrt(hashed / n)]


def page_view(text: str, source: str | None, lang: str | None) -> list[float]:
    """What is known of the page: length, lines, mix of characters, source and language."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    n = len(raw) or 1
    lines = text.count("\n") + 1
    names = np.zeros(2 * NAMES)
    for k, name in enumerate((source, lang)):
        names[k * NAMES + zlib.crc32((name or "").encode("utf-8", "replace")) % NAMES] = 1
    return [np.log1p(n) / 10, np.log1p(lines), np.log1p(n / lines) / 10,
            *np.sqrt(np.bincount(raw, minlength=256) @ _CLASSES / n), *names]


def describe(docs: DataFrame, *also: str) -> DataFrame:
    """doc_id with both descriptions of each document (text, source, lang), and the columns `also`; nulls count as empty."""
    def views(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            about = zip(texts_of(part.column(1)), part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)
            rows = [(word_view(text), page_view(text, source, lang)) for text, source, lang in about]
            yield pa.record_batch([part.column(0), *(pa.array([r[k] for r in rows], pa.list_(pa.float32()))
                                                     for k in (0, 1)), *part.columns[4:]],
                                  names=["doc_id", "words", "page", *also])

    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *also)]
    return docs.select("doc_id", "text", "source", "lang", *also).mapInArrow(
        views, ", ".join([kinds[0], "words array<float>", "page array<float>", *kinds[1:]]))


@dataclass
class Logistic:
    """A logistic model over standardised columns."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last is the constant

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        """Newton's method on the penalised likelihood."""
        model = cls(x.mean(axis=0), x.std(axis=0) + 1e-6, np.zeros(x.shape[1] + 1))
        for _ in range(25):
            before = model.weights
            model = model.step(model.sums(x, y))
            if np.abs(model.weights - before).max() < 1e-6:
                break
        return model

    def _columns(self, x: np.ndarray) -> np.ndarray:
        return np.c_[np.clip((x - self.centre) / self.scale, -8, 8), np.ones(len(x))]

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Curvature and slope of the likelihood over these rows, side by side; sums of parts add up."""
        z = self._columns(x)
        p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
        return np.c_[(z.T * (p * (1 - p))) @ z, z.T @ (y - p)]

    def step(self, sums: np.ndarray, penalty: float = 1.0) -> Logistic:
        """The model after one Newton step; two smoothing rows keep a lone class finite."""
        ridge = np.r_[np.full(len(self.weights) - 1, penalty), 1e-6]
        p = 1 / (1 + np.exp(-np.clip(self.weights[-1], -30, 30)))
        curvature, slope = sums[:, :-1] + np.diag(ridge), sums[:, -1] - ridge * self.weights
        curvature[-1, -1] += 2 * p * (1 - p)
        slope[-1] += 1 - 2 * p
        return Logistic(self.centre, self.scale, self.weights + np.clip(np.linalg.solve(curvature, slope), -4, 4))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self._columns(x) @ self.weights


@dataclass
class QualityModel:
    views: tuple[Logistic, Logistic]
    joint: Logistic  # from the two views' log-odds to the log-odds of good quality

    def score(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        odds = np.column_stack([np.clip(m.log_odds(x), -15, 15) for m, x in zip(self.views, views, strict=True)])
        return 1 / (1 + np.exp(-np.clip(self.joint.log_odds(odds), -30, 30)))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(-1, width)


def _matrices(rows: DataFrame, *more: str) -> list[np.ndarray]:
    table = rows.select("words", "page", *more).toArrow()
    views = [_matrix(table[v].combine_chunks(), width) for v, width in (("words", WORD_COLUMNS), ("page", PAGE_COLUMNS))]
    return views + [table[m].to_numpy() for m in more]


def _lessons(described: DataFrame, teachers: list[Logistic], learners: list[Logistic]) -> list[tuple[int, np.ndarray]]:
    """For each learner, how many documents the other view's teacher is sure about, and their `Logistic.sums`."""
    shapes = [(len(m.weights), len(m.weights) + 1) for m in learners]

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = [0, 0], [np.zeros(shape) for shape in shapes]
        for part in parts:
            views = [_matrix(part.column(k), width) for k, width in enumerate((WORD_COLUMNS, PAGE_COLUMNS))]
            opinions = [1 / (1 + np.exp(-np.clip(m.log_odds(x), -30, 30))) for m, x in zip(teachers, views, strict=True)]
            for k, learner in enumerate(learners):
                sure = np.abs(opinions[1 - k] - 0.5) > CONFIDENT - 0.5
                counts[k] += int(sure.sum())
                totals[k] += learner.sums(views[k][sure], opinions[1 - k][sure] > 0.5)
        for k in range(2):
            cells = np.r_[counts[k], totals[k].ravel()]
            yield pa.record_batch([pa.array(np.full(len(cells), k)), pa.array(np.arange(len(cells))), pa.array(cells)],
                                  names=["view", "cell", "value"])

    summed = described.select("words", "page").mapInArrow(add_up, "view long, cell long, value double").groupBy(
        "view", "cell").agg(F.sum("value").alias("value")).toPandas()  # one row per number of the sums
    values = [np.zeros(1 + a * b) for a, b in shapes]
    for k in range(2):
        of = summed[summed["view"] == k]
        values[k][of["cell"]] = of["value"]
    return [(int(v[0]), v[1:].reshape(shape)) for v, shape in zip(values, shapes, strict=True)]


def co_train(described: DataFrame, labels: DataFrame, rounds: int = ROUNDS, labelled_rows: int = LABELLED_ROWS) -> QualityModel | None:
    """Fit both views on a sample of about `labelled_rows` labelled documents and on what they teach each other.

    described: the result of `describe`; labels: doc_id, quality (1 good, 0 poor). In a round each view learns from
    all documents that the other is sure about; together they weigh no more than the labelled ones. None without
    labels of both kinds.
    """
    known = with_labels(described, labels, "quality", labelled_rows).withColumn("kept_back", held_out())
    *views, y, kept_back = _matrices(known, "quality", "kept_back")
    kept_back = kept_back.astype(bool)
    if any(len(set(y[part])) < 2 for part in (kept_back, ~kept_back)):
        kept_back = np.zeros(len(y), bool)  # too few labels to keep some back
        if len(set(y)) < 2:
            return None
    fit_x, fit_y = [v[~kept_back] for v in views], y[~kept_back]
    models = [Logistic.fit(x, fit_y) for x in fit_x]
    for _ in range(rounds):
        teachers = models
        models = [replace(model, weights=np.zeros_like(model.weights)) for model in teachers]
        for _ in range(STEPS):
            lessons = _lessons(described, teachers, models)
            models = [model.step(model.sums(x, fit_y) + sums * min(1, len(fit_y) / max(1, n)))
                      for model, x, (n, sums) in zip(models, fit_x, lessons, strict=True)]
    judged = kept_back if kept_back.any() else ~kept_back
    odds = np.column_stack([np.clip(m.log_odds(v[judged]), -15, 15) for m, v in zip(models, views, strict=True)])
    return QualityModel((models[0], models[1]), Logistic.fit(odds, y[judged]))


def score_quality(docs: DataFrame, labels: DataFrame, *also: str) -> DataFrame:
    """Score all documents: doc_id, score (0 to 1, higher is better) and good (score of 0.5 or more).

    docs: doc_id, text, source, lang, any of them null; of other columns, those named in `also` are
    returned too. Repeated rows are scored each. Without labels of both kinds every document scores 1.
    """
    described = store(describe(docs, *also), "quality-views")
    model = co_train(described, labels)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            views = (_matrix(part.column(1), WORD_COLUMNS), _matrix(part.column(2), PAGE_COLUMNS))
            scores = model.score(views) if model else np.ones(part.num_rows)
            yield pa.record_batch([part.column(0), pa.array(scores), *part.columns[3:]], names=["doc_id", "score", *also])

    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *also)]
    return described.mapInArrow(score, ", ".join([kinds[0], "score double", *kinds[1:]])).withColumn("good", F.col("score") >= 0.5)
