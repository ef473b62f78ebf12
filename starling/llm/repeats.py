"""Passages that repeat across documents, word for word, and texts without them.

A window is a number of consecutive words. Its minimiser is the least hash of a few neighbouring words in
it, so equal windows have the same. Consecutive windows that share their minimiser travel as one string of
words (a span) to that minimiser's bucket. There all windows of many spans are ranked at once by sorting
words, then pairs of ranks for twice the length, until equal ranks mean equal windows.

Passages that very many documents hold would make huge buckets. Neighbouring words that are frequent in
the corpus therefore hash above all others and are chosen only by windows made of nothing else, and those
are equal in all documents: equal spans are merged before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import store

WINDOW_WORDS = 50
SEED_WORDS = 6  # neighbouring words hashed together
SKETCH_CELLS = 2**16  # cells in which all seeds of the corpus are counted
FREQUENT = 4  # a cell with this many times the mean holds a frequent seed
BYTES_AT_ONCE = 2**21
SPANS_AT_ONCE = 20_000
LAST = 2**63 - 1  # stands for a missing document id, which comes after all others

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that powers can be divided out again modulo 2^64
_INVERSE = pow(_FACTOR, -1, 2**64)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Words:
    """The words of some texts (runs without ASCII space) as positions in their bytes, and their hashes."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"\n".join([*texts, b""])
        codes = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[codes]]))
        self.starts, self.ends = edges[::2], edges[1::2]
        first = np.cumsum([0] + [len(text) + 1 for text in texts])
        self.text = np.searchsorted(first, self.starts, "right") - 1  # which text holds each word
        sums = np.r_[np.uint64(0), np.cumsum((codes + np.uint64(1)) * _powers(_FACTOR, len(codes)), dtype=np.uint64)]
        self.hashes = _mixed((sums[self.ends] - sums[self.starts]) * _powers(_INVERSE, len(codes) + 1)[self.starts])

    def seeds(self, words: int) -> np.ndarray:
        """A hash of every `words` neighbouring words, also across texts."""
        n = len(self.hashes) - words + 1
        if n < 1:
            return np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(words):
            total = total * np.uint64(_FACTOR) + self.hashes[i:i + n]
        return _mixed(total)

    def spans(self, window: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(minimiser, first word, number of windows) of each run of windows in one text that share a minimiser."""
        seed_words = min(SEED_WORDS, window)
        least = self.seeds(seed_words)
        n = len(self.hashes) - window + 1
        if n < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        # The top bit sets frequent seeds above all others.
        least = (least >> np.uint64(1)) | (frequent[least % np.uint64(len(frequent))].astype(np.uint64) << np.uint64(63))
        width, reach = window - seed_words + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:len(least) - step], least[step:])
            reach += step
        whole = self.text[:n] == self.text[window - 1:]
        new = np.r_[True, (least[1:] != least[:-1]) | (self.text[1:n] != self.text[:n - 1])]
        first = np.flatnonzero(new & whole)
        last = np.r_[np.flatnonzero(new), n]
        run_end = last[np.searchsorted(last, first, "right")]
        ends = np.minimum(run_end, np.searchsorted(self.text, self.text[first], "right") - window + 1)
        return least[first].view(np.int64), first, ends - first

    def packed(self, first: int, count: int) -> bytes:
        return b" ".join(self.data[self.starts[first]:self.ends[first + count - 1]].split())


def _chunks(part: pa.RecordBatch, column: int) -> Iterator[tuple[slice, Words]]:
    """The texts of a batch in pieces of about BYTES_AT_ONCE; null counts as empty."""
    start, size, texts = 0, 0, []
    for i, value in enumerate(part.column(column)):
        texts.append((value.as_py() or "").encode("utf-8"))
        size += len(texts[-1])
        if size > BYTES_AT_ONCE or i + 1 == len(part):
            yield slice(start, i + 1), Words(texts)
            start, size, texts = i + 1, 0, []


def frequent_seeds(docs: DataFrame) -> np.ndarray:
    """Which of SKETCH_CELLS cells hold far more seeds than the mean, over all texts."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(SKETCH_CELLS, np.int64)
        for part in parts:
            for _, words in _chunks(part, 0):
                cells += np.bincount((words.seeds(SEED_WORDS) % np.uint64(SKETCH_CELLS)).astype(np.int64), minlength=SKETCH_CELLS)
        used = np.flatnonzero(cells)
        yield pa.record_batch([pa.array(used), pa.array(cells[used])], names=["cell", "n"])

    counted = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    frequent = np.zeros(SKETCH_CELLS, bool)  # at most SKETCH_CELLS rows reach the driver
    frequent[counted["cell"][counted["n"] > FREQUENT * counted["n"].sum() / SKETCH_CELLS]] = True
    return frequent


def _minimisers(docs: DataFrame, window: int, frequent: np.ndarray) -> DataFrame:
    """The distinct minimisers of every document: minimiser, doc, digest."""
    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            doc, digest = part.column(0).to_numpy(), part.column(1).to_numpy()
            for rows, words in _chunks(part, 2):
                minimiser, first, _ = words.spans(window, frequent)
                found = np.unique(np.column_stack([minimiser, words.text[first] + rows.start]), axis=0)
                yield pa.record_batch([pa.array(found[:, 0]), pa.array(doc[found[:, 1]]), pa.array(digest[found[:, 1]])],
                                      names=["minimiser", "doc", "digest"])

    return docs.select("doc", "digest", "text").mapInArrow(find, "minimiser long, doc long, digest long")


def _spans(docs: DataFrame, window: int, frequent: np.ndarray) -> DataFrame:
    """The spans of each document with one of its minimisers in `wanted`: doc, digest, first (word), minimiser, words."""
    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            doc, digest = part.column(0).to_numpy(), part.column(1).to_numpy()
            wanted = part.column(3)
            size = np.diff(wanted.offsets.to_numpy())
            pairs = np.column_stack([np.repeat(np.arange(len(part)), size), wanted.flatten().to_numpy()])
            known = set(map(tuple, pairs.tolist()))
            for rows, words in _chunks(part, 2):
                begin = np.searchsorted(words.text, np.arange(rows.stop - rows.start))
                minimiser, first, count = words.spans(window, frequent)
                columns = words.text[first] + rows.start, first, minimiser, count
                found = [(t, f, m, words.packed(f, n + window - 1))
                         for t, f, m, n in zip(*(c.tolist() for c in columns), strict=True) if (t, m) in known]
                row, first, minimiser, packed = zip(*found, strict=True) if found else ((), (), (), ())
                row = np.array(row, np.int64)
                yield pa.record_batch([pa.array(doc[row]), pa.array(digest[row]),
                                       pa.array(np.array(first, np.int64) - begin[row - rows.start]),
                                       pa.array(minimiser, pa.int64()), pa.array(packed, pa.binary())],
                                      names=["doc", "digest", "first", "minimiser", "words"])

    return docs.select("doc", "digest", "text", "wanted").mapInArrow(
        find, "doc long, digest long, first long, minimiser long, words binary")


def window_ranks(words: np.ndarray, window: int) -> np.ndarray:
    """A number for every `window` neighbouring entries of `words`, equal for equal ones only."""
    ranks, length = words, 1
    while length < window:
        step = min(length, window - length)
        ranks = np.unique(ranks[:-step] * (ranks.max() + 1) + ranks[step:], return_inverse=True)[1]
        length += step
    return ranks


def _earliest(spans: list[tuple], window: int) -> pa.RecordBatch:
    """For spans (id, words, first and last document with it) whose windows some document had before: the first documents."""
    split = [words.split(b" ") for _, words, _, _ in spans]
    sizes = np.array([len(words) for words in split])
    codes = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
    ranks = window_ranks(codes.astype(np.int64), window)
    begin = np.r_[0, np.cumsum(sizes)[:-1]]
    windows = sizes - window + 1
    span = np.repeat(np.arange(len(spans)), windows)
    at = begin[span] + np.arange(len(span)) - np.repeat(np.cumsum(windows) - windows, windows)
    first, last = (np.array([s[i] for s in spans], np.int64) for i in (2, 3))
    earliest = np.full(ranks.max() + 1, LAST)
    np.minimum.at(earliest, ranks[at], first[span])
    earliest = earliest[ranks[at]]
    late = np.bincount(span, earliest < last[span], len(spans)) > 0
    offsets = np.r_[0, np.cumsum(windows[late])]
    return pa.record_batch([pa.array([s[0] for s, l in zip(spans, late, strict=True) if l], pa.binary()),
                            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(earliest[late[span]]))],
                           names=["id", "earliest"])


def _span_id() -> Column:
    return F.unhex(F.md5("words"))


def _first_documents(spans: DataFrame, window: int) -> DataFrame:
    """For each distinct span with a window that an earlier document holds: its id, and per window the first document."""
    def rank(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None
        for part in parts:
            for minimiser, *span in zip(*(column.to_pylist() for column in part.columns), strict=True):
                if minimiser != bucket and len(held) >= SPANS_AT_ONCE:
                    yield _earliest(held, window)
                    held = []
                bucket = minimiser
                held.append(span)
        if held:
            yield _earliest(held, window)

    distinct = spans.groupBy("minimiser", "words").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    return (distinct.select("minimiser", _span_id().alias("id"), "words", "first", "last")
            .repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(rank, "id binary, earliest array<long>"))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Where windows of `docs` (doc, digest, text) start that a smaller doc holds too: doc, digest, starts (word numbers)."""
    frequent = frequent_seeds(docs)
    found = store(_minimisers(docs, window, frequent), "minimisers")
    shared = found.groupBy("minimiser").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    wanted = found.join(shared.select("minimiser"), "minimiser").groupBy("doc", "digest").agg(
        F.collect_set("minimiser").alias("wanted"))
    spans = store(_spans(docs.join(wanted, ["doc", "digest"]), window, frequent), "spans")
    earliest = store(_first_documents(spans, window), "first-documents")
    starts = F.filter(F.transform("earliest", lambda first, i: F.when(first < F.col("doc"), F.col("first") + i)),
                      lambda start: start.isNotNull())
    placed = spans.select("doc", "digest", "first", _span_id().alias("id")).join(earliest, "id")
    return placed.groupBy("doc", "digest").agg(F.flatten(F.collect_list(starts)).alias("starts"))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the passages that repeat an earlier one: doc_id, text, n_words and n_removed.

    A word goes if it lies in `window` consecutive words that also occur, exactly so, in a document with a smaller
    doc_id (a whole number). Passages are judged by the texts as given, not by what is left of them. The words
    kept are joined by single spaces; null and empty texts become empty. Rows that share a doc_id count as one
    document and are returned each; those without one come after all others. Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                        F.xxhash64("text").alias("digest"), "text")
    repeated = repeated_windows(keyed.drop("doc_id"), window)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, n_words, n_removed = [], [], []
            for text, starts in zip(part.column(1), part.column(2), strict=True):
                words = (text.as_py() or "").encode("utf-8").split()
                n_words.append(len(words))
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8"))
            yield pa.record_batch([part.column(0), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()),
                                   pa.array(n_removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return keyed.join(repeated, ["doc", "digest"], "left").select(F.col("doc_id").cast("long"), "text", "starts").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")
