"""Benchmark passages in training documents, found despite small edits.

By the q-gram lemma, a passage of m characters that occurs with up to k edits still shares at least
m + 1 - q - k * q of its q-grams with the text, all of them on nearby diagonals (place in the text
minus place in the passage). Shared q-grams are counted in overlapping bands of diagonals. Bands that
reach the minimum are checked by an alignment that stays within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import texts_of

Q = 8
EDIT_RATE = 0.1
BLOCK_CHARS = 2_000_000    # benchmark text that a task holds at a time
SEGMENT_CHARS = 1_000_000  # longer documents are scanned in overlapping segments
SLOT_BITS = 21
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point below 65536 its lower-case letter or digit, or a space for anything else."""
    letters = [chr(i) for i in range(1 << 16)]
    return np.array([(ord(low) if len(low := c.lower()) == 1 else ord(c)) if c.isalnum() else 32 for c in letters],
                    np.uint32)


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with single spaces between words, and where each character was."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.where(codes < 1 << 16, _folded()[np.minimum(codes, (1 << 16) - 1)], codes)
    kept = np.flatnonzero((low != 32) | (np.r_[np.uint32(32), low[:-1]] != 32))
    return low[kept], kept


def q_grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the q characters from each position on."""
    n = max(0, len(codes) - q + 1)
    h = np.zeros(n, np.uint64)
    for i in range(q):
        h = h * _MIX + codes[i:i + n]
    return h ^ (h >> np.uint64(29))


@dataclass
class Passages:
    """Benchmark items ready for search: their q-grams in order, and each item's edit budget."""

    ids: list
    codes: list[np.ndarray]
    q: int
    edits: np.ndarray
    least: np.ndarray   # q-grams that an occurrence shares at least
    distinct: np.ndarray  # q-grams in order
    first: np.ndarray   # for each, where its entries in item and place begin
    item: np.ndarray
    place: np.ndarray
    slots: np.ndarray   # by the top bits of a q-gram, the first in `distinct` that has them, or -1
    run: int            # most q-grams in a slot
    stretch: int        # characters that hold any occurrence

    @classmethod
    def index(cls, items: list[tuple[int, str]], q: int, edit_rate: float) -> Passages:
        known = [(i, normalise(text.strip())[0]) for i, text in items]
        known = [(i, c[:-1] if len(c) and c[-1] == 32 else c) for i, c in known]
        known = [(i, c) for i, c in known if len(c) >= q]
        size = np.array([len(c) for _, c in known], np.int64)
        # The budget leaves at least one q-gram to share, so short items allow fewer edits.
        edits = np.minimum((size * edit_rate).astype(np.int64), (size - q) // q)
        grams = [q_grams(c, q) for _, c in known]
        joined = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(joined, kind="stable")
        counts = np.array([len(g) for g in grams], np.int64)
        item = np.repeat(np.arange(len(grams)), counts)
        place = np.arange(len(joined)) - np.repeat(np.cumsum(counts) - counts, counts)
        distinct, first = np.unique(joined[order], return_index=True)
        used, start, run = np.unique(distinct >> np.uint64(64 - SLOT_BITS), return_index=True, return_counts=True)
        slots = np.full(1 << SLOT_BITS, -1, np.int32)
        slots[used.astype(np.int64)] = start
        return cls([i for i, _ in known], [c for _, c in known], q, edits, size + 1 - q - edits * q,
                   np.r_[distinct, ~np.uint64(0)], np.r_[first, len(joined), len(joined)], item[order], place[order],
                   slots, int(run.max(initial=1)), max(1024, int((size + edits).max(initial=0))))

    def shared(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, place in it, place in the text) of shared q-grams, where an item may have enough of them.

        An occurrence lies within two neighbouring stretches of text, so items are first counted by stretch.
        """
        grams = q_grams(text, self.q)
        known = self.slots[(grams >> np.uint64(64 - SLOT_BITS)).view(np.int64)]
        at = np.flatnonzero(known >= 0)
        grams, known = grams[at], known[at]
        for _ in range(self.run - 1):  # q-grams that share a slot follow each other
            known += self.distinct[known] < grams
        same = self.distinct[known] == grams
        at, known = at[same], known[same]
        first = self.first[known]
        n = self.first[known + 1] - first
        entry = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        at, item = np.repeat(at, n), self.item[entry]
        stretch = at // self.stretch
        counts = np.bincount(item * (len(text) // self.stretch + 2) + stretch,
                             minlength=len(self.ids) * (len(text) // self.stretch + 2)).reshape(len(self.ids), -1)
        both = counts[:, :-1] + counts[:, 1:] >= self.least[:, None]
        enough = np.pad(both, ((0, 0), (0, 1))) | np.pad(both, ((0, 0), (1, 0)))
        kept = enough[item, stretch]
        return item[kept], self.place[entry[kept]], at[kept]

    def bands(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first diagonal, diagonals) of the bands in which enough q-grams are shared."""
        if not len(self.ids):
            return
        item, place, at = self.shared(text)
        if not len(at):
            return
        # Bands start every (edits + 1) diagonals and reach over the next band's start by as many less one.
        step = self.edits[item] + 1
        band, within = np.divmod(at - place, step)
        overlapped = within < step - 1
        low_band, span = band.min() - 1, band.max() - band.min() + 2
        keys = np.r_[item * span + band - low_band, (item * span + band - low_band - 1)[overlapped]]
        # Each place of an item counts once in a band.
        longest = int(place.max()) + 1
        keys = np.unique(keys * longest + np.r_[place, place[overlapped]]) // longest
        keys, counts = np.unique(keys, return_counts=True)
        for key in keys[counts >= self.least[keys // span]]:
            i = int(key // span)
            width = int(self.edits[i]) + 1
            yield i, int(key % span + low_band) * width, 2 * width - 1

    def find(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, stop, edits) of every occurrence, the best of those that overlap."""
        found = []
        for i, diagonal, width in self.bands(text):
            if hit := align(self.codes[i], text, diagonal, width, int(self.edits[i])):
                found.append((i, *hit))
        best: list[tuple[int, int, int, int]] = []
        for hit in sorted(found, key=lambda h: (h[0], h[3], h[1])):
            if not any(b[0] == hit[0] and b[1] < hit[2] and hit[1] < b[2] for b in best):
                best.append(hit)
        return sorted(best, key=lambda h: (h[1], h[0]))


def align(item: np.ndarray, text: np.ndarray, diagonal: int, width: int, edits: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn `item` into part of `text`, using only `width` diagonals from `diagonal` on.

    Returns (start, stop, edits), or None beyond `edits`. A cell holds the edits so far and, to break
    ties and recover the start, the diagonal on which its path began.
    """
    for start in range(max(0, diagonal), min(diagonal + width, len(text) - len(item) + 1)):
        if text[start] == item[0] and np.array_equal(text[start:start + len(item)], item):
            return start, start + len(item), 0
    unit = 4 * width
    column = np.arange(width)
    outside = unit * (len(item) + width + 1)
    cost = np.where((column + diagonal >= 0) & (column + diagonal <= len(text)), column, outside)
    for i, code in enumerate(item):
        at = i + diagonal + column  # text characters before this one on each diagonal
        inside = (at >= 0) & (at < len(text))
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == code)
        step = np.where(inside, cost + unit * ~same, outside)
        step[:-1] = np.minimum(step[:-1], cost[1:] + unit)            # a character of the item is missing
        step = np.where(at + 1 < 0, outside, step)
        cost = np.minimum.accumulate(step - unit * column) + unit * column  # the text has extra characters
        if cost.min() >= unit * (edits + 1):
            return None
    end = int(np.argmin(cost))
    if cost[end] >= unit * (edits + 1) or not 0 < len(item) + diagonal + end <= len(text):
        return None
    return int(cost[end] % unit) + diagonal, len(item) + diagonal + end, int(cost[end] // unit)


def _segments(text: str, overlap: int) -> Iterator[tuple[int, str]]:
    step = max(SEGMENT_CHARS, 4 * overlap)
    for start in range(0, max(1, len(text)), step):
        yield start, text[start:start + step + overlap]


def find_passages(docs: DataFrame, benchmark: DataFrame, q: int = Q, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Occurrences of benchmark items (item_id, text) in whole documents (doc_id, text).

    Returns doc_id, item_id, start, stop (character range in the document) and edits; texts are
    compared without case, punctuation and repeated white space. An occurrence has at most `edit_rate`
    edits a character. Null and empty texts hold nothing, and items under `q` characters are too short to
    recognise. Repeated documents are reported each, repeated items once for each. Other columns are ignored.
    A benchmark beyond BLOCK_CHARS is searched for in several passes, so no task ever holds all of it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, start long, stop long, edits int"
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    chars, longest = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.max(F.length("text"))).first()
    blocks = -(-chars // BLOCK_CHARS)
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        passages = [(r.item_id, r.text) for r in mine.sort("item_id").toLocalIterator()]

        def search(parts: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            index = Passages.index(passages, q, edit_rate)
            for part in parts:
                rows = {}
                for doc_id, text in zip(part.column(0).to_pylist(), texts_of(part.column(1)), strict=True):
                    seen = set()
                    for offset, segment in _segments(text, 4 * longest):
                        codes, at = normalise(segment)
                        for i, start, stop, edits in index.find(codes):
                            place = (offset + int(at[start]), offset + int(at[stop - 1]) + 1)
                            if (i, place) not in seen:
                                seen.add((i, place))
                                rows[len(rows)] = (doc_id, index.ids[i], *place, edits)
                columns = list(zip(*rows.values(), strict=True)) or [()] * 5
                kinds = (part.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.int32())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["doc_id", "item_id", "start", "stop", "edits"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found
