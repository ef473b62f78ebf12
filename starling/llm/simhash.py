"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in few bits agree in most of their eight bytes. Fingerprints are
therefore listed under the bytes they hold at given positions. Within a list the positions at which
a pair agrees are counted, pairs with the guaranteed minimum of matches are kept, and their bit
distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import texts_of
from starling.operators.graph import components
from starling.session import store

SHINGLE_WORDS = 3
MAX_BITS = 3
LIST_ROWS = 2048  # longer lists are compared in blocks of so many fingerprints
HASHES_AT_ONCE = 100_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the hashes of all word shingles; 0 for a text without words."""
    words = text.encode("utf-8").lower().split()  # in bytes, only A to Z change and only ASCII space parts words
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        stop = min(n, start + HASHES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42) for i in range(start, stop)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every document; a null text counts as empty."""
    def compute(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = [fingerprint(text, shingle_words) for text in texts_of(part.column(1))]
            yield pa.record_batch([part.column(0), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def position_masks(max_bits: int) -> list[int]:
    """Masks of byte positions such that close fingerprints agree under at least one.

    At most `max_bits` of eight bytes differ. Of any max_bits + 3 bytes three agree, so one of the
    choices of three among them matches (with over five differing bits, two or one of all eight).
    """
    together = min(3, 8 - max_bits)
    if together < 1:
        raise ValueError("fingerprints can be compared by bytes at up to 7 bits")
    return [int.from_bytes(bytes(255 * (i in chosen) for i in range(8)), "big", signed=True)
            for chosen in combinations(range(max_bits + together), together)]


def _links_in_lists(lists: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close values of the same list, enough of them to keep connected what is.

    Rows are ordered by list. Step d compares every row with the d-th after it, in all lists at once;
    a pair that earlier links already join is left out.
    """
    group = np.arange(len(values))
    found_a, found_b = [], []
    rows = np.flatnonzero(lists[:-1] == lists[1:]) if len(values) else group
    d = 1
    while len(rows):
        a, b = values[rows], values[rows + d]
        matches = (a.view(np.uint8).reshape(-1, 8) == b.view(np.uint8).reshape(-1, 8)).sum(axis=1)
        close = matches >= 8 - max_bits
        close[close] = np.bitwise_count(a[close] ^ b[close]) <= max_bits
        left, right = rows[close], rows[close] + d
        new = group[left] != group[right]
        left, right = left[new], right[new]
        if len(left):
            found_a.append(values[left])
            found_b.append(values[right])
            np.minimum.at(group, np.maximum(group[left], group[right]), np.minimum(group[left], group[right]))
            while not np.array_equal(group, shorter := group[group]):
                group = shorter
        d += 1
        rows = rows[rows + d < len(values)]
        rows = rows[lists[rows] == lists[rows + d]]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def _list_links(max_bits: int):
    def links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 5), np.int64)
        for part in parts:
            rows = np.r_[kept, np.column_stack([c.to_numpy() for c in part.columns])]
            changes = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            whole = changes[-1] if len(changes) else 0  # the last list may go on in the next batch
            yield _as_batch(rows[:whole], max_bits)
            kept = rows[whole:]
        yield _as_batch(kept, max_bits)
    return links


def _as_batch(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    lists = np.cumsum(np.r_[False, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)]) if len(rows) else np.zeros(0, int)
    a, b = _links_in_lists(lists, np.ascontiguousarray(rows[:, 4]).view(np.uint64), max_bits)
    return pa.record_batch([pa.array(x.view(np.int64)) for x in (a, b)], names=["u", "v"])


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, list_rows: int = LIST_ROWS) -> DataFrame:
    """Links (u, v) between fingerprints at `max_bits` or fewer differing bits.

    Not every link is returned, but every two fingerprints joined by links still are. A list beyond
    `list_rows` is cut into blocks, and each pair of blocks is compared on its own.
    """
    masks = F.array(*(F.lit(m) for m in position_masks(max_bits)))
    listed = (distinct.select("fingerprint", F.explode(masks).alias("mask"))
              .withColumn("held", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    long_lists = store(listed.groupBy("mask", "held").count().where(F.col("count") > list_rows), "long-lists")
    blocks = F.coalesce(F.ceil(F.col("count") / list_rows), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda k: F.struct(F.least(k, own).alias("block"), F.greatest(k, own).alias("other")))
    dealt = (listed.join(long_lists, ["mask", "held"], "left")
             .select("mask", "held", "fingerprint", F.explode(pairs).alias("pair"))
             .select("mask", "held", "pair.block", "pair.other", "fingerprint"))
    keys = ["mask", "held", "block", "other"]
    return (dealt.repartition(*keys).sortWithinPartitions(*keys, "fingerprint")
            .mapInArrow(_list_links(max_bits), "u long, v long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and component_id, the smallest doc_id of its group.

    Documents belong together if a chain of them links the two, each step at most `max_bits` apart.
    Equal fingerprints always link, also those of null, empty and wordless texts. Repeated rows are
    returned each; other columns of `docs` are ignored.
    """
    marked = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    linked = components(close_fingerprints(distinct, max_bits))
    rooted = store(distinct.join(linked, distinct["fingerprint"] == linked["node"], "left")
                   .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    smallest = store(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    member = store(rooted.join(smallest, "root").select("fingerprint", "component_id"), "members")
    return marked.join(member, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
