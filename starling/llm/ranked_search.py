"""Ranked lexical search: the best documents for every query text, by BM25-like scores in whole numbers.

Queries are stored in blocks. A task reads the documents in tiles and opens one block after another: the
block's terms are the columns of a query-by-term matrix of weights, the tile's term impacts a
document-by-term matrix, and their product holds all scores. Both matrices hold whole numbers as float64.
Columns are cut where a sum of products could reach 2^53, so every product is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.encoding import texts_of
from starling.session import store

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
IMPACT = 10**9  # a term's impact in a document stays below IMPACT / 1000
LENGTH_PERCENT = 75  # how much of a document's length counts
EXACT = 2**53
BLOCK_QUERIES = 256
TILE_DOCUMENTS = 512
LAST = 2**63 - 1  # stands for a missing document id, which comes after all others


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_TERM_BYTES).split()


@lru_cache(maxsize=2)
def _block(file: str, columns: tuple[str, ...]) -> pa.Table:
    """Columns of one stored block of queries; small enough to be held by a task."""
    system, path = FileSystem.from_uri(file)
    return pq.read_table(path, filesystem=system, columns=list(columns))


@lru_cache(maxsize=2)
def _vocabulary(file: str) -> dict[bytes, int]:
    """The distinct terms of a block, numbered."""
    terms = _block(file, ("terms",)).column("terms").combine_chunks().flatten()
    return {term: i for i, term in enumerate(terms.unique().to_pylist())}


def _query_terms(queries: DataFrame, query_id: str) -> DataFrame:
    """Distinct queries as query, query_id, terms and how often each term occurs in the query."""
    def split(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = [Counter(terms_of(text)) for text in texts_of(part.column(2))]
            yield pa.record_batch([part.column(0), part.column(1), pa.array([list(c) for c in counts], pa.list_(pa.binary())),
                                   pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))],
                                  names=["query", "query_id", "terms", "times"])

    kind = queries.schema[query_id].dataType.simpleString()
    rows = queries.select(F.col(query_id).alias("query_id"), "text").distinct()
    rows = store(rows.select(F.monotonically_increasing_id().alias("query"), "*"), "queries")
    return rows.mapInArrow(split, f"query long, query_id {kind}, terms array<binary>, times array<long>")


def _in_blocks(queries: DataFrame) -> tuple[DataFrame, list[str]]:
    """`queries` stored in files of about BLOCK_QUERIES rows, and the files."""
    rows = queries.count()
    stored = store(queries.repartition(max(1, math.ceil(rows / BLOCK_QUERIES))), "query-blocks")
    return stored, sorted(stored.inputFiles()) if rows else []


def _term_counts(docs: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """For every query term the number of documents holding it; for term NULL all documents with terms and their length."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter[bytes] = Counter()
        documents = length = 0
        for part in parts:
            texts = [terms_of(text) for text in texts_of(part.column(0))]
            documents += sum(map(bool, texts))
            length += sum(map(len, texts))
            distinct = [set(terms) for terms in texts]
            counted: set[bytes] = set()  # a term can be in several blocks
            for file in blocks:
                wanted = _vocabulary(file).keys() - counted
                counted |= wanted
                for terms in distinct:
                    holding.update(terms & wanted)
        yield pa.record_batch([pa.array([None, *holding], pa.binary()), pa.array([documents, *holding.values()], pa.int64()),
                               pa.array([length] + [0] * len(holding), pa.int64())], names=["term", "documents", "length"])

    return docs.select("text").mapInArrow(count, "term binary, documents long, length long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("length").alias("length"))


def exact_product(weights: np.ndarray, impacts: np.ndarray, largest: int) -> np.ndarray:
    """`weights` @ `impacts`.T as int64, both whole and not negative; no impact is above `largest`.

    Columns are taken together as long as no row's sum of products can reach 2^53.
    """
    total = np.zeros((len(weights), len(impacts)), np.int64)
    start = 0
    while start < weights.shape[1]:
        reach = np.cumsum(weights[:, start:], axis=1).max(axis=0) * largest
        stop = start + max(1, int(np.searchsorted(reach, EXACT)))
        if reach[0] < EXACT:
            total += (weights[:, start:stop] @ impacts[:, start:stop].T).astype(np.int64)
        else:  # one term so frequent in a query that float64 cannot hold its products
            total += np.outer(weights[:, start].astype(np.int64), impacts[:, start].astype(np.int64))
        start = stop
    return total


def best_of_tile(scores: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of each row's `k` highest scores above 0 and not below `floor`; ties go to smaller ids."""
    if scores.shape[1] > k:
        floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero(scores >= np.maximum(floor, 1)[:, None])
    return _first(row, scores[row, column], ids[column], k, row, column)


def _first(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """`columns` at the `k` best places of each row: highest score first, then smallest id."""
    order = np.lexsort((ids, -score, row))
    row = row[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return tuple(c[order[place < k]] for c in columns)


@lru_cache(maxsize=2)
def _weights(file: str) -> np.ndarray:
    """A block's matrix of weights: one row per query, one column per term of the block."""
    table, vocabulary = _block(file, ("terms", "weights")), _vocabulary(file)
    terms, weights = table.column("terms").combine_chunks(), table.column("weights").combine_chunks()
    matrix = np.zeros((len(table), len(vocabulary)))
    row = np.repeat(np.arange(len(table)), np.diff(terms.offsets.to_numpy()))
    matrix[row, [vocabulary[term] for term in terms.flatten().to_pylist()]] = weights.flatten().to_numpy()
    return matrix


class _Best:
    """The best documents so far for each query of a block."""

    def __init__(self, k: int):
        self.k = k
        self.row = self.score = self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        worst = np.full(len(scores), LAST)
        np.minimum.at(worst, self.row, self.score)
        full = np.bincount(self.row, minlength=len(scores)) >= self.k
        row, column = best_of_tile(scores, ids, self.k, np.where(full, worst, 0))
        joined = np.r_[self.row, row], np.r_[self.score, scores[row, column]], np.r_[self.ids, ids[column]]
        self.row, self.score, self.ids = _first(*joined, self.k, *joined)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id") -> DataFrame:
    """The `k` documents with the highest scores above 0 for each row of `queries`, as query_id, rank, doc_id, score.

    docs: doc_id (a whole number) and text; queries: `query_id` and text. Other columns are ignored. Equal scores
    are ranked by doc_id, and documents without one come last. Null and empty texts have no terms: such
    documents don't count, and such queries find nothing. Equal queries are answered once; a query id given with
    several texts is answered for each of them. Repeated documents are ranked each.
    """
    found = T.StructType([T.StructField("query", T.LongType()), T.StructField("query_id", queries.schema[query_id].dataType),
                          T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    plain, files = _in_blocks(_query_terms(queries, query_id))
    counts = store(_term_counts(docs, files), "term-counts")
    whole = counts.where("term IS NULL").first()
    documents, length = (whole.documents, whole.length) if whole else (0, 0)
    held = F.log((2 * F.lit(documents) + 2).cast("double") / (2 * F.coalesce("documents", F.lit(0)) + 1))
    terms = plain.select("query", "query_id", F.explode(F.arrays_zip("terms", "times")).alias("t")).select(
        "query", "query_id", F.col("t.terms").alias("term"), F.col("t.times").alias("times"))
    weighted = terms.join(counts.select("term", "documents"), "term", "left").withColumn(
        "weight", F.floor(1000 * held) * F.col("times"))
    _, blocks = _in_blocks(weighted.groupBy("query", "query_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("t")).select(
        "query", "query_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {file: _Best(k) for file in blocks}
        for part in parts:
            for start in range(0, len(part), TILE_DOCUMENTS):
                tile = part.slice(start, TILE_DOCUMENTS)
                ids = tile.column(0).fill_null(LAST).to_numpy()
                texts = [terms_of(text) for text in texts_of(tile.column(1))]
                spread = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * len(t) * documents // max(length, 1) for t in texts])
                for file in blocks:
                    number, weights = _vocabulary(file).get, _weights(file)
                    cells = [np.array([n for n in map(number, terms) if n is not None], np.int64) for terms in texts]
                    width = weights.shape[1]
                    cells = np.concatenate([cell + i * width for i, cell in enumerate(cells)])
                    times = np.bincount(cells, minlength=len(texts) * width)
                    at = np.flatnonzero(times)
                    impacts = np.zeros(len(times))
                    impacts[at] = IMPACT * times[at] // (1000 * times[at] + 8 * spread[at // width])
                    best[file].add(exact_product(weights, impacts.reshape(-1, width), IMPACT // 1000), ids)
        for file, of in best.items():
            rows = _block(file, ("query", "query_id")).take(pa.array(of.row))
            yield from pa.table([rows["query"], rows["query_id"], pa.array(of.ids), pa.array(of.score)],
                                names=found.names).to_batches()

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, found).withColumn("rank", place)
    return best.where(F.col("rank") <= k).select(
        F.col("query_id").alias(query_id), "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")
