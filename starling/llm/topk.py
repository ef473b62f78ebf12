"""Exact top-k search by inner product over vectors in order of length.

Vectors are turned so that the first coordinates carry most of their weight, and are numbered from the
longest to the shortest in groups of equal size. The longest group gives every query a score to beat, and with
it the length that a vector needs to do so. Queries of like need share a block, and a block visits only the
groups that reach its need. Inside a group, sums over the first coordinates plus the Cauchy-Schwarz bound on
the rest rule out most vectors; what remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.keys import number_rows
from starling.session import store

GROUP_VECTORS = 4096
QUERY_BLOCK = 2048
FIRST_COORDINATES = (16, 32)
STEP_VECTORS = 512
EXACT = 2.0 ** 53  # doubles hold all whole numbers up to here
SCORES = "query_id long, vec_id long, score long"


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, the components floor(scale * x) as packed 32-bit integers, and their length.

    Vectors without an id, null ones and those that hold a null or non-finite component are left out. One whose
    squared length exceeds 2^53 raises an error, since its scores might not be exact.
    """
    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for vec_id, values in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                x = np.array(values.values.to_numpy(zero_copy_only=False), np.float64) if values.is_valid else None
                if x is not None and len(x) and np.isfinite(x).all():
                    q = np.floor(x * scale)
                    norm = float(np.sqrt((q ** 2).sum()))
                    if norm ** 2 > EXACT or np.abs(q).max() >= 2 ** 31:
                        raise ValueError(f"vector {vec_id} is too long for exact scores: {norm:.3g} after scaling")
                    rows.append((vec_id, q.astype("<i4").tobytes(), norm))
            ids, packed, norms = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(packed, pa.binary()),
                                   pa.array(norms, pa.float64())], names=["vec_id", "v", "norm"])

    return (vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
            .mapInArrow(pack, "vec_id long, v binary, norm double"))


def matrix(packed: pd.Series | pa.Array, size: int) -> np.ndarray:
    """Packed vectors as rows of exact doubles, shorter ones filled up with zeros."""
    rows = [np.frombuffer(v, "<i4") for v in packed]
    out = np.zeros((len(rows), size))
    for row, v in zip(out, rows, strict=True):
        row[:len(v)] = v
    return out


def rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """The right singular vectors of all vectors, heaviest first, from the sum of their outer products."""
    def products(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for part in parts:
            x = matrix(part.column(0).to_pylist(), size)
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = (vectors.select("v").mapInArrow(products, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())  # size * size rows
    total = np.zeros(size * size)
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1].copy()


def _search(size: int, turn: np.ndarray, k: int):
    """Score one block of queries against one group of vectors, for scores better than (least, least_id)."""
    def search(key, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        vectors = vectors.sort_values(["norm", "vec_id"], ascending=[False, True], ignore_index=True)
        q, x = matrix(queries["v"], size), matrix(vectors["v"], size)
        query_ids, vec_ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        turned_q, turned_x = q @ turn, x @ turn
        least, least_id = queries["least"].to_numpy(np.float64).copy(), queries["least_id"].to_numpy(np.int64).copy()
        firsts = [n for n in FIRST_COORDINATES if n < size]
        rest = lambda m, n: np.sqrt((m[:, n:] ** 2).sum(axis=1))
        rests = [(n, rest(turned_q, n), rest(turned_x, n)) for n in firsts]
        norms, q_norms = vectors["norm"].to_numpy(), queries["norm"].to_numpy()
        # Scores are whole numbers; turned sums may be off by rounding, in proportion to both lengths.
        slack = 0.5 + q_norms * norms[0] * size * 2.0 ** -50
        kept = [np.zeros((0, 3), np.int64)]
        for start in range(0, len(x), STEP_VECTORS):
            part = slice(start, start + STEP_VECTORS)
            open_q = np.flatnonzero(q_norms * norms[start] + slack >= least)
            if not len(open_q):
                break
            bound, done = np.zeros((len(open_q), len(x[part]))), 0
            possible = np.ones(bound.shape, bool)
            for n, rest_q, rest_x in rests:
                bound += turned_q[open_q, done:n] @ turned_x[part, done:n].T
                possible &= bound + rest_q[open_q, None] * rest_x[None, part] >= (least - slack)[open_q, None]
                done = n
                if not possible.any():
                    break
            a, b = np.nonzero(possible & (query_ids[open_q, None] != vec_ids[None, part]))
            a, b = open_q[a], b + start
            score = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", q[a[i:i + 100_000]], x[b[i:i + 100_000]])
                                                   for i in range(0, len(a), 100_000))])
            good = (score > least[a]) | ((score == least[a]) & (vec_ids[b] < least_id[a]))
            found = np.column_stack([a, vec_ids[b], score.astype(np.int64)])[good]
            kept.append(_best(np.r_[kept.pop(), found], k))
            counts = np.bincount(kept[-1][:, 0], minlength=len(q))
            full = np.flatnonzero(counts >= k)
            # All that is kept beats the old bound, so the last of k is the new one.
            last = (np.cumsum(counts) - 1)[full]
            least_id[full], least[full] = kept[-1][last, 1], kept[-1][last, 2]
        a, b, score = kept[0].T
        return pd.DataFrame({"query_id": query_ids[a], "vec_id": b, "score": score})
    return search


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The k best of (query, vec_id, score) for each query, in order: high scores, then small ids."""
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    first = np.r_[True, rows[1:, 0] != rows[:-1, 0]] if len(rows) else np.zeros(0, bool)
    start = np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0)) if len(rows) else first
    return rows[np.arange(len(rows)) - start < k]


def _score(queries: DataFrame, vectors: DataFrame, visits: DataFrame, search) -> DataFrame:
    """Scores of the queries in each block with the vectors in each group that `visits` (group, block) pairs."""
    visits = store(visits, "visits")
    asked, among = queries.join(visits, "block"), vectors.join(visits, "group")
    return store(asked.groupBy("group", "block").cogroup(among.groupBy("group", "block")).applyInPandas(search, SCORES),
                 "scores")


def _numbered(rows: DataFrame, order: list, size: int, name: str) -> DataFrame:
    """`rows` with the number `name` of their run of `size` neighbours in `order`, from 0."""
    return number_rows(rows, order, "_n").withColumn(name, F.floor((F.col("_n") - 1) / size)).drop("_n")


def top_k(vectors: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """The k vectors with the highest inner product for every query row, itself left out.

    vectors: vec_id, embedding; is_query: a condition on vec_id. Returns query_id, rank (from 1), vec_id and
    score, of components floor(scale * x). Ties go to the smaller vec_id; fewer than k rows if there are
    fewer. Vectors that have no id, are null or hold null or non-finite components take no part; repeated rows
    count once, and of different vectors under one id the longest counts. Vectors of unequal length are compared as
    if filled up with zeros, and an empty table gives no rows. Components too large for exact scores raise an error.
    """
    one_each = quantise(vectors, scale).groupBy("vec_id").agg(F.max(F.struct("norm", "v")).alias("x"))
    packed = store(one_each.select("vec_id", "x.norm", "x.v"), "vectors")
    size = int(packed.agg(F.coalesce(F.max(F.octet_length("v")), F.lit(0)) / 4).first()[0])
    search = _search(size, rotation(packed, size) if size else np.zeros((0, 0)), k)

    # Equal vectors score alike, so only the k + 1 with the smallest ids can be among the best k of others.
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    few = packed.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    grouped = _numbered(few, [F.desc("norm"), "vec_id"], GROUP_VECTORS, "group")

    # Any k vectors give a score to beat; the longest promise a high one.
    queries = packed.where(is_query)
    nothing = {"least": F.lit(float("-inf")), "least_id": F.lit(0).cast("long")}
    blocks = F.lit(-(-queries.count() // QUERY_BLOCK) or 1)
    dealt = queries.withColumns(nothing | {"block": F.pmod(F.xxhash64("vec_id"), blocks)})
    start = _score(dealt, grouped, dealt.select("block", F.lit(0).cast("long").alias("group")).distinct(), search)
    worst = F.max(F.struct(-F.col("score"), "vec_id"))
    to_beat = (start.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n"), worst.alias("worst"))
               .where(F.col("n") >= k).select("vec_id", (-F.col("worst.col1")).cast("double").alias("least"),
                                              F.col("worst.vec_id").alias("least_id")))
    known = queries.join(to_beat, "vec_id", "left").withColumns(
        {name: F.coalesce(name, value) for name, value in nothing.items()})

    # The length that a vector needs to reach the score, a little less for rounding; 0 if any may do.
    need = F.when((F.col("norm") > 0) & (F.col("least") > 1), (F.col("least") - 1) / F.col("norm") * (1 - 1e-9))
    asking = _numbered(known.withColumn("need", F.coalesce(need, F.lit(0.0))), ["need", "vec_id"], QUERY_BLOCK, "block")
    # A row for thousands of vectors or queries each.
    reach = grouped.where("group > 0").groupBy("group").agg(F.max("norm").alias("longest"))
    needs = asking.groupBy("block").agg(F.min("need").alias("need"))
    visits = reach.join(F.broadcast(needs), F.col("longest") >= F.col("need")).select("group", "block")
    found = start.unionByName(_score(asking, grouped, visits, search))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
