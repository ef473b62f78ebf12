"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHARES = 1 << 20


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are kept for evaluation, by the id's CRC-32."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About `limit` rows at most, chosen by a hash of `key`, so every run takes the same ones."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(_SHARES)) < int(share * _SHARES))


def with_labels(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """`docs` that have a 0 or 1 in `label`, with it; only a sample of about `limit` labels is used.

    The bounded sample is broadcast, so the texts are filtered where they are read.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int"))
    few = sample(known, "_labelled", limit)
    return docs.join(F.broadcast(few), docs["doc_id"] == few["_labelled"]).drop("_labelled")
