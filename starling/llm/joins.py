"""Joins of whole texts with lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import store

BROADCAST_IDS = 1_000_000  # of 16 bytes or so each


def beside_texts(ids: DataFrame, name: str) -> DataFrame:
    """`ids` stored and ready to be joined with a table of texts.

    Up to BROADCAST_IDS rows go to where the texts are read. Beyond it Spark chooses the join, which
    then shuffles the texts once.
    """
    stored = store(ids, name)
    return F.broadcast(stored) if stored.count() <= BROADCAST_IDS else stored


def texts_of_ids(texts: DataFrame, ids: DataFrame, every_id: DataFrame) -> DataFrame:
    """The rows of `texts` whose doc_id, null included, is in `ids`; both lists have the column doc_id only.

    If `ids` is too long to go to the texts, the rest of `every_id` may be short enough to be left out instead.
    """
    wanted = beside_texts(ids.select(F.col("doc_id").alias("_id")).distinct(), "wanted")
    if wanted.count() > BROADCAST_IDS:
        others = every_id.distinct().join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")
        unwanted = store(others.select(F.col("doc_id").alias("_id")), "unwanted")
        if unwanted.count() <= BROADCAST_IDS:
            return texts.join(F.broadcast(unwanted), F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")
    return texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
