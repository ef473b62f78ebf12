"""Comparison of a whole source with what the raw layer holds of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.history import live_state


def differences(source: DataFrame, raw: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Rows whose newest state in `raw` is not that of `source`, with `difference`: missing, outdated or deleted.

    source: the current rows, one per key; raw: all landed rows with audit columns. Each difference carries the row
    to land: the source's, or for a deleted key the last landed one.
    """
    known = live_state(raw, key)
    sides = source.select(key, F.struct(*columns).alias("now")).join(
        known.select(key, F.struct(*columns).alias("landed")), key, "full_outer")
    difference = (F.when(F.col("landed").isNull(), "missing").when(F.col("now").isNull(), "deleted")
                  .when(~F.col("now").eqNullSafe(F.col("landed")), "outdated"))
    found = sides.select(difference.alias("difference"), F.coalesce("now", "landed").alias("row"))
    return found.where("difference IS NOT NULL").select("difference", "row.*")
