"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All three are mergeable sketches or partial aggregates, so they scale with map-side combining and
never gather a group's rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of a full distinct-count sketch's registers: a standard error of about 0.8%.
DISTINCT_LOG2_REGISTERS = 14
# Accuracy of the percentile sketch (1 / accuracy is the relative rank error).
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, groups: Sequence, col: str, out: str,
                    log2_registers: int = DISTINCT_LOG2_REGISTERS) -> DataFrame:
    """Distinct values per group by sketches that start small and grow with the group."""
    sketch = F.hll_sketch_agg(col, log2_registers)
    return df.groupBy(*groups).agg(F.hll_sketch_estimate(sketch).cast("long").alias(out))


def approx_quantiles(df: DataFrame, group: str, col: str, probs: Sequence[float], names: Sequence[str],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count plus approximate quantiles per group (exact for groups the sketch holds whole)."""
    q = F.percentile_approx(col, list(probs), accuracy)
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return g.select(group, F.col("_n"), *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, share: float, out: str = "approx_rows") -> DataFrame:
    """Values holding at least `share` of all non-NULL rows, with their row counts.

    Counts come from a partial (map-side combined) aggregate, so each value's count is exact and
    only one row per value per task is shuffled; the total is a scalar subquery.
    """
    rows = df.where(F.col(col).isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) >= F.lit(share) * total)
