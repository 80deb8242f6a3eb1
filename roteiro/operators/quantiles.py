"""Exact order statistics per group without sorting a whole group in one task.

The k-th smallest value of a group is found in two passes:

1. one aggregation per group gives its size and, from an approximate quantile sketch with a
   known rank error, a narrow value range [lo, hi] that must contain the answer;
2. only the rows inside that range are counted per distinct value, and a running count over
   those few values (starting from the exact count of rows below ``lo``) picks the answer.

Rows outside the range are never shuffled by value, so a group holding a large share of all
rows only contributes the small slice of values near its quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ACCURACY = 10_000
MARGIN = 5.0 / ACCURACY


def exact_quantile(df: DataFrame, group: Sequence[str], value: str, p: float, out: str,
                   few_values: bool = False) -> DataFrame:
    """Per group, the ceil(p * n)-th smallest non-null ``value`` (p clipped to [1/n, 1]).

    Null group values form a group of their own. Returns ``group`` columns and ``out``.
    ``few_values`` is for values from a small bounded domain (such as day counts): the
    answer then comes straight from per-value counts, without the sketch pass.
    """
    group = list(group)
    g = F.struct(*group).alias("_g")
    vals = df.where(F.col(value).isNotNull()).select(g, F.col(value).alias("_v"))
    if few_values:
        counts = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
        sizes = counts.groupBy("_g").agg(F.sum("_c").alias("_n"))
        k = F.greatest(F.ceil(F.lit(p) * F.col("_n")), F.lit(1))
        running = Window.partitionBy("_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = counts.join(sizes, "_g").withColumn("_cum", F.sum("_c").over(running))
        picked = ranked.where(F.col("_cum") >= k).groupBy("_g").agg(F.min("_v").alias(out))
        return picked.select(*[F.col("_g")[c].alias(c) for c in group], out)
    lo_p, hi_p = max(p - MARGIN, 0.0), min(p + MARGIN, 1.0)
    stats = vals.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_p, hi_p], ACCURACY).alias("_b"))
    stats = stats.select("_g", "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                         F.greatest(F.ceil(F.lit(p) * F.col("_n")), F.lit(1)).alias("_k"))
    placed = vals.join(stats, "_g")
    below = placed.groupBy("_g").agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"))
    near = placed.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    counts = near.groupBy("_g", "_v", "_k").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(below, "_g").withColumn("_cum", F.col("_below") + F.sum("_c").over(running))
    picked = ranked.where(F.col("_cum") >= F.col("_k")).groupBy("_g").agg(F.min("_v").alias(out))
    return picked.select(*[F.col("_g")[c].alias(c) for c in group], out)
