"""Forward fill in a total row order, computed in bounded buckets instead of one task.

A window with no partition sends every row to a single task. Here the order is cut into
buckets of contiguous rows (for file order: a file and a range of its line numbers):

1. each bucket is filled on its own with a partitioned window;
2. each bucket's last non-null values become one summary row;
3. summary rows carry values forward within their file, and one row per file carries them on
   to the next files;
4. the carried value fills what the bucket could not fill itself.

Only one row per file, not per input row, is ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines of one file per bucket.
LINES_PER_BUCKET = 1 << 16


def line_buckets(path_col: str = "arquivo", line_col: str = "linha",
                 lines_per_bucket: int = LINES_PER_BUCKET) -> list[Column]:
    """Bucket expressions for file order (path, line): the file and its line range."""
    return [F.col(path_col), F.floor(F.col(line_col) / lines_per_bucket)]


def forward_fill(df: DataFrame, columns: Sequence[str], order: Sequence[str],
                 buckets: Sequence[Column] = (), partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace each null in ``columns`` with the nearest earlier non-null value.

    ``order`` is the total row order (within each ``partition_by`` group when given; null
    group values form a group of their own). ``buckets`` names the file and its line range,
    which must be monotone in ``order``; without them each group is filled by one window,
    which suits groups of few rows. Leading nulls stay null. Ties in ``order`` must be rows
    with equal values in ``columns``. The input is read twice, so store it when it is costly.
    """
    columns, order = list(columns), list(order)
    if not buckets:
        window = Window.partitionBy(*partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.select(*[F.last(c, ignorenulls=True).over(window).alias(c) if c in columns else F.col(c) for c in df.columns])

    file, lines = buckets
    part = ["_fill_p"] if partition_by else []
    keyed = df.select("*", *([F.struct(*partition_by).alias("_fill_p")] if part else []), file.alias("_fill_f"), lines.alias("_fill_l"))
    bucket = [*part, "_fill_f", "_fill_l"]
    window = Window.partitionBy(*bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.select(*[F.col(c) for c in keyed.columns if c not in columns],
                         *[F.last(c, ignorenulls=True).over(window).alias(c) for c in columns])

    def last_known(rows: DataFrame, group: list[str], position: Column) -> DataFrame:
        return rows.groupBy(*group).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), position)).alias(c) for c in columns])

    def carried(rows: DataFrame, group: list[str], position: str, prefix: str) -> DataFrame:
        before = Window.partitionBy(*group).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(*group, position, *[F.last(c, ignorenulls=True).over(before).alias(prefix + c) for c in columns])

    by_bucket = last_known(keyed, bucket, F.struct(*order))
    by_file = last_known(by_bucket, [*part, "_fill_f"], F.col("_fill_l"))
    carry = carried(by_bucket, [*part, "_fill_f"], "_fill_l", "_near_").join(carried(by_file, part, "_fill_f", "_far_"), [*part, "_fill_f"])
    joined = local.join(carry, bucket, "left")
    return joined.select(*[F.coalesce(F.col(c), F.col("_near_" + c), F.col("_far_" + c)).alias(c) if c in columns else F.col(c)
                           for c in df.columns])
