"""First, last and latest rows per key, without sending a key's rows to one task.

Each reduction is an aggregate (``min_by``/``max_by`` of the whole row as a struct), so
Spark combines map-side before the shuffle: a key holding a third of all rows is reduced
in every task that holds some of it, and only one row per key and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FILE_ORDER = ["arquivo", "linha"]


def _extreme_by(df: DataFrame, key: Sequence[str], order: Sequence[str], pick,
                columns: Sequence[str] | None) -> DataFrame:
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in key]
    row = F.struct(*cols)
    ordering = F.struct(*order)
    reduced = df.groupBy(*key).agg(pick(row, ordering).alias("_row"))
    return reduced.select(*key, *[F.col("_row")[c].alias(c) for c in cols])


def first_by(df: DataFrame, key: Sequence[str], order: Sequence[str] = FILE_ORDER,
             columns: Sequence[str] | None = None) -> DataFrame:
    """The whole first row of each key by ``order`` (nulls kept, never mixed across rows).

    A null key value is a key value of its own. Ties in ``order`` must be identical rows.
    """
    return _extreme_by(df, key, order, F.min_by, columns)


def last_by(df: DataFrame, key: Sequence[str], order: Sequence[str] = FILE_ORDER,
            columns: Sequence[str] | None = None) -> DataFrame:
    """The whole last row of each key by ``order``."""
    return _extreme_by(df, key, order, F.max_by, columns)


def with_delivery_time(df: DataFrame, listing: DataFrame, path_col: str = "arquivo") -> DataFrame:
    """Attach ``modificado_em``, the modification time of each row's delivered file."""
    times = listing.select(F.col("caminho").alias(path_col), "modificado_em")
    return df.join(times, path_col, "left")


def latest_versions(df: DataFrame, listing: DataFrame, key: Sequence[str] = ("id_viagem", "numero_da_proposta"),
                    columns: Sequence[str] | None = None) -> DataFrame:
    """The latest delivered version of each key.

    Versions are ordered by the modification time of their file in the delivery listing,
    then by the file path, then by line number; the last one wins whole.
    """
    key = list(key)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in key]
    timed = with_delivery_time(df, listing)
    return last_by(timed, key, ["modificado_em", "arquivo", "linha"], cols)
