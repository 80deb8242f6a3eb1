"""Readers for the staged feed tables and the delivery listings.

Staged feeds keep every field as the text it had in the delivered file, plus ``arquivo``
(the delivered file) and ``linha`` (its line number). File order is (arquivo, linha).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = ("viagem", "trecho", "passagem", "pagamento")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one staged table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four staged feeds, by name."""
    return {name: read_table(spark, tables_dir, name) for name in FEEDS}


def delivery_year(path) -> Column:
    """Year of a delivered path ``<root>/YYYY/MM/...`` (first YYYY/MM pair in the path)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"(?:^|/)([0-9]{4})/([0-9]{2})/", 1).try_cast("int")


def delivery_month(path) -> Column:
    """Month of a delivered path ``<root>/YYYY/MM/...``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"(?:^|/)([0-9]{4})/([0-9]{2})/", 2).try_cast("int")


def folder_of(path) -> Column:
    """The folder part of a path: everything before its last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def base_name(path) -> Column:
    """The part of a path after its last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def period_of(path, root: str = "portal") -> Column:
    """The delivery month of a path ``<root>/YYYY/MM/...`` as ``YYYY-MM``; null for other paths."""
    p = F.col(path) if isinstance(path, str) else path
    pattern = rf"^{root}/([0-9]{{4}})/([0-9]{{2}})/"
    return F.when(p.rlike(pattern), F.concat_ws("-", F.regexp_extract(p, pattern, 1), F.regexp_extract(p, pattern, 2)))


def by_period(feed: DataFrame, path_col: str = "arquivo", root: str = "portal") -> DataFrame:
    """A feed with its delivery month as column ``periodo``, the layout for tables kept by month.

    Write it with ``partitionBy("periodo")``; ``in_period`` then opens only the files of its month.
    """
    return feed.withColumn("periodo", period_of(path_col, root))


def in_period(df: DataFrame, year: int, month: int, path_col: str = "arquivo",
              root: str = "portal") -> DataFrame:
    """Rows whose delivered file lies under ``<root>/YYYY/MM/`` of one year and month.

    A table laid out by ``periodo`` is pruned to that month's files. Otherwise the test is a
    prefix test on the path, which Parquet scans receive as a pushed ``StringStartsWith``
    filter and use to skip row groups.
    """
    if "periodo" in df.columns:
        df = df.where(F.col("periodo") == f"{year:04d}-{month:02d}").drop("periodo")
    return df.where(F.col(path_col).startswith(f"{root}/{year:04d}/{month:02d}/"))
