"""Exact duplicates of whole texts, found without gathering a group of copies in one task.

Copies are merged in three steps, each comparing the whole normalised text and not only its
digest: inside each input partition (the map side of the first aggregation), then among the
partitions that share a salt, then among the salts. A text copied into a third of all rows
therefore reaches the last step as at most ``salts`` rows. Every document finds its group
again by digest alone, so texts are never shuffled for rows that are merely labelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro.sources.tables import read_table

SALTS = 64


def normalized(text: Column) -> Column:
    """The text with every run of blanks, tabs and line breaks made one blank; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every row of ``docs``, which document of its group of equal texts stays.

    Needs columns ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``keep_id`` (the group's smallest doc_id), ``group_size`` (rows in the group), ``kept``
    and ``text_sha256`` (of the normalised text in UTF-8).

    Null, empty and all-blank texts: null equals empty; a text of blanks equals one blank.
    A doc_id that occurs in several rows names one document, so its equal rows share one
    verdict. Null ids never win against a known id; a group with null ids only is kept.
    An empty table gives no rows. Two different texts with one SHA-256 digest stop the job.
    """
    content = docs.select("doc_id", normalized(F.col("text")).alias("content"))
    texts = content.withColumn("digest", F.unhex(F.sha2("content", 256)))

    salted = (texts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
              .groupBy("digest", "content", "salt")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    merged = salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = merged.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("contents"))
    checked = groups.select(
        "digest", "keep_id",
        F.when(F.col("contents") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("bigint")).alias("group_size"))

    return texts.select("doc_id", "digest").join(checked, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of several equal documents stays, for the whole documents table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


#: The same result as ``document_copies``, as DuckDB SQL.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
