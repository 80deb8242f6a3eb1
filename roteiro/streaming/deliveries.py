"""Waiting for all four feeds of each delivery, as a stream of the files found in its folder.

A delivery is a folder. Its wait starts with its first file and ends when the last feed is there
or the time limit has passed. What is kept of a delivery is when each feed first arrived; minima
merge in any order and may be merged again, so neither late news nor a replayed batch changes them.
Each decision is recorded once, in the partition of the batch that brought it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.sinks.files import commit_version, path_exists, read_current
from roteiro.sources.tables import base_name
from roteiro.streaming.feeds import run_batches, stage_batch

LIMIT_DAYS = 28
REQUIRED = tuple(sorted(S.REQUIRED_FILES))


def arrivals(listing: DataFrame) -> DataFrame:
    """When each required feed first arrived in a folder with content; ``nome`` is empty for all other files.

    A folder is what stands before the last ``/`` of a path, or an empty text without one.
    """
    name = base_name("caminho")
    feed = F.when((F.col("tamanho") > 0) & name.isin(*REQUIRED), name).otherwise("")
    folder = F.expr("left(caminho, greatest(length(caminho) - length(substring_index(caminho, '/', -1)) - 1, 0))")
    return _first(listing.select(folder.alias("pasta"), feed.alias("nome"), F.col("modificado_em").alias("chegou_em")))


def _first(seen: DataFrame) -> DataFrame:
    return seen.groupBy("pasta", "nome").agg(F.min("chegou_em").alias("chegou_em"))


def _limit(days: int) -> Column:
    return F.make_dt_interval(F.lit(days))


def decisions(seen: DataFrame, limit_days: int = LIMIT_DAYS, now: dt.datetime | None = None) -> DataFrame:
    """Per folder whether all feeds came in time, when that was decided, and the feeds that were not there.

    With ``now``, only folders that are complete, or whose limit lies before it. The limit's last
    instant still counts.
    """
    folders = seen.groupBy("pasta").agg(
        (F.min("chegou_em") + _limit(limit_days)).alias("fim"),
        F.collect_list(F.when(F.col("nome") != "", F.struct("nome", "chegou_em"))).alias("feeds"))
    there = F.filter("feeds", lambda f: f["chegou_em"] <= F.col("fim"))
    known = folders.select("pasta", "fim", there.alias("feeds")).withColumn("pronta", F.size("feeds") == len(REQUIRED))
    decided = known if now is None else known.where(F.col("pronta") | (F.col("fim") < F.lit(now)))
    return decided.select(
        "pasta", "pronta", F.when(F.col("pronta"), F.array_max(F.transform("feeds", lambda f: f["chegou_em"]))).otherwise(F.col("fim")).alias("decidida_em"),
        F.array_except(F.array(*map(F.lit, REQUIRED)), F.transform("feeds", lambda f: f["nome"])).alias("faltam"))


def _record(spark: SparkSession, out: str, found: DataFrame, batch_id: int) -> None:
    """Record the decisions that no other batch has recorded; a replay writes the same ones again."""
    if path_exists(spark, f"{out}/decisions"):
        found = found.join(recorded(spark, out).where(F.col("lote") != batch_id).select("pasta"), "pasta", "left_anti")
    stage_batch(found, batch_id, f"{out}/decisions")


def recorded(spark: SparkSession, out: str) -> DataFrame:
    """The decisions recorded so far, with the batch (``lote``) that brought each."""
    return spark.read.schema("pasta string, pronta boolean, decidida_em timestamp, faltam array<string>, lote bigint").parquet(f"{out}/decisions")


def watch(files: DataFrame, out: str, checkpoint: str, limit_days: int = LIMIT_DAYS) -> None:
    """Take new rows of a streamed file listing and record the deliveries that they decide.

    The clock is the latest arrival seen. ``recorded`` then gives each complete delivery and
    each one whose limit has passed, once.
    """
    spark = files.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new, known = arrivals(batch), read_current(spark, f"{out}/arrivals")
        commit_version(new if known is None else _first(known.unionByName(new)), f"{out}/arrivals")
        seen = read_current(spark, f"{out}/arrivals")
        _record(spark, out, decisions(seen, limit_days, seen.agg(F.max("chegou_em")).first()[0]), batch_id)

    run_batches(files, on_batch, checkpoint)


def report_overdue(spark: SparkSession, out: str, now: dt.datetime, limit_days: int = LIMIT_DAYS) -> None:
    """Record the deliveries whose limit has passed by ``now``, for times when no file arrives."""
    seen = read_current(spark, f"{out}/arrivals")
    if seen is not None:
        _record(spark, out, decisions(seen, limit_days, now), -int(now.timestamp()))
