"""Structured Streaming jobs over feed files as they land.

Each job reads a landing folder with the file source, which remembers in its checkpoint
which files it has taken, so a restart continues with files not yet processed and never
takes one twice. Sinks are written per micro-batch with ``foreachBatch`` in a way that a
replayed batch rewrites instead of adding: staged rows go to the partition of their batch
id, and maintained results are committed as whole table versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roteiro import schemas as S
from roteiro.functions import parse
from roteiro.functions.text import digest
from roteiro.plans.fact import fact_of_pairs, fill_ticket_values, join_legs_tickets
from roteiro.sinks.files import commit_parts, commit_version, current_version, path_exists, read_current
from roteiro.sinks.typed import TRIP_BUCKETS, buckets_of, trip_bucket

#: A backlog is taken in about so many batches: each one costs a commit of all results, however few its rows.
BACKLOG_BATCHES = 4

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"


def feed_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the feed files landing below ``landing`` (Parquet, any folder depth).

    New files are taken oldest first (by modification time), ``files_per_batch`` at a time; when so many
    have landed that this would take more than ``BACKLOG_BATCHES`` batches, each takes its share of them.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("latestFirst", "false")
    if files_per_batch:
        landed = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing).inputFiles()
        share = -(-len(landed) // BACKLOG_BATCHES)
        reader = reader.option("maxFilesPerTrigger", max(files_per_batch, share))
    return reader.parquet(landing)


def run_batches(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process what has arrived since the last run and stop; each batch goes to ``on_batch`` with its number."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stage_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write one micro-batch into its own ``lote`` partition; a replay rewrites the same one."""
    (batch.withColumn("lote", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("lote").parquet(table))


def ingest_files(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Stage every landed file exactly once into ``table``, each batch under its ``lote``."""
    run_batches(feed_stream(spark, landing, schema, files_per_batch),
         lambda df, batch_id: stage_batch(df, batch_id, table), checkpoint)


def _once(stream: DataFrame, columns: list[str], *wanted: Column) -> DataFrame:
    """The ``wanted`` values of each distinct row, told apart by ``columns``; they must follow from these.

    What has been seen is kept as digests, so the state holds 32 bytes a row, however wide the rows are.
    """
    return stream.select(digest(columns).alias("_row"), *wanted).dropDuplicates(["_row"]).drop("_row")


def ticket_payment_totals(stream: DataFrame) -> DataFrame:
    """Running ticket-payment count and amount per parent agency, re-deliveries counted once."""
    paid = _once(stream.where(F.col("tipo_pagamento") == S.TICKET_PAYMENT_TYPE), S.PAYMENT_COLUMNS,
                 F.col("codigo_orgao_superior"), parse.money("valor").alias("valor"))
    return paid.groupBy("codigo_orgao_superior").agg(
        F.count(F.lit(1)).alias("pagamentos"), F.sum("valor").cast(parse.MONEY_TYPE).alias("total"))


def tickets_issued_per_day(stream: DataFrame) -> DataFrame:
    """Distinct tickets issued and their fares per issue day (event time: issue date and time).

    Rows without a real issue date are skipped; a missing or unreadable time counts as
    midnight. No watermark is set, so tickets that arrive late still update their day.
    """
    day = parse.date("data_emissao_compra")
    clock = F.coalesce(parse.time_text("hora_emissao_compra"), F.lit("00:00:00"))
    at = F.to_timestamp_ntz(F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), clock), F.lit("yyyy-MM-dd HH:mm:ss"))
    issued = _once(stream.where(day.isNotNull()), S.TICKET_COLUMNS, at.alias("emitido_em"),
                   parse.money("valor_da_passagem").alias("valor"))
    per_day = issued.groupBy(F.window("emitido_em", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("bilhetes"),
        F.sum("valor").cast(parse.MONEY_TYPE).alias("valor"))
    return per_day.select(F.to_date(F.col("w.start")).alias("dia"), "bilhetes", "valor")


def maintain(spark: SparkSession, result: DataFrame, table: str, checkpoint: str) -> None:
    """Keep a streaming aggregate's full result as the current version of ``table``.

    Each micro-batch emits the complete result, committed as a new version; a replayed
    batch commits the same rows again.
    """
    # Every distinct row seen is kept as state: on disk, so that it may outgrow the executors' memory.
    # Each partition commits a store of its own in every batch, so there is one a core, not more.
    before = {key: spark.conf.get(key) for key in (STATE_STORE, PARTITIONS)}
    spark.conf.set(STATE_STORE, ROCKSDB)
    spark.conf.set(PARTITIONS, min(int(before[PARTITIONS]), spark.sparkContext.defaultParallelism))
    try:
        run_batches(result, lambda df, batch_id: commit_version(df, table), checkpoint, mode="complete")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def refresh_fact(spark: SparkSession, landings: dict[str, str], schemas: dict[str, StructType],
                 staged: dict[str, str], fact_table: str, checkpoints: dict[str, str],
                 files_per_batch: int | None = None) -> None:
    """Stage each feed's new files and refresh the fact after every micro-batch.

    The fact is kept in parts by trip, beside its filled leg-ticket pairs. New trips and
    payments change only their own trips, so only the parts with such trips are read and
    written. The forward fill runs across trips, so new legs or tickets can change any later
    row; they renew the pairs and all parts. The refresh waits until every feed has rows.
    Read the fact with ``read_parts``.
    """
    pairs_table = f"{fact_table}-pairs"

    def on_batch(name: str):
        def handle(df: DataFrame, batch_id: int) -> None:
            stage_batch(df, batch_id, staged[name])
            if all(path_exists(spark, path) for path in staged.values()):
                refresh(name, df)
        return handle

    def refresh(name: str, batch: DataFrame) -> None:
        feeds = {feed: spark.read.schema(schemas[feed]).parquet(path) for feed, path in staged.items()}
        buckets = buckets_of(batch)
        if name in ("trecho", "passagem") or current_version(spark, pairs_table) is None:
            pairs = fill_ticket_values(join_legs_tickets(feeds["trecho"], feeds["passagem"]))
            commit_version(pairs.withColumn("parte", trip_bucket()), pairs_table, partition_by=["parte"])
            buckets = list(range(TRIP_BUCKETS))
        affected = read_current(spark, pairs_table).where(F.col("parte").isin(buckets)).drop("parte")
        trips, payments = (feeds[feed].where(trip_bucket().isin(buckets)) for feed in ("viagem", "pagamento"))
        fact = fact_of_pairs(affected, trips, payments)
        commit_parts(fact.withColumn("parte", trip_bucket()), fact_table, "parte", buckets)

    for name in ("viagem", "trecho", "passagem", "pagamento"):
        run_batches(feed_stream(spark, landings[name], schemas[name], files_per_batch), on_batch(name), checkpoints[name])
