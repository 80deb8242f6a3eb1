"""Chains of back-to-back trips per traveller, computed in day buckets.

A trip starts a new chain unless it starts at most one day after the latest end among the
traveller's earlier trips (ordered by start, end, trip key). That is a running maximum and
a running count per traveller. Rather than ordering all trips of a traveller in one task,
rows are bucketed by (traveller, start day, end day), a contiguous run of the order: each
bucket is scanned on its own, and the values carried in from earlier buckets come from a
summary with one row per traveller and (start, end) pair, which the calendar bounds however
many trips a traveller has. Within a bucket every trip ends the same day, so only a
bucket's first trip can start a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chain_trips(trips: DataFrame) -> DataFrame:
    """Number each traveller's chains from 1 and give each trip its chain's first start.

    Input columns: id_viagem, numero_da_proposta, cpf_viajante, nome, inicio (date), fim
    (date), with fim >= inicio. Output: id_viagem, numero_da_proposta, cpf_viajante, nome,
    cadeia, inicio_cadeia.
    """
    t = trips.withColumn("_tv", F.struct("cpf_viajante", "nome"))
    bucket = ["_tv", "inicio", "fim"]
    in_bucket = Window.partitionBy(*bucket).orderBy("id_viagem", "numero_da_proposta")
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    earlier_days = Window.partitionBy("_tv").orderBy("inicio", "fim").rowsBetween(Window.unboundedPreceding, -1)

    # Pass 1: the latest end before each trip, from its own bucket and from earlier ones.
    t = t.withColumn("_local_end", F.max("fim").over(before))
    day_end = t.groupBy(*bucket).agg(F.max("fim").alias("_day_end"))
    carried_end = day_end.select(*bucket, F.max("_day_end").over(earlier_days).alias("_carry_end"))
    t = t.join(carried_end, bucket)
    prev_end = F.greatest("_local_end", "_carry_end")
    t = t.withColumn("_new", F.when(prev_end.isNull() | (F.col("inicio") > F.date_add(prev_end, 1)), 1).otherwise(0))

    # Pass 2: running count of chain starts and the start of the current chain.
    t = t.withColumns({"_local_n": F.sum("_new").over(upto), "_local_started": F.max("_new").over(upto)})
    day_new = t.groupBy(*bucket).agg(F.sum("_new").alias("_day_n"))
    carried = day_new.select(
        *bucket,
        F.coalesce(F.sum("_day_n").over(earlier_days), F.lit(0)).alias("_carry_n"),
        F.max(F.when(F.col("_day_n") > 0, F.col("inicio"))).over(earlier_days).alias("_carry_start"))
    t = t.join(carried, bucket)
    return t.select(
        "id_viagem", "numero_da_proposta", "cpf_viajante", "nome",
        (F.col("_carry_n") + F.col("_local_n")).cast("int").alias("cadeia"),
        F.when(F.col("_local_started") == 1, F.col("inicio")).otherwise(F.col("_carry_start")).alias("inicio_cadeia"))
