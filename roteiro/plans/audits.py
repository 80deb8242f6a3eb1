"""Audits of single trips, gathered in one worklist, and of payments that came late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.functions import parse
from roteiro.functions.text import digest
from roteiro.plans import sqlparts as Q
from roteiro.plans.accounts import OVERLAPPING_TRIPS_SQL, overlapping_trips
from roteiro.plans.payments import trip_key
from roteiro.plans.routes import FARE_OUTLIERS_SQL, ITINERARY_GAPS_SQL, fare_outliers, itinerary_gaps
from roteiro.plans.trips import latest_trips
from roteiro.sources.tables import period_of, read_table


def _months(period) -> F.Column:
    """A ``YYYY-MM`` text as a number of months."""
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def late_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments delivered in a later month than their trip ended, per paying agency, year and months of delay.

    A payment counts once, when it was first delivered. Those whose trip's end or delivery month
    is unknown are counted with null ``ano`` and ``atraso``.
    """
    paid = read_table(spark, tables_dir, "pagamento").groupBy(*S.PAYMENT_COLUMNS).agg(F.min(period_of("arquivo")).alias("periodo"))
    ended = latest_trips(spark, tables_dir).select(trip_key().alias("k"), parse.date("periodo_data_fim").alias("fim"))
    dated = paid.withColumn("k", trip_key()).join(ended, "k", "left")
    delay = _months(F.col("periodo")) - _months(F.date_format("fim", "yyyy-MM"))
    late = dated.select("codigo_orgao_pagador", "k", parse.money("valor").alias("valor"), delay.alias("atraso"),
                        F.when(delay.isNotNull(), F.year("fim")).alias("ano")).where("atraso IS NULL OR atraso >= 1")
    by = ["codigo_orgao_pagador", "ano", "atraso"]
    per_trip = late.groupBy(*by, "k").agg(F.count(F.lit(1)).alias("pagamentos"), F.sum("valor").alias("total"))
    return per_trip.groupBy(*by).agg(F.sum("pagamentos").alias("pagamentos"), F.count(F.lit(1)).alias("viagens"),
                                     F.sum("total").cast(parse.MONEY_TYPE).alias("total"))


def _payments_by_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip key ``k``, what was paid, what came back, and both together; each payment once."""
    value = parse.money("valor")
    payments = read_table(spark, tables_dir, "pagamento").select(trip_key().alias("k"), "valor", digest(S.PAYMENT_COLUMNS).alias("_row")).distinct()
    return payments.groupBy("k").agg(
        F.coalesce(F.sum(F.when(value > 0, value)), F.lit(0)).cast(parse.MONEY_TYPE).alias("pago"),
        F.coalesce(F.sum(F.when(value < 0, -value)), F.lit(0)).cast(parse.MONEY_TYPE).alias("devolvido"),
        F.sum(value).cast(parse.MONEY_TYPE).alias("total"))


def unrefunded_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that did not take place, by their latest record, although not all money paid for them came back."""
    cancelled = latest_trips(spark, tables_dir, ["situacao", "codigo_orgao_solicitante"]).where(F.col("situacao") == "Não realizada").withColumn("k", trip_key())
    balance = (F.col("pago") - F.col("devolvido")).cast(parse.MONEY_TYPE)
    return cancelled.join(_payments_by_trip(spark, tables_dir), "k").select(
        *S.TRIP_KEY, "codigo_orgao_solicitante", "pago", "devolvido", balance.alias("saldo")).where("saldo > 0")


AUDITS = {"sobreposicao": overlapping_trips, "tarifa": fare_outliers, "itinerario": itinerary_gaps, "cancelada": unrefunded_cancellations}


def audit_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip that any audit found, once, with the names of the audits, its agency and what was paid for it."""
    found = reduce(DataFrame.unionByName, [audit(spark, tables_dir).select(trip_key().alias("k"), F.lit(name).alias("achado"))
                                           for name, audit in AUDITS.items()])
    names = F.array_intersect(F.array(*map(F.lit, AUDITS)), F.collect_set("achado"))
    agencies = latest_trips(spark, tables_dir, ["codigo_orgao_solicitante"]).select(trip_key().alias("k"), "codigo_orgao_solicitante")
    return found.groupBy("k").agg(names.alias("achados")).join(agencies, "k", "left").join(
        _payments_by_trip(spark, tables_dir).select("k", F.col("total").alias("pago")), "k", "left").select(
        "k.*", "codigo_orgao_solicitante", "achados", "pago")


# Reference SQL (DuckDB) of the audits.
_PAID = f"(SELECT *, {Q.money('valor')} AS v FROM (SELECT DISTINCT {', '.join(S.PAYMENT_COLUMNS)} FROM pagamento))"
_SAME = "p.id_viagem = t.id_viagem AND p.numero_da_proposta IS NOT DISTINCT FROM t.numero_da_proposta"

LATE_PAYMENTS_SQL = f"""
WITH p AS (SELECT {', '.join(S.PAYMENT_COLUMNS)},
             min(12 * TRY_CAST(regexp_extract(arquivo, '^portal/([0-9]{{4}})/([0-9]{{2}})/', 1) AS INTEGER)
                 + TRY_CAST(regexp_extract(arquivo, '^portal/([0-9]{{4}})/([0-9]{{2}})/', 2) AS INTEGER)) AS m FROM pagamento GROUP BY ALL),
j AS (SELECT p.*, {Q.date('periodo_data_fim')} AS fim FROM p LEFT JOIN {Q.latest_trips()} t ON {_SAME}),
d AS (SELECT *, m - 12 * year(fim) - month(fim) AS atraso FROM j)
SELECT codigo_orgao_pagador, CAST(CASE WHEN atraso IS NOT NULL THEN year(fim) END AS INTEGER) AS ano, CAST(atraso AS INTEGER) AS atraso,
       count(*) AS pagamentos, count(DISTINCT (id_viagem, numero_da_proposta)) AS viagens, CAST(sum({Q.money('valor')}) AS DECIMAL(18,2)) AS total
FROM d WHERE atraso IS NULL OR atraso >= 1 GROUP BY 1, 2, 3
"""

UNREFUNDED_CANCELLATIONS_SQL = f"""
SELECT *, pago - devolvido AS saldo FROM (
  SELECT t.id_viagem, t.numero_da_proposta, t.codigo_orgao_solicitante,
         CAST(coalesce(sum(v) FILTER (WHERE v > 0), 0) AS DECIMAL(18,2)) AS pago, CAST(coalesce(-sum(v) FILTER (WHERE v < 0), 0) AS DECIMAL(18,2)) AS devolvido
  FROM {Q.latest_trips()} t JOIN {_PAID} p ON {_SAME} WHERE t.situacao = 'Não realizada' GROUP BY 1, 2, 3) WHERE pago > devolvido
"""

AUDIT_WORKLIST_SQL = f"""
WITH a AS (SELECT id_viagem, numero_da_proposta, 1 AS n FROM ({OVERLAPPING_TRIPS_SQL}) UNION SELECT id_viagem, numero_da_proposta, 2 FROM ({FARE_OUTLIERS_SQL})
  UNION SELECT id_viagem, numero_da_proposta, 3 FROM ({ITINERARY_GAPS_SQL}) UNION SELECT id_viagem, numero_da_proposta, 4 FROM ({UNREFUNDED_CANCELLATIONS_SQL})),
t AS (SELECT id_viagem, numero_da_proposta, list(['sobreposicao', 'tarifa', 'itinerario', 'cancelada'][n] ORDER BY n) AS achados FROM a GROUP BY 1, 2)
SELECT t.id_viagem, t.numero_da_proposta,
       (SELECT any_value(codigo_orgao_solicitante) FROM {Q.latest_trips()} p WHERE {_SAME}) AS codigo_orgao_solicitante, achados,
       (SELECT CAST(sum(v) AS DECIMAL(18,2)) FROM {_PAID} p WHERE {_SAME}) AS pago
FROM t
"""
