"""Accounts that the fact itself cannot give: lost tickets, whole trips, overlaps and history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.functions import parse
from roteiro.operators.order import last_by, with_delivery_time
from roteiro.plans import sqlparts as Q
from roteiro.plans.fact import build_fact, clean_legs, first_ticket_payers, ticket_origin_keys
from roteiro.plans.quality import mask_tax_id, scrub_trips, split_tickets
from roteiro.plans.reports import count_trips_and_rows
from roteiro.plans.trips import latest_trips
from roteiro.session import new_work_dir, stored
from roteiro.sinks.files import commit_parts, read_parts
from roteiro.sinks.growing import LABEL, append_versions, read_version, versions
from roteiro.sources.tables import FEEDS, read_table

PLACE = ["cidade", "uf", "pais"]


def fact_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each delivered ticket reaches the fact, and which step drops it if not.

    Per reason: ticket rows, distinct trips and fares. The first step that drops a ticket counts.
    """
    legs, tickets, trips, payments = (read_table(spark, tables_dir, t) for t in ("trecho", "passagem", "viagem", "pagamento"))

    def flagged(rows: DataFrame, keys: DataFrame, on: list[str], name: str) -> DataFrame:
        return rows.join(keys.select(*on).distinct().withColumn(name, F.lit(True)), on, "left")

    origins = clean_legs(legs).select(*S.TRIP_KEY, *[F.col(f"origem_{p}").alias(p) for p in PLACE])
    # Cleaning never changes a place twice, so a raw place that equals its cleaned form matches like it.
    same = F.lit(True)
    for p in PLACE:
        same = same & F.col(f"_raw_{p}").eqNullSafe(F.col(p))
    both = tickets.select("*", *[F.col(f"{p}_origem_ida").alias(f"_raw_{p}") for p in PLACE])
    rows = ticket_origin_keys(both, normalize=True).select(
        *S.TRIP_KEY, *[F.col(f"{p}_origem_ida").alias(p) for p in PLACE], *[f"_raw_{p}" for p in PLACE], "valor_da_passagem").withColumn("same", same)
    rows = flagged(rows, legs, S.TRIP_KEY, "leg")
    rows = flagged(rows, origins, [*S.TRIP_KEY, *PLACE], "origin")
    rows = flagged(rows, trips, S.TRIP_KEY, "trip")
    rows = flagged(rows, payments.where(F.col("tipo_pagamento") == S.TICKET_PAYMENT_TYPE), S.TRIP_KEY, "payer")
    reason = (F.when(F.col("leg").isNull(), "sem_trecho").when(F.col("origin").isNull(), "outra_origem").when(~F.col("same"), "grafia")
              .when(F.col("trip").isNull(), "sem_viagem").when(F.col("payer").isNull(), "sem_pagador").otherwise("no_fato"))
    per_trip = rows.groupBy(reason.alias("motivo"), F.struct(*S.TRIP_KEY).alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(parse.money("valor_da_passagem")).alias("v"))
    return per_trip.groupBy("motivo").agg(F.sum("n").alias("linhas"), F.count(F.lit(1)).alias("viagens"), F.sum("v").cast(parse.MONEY_TYPE).alias("valor"))


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip, the latest delivered, with its legs, tickets, payments and payer.

    Tickets that cannot be read are written to a table of their own in the work folder.
    """
    key = F.struct(*S.TRIP_KEY).alias("k")
    clean, unreadable = split_tickets(read_table(spark, tables_dir, "passagem"))
    unreadable.write.parquet(f"{new_work_dir(spark, 'trip_summary')}/tickets_unreadable.parquet")
    payments = read_table(spark, tables_dir, "pagamento")

    legs = read_table(spark, tables_dir, "trecho").groupBy(key).agg(F.count_distinct("sequencia_trecho").alias("trechos"))
    fare, fee = parse.money("valor_da_passagem"), parse.money("taxa_de_servico")
    tickets = clean.select(*S.TICKET_COLUMNS).distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias("bilhetes"), F.sum(F.coalesce(fare + fee, fare, fee)).cast(parse.MONEY_TYPE).alias("tarifas"))
    paid = payments.select(*S.PAYMENT_COLUMNS).distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias("pagamentos"), F.sum(parse.money("valor")).cast(parse.MONEY_TYPE).alias("pago"))
    payers = first_ticket_payers(payments).select(key, "codigo_orgao_pagador")

    rows = scrub_trips(latest_trips(spark, tables_dir)).select("*", key)
    for part in (legs, tickets, paid, payers):
        rows = rows.join(part, "k", "left")
    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).alias(c)

    return rows.select(*S.TRIP_KEY, "situacao", "codigo_orgao_superior", "codigo_orgao_solicitante", "cpf_viajante", "nome",
                       parse.date("periodo_data_inicio").alias("inicio"), parse.date("periodo_data_fim").alias("fim"),
                       count("trechos"), count("bilhetes"), "tarifas", count("pagamentos"), "pago", "codigo_orgao_pagador")


def overlapping_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that share a day with another trip of the same traveller, and with how many.

    A trip overlaps those that start by its end, less those that end before its start. Both
    are running counts over a traveller's days, so trips are never paired.
    """
    start, end = parse.date("periodo_data_inicio"), parse.date("periodo_data_fim")
    columns = ["situacao", "cpf_viajante", "nome", "periodo_data_inicio", "periodo_data_fim"]
    trips = latest_trips(spark, tables_dir, columns).where(~F.col("situacao").eqNullSafe("Não realizada")).select(
        *S.TRIP_KEY, F.coalesce(mask_tax_id("cpf_viajante"), "cpf_viajante").alias("cpf_viajante"),
        F.upper(F.trim("nome")).alias("nome"), start.alias("inicio"), end.alias("fim"))
    trips = stored(trips.where("cpf_viajante IS NOT NULL AND nome IS NOT NULL AND fim >= inicio"), "dated-trips")
    who = ["cpf_viajante", "nome"]
    days = trips.select(*who, F.explode(F.array(
        F.struct(F.col("inicio").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("fim").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))).alias("e")).groupBy(*who, "e.day").agg(
        F.sum("e.starts").alias("starts"), F.sum("e.ends").alias("ends"))
    so_far = Window.partitionBy(*who).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = days.select(*who, "day", F.sum("starts").over(so_far).alias("started"), (F.sum("ends").over(so_far) - F.col("ends")).alias("over"))
    joined = trips.join(counted.select(*who, F.col("day").alias("fim"), "started"), [*who, "fim"]).join(
        counted.select(*who, F.col("day").alias("inicio"), "over"), [*who, "inicio"])
    return joined.select(*S.TRIP_KEY, *who, "inicio", "fim", (F.col("started") - F.col("over") - 1).alias("outras")).where("outras > 0")


def trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each trip that was delivered, with the time in which it held.

    The deliveries are added to a new history in delivery order.
    """
    return extend_history(spark, new_work_dir(spark, "trip_history"), read_table(spark, tables_dir, "viagem"),
                          read_table(spark, tables_dir, "arquivos"))


def extend_history(spark: SparkSession, table: str, trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Add to the history at ``table`` those files of ``trips`` that it lacks; returns all versions.

    However many files are new, they are compared and written in one pass, in delivery order.

    Within a file a trip's last line counts. It is a new version if it differs from the trip's
    last one, and only new versions are written; tax ids are masked first. Files that were added
    before change nothing. A new file that is older than one already added is an error, as the
    versions after it have been numbered.
    """
    files = with_delivery_time(trips.select("arquivo").distinct(), listing).select("arquivo", F.unix_micros("modificado_em").alias("at"))
    added = [v["label"] for v in versions(spark, table)]
    found = {f"{r['at'] or 0:020d} {r['arquivo']}": (r["arquivo"], r["at"]) for r in files.collect()}
    new = [(label, *found[label]) for label in sorted(found.keys() - added)]
    if new and added and new[0][0] < added[-1]:
        raise ValueError(f"{new[0][1]} is older than a delivery that the history already holds")
    labelled = scrub_trips(trips).join(F.broadcast(spark.createDataFrame(new, f"{LABEL} string, arquivo string, at bigint")), "arquivo")
    if new:
        append_versions(_new_versions(labelled, read_version(spark, table)), table, [label for label, _, _ in new])
    history = read_version(spark, table)
    if history is None:
        history = _new_versions(labelled, None)  # without rows
    following = Window.partitionBy(*S.TRIP_KEY).orderBy("versao")
    return history.select(*S.TRIP_COLUMNS, "versao", "valido_de", F.lead("valido_de").over(following).alias("valido_ate"))


def _new_versions(delivered: DataFrame, history: DataFrame | None) -> DataFrame:
    """The delivered trips that are new or differ from their version before, numbered in delivery order."""
    values = S.TRIP_COLUMNS[2:]
    rows = last_by(delivered, [*S.TRIP_KEY, LABEL], ["linha"], [*values, "at"]).withColumn("versao", F.lit(None).cast("int"))
    if history is not None:
        last = last_by(history, S.TRIP_KEY, ["versao"], [*values, "versao"])
        rows = rows.unionByName(last.withColumns({LABEL: F.lit(""), "at": F.lit(None).cast("bigint")}))
    so_far = Window.partitionBy(*S.TRIP_KEY).orderBy(LABEL)
    state = F.struct(*values)
    changed = rows.withColumn("changed", F.col("versao").isNull() & ~state.eqNullSafe(F.lag(state).over(so_far)))
    first = F.coalesce(F.first("versao").over(so_far), F.lit(0))
    numbered = changed.withColumn("versao", (first + F.sum(F.col("changed").cast("int")).over(so_far)).cast("int"))
    return numbered.where("changed").select(*S.TRIP_COLUMNS, "versao", F.timestamp_micros("at").alias("valido_de"), LABEL)


def _month(part: int) -> Column:
    return F.regexp_extract("arquivo", r"^portal/([0-9]{4})/([0-9]{2})/", part).try_cast("int")


def monthly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact of every delivery month on its own, and both reports stored by month; returns the reports."""
    return build_months(spark, tables_dir, new_work_dir(spark, "monthly_backfill"))


def build_months(spark: SparkSession, tables_dir: str, out_dir: str, months: list[str] | None = None) -> DataFrame:
    """Build the fact and both reports of each delivery month apart, and keep them below ``out_dir``.

    All months are built in one plan. ``months``, such as ``["2023-07"]``, builds only those and
    leaves what is stored of the others as it is. A month that lacks a feed has no fact; it is
    listed in ``skipped`` with the feeds it lacks. Returns the stored reports of all months.
    """
    period = F.format_string("%04d-%02d", "ano", "mes")
    feeds = {t: read_table(spark, tables_dir, t).withColumns({"ano": _month(1), "mes": _month(2)}).where("ano IS NOT NULL") for t in FEEDS}
    if months is not None:
        feeds = {t: df.where(period.isin(months)) for t, df in feeds.items()}
    found = stored(reduce(DataFrame.unionByName, [df.select("ano", "mes", F.lit(t).alias("feed")).distinct() for t, df in feeds.items()]).groupBy(
        "ano", "mes").agg(F.array_except(F.array(*map(F.lit, FEEDS)), F.collect_set("feed")).alias("faltam")), "delivery-months")
    built = months if months is not None else [r.periodo for r in found.select(period.alias("periodo")).collect()]

    def keep(rows: DataFrame, name: str) -> DataFrame:
        commit_parts(rows.withColumn("_periodo", period), f"{out_dir}/{name}", "_periodo", built)
        kept = read_parts(spark, f"{out_dir}/{name}")
        return rows.limit(0) if kept is None else kept.select(*rows.columns)

    keep(found.where("size(faltam) > 0"), "skipped")
    whole = found.where("size(faltam) = 0").select("ano", "mes")
    scoped = {t: df.join(whole, ["ano", "mes"], "left_semi") for t, df in feeds.items()}
    fact = keep(build_fact(scoped["trecho"], scoped["passagem"], scoped["viagem"], scoped["pagamento"], scope=["ano", "mes"]), "fact")
    fact = fact.where(period.isin(built))
    reports = reduce(DataFrame.unionByName, [
        count_trips_and_rows(fact.withColumn("nome_", F.col(column)), ["ano", "mes", "nome_"]).select(
            "ano", "mes", F.lit(report).alias("relatorio"), F.col("nome_").alias("nome"), "viagens", "linhas")
        for report, column in (("paises", "destino_pais"), ("orgaos", "nome_orgao_superior"))])
    return keep(reports, "reports")


_MASKED = r"""CASE WHEN regexp_full_match(trim(cpf_viajante), '[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11}')
  THEN '***.' || substr(regexp_replace(cpf_viajante, '[^0-9]', '', 'g'), 4, 3) || '.' ||
       substr(regexp_replace(cpf_viajante, '[^0-9]', '', 'g'), 7, 3) || '-**' ELSE cpf_viajante END"""

_BUSINESS = ", ".join(S.TRIP_COLUMNS)

# Reference SQL (DuckDB): all deliveries at once.
TRIP_HISTORY_SQL = f"""
WITH d AS (SELECT v.* REPLACE ({_MASKED} AS cpf_viajante), modificado_em FROM viagem v LEFT JOIN arquivos ON arquivo = caminho
           QUALIFY row_number() OVER (PARTITION BY id_viagem, numero_da_proposta, arquivo ORDER BY linha DESC) = 1),
c AS (SELECT * FROM d WINDOW t AS (PARTITION BY id_viagem, numero_da_proposta ORDER BY modificado_em, arquivo)
      QUALIFY ROW({_BUSINESS}) IS DISTINCT FROM lag(ROW({_BUSINESS})) OVER t)
SELECT {_BUSINESS}, CAST(row_number() OVER t AS INTEGER) AS versao, modificado_em AS valido_de, lead(modificado_em) OVER t AS valido_ate
FROM c WINDOW t AS (PARTITION BY id_viagem, numero_da_proposta ORDER BY modificado_em, arquivo)
"""

# Overlaps are counted by comparing every two trips of a traveller.
OVERLAPPING_TRIPS_SQL = f"""
WITH t AS (SELECT id_viagem, numero_da_proposta, {_MASKED} AS cpf_viajante, upper(trim(nome)) AS nome,
                  {Q.date('periodo_data_inicio')} AS inicio, {Q.date('periodo_data_fim')} AS fim
           FROM {Q.latest_trips()} WHERE situacao IS DISTINCT FROM 'Não realizada'),
v AS (SELECT *, row_number() OVER () AS i FROM t WHERE cpf_viajante IS NOT NULL AND nome IS NOT NULL AND fim >= inicio)
SELECT a.* EXCLUDE (i), count(*) AS outras FROM v a JOIN v b
  ON a.cpf_viajante = b.cpf_viajante AND a.nome = b.nome AND a.i <> b.i AND a.inicio <= b.fim AND b.inicio <= a.fim GROUP BY ALL
"""
