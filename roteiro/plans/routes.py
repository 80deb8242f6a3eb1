"""Route reports over legs and tickets: fares, outliers, busiest cities, gaps, networks.

Places are compared after trimming surrounding blanks; cities are title-cased and states
upper-cased, so case and blank variants of one place merge. A null part is a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.functions import parse
from roteiro.functions.text import city_key, state_key, title_case
from roteiro.operators.components import connected_components
from roteiro.operators.order import latest_versions
from roteiro.operators.quantiles import exact_quantile
from roteiro.plans import sqlparts as Q
from roteiro.sources.tables import read_table

ROUTE = ["origem_cidade", "origem_uf", "destino_cidade", "destino_uf"]


def priced_tickets(spark: SparkSession, tables_dir: str, **more: Column) -> DataFrame:
    """Distinct tickets whose fare can be read, with their normalised outbound route and ``more`` columns."""
    tickets = read_table(spark, tables_dir, "passagem").select(*S.TICKET_COLUMNS).distinct()
    priced = tickets.select(
        *S.TRIP_KEY,
        city_key("cidade_origem_ida").alias("origem_cidade"), state_key("uf_origem_ida").alias("origem_uf"),
        city_key("cidade_destino_ida").alias("destino_cidade"), state_key("uf_destino_ida").alias("destino_uf"),
        parse.money("valor_da_passagem").alias("valor"), *[column.alias(name) for name, column in more.items()])
    return priced.where(F.col("valor").isNotNull())


def route_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket count and average, lowest and highest fare per outbound route."""
    t = priced_tickets(spark, tables_dir)
    return t.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("bilhetes"), F.avg("valor").cast("double").alias("media"),
        F.min("valor").alias("minimo"), F.max("valor").alias("maximo"))


def fare_by_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and mean fare per outbound route and days from the ticket's issue to the trip's start.

    Days are negative for tickets issued after the start. Tickets without a trip, a readable fare
    or either date are left out.
    """
    starts = latest_versions(read_table(spark, tables_dir, "viagem"), read_table(spark, tables_dir, "arquivos"),
                             S.TRIP_KEY, ["periodo_data_inicio"]).select(
        F.struct(*S.TRIP_KEY).alias("k"), parse.date("periodo_data_inicio").alias("inicio"))
    tickets = priced_tickets(spark, tables_dir, data_emissao_compra=parse.date("data_emissao_compra")).withColumn("k", F.struct(*S.TRIP_KEY))
    days = F.date_diff("inicio", "data_emissao_compra")
    return tickets.join(starts, "k").withColumn("dias", days).where("dias IS NOT NULL").groupBy(*ROUTE, "dias").agg(
        F.count(F.lit(1)).alias("bilhetes"), F.avg("valor").cast("double").alias("media"))


def fare_outliers(spark: SparkSession, tables_dir: str, factor: int = 5, min_tickets: int = 10) -> DataFrame:
    """Tickets whose fare exceeds ``factor`` times the median fare of their route.

    Routes need at least ``min_tickets`` tickets. The median is exact (the ceil(n/2)-th
    smallest fare) and computed without ordering a whole route in one task.
    """
    t = priced_tickets(spark, tables_dir)
    sizes = t.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_tickets)
    median = exact_quantile(t, ROUTE, "valor", 0.5, "mediana")
    stats = sizes.join(median, [sizes[c].eqNullSafe(median[c]) for c in ROUTE]).select(
        *[sizes[c].alias(c) for c in ROUTE], "mediana")
    cond = [t[c].eqNullSafe(stats[c]) for c in ROUTE]
    flagged = t.join(stats, cond).where(t.valor > F.lit(factor) * stats.mediana)
    return flagged.select(*S.TRIP_KEY, *[t[c] for c in ROUTE], t.valor,
                          stats.mediana.cast(parse.MONEY_TYPE).alias("mediana"))


def top_cities_by_month(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` destination cities with most distinct arriving trips in each month."""
    legs = read_table(spark, tables_dir, "trecho").select(*S.LEG_COLUMNS).distinct()
    day = parse.date("destino_data")
    arrivals = legs.where(day.isNotNull()).select(
        F.year(day).alias("ano"), F.month(day).alias("mes"),
        city_key("destino_cidade").alias("destino_cidade"), state_key("destino_uf").alias("destino_uf"),
        F.struct(*S.TRIP_KEY).alias("k"))
    per_trip = arrivals.groupBy("ano", "mes", "destino_cidade", "destino_uf", "k").count()
    counts = per_trip.groupBy("ano", "mes", "destino_cidade", "destino_uf").agg(F.count(F.lit(1)).alias("viagens"))
    rank = Window.partitionBy("ano", "mes").orderBy(
        F.col("viagens").desc(), F.col("destino_cidade").asc_nulls_last(), F.col("destino_uf").asc_nulls_last())
    ranked = counts.withColumn("posicao", F.row_number().over(rank).cast("int")).where(F.col("posicao") <= k)
    return ranked.select(F.col("ano").cast("int"), F.col("mes").cast("int"), "posicao", "destino_cidade",
                         "destino_uf", "viagens")


def _place(city: str, state: str, country: str) -> F.Column:
    return F.struct(city_key(city).alias("c"), state_key(state).alias("u"), title_case(F.trim(country)).alias("p"))


def itinerary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs whose destination differs from where the trip's next leg starts."""
    legs = read_table(spark, tables_dir, "trecho").where(parse.digits_ok("sequencia_trecho"))
    legs = legs.withColumn("seq", F.col("sequencia_trecho").try_cast("int")).where(F.col("seq").isNotNull())
    listing = read_table(spark, tables_dir, "arquivos")
    latest = latest_versions(legs, listing, S.TRIP_KEY + ["seq"],
                             ["origem_cidade", "origem_uf", "origem_pais", "destino_cidade", "destino_uf", "destino_pais"])
    placed = latest.select(*S.TRIP_KEY, "seq",
                           _place("origem_cidade", "origem_uf", "origem_pais").alias("partida"),
                           _place("destino_cidade", "destino_uf", "destino_pais").alias("chegada"))
    nxt = Window.partitionBy(*S.TRIP_KEY).orderBy("seq")
    paired = placed.select(*S.TRIP_KEY, "seq", "chegada",
                           F.lead("seq").over(nxt).alias("seq_next"), F.lead("partida").over(nxt).alias("partida_next"))
    gaps = paired.where(F.col("seq_next").isNotNull() & ~F.col("chegada").eqNullSafe(F.col("partida_next")))
    return gaps.select(*S.TRIP_KEY, F.col("seq").alias("sequencia_trecho"), F.col("seq_next").alias("sequencia_seguinte"),
                       F.col("chegada.c").alias("chegada_cidade"), F.col("partida_next.c").alias("partida_cidade"))


def heavy_hitter_routes(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Leg routes (origin city, destination city) carrying at least ``share`` of all legs.

    Counted exactly with a map-side-combined aggregation: each task sends at most one
    partial count per route, and only routes above the threshold are kept.
    """
    legs = read_table(spark, tables_dir, "trecho").select(
        city_key("origem_cidade").alias("origem_cidade"), city_key("destino_cidade").alias("destino_cidade"))
    counts = legs.groupBy("origem_cidade", "destino_cidade").agg(F.count(F.lit(1)).alias("n"))
    total = legs.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "origem_cidade", "destino_cidade", F.col("n").cast("double").alias("legs"))


def route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places grouped into connected travel networks: linked directly or through others by legs."""
    legs = read_table(spark, tables_dir, "trecho").where(
        F.col("origem_cidade").isNotNull() & F.col("destino_cidade").isNotNull())
    edges = legs.select(
        F.struct(city_key("origem_cidade").alias("cidade"), state_key("origem_uf").alias("uf")).alias("a"),
        F.struct(city_key("destino_cidade").alias("cidade"), state_key("destino_uf").alias("uf")).alias("b"))
    comps = connected_components(edges, order_key=lambda p: F.struct(p.cidade, p.uf.isNull(), p.uf))
    return comps.select(F.col("node.cidade").alias("cidade"), F.col("node.uf").alias("uf"),
                        F.col("label.cidade").alias("componente_cidade"), F.col("label.uf").alias("componente_uf"),
                        F.col("size").alias("tamanho"))


_TICKETS = f"""(SELECT id_viagem, numero_da_proposta, {Q.city('cidade_origem_ida')} AS origem_cidade,
  {Q.state('uf_origem_ida')} AS origem_uf, {Q.city('cidade_destino_ida')} AS destino_cidade,
  {Q.state('uf_destino_ida')} AS destino_uf, {Q.money('valor_da_passagem')} AS valor
  FROM (SELECT DISTINCT {', '.join(S.TICKET_COLUMNS)} FROM passagem) WHERE {Q.money('valor_da_passagem')} IS NOT NULL)"""

# Reference SQL (DuckDB) of the route reports.
ROUTE_FARES_SQL = f"""
SELECT origem_cidade, origem_uf, destino_cidade, destino_uf, count(*) AS bilhetes, CAST(avg(valor) AS DOUBLE) AS media,
       min(valor) AS minimo, max(valor) AS maximo FROM {_TICKETS} GROUP BY 1, 2, 3, 4
"""

FARE_OUTLIERS_SQL = f"""
WITH t AS {_TICKETS},
r AS (SELECT *, row_number() OVER (PARTITION BY origem_cidade, origem_uf, destino_cidade, destino_uf ORDER BY valor) AS rn,
             count(*) OVER (PARTITION BY origem_cidade, origem_uf, destino_cidade, destino_uf) AS n FROM t),
m AS (SELECT origem_cidade, origem_uf, destino_cidade, destino_uf, max(valor) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS mediana
      FROM r WHERE n >= 10 GROUP BY 1, 2, 3, 4)
SELECT t.id_viagem, t.numero_da_proposta, t.origem_cidade, t.origem_uf, t.destino_cidade, t.destino_uf, t.valor, m.mediana
FROM t JOIN m ON t.origem_cidade IS NOT DISTINCT FROM m.origem_cidade AND t.origem_uf IS NOT DISTINCT FROM m.origem_uf
  AND t.destino_cidade IS NOT DISTINCT FROM m.destino_cidade AND t.destino_uf IS NOT DISTINCT FROM m.destino_uf
WHERE t.valor > 5 * m.mediana
"""

TOP_CITIES_BY_MONTH_SQL = f"""
WITH l AS (SELECT DISTINCT {', '.join(S.LEG_COLUMNS)} FROM trecho),
a AS (SELECT year({Q.date('destino_data')}) AS ano, month({Q.date('destino_data')}) AS mes,
             {Q.city('destino_cidade')} AS destino_cidade, {Q.state('destino_uf')} AS destino_uf, id_viagem, numero_da_proposta
      FROM l WHERE {Q.date('destino_data')} IS NOT NULL),
c AS (SELECT ano, mes, destino_cidade, destino_uf, count(DISTINCT (id_viagem, numero_da_proposta)) AS viagens FROM a GROUP BY 1, 2, 3, 4)
SELECT CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes, CAST(posicao AS INTEGER) AS posicao, destino_cidade, destino_uf, viagens
FROM (SELECT *, row_number() OVER (PARTITION BY ano, mes ORDER BY viagens DESC, destino_cidade ASC NULLS LAST, destino_uf ASC NULLS LAST) AS posicao FROM c)
WHERE posicao <= 5
"""

ITINERARY_GAPS_SQL = f"""
WITH l AS (SELECT t.*, CAST(sequencia_trecho AS INTEGER) AS seq,
                  row_number() OVER (PARTITION BY id_viagem, numero_da_proposta, CAST(sequencia_trecho AS INTEGER)
                                     ORDER BY a.modificado_em DESC, t.arquivo DESC, t.linha DESC) AS rn
           FROM trecho t LEFT JOIN arquivos a ON a.caminho = t.arquivo WHERE regexp_full_match(sequencia_trecho, '[0-9]+')),
k AS (SELECT id_viagem, numero_da_proposta, seq,
             {Q.city('origem_cidade')} AS oc, {Q.state('origem_uf')} AS ou, {Q.title('trim(origem_pais)')} AS op,
             {Q.city('destino_cidade')} AS dc, {Q.state('destino_uf')} AS du, {Q.title('trim(destino_pais)')} AS dp
      FROM l WHERE rn = 1),
p AS (SELECT *, lead(seq) OVER w AS nseq, lead(oc) OVER w AS noc, lead(ou) OVER w AS nou, lead(op) OVER w AS nop
      FROM k WINDOW w AS (PARTITION BY id_viagem, numero_da_proposta ORDER BY seq))
SELECT id_viagem, numero_da_proposta, seq AS sequencia_trecho, nseq AS sequencia_seguinte, dc AS chegada_cidade, noc AS partida_cidade
FROM p WHERE nseq IS NOT NULL AND (dc IS DISTINCT FROM noc OR du IS DISTINCT FROM nou OR dp IS DISTINCT FROM nop)
"""

HEAVY_HITTER_ROUTES_SQL = f"""
SELECT origem_cidade, destino_cidade, CAST(n AS DOUBLE) AS legs FROM (
  SELECT {Q.city('origem_cidade')} AS origem_cidade, {Q.city('destino_cidade')} AS destino_cidade, count(*) AS n,
         sum(count(*)) OVER () AS total FROM trecho GROUP BY 1, 2) WHERE n >= 0.01 * total
"""

FARE_BY_LEAD_TIME_SQL = f"""
SELECT {Q.city('cidade_origem_ida')} AS origem_cidade, {Q.state('uf_origem_ida')} AS origem_uf,
       {Q.city('cidade_destino_ida')} AS destino_cidade, {Q.state('uf_destino_ida')} AS destino_uf,
       CAST({Q.date('periodo_data_inicio')} - {Q.date('data_emissao_compra')} AS INTEGER) AS dias,
       count(*) AS bilhetes, CAST(avg({Q.money('valor_da_passagem')}) AS DOUBLE) AS media
FROM (SELECT DISTINCT {', '.join(S.TICKET_COLUMNS)} FROM passagem) p JOIN {Q.latest_trips('id_viagem, numero_da_proposta, periodo_data_inicio')} t
  ON p.id_viagem = t.id_viagem AND p.numero_da_proposta IS NOT DISTINCT FROM t.numero_da_proposta
WHERE {Q.money('valor_da_passagem')} IS NOT NULL AND {Q.date('periodo_data_inicio')} - {Q.date('data_emissao_compra')} IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""
