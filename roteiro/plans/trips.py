"""Reports over the latest delivered version of each trip.

A trip may be delivered several times (late, re-delivered, revised). These reports first
keep, per trip key, the version from the most recently modified file (then the larger path,
then the highest line), as an aggregate that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.functions import parse
from roteiro.operators.order import latest_versions
from roteiro.operators.quantiles import exact_quantile
from roteiro.operators.chains import chain_trips
from roteiro.plans import sqlparts as Q
from roteiro.sources.tables import read_table


def trip_key() -> F.Column:
    """The trip key as one value: a struct compares a null proposal number equal to a null."""
    return F.struct(*S.TRIP_KEY)


def latest_trips(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The latest delivered version of every trip, all 22 business columns plus provenance.

    With ``columns``, only those are read and shuffled beside the trip's key.
    """
    trips = read_table(spark, tables_dir, "viagem")
    listing = read_table(spark, tables_dir, "arquivos")
    return latest_versions(trips, listing, S.TRIP_KEY, columns or S.TRIP_COLUMNS[2:] + ["arquivo", "linha"])


def urgent_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of urgent trips per requesting agency; unknown flags are counted apart."""
    flag = F.upper(F.trim("viagem_urgente"))
    trips = latest_trips(spark, tables_dir).select("codigo_orgao_solicitante", flag.alias("f"))
    known = F.col("f").isin("SIM", "NÃO")
    agg = trips.groupBy("codigo_orgao_solicitante").agg(
        F.count(F.when(known, 1)).alias("viagens"),
        F.count(F.when(F.col("f") == "SIM", 1)).alias("urgentes"),
        F.count(F.when(~known | F.col("f").isNull(), 1)).alias("desconhecidas"))
    return agg.withColumn("parcela", F.when(F.col("viagens") > 0, F.col("urgentes") / F.col("viagens")))


def traveller_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traveller (tax id and name, both known): trips taken, first and last start day."""
    trips = latest_trips(spark, tables_dir).where(F.col("cpf_viajante").isNotNull() & F.col("nome").isNotNull())
    start = parse.date("periodo_data_inicio")
    return trips.groupBy("cpf_viajante", "nome").agg(
        F.count(F.lit(1)).alias("viagens"), F.min(start).alias("primeira"), F.max(start).alias("ultima"))


def trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip length in days per parent agency, with trips whose period is unusable set aside."""
    start, end = parse.date("periodo_data_inicio"), parse.date("periodo_data_fim")
    days = F.when(end >= start, F.datediff(end, start) + 1)
    trips = latest_trips(spark, tables_dir).select("codigo_orgao_superior", days.alias("d"))
    return trips.groupBy("codigo_orgao_superior").agg(
        F.count("d").alias("viagens"), F.avg("d").alias("dias_medio"),
        F.max("d").cast("int").alias("dias_maximo"),
        (F.count(F.lit(1)) - F.count("d")).alias("descartadas"))


def trip_cost_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost of each trip: per diems + tickets + other costs - refunds, exact decimals."""
    trips = latest_trips(spark, tables_dir)
    parts = trips.select(*S.TRIP_KEY,
                         parse.money("valor_diarias").alias("diarias"),
                         parse.money("valor_passagens").alias("passagens"),
                         parse.money("valor_devolucao").alias("devolucao"),
                         parse.money("valor_outros_gastos").alias("outros"))
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0).cast(parse.MONEY_TYPE))

    total = (z("diarias") + z("passagens") + z("outros") - z("devolucao")).cast(parse.MONEY_TYPE)
    any_known = F.coalesce("diarias", "passagens", "devolucao", "outros").isNotNull()
    return parts.withColumn("total", F.when(any_known, total))


def purpose_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of trip purposes: trips using each word and its total occurrences.

    Words are maximal runs of Unicode letters, lower-cased; the count per (word, trip) is
    combined before the count per word, so a common word never gathers its rows in one task.
    """
    trips = latest_trips(spark, tables_dir).where(F.col("motivo").isNotNull())
    words = trips.select(trip_key().alias("k"),
                         F.explode(F.regexp_extract_all("motivo", F.lit(r"\p{L}+"), 0)).alias("w"))
    per_trip = words.groupBy(F.lower("w").alias("termo"), "k").agg(F.count(F.lit(1)).alias("n"))
    return per_trip.groupBy("termo").agg(F.count(F.lit(1)).alias("viagens"), F.sum("n").alias("ocorrencias"))


def destinations_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per destination of a trip's free-text list: place and state or country."""
    trips = latest_trips(spark, tables_dir).where(F.col("destinos").isNotNull())
    pieces = F.filter(F.transform(F.split("destinos", ","), lambda x: F.trim(x)), lambda x: x != "")
    exploded = trips.select(*S.TRIP_KEY, F.posexplode(pieces).alias("pos", "piece"))
    has_slash = F.col("piece").contains("/")
    return exploded.select(
        *S.TRIP_KEY, (F.col("pos") + 1).cast("int").alias("posicao"),
        F.when(has_slash, F.trim(F.regexp_extract("piece", r"(?s)^(.*)/[^/]*$", 1))).otherwise(F.col("piece")).alias("lugar"),
        F.when(has_slash, F.trim(F.substring_index("piece", "/", -1))).alias("regiao"))


def _distinct_rows(df: DataFrame, columns) -> DataFrame:
    return df.select(*columns).distinct()


def ticket_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a trip's first valid ticket issue and its start, per parent agency."""
    trips = latest_trips(spark, tables_dir).select(
        trip_key().alias("k"), "codigo_orgao_superior", parse.date("periodo_data_inicio").alias("inicio"))
    trips = trips.where(F.col("inicio").isNotNull())
    tickets = read_table(spark, tables_dir, "passagem")
    issue = tickets.groupBy(trip_key().alias("k")).agg(F.min(parse.date("data_emissao_compra")).alias("emissao"))
    leads = trips.join(issue.where(F.col("emissao").isNotNull()), "k").select(
        "codigo_orgao_superior", F.datediff("inicio", "emissao").alias("lead"))
    stats = leads.groupBy("codigo_orgao_superior").agg(
        F.count(F.lit(1)).alias("viagens"), F.avg("lead").alias("media"),
        F.min("lead").cast("int").alias("minimo"), F.max("lead").cast("int").alias("maximo"))
    # Leads are day counts: few distinct values per agency, so per-value counts suffice.
    median = exact_quantile(leads, ["codigo_orgao_superior"], "lead", 0.5, "mediana", few_values=True)
    joined = stats.join(median, stats.codigo_orgao_superior.eqNullSafe(median.codigo_orgao_superior), "left")
    return joined.select(stats.codigo_orgao_superior, "viagens", "media",
                         F.col("mediana").cast("int").alias("mediana"), "minimo", "maximo")


def _payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = read_table(spark, tables_dir, "pagamento")
    return _distinct_rows(payments, S.PAYMENT_COLUMNS)


def per_diem_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared per-diem value of each trip's latest version against per diems actually paid."""
    declared = latest_trips(spark, tables_dir).select(
        trip_key().alias("k"), parse.money("valor_diarias").alias("declarado"))
    pay = _payment_rows(spark, tables_dir)
    per_diem = F.when(F.col("tipo_pagamento") == S.PER_DIEM_PAYMENT_TYPE, parse.money("valor"))
    paid = pay.groupBy(trip_key().alias("k")).agg(F.sum(per_diem).cast(parse.MONEY_TYPE).alias("pago"))
    both = declared.join(paid, "k", "full")
    return both.select(F.col("k.id_viagem").alias("id_viagem"), F.col("k.numero_da_proposta").alias("numero_da_proposta"),
                       "declarado", "pago", (F.col("pago") - F.col("declarado")).cast(parse.MONEY_TYPE).alias("diferenca"))


def cross_agency_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips paid by an agency other than the requester: trips, payments and amount per pair."""
    trips = latest_trips(spark, tables_dir).select(trip_key().alias("k"), "codigo_orgao_solicitante")
    pay = _payment_rows(spark, tables_dir).select(trip_key().alias("k"), "codigo_orgao_pagador", "valor")
    joined = pay.join(trips, "k").where(
        F.col("codigo_orgao_pagador").isNotNull()
        & ~F.col("codigo_orgao_pagador").eqNullSafe(F.col("codigo_orgao_solicitante")))
    per_trip = joined.groupBy("codigo_orgao_solicitante", "codigo_orgao_pagador", "k").agg(
        F.count(F.lit(1)).alias("n"), F.sum(parse.money("valor")).alias("v"))
    return per_trip.groupBy("codigo_orgao_solicitante", "codigo_orgao_pagador").agg(
        F.count(F.lit(1)).alias("viagens"), F.sum("n").alias("pagamentos"),
        F.sum("v").cast(parse.MONEY_TYPE).alias("total"))


def approx_distinct_travellers(spark: SparkSession, tables_dir: str, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct travellers (tax id and name, both known) per parent agency.

    A theta sketch per agency merges across tasks in fixed memory (2^lg_entries hashes);
    below that many travellers it holds every hash and the count is exact, above it the
    relative error is about 1/sqrt(2^lg_entries).
    """
    trips = read_table(spark, tables_dir, "viagem")
    traveller = F.when(F.col("cpf_viajante").isNotNull() & F.col("nome").isNotNull(),
                       F.xxhash64("cpf_viajante", "nome"))
    est = trips.groupBy("codigo_orgao_superior").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(traveller, lg_entries)).alias("viajantes"))
    return est.select("codigo_orgao_superior", F.col("viajantes").cast("double"))


def trip_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of each traveller's back-to-back trips (start at most a day after the chain's end)."""
    trips = latest_trips(spark, tables_dir).where(F.col("cpf_viajante").isNotNull() & F.col("nome").isNotNull())
    dated = trips.select(*S.TRIP_KEY, "cpf_viajante", "nome",
                         parse.date("periodo_data_inicio").alias("inicio"),
                         parse.date("periodo_data_fim").alias("fim"))
    valid = dated.where(F.col("inicio").isNotNull() & F.col("fim").isNotNull() & (F.col("fim") >= F.col("inicio")))
    return chain_trips(valid)


_LATEST = Q.latest_trips()

# Reference SQL (DuckDB) of the latest-version trip reports.
URGENT_SHARE_SQL = f"""
SELECT codigo_orgao_solicitante,
       count(*) FILTER (WHERE f IN ('SIM', 'NÃO')) AS viagens,
       count(*) FILTER (WHERE f = 'SIM') AS urgentes,
       count(*) FILTER (WHERE f IS NULL OR f NOT IN ('SIM', 'NÃO')) AS desconhecidas,
       CASE WHEN count(*) FILTER (WHERE f IN ('SIM', 'NÃO')) > 0
            THEN (count(*) FILTER (WHERE f = 'SIM'))::DOUBLE / count(*) FILTER (WHERE f IN ('SIM', 'NÃO')) END AS parcela
FROM (SELECT codigo_orgao_solicitante, upper(trim(viagem_urgente)) AS f FROM {_LATEST}) GROUP BY 1
"""

TRAVELLER_ACTIVITY_SQL = f"""
SELECT cpf_viajante, nome, count(*) AS viagens, min({Q.date('periodo_data_inicio')}) AS primeira,
       max({Q.date('periodo_data_inicio')}) AS ultima
FROM {_LATEST} WHERE cpf_viajante IS NOT NULL AND nome IS NOT NULL GROUP BY 1, 2
"""

TRIP_DURATIONS_SQL = f"""
SELECT codigo_orgao_superior, count(d) AS viagens, avg(d) AS dias_medio, CAST(max(d) AS INTEGER) AS dias_maximo,
       count(*) - count(d) AS descartadas
FROM (SELECT codigo_orgao_superior,
             CASE WHEN {Q.date('periodo_data_fim')} >= {Q.date('periodo_data_inicio')}
                  THEN date_diff('day', {Q.date('periodo_data_inicio')}, {Q.date('periodo_data_fim')}) + 1 END AS d
      FROM {_LATEST}) GROUP BY 1
"""

TRIP_COST_TOTALS_SQL = f"""
SELECT id_viagem, numero_da_proposta, diarias, passagens, devolucao, outros,
       CASE WHEN coalesce(diarias, passagens, devolucao, outros) IS NOT NULL THEN
         CAST(coalesce(diarias, 0) + coalesce(passagens, 0) + coalesce(outros, 0) - coalesce(devolucao, 0) AS DECIMAL(18,2)) END AS total
FROM (SELECT id_viagem, numero_da_proposta, {Q.money('valor_diarias')} AS diarias, {Q.money('valor_passagens')} AS passagens,
             {Q.money('valor_devolucao')} AS devolucao, {Q.money('valor_outros_gastos')} AS outros FROM {_LATEST})
"""

PURPOSE_TERMS_SQL = f"""
SELECT termo, count(DISTINCT (id_viagem, numero_da_proposta)) AS viagens, count(*) AS ocorrencias
FROM (SELECT id_viagem, numero_da_proposta, lower(unnest(regexp_extract_all(motivo, '\\p{{L}}+'))) AS termo
      FROM {_LATEST} WHERE motivo IS NOT NULL) GROUP BY termo
"""

DESTINATIONS_SPLIT_SQL = f"""
WITH p AS (SELECT id_viagem, numero_da_proposta,
                  list_filter(list_transform(string_split(destinos, ','), lambda x: trim(x)), lambda x: x <> '') AS parts
           FROM {_LATEST} WHERE destinos IS NOT NULL),
e AS (SELECT id_viagem, numero_da_proposta, unnest(range(1, len(parts) + 1)) AS i, parts FROM p)
SELECT id_viagem, numero_da_proposta, CAST(i AS INTEGER) AS posicao,
       CASE WHEN contains(parts[i], '/') THEN trim(regexp_extract(parts[i], '(?s)^(.*)/[^/]*$', 1)) ELSE parts[i] END AS lugar,
       CASE WHEN contains(parts[i], '/') THEN trim(regexp_extract(parts[i], '/([^/]*)$', 1)) END AS regiao
FROM e
"""

TICKET_LEAD_TIME_SQL = f"""
WITH t AS (SELECT id_viagem, numero_da_proposta, codigo_orgao_superior, {Q.date('periodo_data_inicio')} AS inicio FROM {_LATEST}),
i AS (SELECT id_viagem, numero_da_proposta, min({Q.date('data_emissao_compra')}) AS emissao FROM passagem GROUP BY 1, 2),
l AS (SELECT codigo_orgao_superior, date_diff('day', emissao, inicio) AS lead
      FROM t JOIN i ON t.id_viagem = i.id_viagem AND t.numero_da_proposta IS NOT DISTINCT FROM i.numero_da_proposta
      WHERE inicio IS NOT NULL AND emissao IS NOT NULL),
r AS (SELECT codigo_orgao_superior, lead, row_number() OVER (PARTITION BY codigo_orgao_superior ORDER BY lead) AS rn,
             count(*) OVER (PARTITION BY codigo_orgao_superior) AS n FROM l)
SELECT codigo_orgao_superior, count(*) AS viagens, avg(lead) AS media,
       CAST(max(lead) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS INTEGER) AS mediana,
       CAST(min(lead) AS INTEGER) AS minimo, CAST(max(lead) AS INTEGER) AS maximo
FROM r GROUP BY 1
"""

_PAY = "(SELECT DISTINCT id_viagem, numero_da_proposta, codigo_orgao_superior, nome_orgao_superior, codigo_orgao_pagador, " \
       "nome_orgao_pagador, codigo_unidade_gestora_pagadora, nome_unidade_gestora_pagadora, tipo_pagamento, valor FROM pagamento)"

PER_DIEM_RECONCILIATION_SQL = f"""
WITH d AS (SELECT id_viagem, numero_da_proposta, {Q.money('valor_diarias')} AS declarado FROM {_LATEST}),
p AS (SELECT id_viagem, numero_da_proposta,
             CAST(sum(CASE WHEN tipo_pagamento = 'DIÁRIAS' THEN {Q.money('valor')} END) AS DECIMAL(18,2)) AS pago
      FROM {_PAY} GROUP BY 1, 2)
SELECT coalesce(d.id_viagem, p.id_viagem) AS id_viagem,
       CASE WHEN d.id_viagem IS NOT NULL THEN d.numero_da_proposta ELSE p.numero_da_proposta END AS numero_da_proposta,
       declarado, pago, CAST(pago - declarado AS DECIMAL(18,2)) AS diferenca
FROM d FULL JOIN p ON d.id_viagem = p.id_viagem AND d.numero_da_proposta IS NOT DISTINCT FROM p.numero_da_proposta
"""

CROSS_AGENCY_PAYMENTS_SQL = f"""
SELECT t.codigo_orgao_solicitante, p.codigo_orgao_pagador,
       count(DISTINCT (p.id_viagem, p.numero_da_proposta)) AS viagens, count(*) AS pagamentos,
       CAST(sum({Q.money('p.valor')}) AS DECIMAL(18,2)) AS total
FROM {_PAY} p JOIN {_LATEST} t ON p.id_viagem = t.id_viagem AND p.numero_da_proposta IS NOT DISTINCT FROM t.numero_da_proposta
WHERE p.codigo_orgao_pagador IS NOT NULL AND p.codigo_orgao_pagador IS DISTINCT FROM t.codigo_orgao_solicitante
GROUP BY 1, 2
"""

TRIP_CHAINS_SQL = f"""
WITH t AS (SELECT id_viagem, numero_da_proposta, cpf_viajante, nome, {Q.date('periodo_data_inicio')} AS inicio,
                  {Q.date('periodo_data_fim')} AS fim FROM {_LATEST}
           WHERE cpf_viajante IS NOT NULL AND nome IS NOT NULL),
v AS (SELECT * FROM t WHERE inicio IS NOT NULL AND fim IS NOT NULL AND fim >= inicio),
m AS (SELECT *, max(fim) OVER (PARTITION BY cpf_viajante, nome ORDER BY inicio, fim, id_viagem, numero_da_proposta
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_fim FROM v),
f AS (SELECT *, CASE WHEN prev_fim IS NULL OR inicio > prev_fim + INTERVAL 1 DAY THEN 1 ELSE 0 END AS novo FROM m)
SELECT id_viagem, numero_da_proposta, cpf_viajante, nome,
       CAST(sum(novo) OVER w AS INTEGER) AS cadeia,
       max(CASE WHEN novo = 1 THEN inicio END) OVER w AS inicio_cadeia
FROM f WINDOW w AS (PARTITION BY cpf_viajante, nome ORDER BY inicio, fim, id_viagem, numero_da_proposta
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Exact counts; the sketch matches them below 2^14 travellers per agency.
APPROX_DISTINCT_TRAVELLERS_SQL = """
SELECT codigo_orgao_superior,
       CAST(count(DISTINCT (cpf_viajante, nome)) FILTER (WHERE cpf_viajante IS NOT NULL AND nome IS NOT NULL) AS DOUBLE) AS viajantes
FROM viagem GROUP BY 1
"""
