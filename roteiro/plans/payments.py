"""Reports over the payments feed: distinct payments, totals, rollups, reconciliation.

Re-deliveries and repeated lines are removed first by reducing the feed to distinct rows
over its ten business columns (a null equals a null), an aggregation that combines
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.functions import parse
from roteiro.plans import sqlparts as Q
from roteiro.sources.tables import in_period, read_table


def trip_key() -> F.Column:
    return F.struct(*S.TRIP_KEY)


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Distinct payment rows over the business columns, with how often each was delivered."""
    return payments.groupBy(*S.PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("ocorrencias"))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated payment rows removed: one row per distinct business row and its count."""
    return distinct_payments(read_table(spark, tables_dir, "pagamento"))


def _reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pagamento").select(*S.PAYMENT_COLUMNS).distinct()


def agency_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, distinct trips and total amount per parent agency and payment type."""
    pay = _reduced(spark, tables_dir)
    per_trip = pay.groupBy("codigo_orgao_superior", "tipo_pagamento", trip_key().alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(parse.money("valor")).alias("v"))
    return per_trip.groupBy("codigo_orgao_superior", "tipo_pagamento").agg(
        F.sum("n").alias("pagamentos"), F.count(F.lit(1)).alias("viagens"),
        F.sum("v").cast(parse.MONEY_TYPE).alias("total"))


def refund_ratio_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each paying agency got back against what it paid for tickets and per diems.

    ``razao`` is null for an agency that paid nothing, and above 1 when more came back.
    """
    value = parse.money("valor")
    paid = F.col("tipo_pagamento").isin("PASSAGEM", "DIÁRIAS") & (value > 0)
    totals = _reduced(spark, tables_dir).groupBy("codigo_orgao_pagador").agg(*[
        F.coalesce(F.sum(v), F.lit(0)).cast(parse.MONEY_TYPE).alias(name)
        for name, v in (("devolvido", F.when(value < 0, -value)), ("pago", F.when(paid, value)))])
    return totals.withColumn("razao", F.when(F.col("pago") != 0, F.col("devolvido").cast("double") / F.col("pago").cast("double")))


def spend_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment totals per unit, paying agency and parent agency, with subtotals and a total."""
    pay = _reduced(spark, tables_dir)
    cols = ["codigo_orgao_superior", "codigo_orgao_pagador", "codigo_unidade_gestora_pagadora"]
    rolled = pay.rollup(*cols).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("pagamentos"),
        F.sum(parse.money("valor")).cast(parse.MONEY_TYPE).alias("total"))
    nivel = (F.lit(3) - F.bit_count("_gid")).cast("int")
    return rolled.select(nivel.alias("nivel"), *cols, "pagamentos", "total")


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip, ticket payments against the fares and fees of its tickets, exact decimals."""
    pay = _reduced(spark, tables_dir)
    paid = pay.groupBy(trip_key().alias("k")).agg(
        F.sum(F.when(F.col("tipo_pagamento") == S.TICKET_PAYMENT_TYPE, parse.money("valor"))).alias("pago"))
    tickets = read_table(spark, tables_dir, "passagem").select(*S.TICKET_COLUMNS).distinct()
    fare, fee = parse.money("valor_da_passagem"), parse.money("taxa_de_servico")
    zero = F.lit(0).cast(parse.MONEY_TYPE)
    billed = tickets.groupBy(trip_key().alias("k")).agg(
        F.sum(F.coalesce(fare, zero) + F.coalesce(fee, zero)).alias("_s"),
        (F.count(fare) + F.count(fee)).alias("_n"))
    billed = billed.select("k", F.when(F.col("_n") > 0, F.col("_s")).alias("bilhetes"))
    both = paid.join(billed, "k", "full")
    return both.select(
        F.col("k.id_viagem").alias("id_viagem"), F.col("k.numero_da_proposta").alias("numero_da_proposta"),
        F.col("pago").cast(parse.MONEY_TYPE).alias("pago"), F.col("bilhetes").cast(parse.MONEY_TYPE).alias("bilhetes"),
        (F.col("pago") - F.col("bilhetes")).cast(parse.MONEY_TYPE).alias("diferenca"))


def agency_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paying agency codes seen under several name spellings, with the most common one."""
    pay = read_table(spark, tables_dir, "pagamento").where(
        F.col("codigo_orgao_pagador").isNotNull() & F.col("nome_orgao_pagador").isNotNull())
    spellings = pay.groupBy("codigo_orgao_pagador", "nome_orgao_pagador").agg(F.count(F.lit(1)).alias("n"))
    per_code = spellings.groupBy("codigo_orgao_pagador").agg(
        F.count(F.lit(1)).alias("variantes"),
        F.array_sort(F.collect_list("nome_orgao_pagador")).alias("nomes"),
        F.min_by("nome_orgao_pagador", F.struct(-F.col("n"), F.col("nome_orgao_pagador"))).alias("canonico"),
        F.count_distinct(F.upper(F.trim("nome_orgao_pagador"))).alias("_folded"))
    return per_code.where(F.col("variantes") >= 2).select(
        "codigo_orgao_pagador", "variantes", "nomes", "canonico", (F.col("_folded") == 1).alias("so_caixa"))


def approx_payment_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per payment type.

    A quantile sketch per type (rank error 1/accuracy of the group size) merges across tasks,
    so no type's amounts are gathered in one place.
    """
    pay = _reduced(spark, tables_dir).select("tipo_pagamento", parse.money("valor").cast("double").alias("v"))
    pay = pay.where(F.col("v").isNotNull())
    q = pay.groupBy("tipo_pagamento").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("tipo_pagamento", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def conform_payments(payments: DataFrame, strict: bool = False) -> DataFrame:
    """Payments with declared types; ``_errors`` names every value that did not fit.

    Codes and the trip id become numbers, the amount a decimal; text longer than 255
    characters is reported but kept whole. ``strict`` fails on the first bad value instead.
    """
    typed = {
        "id_viagem": parse.code("id_viagem", "bigint"),
        "codigo_orgao_superior": parse.code("codigo_orgao_superior"),
        "codigo_orgao_pagador": parse.code("codigo_orgao_pagador"),
        "codigo_unidade_gestora_pagadora": parse.code("codigo_unidade_gestora_pagadora"),
        "valor": parse.money("valor"),
    }
    out_cols = S.PAYMENT_COLUMNS + ["arquivo", "linha"]
    checks = []
    for c in out_cols:
        if c in typed:
            checks.append(F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(c)))
        elif c != "linha":
            checks.append(F.when(F.length(c) > S.TEXT_LIMIT, F.lit(c)))
    errors = F.array_compact(F.array(*checks))
    if strict:
        errors = F.when(F.size(errors) == 0, errors).otherwise(
            F.raise_error(F.concat(F.lit("value does not fit its type in: "), F.array_join(errors, ", "))))
    return payments.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in out_cols],
                           errors.alias("_errors"))


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments feed converted to declared types, with an error column per row."""
    return conform_payments(read_table(spark, tables_dir, "pagamento"))


def period_scan(spark: SparkSession, tables_dir: str, year: int = 2023, month: int = 7) -> DataFrame:
    """The staged payments delivered in one year and month (by delivery folder, not travel)."""
    return in_period(read_table(spark, tables_dir, "pagamento"), year, month)


_PAY = ("(SELECT DISTINCT " + ", ".join(S.PAYMENT_COLUMNS) + " FROM pagamento)")

# Reference SQL (DuckDB) of the payment reports.
DISTINCT_ROWS_SQL = f"SELECT {', '.join(S.PAYMENT_COLUMNS)}, count(*) AS ocorrencias FROM pagamento GROUP BY ALL"

AGENCY_PAYMENT_TOTALS_SQL = f"""
SELECT codigo_orgao_superior, tipo_pagamento, count(*) AS pagamentos,
       count(DISTINCT (id_viagem, numero_da_proposta)) AS viagens, CAST(sum({Q.money('valor')}) AS DECIMAL(18,2)) AS total
FROM {_PAY} GROUP BY 1, 2
"""

REFUND_RATIO_BY_AGENCY_SQL = f"""
SELECT *, CASE WHEN pago <> 0 THEN CAST(devolvido AS DOUBLE) / CAST(pago AS DOUBLE) END AS razao FROM (
  SELECT codigo_orgao_pagador, CAST(coalesce(sum(-v) FILTER (WHERE v < 0), 0) AS DECIMAL(18,2)) AS devolvido,
         CAST(coalesce(sum(v) FILTER (WHERE v > 0 AND tipo_pagamento IN ('PASSAGEM', 'DIÁRIAS')), 0) AS DECIMAL(18,2)) AS pago
  FROM (SELECT *, {Q.money('valor')} AS v FROM {_PAY}) GROUP BY 1)
"""

SPEND_ROLLUP_SQL = f"""
SELECT CAST(3 - bit_count(CAST(grouping(codigo_orgao_superior, codigo_orgao_pagador, codigo_unidade_gestora_pagadora) AS INTEGER)) AS INTEGER) AS nivel,
       codigo_orgao_superior, codigo_orgao_pagador, codigo_unidade_gestora_pagadora, count(*) AS pagamentos,
       CAST(sum({Q.money('valor')}) AS DECIMAL(18,2)) AS total
FROM {_PAY} GROUP BY ROLLUP (codigo_orgao_superior, codigo_orgao_pagador, codigo_unidade_gestora_pagadora)
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH p AS (SELECT id_viagem, numero_da_proposta,
                  sum(CASE WHEN tipo_pagamento = 'PASSAGEM' THEN {Q.money('valor')} END) AS pago FROM {_PAY} GROUP BY 1, 2),
t AS (SELECT id_viagem, numero_da_proposta,
             CASE WHEN count({Q.money('valor_da_passagem')}) + count({Q.money('taxa_de_servico')}) > 0 THEN
               sum(coalesce({Q.money('valor_da_passagem')}, 0) + coalesce({Q.money('taxa_de_servico')}, 0)) END AS bilhetes
      FROM (SELECT DISTINCT {', '.join(S.TICKET_COLUMNS)} FROM passagem) GROUP BY 1, 2)
SELECT coalesce(p.id_viagem, t.id_viagem) AS id_viagem,
       CASE WHEN p.id_viagem IS NOT NULL THEN p.numero_da_proposta ELSE t.numero_da_proposta END AS numero_da_proposta,
       CAST(pago AS DECIMAL(18,2)) AS pago, CAST(bilhetes AS DECIMAL(18,2)) AS bilhetes,
       CAST(pago - bilhetes AS DECIMAL(18,2)) AS diferenca
FROM p FULL JOIN t ON p.id_viagem = t.id_viagem AND p.numero_da_proposta IS NOT DISTINCT FROM t.numero_da_proposta
"""

AGENCY_NAME_VARIANTS_SQL = """
WITH s AS (SELECT codigo_orgao_pagador, nome_orgao_pagador, count(*) AS n FROM pagamento
           WHERE codigo_orgao_pagador IS NOT NULL AND nome_orgao_pagador IS NOT NULL GROUP BY 1, 2)
SELECT codigo_orgao_pagador, count(*) AS variantes, list_sort(list(nome_orgao_pagador)) AS nomes,
       arg_min(nome_orgao_pagador, (-n, nome_orgao_pagador)) AS canonico,
       count(DISTINCT upper(trim(nome_orgao_pagador))) = 1 AS so_caixa
FROM s GROUP BY 1 HAVING count(*) >= 2
"""

CONFORM_TYPES_SQL = f"""
SELECT CASE WHEN regexp_full_match(id_viagem, '[0-9]+') THEN TRY_CAST(id_viagem AS BIGINT) END AS id_viagem,
       numero_da_proposta,
       CASE WHEN regexp_full_match(codigo_orgao_superior, '[0-9]+') THEN TRY_CAST(codigo_orgao_superior AS INTEGER) END AS codigo_orgao_superior,
       nome_orgao_superior,
       CASE WHEN regexp_full_match(codigo_orgao_pagador, '[0-9]+') THEN TRY_CAST(codigo_orgao_pagador AS INTEGER) END AS codigo_orgao_pagador,
       nome_orgao_pagador,
       CASE WHEN regexp_full_match(codigo_unidade_gestora_pagadora, '[0-9]+') THEN TRY_CAST(codigo_unidade_gestora_pagadora AS INTEGER) END AS codigo_unidade_gestora_pagadora,
       nome_unidade_gestora_pagadora, tipo_pagamento, {Q.money('valor')} AS valor, arquivo, linha,
       list_filter([
         CASE WHEN id_viagem IS NOT NULL AND NOT coalesce(regexp_full_match(id_viagem, '[0-9]+') AND TRY_CAST(id_viagem AS BIGINT) IS NOT NULL, false) THEN 'id_viagem' END,
         CASE WHEN length(numero_da_proposta) > 255 THEN 'numero_da_proposta' END,
         CASE WHEN codigo_orgao_superior IS NOT NULL AND NOT coalesce(regexp_full_match(codigo_orgao_superior, '[0-9]+') AND TRY_CAST(codigo_orgao_superior AS INTEGER) IS NOT NULL, false) THEN 'codigo_orgao_superior' END,
         CASE WHEN length(nome_orgao_superior) > 255 THEN 'nome_orgao_superior' END,
         CASE WHEN codigo_orgao_pagador IS NOT NULL AND NOT coalesce(regexp_full_match(codigo_orgao_pagador, '[0-9]+') AND TRY_CAST(codigo_orgao_pagador AS INTEGER) IS NOT NULL, false) THEN 'codigo_orgao_pagador' END,
         CASE WHEN length(nome_orgao_pagador) > 255 THEN 'nome_orgao_pagador' END,
         CASE WHEN codigo_unidade_gestora_pagadora IS NOT NULL AND NOT coalesce(regexp_full_match(codigo_unidade_gestora_pagadora, '[0-9]+') AND TRY_CAST(codigo_unidade_gestora_pagadora AS INTEGER) IS NOT NULL, false) THEN 'codigo_unidade_gestora_pagadora' END,
         CASE WHEN length(nome_unidade_gestora_pagadora) > 255 THEN 'nome_unidade_gestora_pagadora' END,
         CASE WHEN length(tipo_pagamento) > 255 THEN 'tipo_pagamento' END,
         CASE WHEN valor IS NOT NULL AND {Q.money('valor')} IS NULL THEN 'valor' END,
         CASE WHEN length(arquivo) > 255 THEN 'arquivo' END], lambda x: x IS NOT NULL) AS _errors
FROM pagamento
"""

PERIOD_SCAN_SQL = "SELECT * FROM pagamento WHERE arquivo LIKE 'portal/2023/07/%'"
