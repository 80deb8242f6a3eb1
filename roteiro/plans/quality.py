"""Data-quality jobs over the staged feeds: profiles, duplicates, revisions, orphans, dates.

Each job is one aggregation-based plan over whole tables; per-column profiles unpivot the
columns into (column, value) rows so one aggregation covers all columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.functions import parse
from roteiro.functions.text import digest
from roteiro.operators.order import with_delivery_time
from roteiro.plans import sqlparts as Q
from roteiro.sources.tables import delivery_month, delivery_year, read_table

CPF_DOTTED = r"\A[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\z"
CPF_BARE = r"\A[0-9]{11}\z"


def column_format_ok(name: str) -> Column | None:
    """The format check of a feed column, or None for free text."""
    c = F.col(name)
    if name.startswith("periodo_data_") or name.endswith("_data") or name == "data_emissao_compra":
        return parse.date_ok(c)
    if name.startswith("valor") or name == "taxa_de_servico":
        return parse.money_ok(c)
    if name == "numero_diarias":
        return c.rlike(parse.UNSIGNED_DECIMAL)
    if name == "hora_emissao_compra":
        return parse.time_ok(c, strict=True)
    if name in ("id_viagem", "sequencia_trecho") or name.startswith("codigo_"):
        return parse.digits_ok(c)
    if name == "viagem_urgente":
        return c.isin("SIM", "NÃO")
    if name == "em_missao":
        return c.isin("Sim", "Não")
    return None


def profile_table(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows, nulls, distinct values and format failures per column of one table."""
    cells = []
    for c in columns:
        ok = column_format_ok(c)
        bad = F.lit(None).cast("int") if ok is None else F.when(F.col(c).isNotNull() & ~ok, 1).otherwise(0)
        cells.append(F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor"), bad.alias("bad"),
                              F.lit(ok is not None).alias("checked")))
    long = df.select(F.inline(F.array(*cells)))
    per_value = long.groupBy("coluna", "valor", "checked").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    prof = per_value.groupBy("coluna", "checked").agg(
        F.sum("n").alias("linhas"), F.sum(F.when(F.col("valor").isNull(), F.col("n")).otherwise(0)).alias("nulos"),
        F.count("valor").alias("distintos"), F.sum("bad").alias("invalidos"))
    return prof.select(F.lit(table).alias("tabela"), "coluna", "linhas", "nulos", "distintos",
                       F.when(F.col("checked"), F.col("invalidos")).cast("bigint").alias("invalidos"))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every business column of the four feeds."""
    parts = [profile_table(read_table(spark, tables_dir, t), t, cols) for t, cols in S.FEED_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicates_of(df: DataFrame, listing: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Per delivered file: rows, literal repeats, and lines delivered before in an earlier file."""
    counts = df.groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas"),
                                        F.count_distinct("linha").alias("_lines"))
    # Rows are told apart by digests, so that whole rows are never shuffled.
    lines = df.select(digest(columns).alias("_row"), "arquivo", "linha").distinct()
    timed = with_delivery_time(lines, listing).withColumn("_file", F.struct("modificado_em", "arquivo"))
    # One window group per distinct business row: its deliveries, bounded by the file count.
    first = F.min("_file").over(Window.partitionBy("_row"))
    flagged = timed.withColumn("_again", F.when(F.col("_file") > first, 1).otherwise(0))
    again = flagged.groupBy("arquivo").agg(F.sum("_again").alias("reentregues"))
    joined = counts.join(again, "arquivo")
    return joined.select(F.lit(table).alias("tabela"), "arquivo", "linhas",
                         (F.col("linhas") - F.col("_lines")).alias("repetidas"),
                         F.col("reentregues").cast("bigint").alias("reentregues"))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and delivered file: repeated lines and rows re-delivered from earlier files."""
    listing = read_table(spark, tables_dir, "arquivos")
    parts = [duplicates_of(read_table(spark, tables_dir, t), listing, t, cols) for t, cols in S.FEED_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


def revised_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips delivered in several versions and the columns whose values changed."""
    every = read_table(spark, tables_dir, "viagem").select(*S.TRIP_COLUMNS)
    # Few trips are delivered more than once; only their columns are compared.
    again = every.groupBy(F.struct(*S.TRIP_KEY).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_k")
    trips = every.withColumn("_k", F.struct(*S.TRIP_KEY)).join(again, "_k", "left_semi").drop("_k").distinct()
    value_cols = S.TRIP_COLUMNS[2:]
    # A column changed when two versions hold different values (min differs from max) or
    # some versions hold a value and others a null; min, max and count combine map-side.
    aggs = [F.count(F.lit(1)).alias("versoes")]
    for c in value_cols:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    per_trip = trips.groupBy(*S.TRIP_KEY).agg(*aggs).where(F.col("versoes") >= 2)
    changed = [F.when((F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))
                      | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versoes"))), F.lit(c))
               for c in value_cols]
    return per_trip.select(*S.TRIP_KEY, "versoes", F.array_compact(F.array(*changed)).alias("colunas"))


def orphan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg, ticket and payment rows whose trip key has no trip row."""
    keys = read_table(spark, tables_dir, "viagem").select(*S.TRIP_KEY).distinct().withColumn("_found", F.lit(1))
    parts = []
    for t in ("trecho", "passagem", "pagamento"):
        df = read_table(spark, tables_dir, t).select(*S.TRIP_KEY)
        marked = df.join(keys, S.TRIP_KEY, "left")
        orphan = F.col("_found").isNull()
        parts.append(marked.agg(
            F.count(F.when(orphan, 1)).alias("linhas"),
            F.count_distinct(F.when(orphan, F.struct(*S.TRIP_KEY))).alias("viagens"),
            F.count(F.lit(1)).alias("total")).select(F.lit(t).alias("tabela"), "linhas", "viagens", "total"))
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery month: rows, rows about an earlier travel month, unknown months, max delay."""
    trips = read_table(spark, tables_dir, "viagem")
    start = parse.date("periodo_data_inicio")
    y, m = delivery_year("arquivo"), delivery_month("arquivo")
    delay = (y * 12 + m) - (F.year(start) * 12 + F.month(start))
    rows = trips.select(y.alias("ano"), m.alias("mes"), delay.alias("d"))
    return rows.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("linhas"), F.count(F.when(F.col("d") >= 1, 1)).alias("atrasadas"),
        F.count(F.when(F.col("d").isNull(), 1)).alias("desconhecidas"), F.max("d").cast("int").alias("atraso_maximo"))


def mask_tax_id(c) -> Column:
    """Mask a full tax id (dotted or 11 bare digits) as ***.ddd.ddd-**; other text unchanged."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    digits = F.regexp_replace(col, r"[^0-9]", "")
    masked = F.concat(F.lit("***."), F.substring(digits, 4, 3), F.lit("."), F.substring(digits, 7, 3), F.lit("-**"))
    full = col.rlike(CPF_DOTTED) | col.rlike(CPF_BARE)
    return F.when(full, masked)


def scrub_trips(trips: DataFrame) -> DataFrame:
    """Trips with unmasked tax ids masked and a flag telling which rows were changed."""
    masked = mask_tax_id("cpf_viajante")
    cols = [F.coalesce(masked, F.col(c)).alias(c) if c == "cpf_viajante" else F.col(c)
            for c in S.TRIP_COLUMNS + ["arquivo", "linha"]]
    return trips.select(*cols, masked.isNotNull().alias("mascarado"))


def personal_data_scrub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips feed with every unmasked traveller tax id masked."""
    return scrub_trips(read_table(spark, tables_dir, "viagem"))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text of the feeds with its parsed day-first date (or null)."""
    sources = [("viagem", ["periodo_data_inicio", "periodo_data_fim"]),
               ("trecho", ["origem_data", "destino_data"]),
               ("passagem", ["data_emissao_compra"])]
    texts = [read_table(spark, tables_dir, t).select(F.explode(F.array(*cols)).alias("texto")) for t, cols in sources]
    distinct = reduce(DataFrame.unionByName, texts).where(F.col("texto").isNotNull()).distinct()
    return distinct.select("texto", parse.date("texto").alias("data"))


def ticket_problems(tickets: DataFrame) -> Column:
    """Names of the ticket columns whose non-null text cannot be read, in column order."""
    checks = [
        ("valor_da_passagem", parse.money_ok("valor_da_passagem")),
        ("taxa_de_servico", parse.money_ok("taxa_de_servico")),
        ("data_emissao_compra", parse.date_ok("data_emissao_compra")),
        ("hora_emissao_compra", parse.time_ok("hora_emissao_compra", strict=True)),
    ]
    return F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & ~ok, F.lit(c)) for c, ok in checks]))


def split_tickets(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean tickets and the quarantine of unreadable ones (with their reasons)."""
    marked = tickets.select(*S.TICKET_COLUMNS, "arquivo", "linha", ticket_problems(tickets).alias("motivos"))
    clean = marked.where(F.size("motivos") == 0).drop("motivos")
    quarantine = marked.where(F.size("motivos") > 0)
    return clean, quarantine


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tickets whose fare, fee, issue date or time cannot be read, with the reasons."""
    return split_tickets(read_table(spark, tables_dir, "passagem"))[1]


def _profile_sql() -> str:
    parts = []
    for t, cols in S.FEED_COLUMNS.items():
        for c in cols:
            if c.startswith("periodo_data_") or c.endswith("_data") or c == "data_emissao_compra":
                ok = f"{Q.date(c)} IS NOT NULL"
            elif c.startswith("valor") or c == "taxa_de_servico":
                ok = f"regexp_full_match({c}, '-?[0-9]+(,[0-9]{{1,2}})?')"
            elif c == "numero_diarias":
                ok = f"regexp_full_match({c}, '[0-9]+(,[0-9]{{1,2}})?')"
            elif c == "hora_emissao_compra":
                ok = f"regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')"
            elif c in ("id_viagem", "sequencia_trecho") or c.startswith("codigo_"):
                ok = f"regexp_full_match({c}, '[0-9]+')"
            elif c == "viagem_urgente":
                ok = f"{c} IN ('SIM', 'NÃO')"
            elif c == "em_missao":
                ok = f"{c} IN ('Sim', 'Não')"
            else:
                ok = None
            inv = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({ok}))" if ok else "CAST(NULL AS BIGINT)"
            parts.append(f"SELECT '{t}' AS tabela, '{c}' AS coluna, count(*) AS linhas, count(*) - count({c}) AS nulos, "
                         f"count(DISTINCT {c}) AS distintos, {inv} AS invalidos FROM {t}")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) of the quality jobs.
FEED_QUALITY_REPORT_SQL = _profile_sql()


def _dup_sql() -> str:
    parts = []
    for t, cols in S.FEED_COLUMNS.items():
        cl = ", ".join(cols)
        parts.append(f"""
SELECT '{t}' AS tabela, c.arquivo, c.linhas, c.linhas - c.lines AS repetidas, coalesce(r.reentregues, 0) AS reentregues
FROM (SELECT arquivo, count(*) AS linhas, count(DISTINCT linha) AS lines FROM {t} GROUP BY 1) c
LEFT JOIN (
  SELECT arquivo, count(*) FILTER (WHERE (modificado_em, arquivo) > first) AS reentregues FROM (
    SELECT l.*, a.modificado_em, min((a.modificado_em, l.arquivo)) OVER (PARTITION BY {cl}) AS first
    FROM (SELECT DISTINCT {cl}, arquivo, linha FROM {t}) l LEFT JOIN arquivos a ON a.caminho = l.arquivo) GROUP BY 1
) r USING (arquivo)""")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_REPORT_SQL = _dup_sql()

REVISED_ROWS_SQL = f"""
WITH v AS (SELECT DISTINCT {', '.join(S.TRIP_COLUMNS)} FROM viagem),
g AS (SELECT id_viagem, numero_da_proposta, count(*) AS versoes,
             {', '.join(f'count(DISTINCT {c}) AS d_{c}, count({c}) AS n_{c}' for c in S.TRIP_COLUMNS[2:])}
      FROM v GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT id_viagem, numero_da_proposta, versoes,
       list_filter([{', '.join(f"CASE WHEN d_{c} > 1 OR (n_{c} > 0 AND n_{c} < versoes) THEN '{c}' END" for c in S.TRIP_COLUMNS[2:])}],
                   lambda x: x IS NOT NULL) AS colunas
FROM g
"""

ORPHAN_RECORDS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS tabela, count(*) FILTER (WHERE k.id_viagem IS NULL) AS linhas,
       count(DISTINCT (x.id_viagem, x.numero_da_proposta)) FILTER (WHERE k.id_viagem IS NULL) AS viagens, count(*) AS total
FROM {t} x LEFT JOIN (SELECT DISTINCT id_viagem, numero_da_proposta FROM viagem) k
  ON x.id_viagem = k.id_viagem AND x.numero_da_proposta = k.numero_da_proposta""" for t in ("trecho", "passagem", "pagamento"))

LATE_ARRIVALS_SQL = f"""
SELECT ano, mes, count(*) AS linhas, count(*) FILTER (WHERE d >= 1) AS atrasadas, count(*) FILTER (WHERE d IS NULL) AS desconhecidas,
       CAST(max(d) AS INTEGER) AS atraso_maximo
FROM (SELECT CAST(regexp_extract(arquivo, '(^|/)([0-9]{{4}})/([0-9]{{2}})/', 2) AS INTEGER) AS ano,
             CAST(regexp_extract(arquivo, '(^|/)([0-9]{{4}})/([0-9]{{2}})/', 3) AS INTEGER) AS mes,
             {Q.date('periodo_data_inicio')} AS s FROM viagem) x,
     LATERAL (SELECT (ano * 12 + mes) - (year(s) * 12 + month(s)) AS d)
GROUP BY 1, 2
"""

PERSONAL_DATA_SCRUB_SQL = f"""
SELECT {', '.join(c if c != 'cpf_viajante' else "CASE WHEN m THEN '***.' || substr(dg, 4, 3) || '.' || substr(dg, 7, 3) || '-**' ELSE cpf_viajante END AS cpf_viajante" for c in S.TRIP_COLUMNS)},
       arquivo, linha, coalesce(m, false) AS mascarado
FROM (SELECT *, regexp_full_match(trim(cpf_viajante), '[0-9]{{3}}\\.[0-9]{{3}}\\.[0-9]{{3}}-[0-9]{{2}}|[0-9]{{11}}') AS m,
             regexp_replace(trim(cpf_viajante), '[^0-9]', '', 'g') AS dg FROM viagem)
"""

PARSE_DATES_SQL = f"""
SELECT texto, {Q.date('texto')} AS data FROM (
  SELECT periodo_data_inicio AS texto FROM viagem UNION SELECT periodo_data_fim FROM viagem
  UNION SELECT origem_data FROM trecho UNION SELECT destino_data FROM trecho UNION SELECT data_emissao_compra FROM passagem)
WHERE texto IS NOT NULL
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(S.TICKET_COLUMNS)}, arquivo, linha, list_filter([
    CASE WHEN valor_da_passagem IS NOT NULL AND NOT regexp_full_match(valor_da_passagem, '-?[0-9]+(,[0-9]{{1,2}})?') THEN 'valor_da_passagem' END,
    CASE WHEN taxa_de_servico IS NOT NULL AND NOT regexp_full_match(taxa_de_servico, '-?[0-9]+(,[0-9]{{1,2}})?') THEN 'taxa_de_servico' END,
    CASE WHEN data_emissao_compra IS NOT NULL AND {Q.date('data_emissao_compra')} IS NULL THEN 'data_emissao_compra' END,
    CASE WHEN hora_emissao_compra IS NOT NULL AND NOT regexp_full_match(hora_emissao_compra, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN 'hora_emissao_compra' END
  ], lambda x: x IS NOT NULL) AS motivos FROM passagem) WHERE len(motivos) > 0
"""
