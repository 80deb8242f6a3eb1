"""Reports over downloaded archives: merged records by hand, the reports against SQL, repeated deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from roteiro.plans.archive_reports import merged_feed, report_archives
from roteiro.plans.fact import TRAVEL_FACT_SQL
from tests.oracle import assert_same_rows, duck

REPORTS_SQL = f"""
WITH f AS ({TRAVEL_FACT_SQL.strip().rstrip(";")}),
n AS (SELECT 'paises' AS relatorio, destino_pais AS nome, id_viagem, numero_da_proposta FROM f
      UNION ALL SELECT 'orgaos', nome_orgao_superior, id_viagem, numero_da_proposta FROM f)
SELECT relatorio, nome, count(DISTINCT ROW(id_viagem, numero_da_proposta)) AS viagens, count(*) AS linhas FROM n GROUP BY ALL
"""


def test_records_stay_where_they_first_came(spark):
    listing = spark.createDataFrame([("b.zip/m", 1), ("a.zip/m", 2), ("a.zip.1/m", 2)], "caminho string, t bigint").selectExpr(
        "caminho", "timestamp_seconds(t) AS modificado_em")
    feed = spark.createDataFrame([("x", None, "a.zip/m", 2), ("x", None, "b.zip/m", 9), ("x", "", "a.zip.1/m", 2), ("x", "", "a.zip/m", 3),
                                  ("y", "1", "a.zip.1/m", 3), ("y", "1", "a.zip.1/m", 2), (None, None, "b.zip/m", 3)],
                                 "p string, q string, arquivo string, linha bigint")
    rows = merged_feed(feed, listing, ["p", "q"]).orderBy("arquivo", "linha").collect()
    assert [(r.p, r.q, r.arquivo.split(" ")[1], r.linha) for r in rows] == [
        (None, None, "b.zip", 3), ("x", None, "b.zip", 9), ("x", "", "a.zip", 3), ("y", "1", "a.zip.1", 2)]


def test_reports_follow_the_merged_feeds(spark, sf0001, scratch):
    archives = spark.read.parquet(f"{sf0001}/pacotes.parquet")
    reports = report_archives(archives, f"{scratch}/once", 2024, 1)
    assert reports.count() > 2
    assert_same_rows(reports, duck(f"{scratch}/once/feeds"), REPORTS_SQL)

    later = archives.withColumns({"caminho": F.concat(F.lit("again/"), "caminho"), "modificado_em": F.expr("modificado_em + INTERVAL 400 DAYS")})
    again = report_archives(archives.unionByName(later), f"{scratch}/twice", 2024, 1)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, reports.collect()), key=repr)
    fact, typed = spark.read.parquet(f"{scratch}/twice/published"), spark.read.parquet(f"{scratch}/twice/typed/2024-01/v-*")
    assert fact.count() == typed.count() == reports.where("relatorio = 'paises'").agg(F.sum("linhas")).first()[0]
