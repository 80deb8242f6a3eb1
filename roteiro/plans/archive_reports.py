"""From downloaded ZIP archives to both reports in one run.

Archives often repeat what earlier ones delivered. The fact is therefore built from each distinct
record once, in the order in which the archives first brought them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.plans.archives import stage_archives, staged_feed
from roteiro.plans.fact import build_fact
from roteiro.plans.reports import count_trips_and_rows
from roteiro.plans.staging import RUN_MONTH, RUN_YEAR
from roteiro.session import discard, new_work_dir, stored
from roteiro.sinks.files import publish_period
from roteiro.sinks.typed import load_period, typed_period
from roteiro.sources.tables import read_table


def merged_feed(feed: DataFrame, listing: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct record of staged archives once, nulls being equal, with ``arquivo`` and ``linha``.

    ``arquivo`` starts with the time of the archive that brought the record first, so that file
    order is the order of archives by time, then by path.
    """
    times = listing.select(F.col("caminho").alias("arquivo"), F.unix_micros("modificado_em").alias("at"))
    archive = F.regexp_replace("arquivo", "/[^/]*$", "")  # without the member's name
    came = F.struct(F.concat_ws(" ", F.format_string("%020d", F.coalesce("at", F.lit(0))), archive).alias("arquivo"), "linha")
    return feed.join(times, "arquivo", "left").groupBy(*columns).agg(F.min(came).alias("_first")).select(*columns, "_first.*")


def report_archives(archives: DataFrame, out_dir: str, year: int, month: int) -> DataFrame:
    """Stage archives, build the fact from all of them, and keep it and both reports below ``out_dir``.

    ``staged`` holds what ``stage_archives`` writes, rejections included, and ``feeds`` the merged
    feeds. The fact is published, loaded typed and reported under the run's ``year`` and ``month``.
    Returns all countries and agencies with their distinct trips and fact rows. Tax ids
    are masked from the first table on.
    """
    spark, base = archives.sparkSession, out_dir.rstrip("/")
    staged = stage_archives(archives, f"{base}/staged")
    listing, feeds = read_table(spark, staged, "arquivos"), {}
    for name, columns in S.FEED_COLUMNS.items():
        path = f"{base}/feeds/{name}.parquet"
        merged = merged_feed(staged_feed(spark, staged, name), listing, columns)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        feeds[name] = spark.read.schema(merged.schema).parquet(path)

    fact = stored(build_fact(feeds["trecho"], feeds["passagem"], feeds["viagem"], feeds["pagamento"]), "archives-fact")
    publish_period(fact, f"{base}/published", year, month)
    load_period(typed_period(fact, year, month), f"{base}/typed", year, month)
    reports = reduce(DataFrame.unionByName, [
        count_trips_and_rows(fact.select(*S.TRIP_KEY, F.col(column).alias("nome")), ["nome"]).select(
            F.lit(report).alias("relatorio"), "nome", "viagens", "linhas")
        for report, column in (("paises", "destino_pais"), ("orgaos", "nome_orgao_superior"))])
    path = f"{base}/reports/{year:04d}-{month:02d}"
    reports.write.mode("overwrite").parquet(path)
    discard(fact)
    return spark.read.schema(reports.schema).parquet(path)


def archives_to_reports(spark: SparkSession, tables_dir: str, year: int = RUN_YEAR, month: int = RUN_MONTH) -> DataFrame:
    """Both reports over everything that the downloaded archives hold."""
    return report_archives(read_table(spark, tables_dir, "pacotes"), new_work_dir(spark, "archives_to_reports"), year, month)
