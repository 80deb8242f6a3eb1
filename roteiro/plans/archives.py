"""Jobs over downloaded archives: expansion, parsing, schema checks and the per-archive fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.plans.fact import build_fact
from roteiro.plans.quality import mask_tax_id
from roteiro.sources import archives as A
from roteiro.session import discard, new_work_dir, stored
from roteiro.sinks.files import path_exists
from roteiro.sources.tables import read_table


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pacotes")


def archive_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted member of every readable archive: path, member name, bytes, length.

    Members and rejections, with their reasons, are written to tables in the work folder.
    """
    expanded = stored(A.expand_all(_archives(spark, tables_dir)), "expanded-archives")
    base = new_work_dir(spark, "archive_expand")
    expanded.where("motivo IS NOT NULL").select("caminho", "membro", "motivo").write.parquet(f"{base}/rejeitados.parquet")
    expanded.where("membro IS NOT NULL AND motivo IS NULL").drop("motivo").write.parquet(f"{base}/membros.parquet")
    return spark.read.parquet(f"{base}/membros.parquet")


class IncompleteArchiveError(RuntimeError):
    """Raised when a delivered archive lacks one of the four feeds."""


class OpenedArchives:
    """Archives opened and parsed once: ``expanded``, ``records``, ``checks`` and ``good``.

    ``good`` are the archives whose four feeds are all there and of the right width; others
    are turned away whole. With ``mask``, travellers' tax ids are masked before records are stored.
    """

    def __init__(self, archives: DataFrame, mask: bool = False):
        self.expanded = stored(A.expand_all(archives), "expanded-archives")
        members = self.expanded.where("motivo IS NULL").where(F.col("membro").isin(S.REQUIRED_FILES))
        records = A.member_records(members)
        self._records = stored(_masked(records) if mask else records, "archive-records")
        self.records = self._records.withColumn("_ok", A.width_ok(F.col("membro"), F.size("campos")))
        self.checks = stored(member_checks(archives, self.expanded, self.records), "member-checks")
        self.good = self.checks.groupBy("caminho").agg(F.bool_and("ok").alias("ok")).where("ok").select("caminho")

    def accepted(self) -> DataFrame:
        """The records, header included, of archives that are not turned away."""
        return self.records.join(self.good, "caminho", "left_semi")

    def invalid(self) -> DataFrame:
        """Records of the wrong width, with archive, member and position."""
        return self.records.where("linha > 1 AND NOT _ok").select("caminho", "membro", "linha", F.size("campos").alias("campos"))

    def rejections(self) -> DataFrame:
        """Unreadable archives, unsafe member names, and the feeds for which archives were turned away."""
        reason = F.when(F.col("presente"), F.lit("records or header of the wrong width")).otherwise(F.lit("feed is missing"))
        return self.expanded.where("motivo IS NOT NULL").select("caminho", "membro", "motivo").unionByName(
            self.checks.where("NOT ok").select("caminho", "membro", reason.alias("motivo")))

    def close(self) -> None:
        """Delete what was stored of the archives, their unmasked content included."""
        discard(self.expanded, self._records, self.checks)

    def require_feeds(self) -> None:
        """Stop when an archive lacks a feed; the error names up to twenty of them."""
        lacking = self.checks.where("NOT presente").orderBy("caminho", "membro").limit(20).collect()
        if lacking:
            raise IncompleteArchiveError("feeds are missing in " + "; ".join(f"{r.caminho}: {r.membro}" for r in lacking))


def _masked(records: DataFrame) -> DataFrame:
    """Parsed records with the tax ids of the trips member masked."""
    place = S.TRIP_COLUMNS.index("cpf_viajante")
    fields = F.transform("campos", lambda field, i: F.when(i == place, F.coalesce(mask_tax_id(field), field)).otherwise(field))
    return records.withColumn("campos", F.when(F.col("membro") == S.FEED_FILES["viagem"], fields).otherwise(F.col("campos")))


def _write_by_archive(rows: DataFrame, path: str, archives: DataFrame, parts: tuple[str, ...] = ()) -> None:
    """Write rows in a folder for each archive, replacing whatever the table held from ``archives``."""
    spark, parts = rows.sparkSession, (*parts, "pacote")
    rows = rows.withColumn("pacote", F.sha2("caminho", 256))
    if path_exists(spark, path):
        known = spark.read.schema(rows.schema).parquet(path)
        again = known.select(*parts).distinct().join(archives.select(F.sha2("caminho", 256).alias("pacote")).distinct(), "pacote", "left_semi")
        # New files replace only folders of the same name. An archive that moved to another month,
        # or has no rows any more, leaves others behind.
        left = stored(again.join(rows.select(*parts).distinct(), list(parts), "left_anti").select(*parts), "left-behind")
        if not left.isEmpty():
            kept = stored(known.join(left, list(parts), "left_anti").select(*rows.columns), "kept-rows")
            kept.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(path)
            discard(kept)
        discard(left)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def stage_archives(archives: DataFrame, out_dir: str, complete: bool = False) -> str:
    """Take downloaded archives into the staged feed tables below ``out_dir``.

    ``viagem``, ``trecho``, ``passagem`` and ``pagamento`` hold the records of every archive
    that passes its checks, as text, laid out by the year and month of its last change, with
    travellers' tax ids masked; ``arquivos`` lists their files, so the periodic run can start
    from here. ``rejeitados`` has each rejected archive, member name and feed with the reason,
    ``registros_invalidos`` the records of the wrong width. Staging an archive again replaces
    its own rows, also when it changed in another month or is rejected now. Months are in UTC. With ``complete``, an archive without one of the feeds fails the run, after
    the rejections are written.
    """
    base, opened = out_dir.rstrip("/"), OpenedArchives(archives, mask=True)
    _write_by_archive(opened.rejections(), f"{base}/rejeitados.parquet", archives)
    _write_by_archive(opened.invalid(), f"{base}/registros_invalidos.parquet", archives)
    if complete:
        try:
            opened.require_feeds()
        except IncompleteArchiveError:
            opened.close()
            raise

    day = F.date_from_unix_date(F.floor(F.unix_seconds("modificado_em") / 86_400).cast("int"))  # in UTC, whatever the session's zone
    times = archives.select("caminho", "modificado_em", F.year(day).alias("ano"), F.month(day).alias("mes"))
    accepted = opened.accepted().where("linha > 1").join(times, "caminho")
    for table, file_name in S.FEED_FILES.items():
        columns = [F.get("campos", F.lit(i)).alias(c) for i, c in enumerate(S.FEED_COLUMNS[table])]
        rows = accepted.where(F.col("membro") == file_name).select(
            *columns, F.concat_ws("/", "caminho", "membro").alias("arquivo"), "linha", "caminho", "ano", "mes")
        _write_by_archive(rows, f"{base}/{table}.parquet", archives, ("ano", "mes"))
    files = opened.expanded.where("membro IS NOT NULL AND motivo IS NULL").join(opened.good, "caminho", "left_semi")
    _write_by_archive(files.drop("motivo", "conteudo").join(times.select("caminho", "modificado_em"), "caminho").select(
        "caminho", F.concat_ws("/", "caminho", "membro").alias("arquivo"), "modificado_em", "tamanho"), f"{base}/arquivos_por_pacote.parquet", archives)
    listing = _staged(archives.sparkSession, base, "arquivos_por_pacote", "arquivo string, modificado_em timestamp, tamanho bigint")
    listing.withColumnRenamed("arquivo", "caminho").write.mode("overwrite").parquet(f"{base}/arquivos.parquet")
    opened.close()
    return base


def _staged(spark: SparkSession, base: str, table: str, schema: str) -> DataFrame:
    """A table written by archive; empty when no archive had rows for it."""
    return spark.read.schema(schema).parquet(f"{base}/{table}.parquet")


def staged_feed(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One feed of the staged archives, with its year and month."""
    columns = ", ".join(f"{c} string" for c in [*S.FEED_COLUMNS[table], "arquivo"])
    return _staged(spark, base, table, f"{columns}, linha bigint, ano int, mes int")


def land_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the downloaded archives and return the content of the four feed tables."""
    base = stage_archives(_archives(spark, tables_dir), new_work_dir(spark, "land_archives"))
    return reduce(DataFrame.unionByName, [staged_feed(spark, base, table).select(
        F.lit(table).alias("tabela"), "ano", "mes", "arquivo", "linha", F.array(*S.FEED_COLUMNS[table]).alias("campos"))
        for table in S.FEED_FILES])


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of every feed member as its list of fields; wrong widths set aside.

    Records of the wrong width are written to a table of their own in the work folder.
    """
    opened = OpenedArchives(_archives(spark, tables_dir))
    opened.invalid().write.parquet(f"{new_work_dir(spark, 'archive_ingest')}/registros_invalidos.parquet")
    return opened.records.where("linha > 1 AND _ok").select("caminho", "membro", "linha", "campos")


def csv_scan_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legs member of each archive, its 14 columns named by position, header discarded."""
    records = A.feed_records(_archives(spark, tables_dir), [S.FEED_FILES["trecho"]])
    return A.named_by_position(records, S.FEED_FILES["trecho"], S.LEG_COLUMNS)


def csv_scan_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips member of each archive: 16 chosen positions named from the header text."""
    members = A.feed_members(_archives(spark, tables_dir), [S.FEED_FILES["viagem"]])
    return A.trips_by_header(stored(A.member_records(members), "trip-records"))  # read for the header and for the rows


def member_checks(archives: DataFrame, expanded: DataFrame | None = None,
                  records: DataFrame | None = None) -> DataFrame:
    """Per readable archive and required member: presence, header width, record counts, ok.

    ``expanded`` and ``records`` may pass in an already materialised expansion and parse.
    """
    expanded = expanded if expanded is not None else A.expand_all(archives)
    readable = expanded.where("membro IS NOT NULL OR motivo IS NULL").select("caminho").distinct()
    wanted = readable.select("caminho", F.explode(F.array(*[F.lit(n) for n in S.REQUIRED_FILES])).alias("membro"))
    if records is None:
        records = A.member_records(expanded.where(F.col("motivo").isNull() & F.col("membro").isin(S.REQUIRED_FILES)))
    width = F.size("campos")
    stats = records.groupBy("caminho", "membro").agg(
        F.max(F.when(F.col("linha") == 1, width)).cast("int").alias("colunas_cabecalho"),
        F.count(F.when(F.col("linha") > 1, 1)).alias("registros"),
        F.count(F.when((F.col("linha") > 1) & ~A.width_ok(F.col("membro"), width), 1)).alias("registros_invalidos"))
    present = expanded.where(F.col("motivo").isNull()).select("caminho", "membro", F.lit(True).alias("presente")).distinct()
    out = wanted.join(present, ["caminho", "membro"], "left").join(stats, ["caminho", "membro"], "left")
    header_ok = A.width_ok(F.col("membro"), F.col("colunas_cabecalho"))
    presente = F.coalesce(F.col("presente"), F.lit(False))
    return out.select(
        "caminho", "membro", presente.alias("presente"),
        F.when(presente, F.col("colunas_cabecalho")).alias("colunas_cabecalho"),
        F.when(presente, F.coalesce("registros", F.lit(0))).alias("registros"),
        F.when(presente, F.coalesce("registros_invalidos", F.lit(0))).alias("registros_invalidos"),
        (presente & F.coalesce(header_ok, F.lit(False)) & (F.coalesce("registros_invalidos", F.lit(0)) == 0)).alias("ok"))


def member_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed member validation of each downloaded archive before anything is staged."""
    return member_checks(_archives(spark, tables_dir))


def archive_fact_of(archives: DataFrame) -> DataFrame:
    """The travel fact of each archive on its own, plus the archive path.

    Archives missing a feed member or holding any record of the wrong width give no rows; the
    reasons are written to a table in the work folder. Each feed's file order is its record
    order; every join, the forward fill and the payer choice stay within one archive.
    """
    opened = OpenedArchives(archives)
    opened.rejections().write.parquet(f"{new_work_dir(archives.sparkSession, 'archive_fact')}/rejeitados.parquet")
    with_header = opened.accepted()

    def feed(table: str) -> DataFrame:
        return A.named_by_position(with_header.where("linha > 1"), S.FEED_FILES[table], S.FEED_COLUMNS[table]).withColumn("arquivo", F.col("caminho"))

    trips = A.trips_by_header(with_header).withColumn("arquivo", F.col("caminho"))
    fact = build_fact(feed("trecho"), feed("passagem"), trips, feed("pagamento"), scope=["caminho"])
    return fact.select(*S.FACT_COLUMNS, "caminho")


def archive_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact transform run on each downloaded archive as delivered."""
    return archive_fact_of(_archives(spark, tables_dir))
