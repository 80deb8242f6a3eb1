"""Archive expansion, member parsing and member checks on archives built here.

All member contents are invented for the test; one archive is deliberately truncated.
"""

from __future__ import annotations

import pytest

from roteiro import schemas as S
from roteiro import session
from roteiro.plans.archives import IncompleteArchiveError, member_checks, stage_archives, staged_feed
from roteiro.sources import archives as A
from tests.zips import archive, member

LEGS_HEADER = ";".join(f"h{i}" for i in range(14))
LEG = "001;P1;1;02/01/2023;BRASIL;DF;BRASÍLIA;03/01/2023;BRASIL;SP;SÃO PAULO;Aéreo;1,00;Sim"


def _archives(spark):
    good = archive({
        "2023_Trecho.csv": member(f"{LEGS_HEADER}\n{LEG}\n{LEG[:-4]}\n{LEG}"),
        "2023_Viagem.csv": member(";".join(f"c{i}" for i in range(18)) + "\n" +
                                  ";".join(["001", "P1", "Realizada", "NÃO", "", "x", "x", "010", "Órgão", "N/A", "NOME",
                                            "Cargo", "", "", "01/01/2023", "02/01/2023", "Cidade/UF",
                                            '"linha um\nlinha; dois ""x"""'])),
        "../fora/leia-me.txt": b"fora",
        "/abs.txt": b"abs",
        "pasta/": b"",
    })
    broken = good[: len(good) // 2]
    return spark.createDataFrame([("a/ok.zip", bytearray(good)), ("a/broken.zip", bytearray(broken))],
                                 "caminho string, conteudo binary")


def test_expand_rejects_unreadable_archives_and_unsafe_names(spark):
    archives = _archives(spark)
    accepted = {(r.caminho, r.membro) for r in A.accepted_members(archives).collect()}
    assert accepted == {("a/ok.zip", "2023_Trecho.csv"), ("a/ok.zip", "2023_Viagem.csv")}
    rejected = {(r.caminho, r.membro) for r in A.rejections(archives).collect()}
    assert ("a/broken.zip", None) in rejected
    assert ("a/ok.zip", "../fora/leia-me.txt") in rejected and ("a/ok.zip", "/abs.txt") in rejected


def test_records_keep_quoted_breaks_and_null_tokens(spark):
    records = A.member_records(A.feed_members(_archives(spark))).collect()
    trip = [r for r in records if r.membro == "2023_Viagem.csv" and r.linha == 2][0]
    assert trip.campos[17] == 'linha um\r\nlinha; dois "x"'
    assert trip.campos[9] is None and trip.campos[4] is None
    legs = sorted((r.linha, len(r.campos)) for r in records if r.membro == "2023_Trecho.csv")
    assert legs == [(1, 14), (2, 14), (3, 13), (4, 14)]
    assert [r.campos[6] for r in records if r.membro == "2023_Trecho.csv" and r.linha == 2] == ["BRASÍLIA"]


def test_member_checks(spark):
    checks = {(r.caminho, r.membro): r for r in member_checks(_archives(spark)).collect()}
    legs = checks[("a/ok.zip", "2023_Trecho.csv")]
    assert (legs.presente, legs.colunas_cabecalho, legs.registros, legs.registros_invalidos, legs.ok) == (True, 14, 3, 1, False)
    trips = checks[("a/ok.zip", "2023_Viagem.csv")]
    assert trips.ok is True and trips.registros == 1
    missing = checks[("a/ok.zip", "2023_Pagamento.csv")]
    assert (missing.presente, missing.registros, missing.ok) == (False, None, False)
    assert not any(c == "a/broken.zip" for c, _ in checks)


def test_trips_named_from_header_positions(spark):
    header = [f"x{i}" for i in range(18)]
    for position, name in zip(S.TRIP_MEMBER_POSITIONS, S.TRIP_HEADER_NAMES):
        header[position] = name
    data = archive({"2023_Viagem.csv": member(";".join(header) + "\n\n" + ";".join(f"v{i}" for i in range(18)) + "\n\n")})
    one = spark.createDataFrame([("a.zip", bytearray(data))], "caminho string, conteudo binary")
    named = A.trips_by_header(A.member_records(A.feed_members(one))).collect()
    want = dict(zip(S.TRIP_HEADER_NAMES.values(), (f"v{i}" for i in S.TRIP_MEMBER_POSITIONS)))
    assert [r.asDict() for r in named] == [want | {"caminho": "a.zip", "linha": 2}]


def test_archives_without_files_are_checked(spark):
    empty = spark.createDataFrame([("e.zip", bytearray(archive({})))], "caminho string, conteudo binary")
    assert [(r.caminho, r.presente, r.ok) for r in member_checks(empty).collect()] == [("e.zip", False, False)] * 4
    assert A.accepted_members(empty).count() == A.rejections(empty).count() == 0


def test_staging_keeps_whole_archives_and_every_reason(spark, scratch):
    archives = _archives(spark).selectExpr("*", "TIMESTAMP '2023-05-06 07:08:09' AS modificado_em")
    base = stage_archives(archives, f"{scratch}/staged")
    reasons = {(r.caminho, r.membro): r.motivo for r in spark.read.parquet(f"{base}/rejeitados.parquet").collect()}
    assert ("a/broken.zip", None) in reasons and ("a/ok.zip", "/abs.txt") in reasons
    assert reasons["a/ok.zip", "2023_Pagamento.csv"] == "feed is missing"
    assert reasons["a/ok.zip", "2023_Trecho.csv"] == "records or header of the wrong width"
    assert [(r.membro, r.linha, r.campos) for r in spark.read.parquet(f"{base}/registros_invalidos.parquet").collect()] == [("2023_Trecho.csv", 3, 13)]
    assert staged_feed(spark, base, "viagem").count() == 0
    with pytest.raises(IncompleteArchiveError, match="a/ok.zip: 2023_Pagamento.csv"):
        stage_archives(archives, f"{scratch}/complete", complete=True)


def _whole(trip):
    """An archive with one record a feed; the tax id is made up."""
    def rows(n, first):
        return member(";".join(["h"] * n) + "\n" + ";".join([first] + [f"v{i}" for i in range(1, n)]) + "\n")
    trips = ["t"] * 8 + ["123.456.789-01"] + ["u"] * 9
    return archive({"2023_Trecho.csv": rows(14, trip), "2023_Passagem.csv": rows(19, trip), "2023_Pagamento.csv": rows(10, trip),
                    "2023_Viagem.csv": member(";".join(["h"] * 20) + "\n" + ";".join([trip, *trips]) + "\n")})


def test_staging_again_replaces_only_its_archives(spark, scratch):
    def land(*trips):
        rows = [(f"d/{t}.zip", bytearray(_whole(t))) for t in trips]
        return stage_archives(spark.createDataFrame(rows, "caminho string, conteudo binary").selectExpr(
            "*", "TIMESTAMP '2023-05-06 07:08:09' AS modificado_em"), f"{scratch}/staged")
    land("1", "2")
    base = land("2", "3")
    assert sorted(r.id_viagem for r in staged_feed(spark, base, "trecho").collect()) == ["1", "2", "3"]
    trip = staged_feed(spark, base, "viagem").where("id_viagem = '3'").first()
    assert (trip.arquivo, trip.linha, trip.ano, trip.mes) == ("d/3.zip/2023_Viagem.csv", 2, 2023, 5)
    assert trip[len(S.TRIP_COLUMNS) - 1] is None and "***.456.789-**" in tuple(trip)
    assert spark.read.parquet(f"{base}/arquivos.parquet").count() == 12


def test_staging_a_changed_archive_leaves_nothing_behind(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "UTC")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        def land(data, time):
            return stage_archives(spark.createDataFrame([("d/1.zip", bytearray(data), time), ("d/2.zip", bytearray(_whole("2")), 1_690_851_600)],
                                                        "caminho string, conteudo binary, t bigint").selectExpr(
                "caminho", "conteudo", "timestamp_seconds(t) AS modificado_em"), f"{scratch}/staged")

        def staged(base):
            return sorted((r.id_viagem, r.mes) for r in staged_feed(spark, base, "trecho").collect())

        assert staged(land(_whole("1"), 1_690_851_600)) == [("1", 8), ("2", 8)]  # 1 August, 01:00 UTC
        assert staged(land(_whole("1"), 1_694_000_000)) == [("1", 9), ("2", 8)]
        base = land(_whole("1")[:200], 1_694_000_000)  # deliberately truncated
        assert staged(base) == [("2", 8)]
        assert [r.caminho for r in spark.read.parquet(f"{base}/rejeitados.parquet").collect()] == ["d/1.zip"]
        assert spark.read.parquet(f"{base}/arquivos.parquet").count() == 4
        assert staged(land(_whole("1"), 1_694_000_000)) == [("1", 9), ("2", 8)]
        assert spark.read.schema("caminho string").parquet(f"{base}/rejeitados.parquet").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_no_file_keeps_an_unmasked_tax_id(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "_made", made := set())
    archives = spark.createDataFrame([("d/1.zip", bytearray(_whole("1")))], "caminho string, conteudo binary").selectExpr(
        "*", "TIMESTAMP '2023-05-06 07:08:09' AS modificado_em")
    base = stage_archives(archives, f"{scratch}/staged")
    assert not made  # the opened archives are deleted again
    rows = [tuple(r) for table in S.FEED_FILES for r in staged_feed(spark, base, table).collect()]
    assert rows and not any("123.456.789-01" in map(str, row) for row in rows)
