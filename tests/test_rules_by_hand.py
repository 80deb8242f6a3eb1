"""Jobs over a few rows whose results are written out by hand. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.plans import accounts, audits, learning, payments, quality, routes, trips
from roteiro.sinks import growing
from roteiro.sinks.files import read_parts


@pytest.fixture()
def tables(spark, scratch):
    """Writes feed tables from dicts; unnamed columns are null, file and line count up."""
    def write(**feeds):
        listing = [("a.csv", "2023-01-01 00:00:00")]
        spark.createDataFrame(listing, "caminho string, m string").selectExpr(
            "caminho", "CAST(m AS timestamp) AS modificado_em", "1L AS tamanho").write.mode("overwrite").parquet(f"{scratch}/arquivos.parquet")
        for name, rows in feeds.items():
            columns = S.FEED_COLUMNS[name]
            schema = ", ".join(f"{c} string" for c in columns) + ", arquivo string, linha bigint"
            data = [(*[row.get(c) for c in columns], "a.csv", i + 2) for i, row in enumerate(rows)]
            spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def key(i, p="p"):
    return {"id_viagem": i, "numero_da_proposta": p}


def test_destinations_with_line_breaks(spark, tables):
    folder = tables(viagem=[key("1") | {"destinos": "Km 47\nSul/PR, Roma , A/B/Itália,"}])
    assert rows_of(trips.destinations_split(spark, folder)) == [
        ("1", "p", 1, "Km 47\nSul", "PR"), ("1", "p", 2, "Roma", None), ("1", "p", 3, "A/B", "Itália")]


def test_gaps_leave_out_unreadable_leg_numbers(spark, tables):
    def leg(n, start, end):
        return key("1") | {"sequencia_trecho": n, "origem_cidade": start, "destino_cidade": end}
    folder = tables(trecho=[leg("1", "A", "B"), leg("2", "C", "D"), leg("99999999999999", "X", "Y"), leg("x", "E", "F")])
    assert rows_of(routes.itinerary_gaps(spark, folder)) == [("1", "p", 1, 2, "B", "C")]


def test_refund_ratio(spark, tables):
    def pay(agency, kind, value, trip="1"):
        return key(trip) | {"codigo_orgao_pagador": agency, "tipo_pagamento": kind, "valor": value}
    folder = tables(pagamento=[pay("1", "PASSAGEM", "100,00"), pay("1", "PASSAGEM", "100,00"), pay("1", "SEGURO", "50"), pay("1", "SEGURO", "-25,5"),
                               pay("2", "DIÁRIAS", "-3"), pay(None, "DIÁRIAS", "1.000,00")])
    assert rows_of(payments.refund_ratio_by_agency(spark, folder)) == sorted([
        ("1", Decimal("25.50"), Decimal("100.00"), 0.255), ("2", Decimal("3.00"), Decimal("0.00"), None),
        (None, Decimal("0.00"), Decimal("0.00"), None)], key=repr)


def test_revised_rows(spark, tables):
    folder = tables(viagem=[key("1") | {"nome": "A"}, key("1") | {"nome": "B", "cargo": "x"}, key("2", None) | {"nome": "A"},
                            key("2", None) | {"nome": "A"}, key("3", None), key("3", None) | {"motivo": "m"}])
    assert [(r[0], r[2], r[3]) for r in rows_of(quality.revised_rows(spark, folder))] == [("1", 2, ["nome", "cargo"]), ("3", 2, ["motivo"])]


def fact_feeds():
    place = {"origem_pais": "Brasil", "origem_uf": "DF", "origem_cidade": "Brasília"}
    ticket = {"pais_origem_ida": "Brasil", "uf_origem_ida": "DF", "cidade_origem_ida": "Brasília"}
    return {
        "trecho": [key("1") | place | {"destino_pais": "ITÁLIA"}, key("1") | place | {"destino_pais": "Peru"}, key("2") | place | {"destino_pais": "peru"}],
        "passagem": [key("1") | ticket | {"valor_da_passagem": "10,00"}, key("1") | ticket | {"valor_da_passagem": "5,50"},
                     key("1") | ticket | {"valor_da_passagem": "5,50"}, key("2") | ticket],
        "viagem": [key("1") | {"periodo_data_inicio": "02/03/2023"}, key("2") | {"periodo_data_inicio": "31/02/2023"}],
        "pagamento": [key(i) | {"tipo_pagamento": "PASSAGEM", "nome_orgao_superior": "MINISTÉRIO"} for i in "12"]
        + [key("2") | {"tipo_pagamento": "DIÁRIAS", "valor": "7"}, key("2") | {"tipo_pagamento": "Diárias", "valor": "9"}]}


def test_every_lost_ticket_has_a_reason(spark, tables):
    feeds = fact_feeds()
    ticket = feeds["passagem"][0]
    feeds["passagem"] += [ticket | {"cidade_origem_ida": "BRASÍLIA"}, ticket | {"cidade_origem_ida": "Goiânia", "valor_da_passagem": "x"},
                          ticket | key("9"), ticket | key("1", None), ticket | key("3"), ticket | key("4")]
    feeds["trecho"] += [feeds["trecho"][0] | key("3"), feeds["trecho"][0] | key("4")]
    feeds["viagem"] += [key("4")]
    feeds["pagamento"] += [key("3") | {"tipo_pagamento": "PASSAGEM"}, key("4") | {"tipo_pagamento": "Passagem"}]
    assert rows_of(accounts.fact_losses(spark, tables(**feeds))) == [
        ("grafia", 1, 1, Decimal("10.00")), ("no_fato", 4, 2, Decimal("21.00")), ("outra_origem", 1, 1, None),
        ("sem_pagador", 1, 1, Decimal("10.00")), ("sem_trecho", 2, 2, Decimal("20.00")), ("sem_viagem", 1, 1, Decimal("10.00"))]


def test_trip_summary(spark, tables):
    feeds = fact_feeds()
    feeds["viagem"] = [feeds["viagem"][0] | {"cpf_viajante": "12345678901"}, key("5", None) | {"periodo_data_inicio": "x"}]
    feeds["trecho"] = [t | {"sequencia_trecho": n} for t, n in zip(feeds["trecho"], "121")] + [feeds["trecho"][0] | {"sequencia_trecho": "1"}]
    feeds["passagem"] += [feeds["passagem"][0] | {"taxa_de_servico": "1,5"}, feeds["passagem"][0] | {"taxa_de_servico": "bad"}]
    found = {r.id_viagem: r for r in accounts.trip_summary(spark, tables(**feeds)).collect()}
    one, five = found["1"], found["5"]
    assert (one.cpf_viajante, one.trechos, one.bilhetes, one.tarifas, one.pagamentos, one.pago) == ("***.456.789-**", 2, 3, Decimal("27.00"), 1, None)
    assert (str(one.inicio), one.fim) == ("2023-03-02", None)
    assert (five.trechos, five.bilhetes, five.tarifas, five.pagamentos, five.codigo_orgao_pagador, five.inicio) == (0, 0, None, 0, None, None)


def test_trip_history_keeps_returns_to_earlier_values(spark, scratch):
    files = [(f, f"2023-0{m}-01 00:00:00") for f, m in (("b", 1), ("a", 2), ("c", 3), ("d", 4))]
    listing = spark.createDataFrame(files, "caminho string, m string").selectExpr("caminho", "CAST(m AS timestamp) AS modificado_em")
    names = [("b", 1, "x"), ("b", 2, "A"), ("a", 1, "A"), ("c", 1, "B"), ("d", 5, "A")]
    rows = [(*[{"id_viagem": "1", "nome": n}.get(c) for c in S.TRIP_COLUMNS], f, line) for f, line, n in names]
    trips = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.TRIP_COLUMNS) + ", arquivo string, linha bigint")
    def versions(delivered):
        found = accounts.extend_history(spark, f"{scratch}/history", trips.where(F.col("arquivo").isin(delivered)), listing)
        return sorted((r.versao, r.nome, r.valido_de.month, r.valido_ate and r.valido_ate.month) for r in found.collect())
    assert versions(["b"]) == [(1, "A", 1, None)]
    assert versions(["b", "c"]) == [(1, "A", 1, 3), (2, "B", 3, None)]
    assert versions(["d"]) == versions(["d", "b"]) == [(1, "A", 1, 3), (2, "B", 3, 4), (3, "A", 4, None)]
    with pytest.raises(ValueError, match="older"):
        versions(["a"])
    assert accounts.extend_history(spark, f"{scratch}/none", trips.limit(0), listing).count() == 0

    whole = accounts.extend_history(spark, f"{scratch}/whole", trips, listing)
    assert sorted((r.versao, r.nome, r.valido_de.month) for r in whole.collect()) == [(1, "A", 1), (2, "B", 3), (3, "A", 4)]
    stored = growing.versions(spark, f"{scratch}/whole")
    assert len({folder for v in stored for folder in v["folders"]}) == 1  # four deliveries, one write
    assert [growing.read_version(spark, f"{scratch}/whole", v).count() for v in stored] == [1, 1, 2, 3]


@pytest.mark.parametrize("query", [quality.duplicate_report, audits.audit_worklist])
def test_long_texts_are_not_shuffled(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    keyed = [line for line in plan.splitlines() if "Aggregate" in line or "Window" in line]
    assert keyed and not any(name in line for line in keyed for name in ("motivo#", "nome_unidade_gestora_pagadora#"))


def test_months_are_built_apart(spark, tables):
    folder = tables(**fact_feeds())
    for name in fact_feeds():
        rows = spark.read.parquet(f"{folder}/{name}.parquet").drop("arquivo")
        months = ["portal/2023/01/x", "portal/2023/02/x", "other/2023/03/x"] + ["portal/2023/04/x"] * (name == "viagem")
        for i, month in enumerate(months):
            rows.selectExpr("*", f"'{month}' AS arquivo").write.mode("append" if i else "overwrite").parquet(f"{folder}/months/{name}.parquet")
    got = rows_of(accounts.monthly_backfill(spark, f"{folder}/months"))
    one = [("orgaos", "Ministério", 2, 7), ("paises", "Itália", 1, 3), ("paises", "Peru", 2, 4)]
    assert got == [(2023, m, *r) for m in (1, 2) for r in one]

    out = f"{folder}/built"
    assert rows_of(accounts.build_months(spark, f"{folder}/months", out)) == got
    assert [tuple(r) for r in read_parts(spark, f"{out}/skipped").select("mes", F.sort_array("faltam")).collect()] == [
        (4, ["pagamento", "passagem", "trecho"])]
    january = read_parts(spark, f"{out}/fact", ["2023-01"]).inputFiles()
    spark.read.parquet(f"{folder}/months/trecho.parquet").where("arquivo NOT LIKE '%/02/%'").write.parquet(f"{folder}/fewer/trecho.parquet")
    for name in ("passagem", "viagem", "pagamento"):
        spark.read.parquet(f"{folder}/months/{name}.parquet").write.parquet(f"{folder}/fewer/{name}.parquet")
    assert rows_of(accounts.build_months(spark, f"{folder}/fewer", out, ["2023-02"])) == got[:3]
    assert read_parts(spark, f"{out}/fact").inputFiles() == january


def test_fares_of_trips_without_proposal_number(spark, tables):
    days = [f"{d:02d}/{m:02d}/2023" for m in (3, 5, 11) for d in range(1, 21)]
    ticket = {"cidade_origem_ida": "A", "cidade_destino_ida": "B", "valor_da_passagem": "100,00"}
    folder = tables(viagem=[key(str(i), None) | {"periodo_data_inicio": d} for i, d in enumerate(days)],
                    passagem=[key(str(i), None) | ticket for i in range(len(days))])
    found = learning.fare_regression(spark, folder).collect()
    assert len(found) == 20
    assert all(abs(r.previsto - 100) < 1 for r in found)
