"""The golden case: four small cp1252 feeds and the fact rows they must give.

All rows are invented for the test. They pin down title case before the leg-ticket join,
a leg that loses its match for a missing state, the forward fill across trips (trip 002
takes trip 001's issue date; trip 007 takes dropped trip 006's fare), the case-sensitive
payment filter, and the two differently cased defaults.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.plans.archives import archive_fact_of
from roteiro.plans.fact import build_fact
from tests.zips import archive, member

LEGS = """h0;h1;h2;h3;h4;h5;h6;h7;h8;h9;h10;h11;h12;h13
001;P1;1;02/01/2023;BRASIL;DF;BRASÍLIA;03/01/2023;GUINÉ-BISSAU;;BISSAU;Aéreo;1,50;Sim
002;P2;1;10/02/2023;Brasil;SP;Campinas;10/02/2023;Brasil;SP;santa bárbara d'oeste;Rodoviário;1,00;Sim
001;P1;2;05/01/2023;GUINÉ-BISSAU;;BISSAU;06/01/2023;Brasil;DF;Brasília;Aéreo;0,50;Não
003;P3;1;01/03/2023;Brasil;RJ;Rio de Janeiro;01/03/2023;Brasil;BA;Salvador;Aéreo;2,00;Sim
004;P4;1;04/04/2023;Brasil;PE;Recife;05/04/2023;Portugal;;;Aéreo;3,00;Sim
005;P5;1;05/05/2023;Brasil;RN;Natal;05/05/2023;Brasil;PE;Recife;Aéreo;1,00;Sim
006;P6;1;06/06/2023;Brasil;PA;Belém;06/06/2023;Brasil;AM;Manaus;Aéreo;1,00;Sim
007;P7;1;07/07/2023;Brasil;BA;Salvador;07/07/2023;Brasil;DF;Brasília;Aéreo;1,00;Sim"""

TICKETS = """h0;h1;h2;h3;h4;h5;h6;h7;h8;h9;h10;h11;h12;h13;h14;h15;h16;h17;h18
001;P1;Aéreo;Brasil;DF;Brasília;;;;;;;;;;5000,10;10,00;20/12/2022;09:30
001;P1;Aéreo;Guiné-Bissau;;Bissau;;;;;;;;;;4800,00;10,00;21/12/2022;09:45
002;P2;Rodoviário;Brasil;SP;Campinas;;;;;;;;;;45,50;0,00;;
003;P3;Aéreo;Brasil;RJ;Rio de Janeiro;;;;;;;;;;700,00;5,00;15/02/2023;11:00
004;P4;Aéreo;Brasil;PE;Recife;;;;;;;;;;3000,00;8,00;01/03/2023;14:00
004;P4;Aéreo;Brasil;PE;Recife;;;;;;;;;;250,00;;02/03/2023;15:00
005;P5;Aéreo;Brasil;RN;Natal;;;;;;;;;;400,00;4,00;20/04/2023;08:00
006;P6;Aéreo;Brasil;PA;Belém;;;;;;;;;;666,00;6,00;20/05/2023;16:00
007;P7;Aéreo;Brasil;BA;Salvador;;;;;;;;;;;7,00;20/06/2023;17:00"""

TRIPS = """Identificador do processo de viagem;Número da Proposta (PCDP);Situação;Viagem Urgente;Justificativa Urgência Viagem;h5;h6;Código órgão solicitante;Nome órgão solicitante;CPF viajante;Nome;Cargo;Função;Descrição Função;Período - Data de início;Período - Data de fim;Destinos;Motivo
001;P1;Realizada;SIM;Prazo;x;x;010;Órgão A;***.000.001-**;PESSOA 1;Analista;F1;Chefe;02/01/2023;06/01/2023;Bissau;"Reunião – ""A""; B"
002;P2;Realizada;NÃO;;x;x;010;Órgão A;;PESSOA 2;N/A;;;10/02/2023;10/02/2023;Interior;Vistoria
003;P3;Realizada;NÃO;;x;x;020;Órgão B;***.000.003-**;PESSOA 3;Analista;F1;Chefe;01/03/2023;03/03/2023;Salvador;Curso
004;P4;Realizada;NÃO;;x;x;020;Órgão B;***.000.004-**;PESSOA 4;Analista;F1;Chefe;04/04/2023;08/04/2023;Portugal;Feira
005;P5;Realizada;NÃO;;x;x;020;Órgão B;***.000.005-**;PESSOA 5;Analista;F1;Chefe;05/05/2023;06/05/2023;Recife;Curso
007;P7;Realizada;NÃO;;x;x;010;Órgão A;***.000.007-**;PESSOA 7;Analista;F1;Chefe;07/07/2023;08/07/2023;Brasília;Curso"""

PAYMENTS = """h0;h1;h2;h3;h4;h5;h6;h7;h8;h9
001;P1;100;MINISTÉRIO X;109;FUNDO DE DIÁRIAS;9;UG 9;DIÁRIAS;900,00
001;P1;100;MINISTÉRIO X;102;SECRETARIA-GERAL;1;UG 1;PASSAGEM;5000,10
001;P1;100;MINISTÉRIO X;101;AGÊNCIA TARDIA;2;UG 2;PASSAGEM;4800,00
002;P2;100;MINISTÉRIO X;;;1;UG 1;PASSAGEM;45,50
003;P3;200;MINISTÉRIO Y;201;FUNDO Y;3;UG 3;PASSAGEM;700,00
004;P4;200;MINISTÉRIO Y;201;FUNDO Y;3;UG 3;PASSAGEM;3250,00
005;P5;200;MINISTÉRIO Y;201;FUNDO Y;3;UG 3;Passagem;400,00
006;P6;200;MINISTÉRIO Y;201;FUNDO Y;3;UG 3;PASSAGEM;666,00
007;P7;100;MINISTÉRIO X;102;SECRETARIA-GERAL;1;UG 1;PASSAGEM;1,00"""

COLUMNS = ["id_viagem", "destino_pais", "destino_uf", "destino_cidade", "valor_da_passagem", "taxa_de_servico",
           "data_emissao_compra", "cargo", "motivo", "nome_orgao_pagador"]
FOREIGN = "UF/Estado/Província estrangeira"
EXPECTED = [
    ("001", "Guiné-Bissau", FOREIGN, "Bissau", "5000,10", "10,00", "20/12/2022", "Analista", 'Reunião – "A"; B', "Secretaria-Geral"),
    ("002", "Brasil", "SP", "Santa Bárbara D'Oeste", "45,50", "0,00", "20/12/2022", "Sem informação", "Vistoria", "Sem Informação"),
    ("004", "Portugal", FOREIGN, "Uf/Estado/Província Estrangeira", "3000,00", "8,00", "01/03/2023", "Analista", "Feira", "Fundo Y"),
    ("004", "Portugal", FOREIGN, "Uf/Estado/Província Estrangeira", "250,00", "8,00", "02/03/2023", "Analista", "Feira", "Fundo Y"),
    ("007", "Brasil", "DF", "Brasília", "666,00", "7,00", "20/06/2023", "Analista", "Curso", "Secretaria-Geral"),
]


def golden_archive() -> bytes:
    return archive({"2023_Trecho.csv": member(LEGS), "2023_Passagem.csv": member(TICKETS),
                    "2023_Viagem.csv": member(TRIPS), "2023_Pagamento.csv": member(PAYMENTS)})


def test_golden_fact_from_archive(spark):
    archives = spark.createDataFrame([("downloads/2023/01/dados-1.zip", bytearray(golden_archive()))],
                                     "caminho string, conteudo binary")
    fact = archive_fact_of(archives)
    assert fact.columns == S.FACT_COLUMNS + ["caminho"]
    got = sorted(tuple(r) for r in fact.select(*COLUMNS).collect())
    assert got == sorted(EXPECTED)


def _staged(spark, text: str, columns: list[str], path: str):
    rows = []
    for i, line in enumerate(text.split("\n")[1:], start=2):
        fields = [None if f in ("", "N/A") else f for f in line.split(";")]
        rows.append((*fields[: len(columns)], path, i))
    schema = ", ".join(f"`{c}` string" for c in columns) + ", arquivo string, linha bigint"
    return spark.createDataFrame(rows, schema)


def test_golden_fact_from_staged_tables(spark):
    legs = _staged(spark, LEGS, S.LEG_COLUMNS, "p/2023/01/x/2023_Trecho.csv")
    tickets = _staged(spark, TICKETS, S.TICKET_COLUMNS, "p/2023/01/x/2023_Passagem.csv")
    payments = _staged(spark, PAYMENTS, S.PAYMENT_COLUMNS, "p/2023/01/x/2023_Pagamento.csv")
    trips = spark.createDataFrame(
        [("001", "P1", "Realizada", "SIM", "Prazo", "010", "Órgão A", "***.000.001-**", "PESSOA 1", "Analista", "F1",
          "Chefe", "02/01/2023", "06/01/2023", "Bissau", 'Reunião – "A"; B', "t", 2),
         ("002", "P2", "Realizada", "NÃO", None, "010", "Órgão A", None, "PESSOA 2", None, None, None,
          "10/02/2023", "10/02/2023", "Interior", "Vistoria", "t", 3),
         ("004", "P4", "Realizada", "NÃO", None, "020", "Órgão B", "***.000.004-**", "PESSOA 4", "Analista", "F1",
          "Chefe", "04/04/2023", "08/04/2023", "Portugal", "Feira", "t", 5),
         ("007", "P7", "Realizada", "NÃO", None, "010", "Órgão A", "***.000.007-**", "PESSOA 7", "Analista", "F1",
          "Chefe", "07/07/2023", "08/07/2023", "Brasília", "Curso", "t", 7)],
        ", ".join(f"{c} string" for c in S.TRIP_KEY + S.TRIP_FACT_COLUMNS) + ", arquivo string, linha bigint")
    fact = build_fact(legs, tickets, trips, payments)
    assert sorted(tuple(r) for r in fact.select(*COLUMNS).collect()) == sorted(EXPECTED)
    within = build_fact(legs, tickets, trips, payments, fill_within_trip=True)
    rows = {r.id_viagem: r for r in within.select(*COLUMNS).collect()}
    assert rows["002"].data_emissao_compra is None
    assert rows["007"].valor_da_passagem is None
    normalized = build_fact(legs, tickets, trips, payments, normalize_ticket_keys=True)
    assert normalized.count() >= fact.count()
    assert normalized.where(F.col("id_viagem") == "001").count() == 2
