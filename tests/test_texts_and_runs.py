"""Near-duplicate purposes against exact Jaccard, per-day ticket streams, snapshot stacking,
and the periodic run's input check. All texts and rows are invented for the test."""

from __future__ import annotations

import datetime
import itertools
import os

import pytest
from roteiro.sinks.files import read_current
from roteiro.streaming import feeds

TEXTS = [
    "auditoria de contratos do programa de obras",
    "auditoria de contratos do programa de obras.",
    "auditoria de contratos do programa de obra",
    "reuniao tecnica com a equipe regional sobre o plano anual",
    "reuniao tecnica com a equipe regional sobre o plano anual de metas",
    "curso",
    "visita institucional",
]


def _grams(t, k=4):
    return {t[i:i + k] for i in range(max(len(t) - k + 1, 1))}


def test_tickets_per_day_stream(spark, scratch):
    cols = ["id_viagem", "numero_da_proposta", "meio_de_transporte", "pais_origem_ida", "uf_origem_ida",
            "cidade_origem_ida", "pais_destino_ida", "uf_destino_ida", "cidade_destino_ida", "pais_origem_volta",
            "uf_origem_volta", "cidade_origem_volta", "pais_destino_volta", "uf_destino_volta",
            "cidade_destino_volta", "valor_da_passagem", "taxa_de_servico", "data_emissao_compra",
            "hora_emissao_compra"]
    schema = ", ".join(f"{c} string" for c in cols) + ", arquivo string, linha bigint"

    def row(i, value, day, hour, f):
        return (str(i), "p", *[None] * 13, value, None, day, hour, f, i)
    landing = f"{scratch}/landing"
    spark.createDataFrame([row(1, "10,00", "01/02/2023", "23:59", "a"), row(2, "5", "01/02/2023", "bad", "a"),
                           row(3, "x", "30/02/2023", "10:00", "a")], schema).coalesce(1).write.parquet(f"{landing}/1")
    late = [row(1, "10,00", "01/02/2023", "23:59", "b"), row(4, "1,50", "02/02/2023", None, "b")]
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{landing}/2")
    stype = spark.createDataFrame([], schema).schema
    result = feeds.tickets_issued_per_day(feeds.feed_stream(spark, landing, stype, files_per_batch=1))
    feeds.maintain(spark, result, f"{scratch}/days", f"{scratch}/ckpt")
    got = {r.dia: (r.bilhetes, str(r.valor)) for r in read_current(spark, f"{scratch}/days").collect()}
    assert got == {datetime.date(2023, 2, 1): (2, "15.00"), datetime.date(2023, 2, 2): (1, "1.50")}
