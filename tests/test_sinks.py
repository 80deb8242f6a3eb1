"""Writers: CSV round trips, period publishing, versions, typed loads and trip upserts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.plans.payments import conform_payments
from roteiro.sinks.files import commit_version, publish_period, read_csv, write_csv
from roteiro.sinks.growing import read_version, versions

ODD_TEXTS = ["plain", "with, comma", 'with "quotes"', "line\nbreak", "  blanks  ", "ação – “curly” é", "", None]


def test_csv_round_trip_of_odd_values(spark, scratch):
    rows = [(f"{i:03d}", t, "1234,56") for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "id string, texto string, valor string")
    path = write_csv(df.withColumn("_o", F.col("id")), f"{scratch}/out.csv", single_file=True, order=["_o"],
                     columns=["id", "texto", "valor"])
    assert os.path.isfile(path)
    with open(path, encoding="utf-8") as f:
        lines = f.read()
    assert lines.startswith("id,texto,valor\n000,plain,1234,56".replace("1234,56", '"1234,56"'))
    back = {r.id: (r.texto, r.valor) for r in read_csv(spark, path).collect()}
    for i, t in enumerate(ODD_TEXTS):
        assert back[f"{i:03d}"] == (t if t else None, "1234,56")


def test_publish_replaces_only_its_period(spark, scratch):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([("y", 2), ("z", 3)], "k string, v int")
    base = f"{scratch}/pub"
    publish_period(a, base, 2023, 1)
    publish_period(a, base, 2024, 1)
    publish_period(b, base, 2024, 1)
    publish_period(b, base, 2024, 1)
    got = sorted(tuple(r) for r in spark.read.parquet(base).collect())
    assert got == [("x", 1, 2023, 1), ("y", 2, 2024, 1), ("z", 3, 2024, 1)]


def test_conform_payments(spark):
    cols = S.PAYMENT_COLUMNS + ["arquivo", "linha"]
    df = spark.createDataFrame([("007", "P", "12", "N", "x1", "N", "3", "U", "PASSAGEM", "-10,5", "f", 2),
                                (None, None, None, None, None, None, None, None, None, None, "f", 3)],
                               ", ".join(f"{c} string" for c in cols[:-1]) + ", linha bigint")
    rows = conform_payments(df).collect()
    assert rows[0].id_viagem == 7 and str(rows[0].valor) == "-10.50" and rows[0]._errors == ["codigo_orgao_pagador"]
    assert rows[1]._errors == []
