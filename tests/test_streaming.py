"""Streaming ingest survives a restart: each landed file is staged once."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from roteiro import schemas as S
from roteiro.plans.fact import build_fact
from roteiro.sinks.files import read_current, read_parts
from roteiro.streaming import feeds
from roteiro.streaming.deliveries import REQUIRED, arrivals, decisions, recorded, report_overdue, watch
from roteiro.streaming.feeds import feed_stream


def _land(spark, rows, path):
    spark.createDataFrame(rows, "arquivo string, linha bigint, tipo_pagamento string, valor string, "
                                "codigo_orgao_superior string").coalesce(1).write.parquet(path)


def test_ingest_restart_stages_each_file_once(spark, scratch):
    schema = "arquivo string, linha bigint, tipo_pagamento string, valor string, codigo_orgao_superior string"
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/staged", f"{scratch}/ckpt"
    _land(spark, [("a", 2, "PASSAGEM", "1,00", "10"), ("a", 2, "PASSAGEM", "1,00", "10")], f"{landing}/d1")
    stype = spark.createDataFrame([], schema).schema
    feeds.ingest_files(spark, landing, stype, table, checkpoint)
    _land(spark, [("b", 2, "DIÁRIAS", "5,00", None)], f"{landing}/d2")
    feeds.ingest_files(spark, landing, stype, table, checkpoint)
    feeds.ingest_files(spark, landing, stype, table, checkpoint)
    staged = spark.read.parquet(table)
    assert sorted((r.arquivo, r.linha) for r in staged.collect()) == [("a", 2), ("a", 2), ("b", 2)]
    assert staged.select("lote").distinct().count() == 2


def test_running_totals_count_redeliveries_once(spark, scratch):
    schema = ("id_viagem string, numero_da_proposta string, codigo_orgao_superior string, nome_orgao_superior string, "
              "codigo_orgao_pagador string, nome_orgao_pagador string, codigo_unidade_gestora_pagadora string, "
              "nome_unidade_gestora_pagadora string, tipo_pagamento string, valor string, arquivo string, linha bigint")
    row = ("1", "p", "10", "N", "1", "N", "1", "U", "PASSAGEM", "2,50")
    landing = f"{scratch}/landing"
    spark.createDataFrame([(*row, "f1", 2), (*row, "f1", 2)], schema).coalesce(1).write.parquet(f"{landing}/1")
    spark.createDataFrame([(*row, "f2", 7), (*row[:-1], "x", "f2", 8)], schema).coalesce(1).write.parquet(f"{landing}/2")
    stype = spark.createDataFrame([], schema).schema
    result = feeds.ticket_payment_totals(feeds.feed_stream(spark, landing, stype, files_per_batch=1))
    feeds.maintain(spark, result, f"{scratch}/totals", f"{scratch}/ckpt")
    got = read_current(spark, f"{scratch}/totals").collect()
    assert [(r.codigo_orgao_superior, r.pagamentos, str(r.total)) for r in got] == [("10", 2, "2.50")]
    assert read_current(spark, f"{scratch}/totals").where(F.col("pagamentos") > 0).count() == 1


def test_totals_keep_no_more_stores_than_cores(spark, scratch):
    _land(spark, [("a", 2, "PASSAGEM", "1,00", "10")], f"{scratch}/landing/1")
    stream = feeds.feed_stream(spark, f"{scratch}/landing", spark.read.parquet(f"{scratch}/landing/1").schema)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    feeds.maintain(spark, stream.groupBy("codigo_orgao_superior").count(), f"{scratch}/totals", f"{scratch}/ckpt")
    stores = [name for name in os.listdir(f"{scratch}/ckpt/state/0") if name.isdigit()]
    assert 0 < len(stores) <= spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_state_does_not_grow_with_the_width_of_rows(spark, scratch):
    texts = [F.sha2(F.concat(F.lit(str(i)), F.col("id").cast("string")), 512) for i in range(20)]
    wide = spark.range(500).select(*[F.concat(*texts).alias(c) if c == "cidade_origem_ida" else F.lit(None).cast("string").alias(c)
                                     for c in S.TICKET_COLUMNS]).withColumn("data_emissao_compra", F.lit("01/02/2023"))
    for delivery in (1, 2):
        wide.coalesce(1).write.parquet(f"{scratch}/landing/{delivery}")
    result = feeds.tickets_issued_per_day(feed_stream(spark, f"{scratch}/landing", wide.schema, 1))
    feeds.maintain(spark, result, f"{scratch}/days", f"{scratch}/ckpt")
    assert [r.bilhetes for r in read_current(spark, f"{scratch}/days").collect()] == [500]
    kept = sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(f"{scratch}/ckpt/state") for name in names)
    assert kept < 500 * 20 * 128 / 4  # a quarter of the text in one delivery


def test_fact_refresh_touches_only_changed_trips(spark, sf0001, scratch):
    names = ("viagem", "trecho", "passagem", "pagamento")
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in names}
    late = [r[0] for r in tables["trecho"].select("id_viagem").distinct().orderBy("id_viagem").limit(40).collect()]

    def land(name, rows, batch):
        rows.coalesce(1).write.parquet(f"{scratch}/landing/{name}/{batch}")

    def refreshed():
        feeds.refresh_fact(spark, {n: f"{scratch}/landing/{n}" for n in names}, {n: t.schema for n, t in tables.items()},
                           {n: f"{scratch}/staged/{n}" for n in names}, f"{scratch}/fact", {n: f"{scratch}/ckpt/{n}" for n in names})
        got = read_parts(spark, f"{scratch}/fact")
        so_far = {n: spark.read.parquet(f"{scratch}/staged/{n}") for n in names}
        whole = build_fact(so_far["trecho"], so_far["passagem"], so_far["viagem"], so_far["pagamento"])
        assert got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0
        return got.count(), set(got.inputFiles())

    one = tables["pagamento"].where(F.col("id_viagem").isin(late[:1]))
    for name in names:
        land(name, tables[name].where(~F.col("id_viagem").isin(late)), 1)
    _, before = refreshed()
    land("viagem", tables["viagem"].where(F.col("id_viagem").isin(late[:1])), 2)
    land("pagamento", one, 2)
    _, after = refreshed()
    assert len(before - after) <= 1
    for name in names:
        land(name, tables[name].where(F.col("id_viagem").isin(late[1:] if name in ("viagem", "pagamento") else late)), 3)
    rows, _ = refreshed()
    assert rows > 0


def test_deliveries_are_decided_once_in_any_order(spark, scratch):
    day = lambda n: dt.datetime(2023, 1, 1) + dt.timedelta(days=n)
    names = list(REQUIRED)
    files = [("p/whole", name, n, 5) for n, name in enumerate(names)]
    files += [("p/late", name, n, 5) for name, n in zip(names, (0, 1, 2, 28))] + [("p/late", "x.txt", 0, 0)]
    files += [("p/too_late", name, n, 5) for name, n in zip(names, (0, 1, 2, 29))]
    files += [("p/empty", name, n, size) for name, n, size in zip(names, (0, 1, 2, 3), (5, 0, 5, 5))]
    files += [("p/last", "leia-me.txt", 40, 1)]
    want = {"p/whole": (True, day(3), []), "p/late": (True, day(28), []), "p/too_late": (False, day(28), names[3:]),
            "p/empty": (False, day(28), names[1:2]), "p/last": (False, day(68), names)}
    schema = "caminho string, modificado_em timestamp, tamanho bigint"
    rows = [(f"{folder}/{name}", day(n), size) for folder, name, n, size in sorted(files, key=lambda f: f[2])]

    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for part in (rows[:6], rows[6:12], rows[12:]):  # each run is a restart
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        watch(feed_stream(spark, landing, spark.createDataFrame([], schema).schema, 1), out, f"{scratch}/checkpoint")
    before = recorded(spark, out).collect()
    assert {r.pasta for r in before} == set(want) - {"p/last"}
    for _ in range(2):
        report_overdue(spark, out, day(70))
    got = recorded(spark, out).collect()
    assert len(got) == len(want) and {r.pasta: (r.pronta, r.decidida_em, r.faltam) for r in got} == want

    random.Random(1).shuffle(rows)
    halves = arrivals(spark.createDataFrame(rows[:9], schema)).unionByName(arrivals(spark.createDataFrame(rows[5:], schema)))
    again = decisions(halves.groupBy("pasta", "nome").agg(F.min("chegou_em").alias("chegou_em"))).collect()
    assert {r.pasta: (r.pronta, r.decidida_em, r.faltam) for r in again} == want


def test_a_backlog_of_files_takes_few_batches(spark, scratch):
    rows = spark.range(40).withColumn("delivery", F.col("id"))
    rows.repartition("delivery").write.partitionBy("delivery").parquet(f"{scratch}/landing")
    batches = []
    feeds.run_batches(feed_stream(spark, f"{scratch}/landing", spark.range(0).schema, 2),
                      lambda df, number: batches.append(df.count()), f"{scratch}/checkpoint")
    assert sum(batches) == 40 and len(batches) == feeds.BACKLOG_BATCHES
