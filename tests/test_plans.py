"""Plan shapes: no Python in the fact, no cartesian products, pushed-down scans, failures."""

from __future__ import annotations

import pytest

from roteiro.plans import fact, payments
from roteiro.plans.fact import MissingFeedError


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_runs_in_the_jvm_without_cartesian_products(spark, sf001):
    plan = _plan(fact.travel_fact(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_period_scan_pushes_the_period_prefix_to_the_scan(spark, sf001):
    df = payments.period_scan(spark, sf001, 2023, 7)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(arquivo,portal/2023/07/)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = fact.first_ticket_payer(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "tipo_pagamento" in scan and "nome_orgao_pagador" in scan
    assert "valor," not in scan and "valor]" not in scan


def test_missing_feed_stops_the_run(spark, sf001, scratch):
    with pytest.raises(MissingFeedError) as err:
        fact.require_feeds(spark, scratch)
    assert set(err.value.missing) == {"trecho", "passagem", "viagem", "pagamento"}


def test_empty_feed_is_named(spark, sf001, scratch):
    for name in ("passagem", "viagem", "pagamento"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(3).write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{sf001}/trecho.parquet").limit(0).write.parquet(f"{scratch}/trecho.parquet")
    with pytest.raises(MissingFeedError) as err:
        fact.travel_fact(spark, scratch)
    assert err.value.missing == ["trecho"]
