"""Jobs compared with their reference SQL (DuckDB) over the odd tables and sf0.01.

The odd tables hold nulls, repeated rows and repeated keys; sf0.01 is a plain small scale.
"""

from __future__ import annotations

import math
import os

import pytest

from roteiro.plans import  payments, quality
from tests.oracle import assert_same_rows, duck


def test_approx_payment_quantiles_within_rank_error(spark, sf001):
    got = {r.tipo_pagamento: r for r in payments.approx_payment_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    values = {}
    sql = f"SELECT tipo_pagamento, {__import__('roteiro.plans.sqlparts', fromlist=['x']).money('valor')} AS v " \
          f"FROM (SELECT DISTINCT * EXCLUDE (arquivo, linha) FROM pagamento)"
    for t, v in con.sql(sql).fetchall():
        if v is not None:
            values.setdefault(t, []).append(float(v))
    assert set(got) == set(values)
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[t].n == n

        def exact(p):
            p = min(max(p, 1.0 / n), 1.0)
            return vs[math.ceil(p * n) - 1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert exact(q - 0.001) <= getattr(got[t], col) <= exact(q + 0.001), (t, q)
