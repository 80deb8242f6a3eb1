"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime
import math
import os
import random
from urllib.parse import urlparse

from pyspark.sql import functions as F

from roteiro import session
from roteiro.operators.chains import chain_trips
from roteiro.operators.components import connected_components
from roteiro.operators.fill import forward_fill, line_buckets
from roteiro.operators.order import first_by, last_by
from roteiro.operators.quantiles import exact_quantile


def _fill_rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        f = f"f{i // 150}"
        k = rnd.choice(["a", "b", None])
        v = rnd.choice([None, None, None, str(i)]) if i > 20 else None
        w = None if (i // 37) % 2 else rnd.choice([None, f"w{i}"])
        rows.append((f, i, k, v, w))
    return rows


def _brute_fill(rows, by_key=False):
    last = {}
    out = {}
    for f, i, k, v, w in sorted(rows, key=lambda r: (r[0], r[1])):
        key = k if by_key else 0
        cur = last.setdefault(key, {"v": None, "w": None})
        cur["v"] = v if v is not None else cur["v"]
        cur["w"] = w if w is not None else cur["w"]
        out[(f, i)] = (cur["v"], cur["w"])
    return out


def test_forward_fill_equals_global_order(spark):
    rows = _fill_rows()
    df = spark.createDataFrame(rows, "arquivo string, linha bigint, k string, v string, w string").repartition(7)
    for lines in (4, 16, 1 << 16):
        got = forward_fill(df, ["v", "w"], ["arquivo", "linha"], line_buckets(lines_per_bucket=lines)).collect()
        want = _brute_fill(rows)
        assert len(got) == len(rows)
        assert all((r.v, r.w) == want[(r.arquivo, r.linha)] for r in got)


def test_forward_fill_within_groups_with_null_keys(spark):
    rows = _fill_rows(seed=11)
    df = spark.createDataFrame(rows, "arquivo string, linha bigint, k string, v string, w string")
    got = forward_fill(df, ["v", "w"], ["arquivo", "linha"], line_buckets(lines_per_bucket=8), partition_by=["k"]).collect()
    want = _brute_fill(rows, by_key=True)
    assert all((r.v, r.w) == want[(r.arquivo, r.linha)] for r in got)


def test_forward_fill_keeps_empty_strings_and_leading_nulls(spark):
    rows = [("f", 2, None), ("f", 3, ""), ("f", 4, None), ("g", 2, None)]
    df = spark.createDataFrame(rows, "arquivo string, linha bigint, v string")
    got = {(r.arquivo, r.linha): r.v for r in forward_fill(df, ["v"], ["arquivo", "linha"], line_buckets()).collect()}
    assert got == {("f", 2): None, ("f", 3): "", ("f", 4): "", ("g", 2): ""}


def test_first_and_last_row_per_key(spark):
    rows = [("1", None, "f1", 5, "x"), ("1", None, "f1", 3, None), ("1", "p", "f0", 9, "y"), ("1", None, "f2", 1, "z")]
    df = spark.createDataFrame(rows, "id string, prop string, arquivo string, linha bigint, val string")
    first = {(r.id, r.prop): (r.arquivo, r.linha, r.val) for r in first_by(df, ["id", "prop"]).collect()}
    last = {(r.id, r.prop): (r.arquivo, r.linha, r.val) for r in last_by(df, ["id", "prop"]).collect()}
    assert first[("1", None)] == ("f1", 3, None)
    assert last[("1", None)] == ("f2", 1, "z")
    assert first[("1", "p")] == last[("1", "p")] == ("f0", 9, "y")


def test_exact_quantile_on_skewed_groups(spark):
    rnd = random.Random(5)
    rows = [("hot", rnd.randint(0, 50)) for _ in range(30000)] + [("cold", v) for v in (5, 1, 9, 9)] + \
           [(None, 7), ("one", 3)] + [("ties", 4)] * 500 + [("ties", 3)] * 2
    df = spark.createDataFrame(rows, "g string, v int")
    for p, few in ((0.5, False), (0.9, False), (0.01, False), (0.5, True), (0.9, True)):
        got = {r.g: r.q for r in exact_quantile(df, ["g"], "v", p, "q", few_values=few).collect()}
        groups = {}
        for g, v in rows:
            groups.setdefault(g, []).append(v)
        for g, vs in groups.items():
            vs = sorted(vs)
            k = max(math.ceil(p * len(vs)), 1)
            assert got[g] == vs[k - 1], (g, p)


def test_connected_components_brute_force(spark):
    rnd = random.Random(9)
    nodes = [f"n{i}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)] + [("n1", "n1"), ("x", "y"), ("y", "z")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: (r.label, r.size) for r in connected_components(df, order_key=lambda c: c).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in {x for e in edges for x in e}:
        comps.setdefault(find(n), []).append(n)
    for members in comps.values():
        for n in members:
            assert got[n] == (min(members), len(members))


def test_connected_components_with_struct_nodes_and_null_fields(spark):
    edges = [(("A", None), ("B", "X")), (("B", "X"), ("C", None)), (("D", "Y"), ("E", None))]
    df = spark.createDataFrame(edges, "a struct<c:string,u:string>, b struct<c:string,u:string>")
    got = {tuple(r.node): (tuple(r.label), r.size)
           for r in connected_components(df, order_key=lambda p: F.struct(p.c, p.u.isNull(), p.u)).collect()}
    assert got[("C", None)] == (("A", None), 3)
    assert got[("E", None)] == (("D", "Y"), 2)


def _brute_chains(trips):
    out = {}
    by_person = {}
    for t in trips:
        by_person.setdefault((t[2], t[3]), []).append(t)
    for person, ts in by_person.items():
        ts.sort(key=lambda t: (t[4], t[5], t[0], t[1] or ""))
        chain, chain_end, chain_start = 0, None, None
        for t in ts:
            if chain_end is None or t[4] > chain_end + datetime.timedelta(days=1):
                chain += 1
                chain_start, chain_end = t[4], t[5]
            else:
                chain_end = max(chain_end, t[5])
            out[(t[0], t[1])] = (chain, chain_start)
    return out


def test_trip_chains_brute_force(spark):
    # Traveller ids and names are made up for the test; one traveller takes most trips.
    rnd = random.Random(2)
    base = datetime.date(2023, 1, 1)
    trips = []
    for i in range(300):
        person = ("***.1", "HOT") if i % 3 else (f"***.{i % 7}", "P")
        start = base + datetime.timedelta(days=rnd.randint(0, 60))
        end = start + datetime.timedelta(days=rnd.randint(0, 4))
        trips.append((f"{i:05d}", rnd.choice(["p", None]), person[0], person[1], start, end))
    df = spark.createDataFrame(trips, "id_viagem string, numero_da_proposta string, cpf_viajante string, nome string, "
                                      "inicio date, fim date")
    got = {(r.id_viagem, r.numero_da_proposta): (r.cadeia, r.inicio_cadeia) for r in chain_trips(df).collect()}
    assert got == _brute_chains(trips)


def test_first_row_does_not_depend_on_partitioning(spark):
    rnd = random.Random(4)
    rows = [(str(rnd.randint(0, 30)), rnd.choice(["p", None]), f"f{rnd.randint(0, 3)}", rnd.randint(2, 90),
             rnd.choice(["x", None, "y"])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "id string, prop string, arquivo string, linha bigint, val string")
    # Ties in (arquivo, linha) must be identical rows, as in delivered files.
    df = df.dropDuplicates(["arquivo", "linha"])
    results = [sorted((tuple(r) for r in first_by(df.repartition(n), ["id", "prop"]).collect()), key=repr)
               for n in (1, 5, 17)]
    assert results[0] == results[1] == results[2]


def test_work_folders_are_deleted_on_request(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "_made", set())  # other tests may still read their folders
    first, second = (session.stored(spark.range(n), "numbers") for n in (3, 4))
    kept = f"{scratch}/kept"
    second.write.parquet(kept)
    folders = [os.path.dirname(urlparse(t.inputFiles()[0]).path) for t in (first, second)]
    session.discard(first)
    assert [os.path.exists(f) for f in folders] == [False, True]
    assert second.count() == 4
    session.discard_work(spark)
    assert not os.path.exists(folders[1])
    assert spark.read.parquet(kept).count() == 4
    assert session.discard_work(spark) == 0
