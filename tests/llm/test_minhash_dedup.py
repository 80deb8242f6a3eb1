"""Near-duplicate groups against a comparison of every pair, and components against a search."""

from __future__ import annotations

import random

from roteiro.llm import minhash_dedup
from roteiro.llm.stars import star_components


def pairs_of(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def expected(rows, percent=80):
    sets = [pairs_of(t) for _, t in rows]
    linked = [{j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= percent * len(a | b)} for a in sets]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        group, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - group
            group |= new
            todo += new
        least = min((rows[j][0] for j in group if rows[j][0] is not None), default=None)
        out.append((doc_id, len(sets[i]), least, doc_id == least))
    return sorted(out, key=repr)


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id bigint, text string, set string, size int")
    return sorted(map(tuple, minhash_dedup.near_duplicates(docs.repartition(3)).collect()), key=repr)


def test_components(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(7, 7), (900, 901), (901, 900), (900, 902)]
    got = dict(map(tuple, star_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    for node in {n for link in links for n in link}:
        group, todo = {node}, [node]
        while todo:
            at = todo.pop()
            new = {b for a, b in links + [(b, a) for a, b in links] if a == at} - group
            group |= new
            todo += new
        assert got.get(node, node) == min(group)


def test_all_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "SIDE", 20)  # so that groups have several sides
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(500)}"
    passage = [word() for _ in range(30)]
    bases = [[word() for _ in range(rng.choice([1, 2, 8, 30, 60, 150]))] for _ in range(14)]
    rows = []
    for i in range(300):
        text = list(bases[min(rng.randrange(28), 13)])
        for _ in range(rng.choice([0, 0, 1, 2, 4, 7])):
            text[rng.randrange(len(text))] = word()
        if rng.random() < 0.2:
            text += passage
        rows.append((1000 - i, "\n ".join(text)))
    got = found(spark, rows)
    assert got == expected(rows)
    assert 20 < len({r[2] for r in got}) < 250


def test_odd_rows(spark):
    long = " ".join(f"u{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a\tb"), (5, "a\tb"), (6, "a b c"), (None, "a b c"), (None, "alone here"),
            (7, long), (9, long + " more"), (8, "one two three four five"), (8, "six seven eight nine ten"), (10, "word"), (11, "WORD")]
    want = [(i, n, c, i == c) for i, n, c, _ in expected(rows)]
    assert found(spark, rows) == sorted(want, key=repr)


def test_empty_table(spark):
    assert found(spark, []) == []
