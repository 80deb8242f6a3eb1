"""Benchmark hits against a plain search of every window in every document."""

from __future__ import annotations

import hashlib
import random
import re

from roteiro.llm import decontamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def expected(docs, items):
    out = []
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(10, len(w))
            for s in range(len(w) - n + 1) if n else ():
                for at in range(len(doc) - n + 1):
                    if doc[at:at + n] == w[s:s + n]:
                        hit |= set(range(at, at + n))
                        found.add(str(item_id) if item_id is not None else "")
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(doc), len(hit), len(found), sha, bool(hit)))
    return sorted(out, key=repr)


def checked(spark, docs, items):
    d = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, item bigint, prints string")
    b = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, doc_id bigint")
    got = sorted(map(tuple, decontamination.contamination(d, b).collect()), key=repr)
    assert got == expected(docs, items)
    return got


def test_planted_passages(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(12)] + ["É", "ß9"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 25, 40]))) for i in range(30)]
    docs = []
    for i in range(80):
        item = items[rng.randrange(30)][1].split()
        a = rng.randrange(len(item))
        part = " ".join(item[a:a + rng.choice([2, 9, 10, 14, 40])])
        docs.append((i, f"{text(rng.randrange(60))}, {part.upper()}\n-{text(rng.randrange(60))}"))
    got = checked(spark, docs, items)
    assert any(r[5] for r in got) and not all(r[5] for r in got)


def test_odd_rows(spark):
    long = " ".join(f"u{i}" for i in range(60_000))
    items = [(1, "One two"), (1, "One two"), (2, None), (3, "... !"), (None, "alpha beta gamma"), (10, "u5 u6 u7 u8 u9 u10 u11 u12 u13 u14 u15")]
    docs = [(1, None), (2, ""), (3, "one, TWO one two"), (3, "one, TWO one two"), (None, "x alpha-beta gamma"), (4, long),
            (5, "one"), (6, "u5 u6 u7 u8 u9 u10 u11 u12 u13")]
    rows = [(d, t) for d, t in docs if d != 4]
    checked(spark, rows, items)
    d = spark.createDataFrame(docs, "doc_id bigint, text string")
    b = spark.createDataFrame(items, "item_id bigint, text string")
    assert [tuple(r)[1:4] for r in decontamination.contamination(d, b).where("doc_id = 4").collect()] == [(60_000, 11, 1)]


def test_empty_tables(spark):
    docs = [(1, "some words here")]
    checked(spark, docs, [])
    checked(spark, [], [(1, "a b c")])
