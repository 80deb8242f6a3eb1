"""Periodic runs against a search over every start and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from roteiro.llm import periodic_runs
from roteiro.llm.suffix_tree import SuffixTree


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at >= max(6, 4 * period) and (at, end) not in found:
                found[at, end] = period
            at = max(at + 1, end - period + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def left(words, runs):
    return [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]


def test_extensions_of_a_suffix_tree():
    rng = random.Random(3)
    for size in (1, 2, 7, 40, 90):
        letters = np.array([rng.randrange(1, 4) for _ in range(size)])
        tree = SuffixTree(letters)
        text = letters.tolist()
        assert np.argsort(tree.rank).tolist() == sorted(range(size + 1), key=lambda i: text[i:])
        pairs = [(a, b) for a in range(size + 1) for b in range(size + 1) if a != b]
        got = tree.extension(*map(np.array, zip(*pairs)))
        for (a, b), shared in zip(pairs, got):
            assert text[a:a + shared] == text[b:b + shared]
            assert text[a + shared:a + shared + 1] != text[b + shared:b + shared + 1]


def test_all_runs_are_found():
    rng = random.Random(5)
    for trial in range(400):
        words = [rng.randrange(rng.choice([1, 2, 2, 3, 9])) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            root = [rng.randrange(3) for _ in range(rng.randrange(1, 9))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (root * 7)[:rng.randrange(1, 7 * len(root))]
        got = periodic_runs.periodic_runs(np.array(words, np.uint64))
        assert [tuple(r) for r in got.tolist()] == expected_runs(words), (trial, words)


def test_texts(spark):
    long = [f"w{i}" for i in range(20_000)] + ["so", "on"] * 20_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "no run  here\nat all"), (5, "la " * 6 + "end"), (6, "la " * 5), (6, "La la la la la la"),
            (None, "a b\ta b\na b a b a c c c c c c"), (7, " ".join(long)), (8, "x y x y z " * 5), (5, "la " * 6 + "end")]
    docs = spark.createDataFrame([(i, t, 1, [0]) for i, t in rows], "doc_id bigint, text string, start int, runs array<int>")
    got = periodic_runs.described_runs(docs.repartition(2)).collect()
    want = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = expected_runs(words) if len(words) < 20_000 else [(20_000, 40_000, 2)]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        kept = left(words, runs) if len(words) < 20_000 else long[:20_002]
        want.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                     hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                     hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert periodic_runs.described_runs(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
