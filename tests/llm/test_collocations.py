"""Collocations against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roteiro.llm import collocations
from roteiro.llm.words import lists


def expected(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < 80 * a for b in longer):
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 3])
def test_all_phrases_are_counted(spark, shards):
    rng = random.Random(shards)
    phrases = ["New York City", "as well as", "on the other hand", "é ü", "la la la la la", "x\x0by", "z"]
    rows = []
    for i in range(150):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for p in parts)))
    rows += [("en", None), (None, ""), ("fr", "..."), ("en", "Never seen again"), rows[0], rows[0]]
    docs = spark.createDataFrame([(lang, text, 3, "p") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(3)
    got = collocations.collocations(docs, least=8, top=50, shards=shards)
    assert sorted(map(tuple, got.collect())) == expected(rows, 8, 50)


def test_large_counts_stay_exact(spark):
    row = spark.createDataFrame([(9_000_000_000_000_000_000, 9_100_000_000_000_000_000, 9_200_000_000_000_000_000)], "a bigint, l bigint, r bigint")
    assert row.select(collocations.score("a", "l", "r")).first()[0] == 2_000_000 * 9_000_000_000_000_000_000 // 18_300_000_000_000_000_000


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id bigint, lang string, text string")).collect() == []


def test_a_task_tells_the_parts_of_a_phrase_once():
    words = np.array([5, 6, 7], np.uint64)
    wanted = int(collocations._joined(words)[0])

    def marks(shift):
        bits, slot = np.zeros(collocations.SLOTS // 64, np.uint64), wanted >> shift & collocations.SLOTS - 1
        bits[slot >> 6] = 1 << (slot & 63)
        return bits

    batch = pa.RecordBatch.from_arrays([lists([words, words], pa.int64())], ["words"])
    told = [row for out in collocations._parted(marks(0), marks(32), 2)(iter([batch, batch])) for row in out.to_pylist()]
    assert [(row["part"] % (1 << 64), row["head"], row["tail"]) for row in told] == [(wanted, 5, 6)]
