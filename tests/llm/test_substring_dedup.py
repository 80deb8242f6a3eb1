"""Suffix order against plain sorting; removed bytes against a count of every window."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from roteiro.llm import substring_dedup, suffix_sort


def shared(a, b):
    return len(os.path.commonprefix([a, b]))


@pytest.mark.parametrize("letters, size", [(b"ab", 12), (b"abc", 60), (b"a", 40)])
def test_suffix_order(letters, size):
    rng = random.Random(size)
    text = bytes(rng.choice(letters) for _ in range(300)) * 2
    strings = [text[i:i + rng.choice([size, 5])] for i in range(400)]
    order, lengths = suffix_sort.suffix_order(strings)
    assert [strings[i] for i in order] == sorted(strings)
    assert sorted(order) == list(range(400))
    assert lengths[1:] == [shared(strings[a], strings[b]) for a, b in zip(order, order[1:])]


def expected(rows):
    windows = Counter(t[i:i + 400] for _, t in rows for i in range(len(t) - 399))
    out = []
    for doc_id, text in rows:
        gone = [False] * len(text)
        for i in range(len(text) - 399):
            if windows[text[i:i + 400]] > 1:
                gone[i:i + 400] = [True] * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=repr)


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, id int, spans string")
    got = [(*tuple(r)[:5], bytes(r.kept)) for r in substring_dedup.without_repeats(docs.repartition(3)).collect()]
    want = expected([(i, (t or "").encode()) for i, t in rows])
    assert sorted(got, key=repr) == want
    return want


def test_planted_passages(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [text(n) for n in (300, 380, 399, 400, 401, 450, 700, 2500)]
    rows = []
    for i in range(70):
        parts = []
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage)) if rng.random() < 0.5 else 0
            parts += [text(rng.randrange(300)), passage[cut:]]
        rows.append((i, "".join([*parts, text(rng.randrange(500))])))
    want = check(spark, rows)
    assert 0 < sum(r[2] for r in want) < sum(r[1] for r in want)


def test_copies_of_a_text_are_sorted_once(spark, monkeypatch):
    matched = substring_dedup.matched

    def watched(before, after):
        assert len(set(zip(before, after))) == len(before)
        return matched(before, after)

    monkeypatch.setattr(substring_dedup, "matched", watched)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcde ") for _ in range(n))
    copied = text(1500)
    check(spark, [(i, copied) for i in range(30)] + [(40, text(300) + copied[500:1100] + text(300)), (41, copied[:700] + "!" + copied[701:])])


def test_odd_rows(spark):
    once = "".join(random.Random(1).choice("xyz ") for _ in range(900))
    check(spark, [(1, None), (2, ""), (3, "short"), (3, "short"), (4, "ab" * 400), (5, "q" * 400), (6, "r" * 401), (7, once), (8, once[:500]),
                  (8, once[:500]), (None, "word " * 200), (9, "other word " * 100)])
    check(spark, [])


def test_long_texts_are_read_in_chunks(monkeypatch):
    rng = random.Random(9)
    text = bytes(rng.choice(b"abcdefgh ") for _ in range(30_000))
    whole = substring_dedup.Anchors().of(text)
    monkeypatch.setattr(substring_dedup, "CHUNK", 1 << 12)
    parts = substring_dedup.Anchors().of(text)
    assert set(whole[0]) <= set(parts[0])
