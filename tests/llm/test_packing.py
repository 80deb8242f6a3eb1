"""Packed sequences read back: every id once, in order, with almost no padding."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from roteiro.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


def check_pieces(rows, docs, tokenizer, length):
    """``docs``: (doc_id, text) with different ids."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == {i for i, _ in docs}
    for doc_id, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        at = 0
        for p in sorted(pieces[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids) // 4)
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[4 * p.start:4 * at])
        assert at == len(ids) // 4
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= length and at & (at - 1) == 0
    return sequences


def test_odd_rows(spark, tokenizer):
    texts = [None, "", " \n", "A<|endoftext|>b <|ENDOFTEXT|> C", "it's WE'LL é ́x ΟΔΟΣ Σ İ y\x1cz", "1234 !!?", "ab " * 30_000,
             "x" * 20_000, "Ab,c\tD"]
    docs = [(i if i else None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id bigint, text string, number int, start int")
    check_pieces(packing.pack(df, length=256).collect(), docs, tokenizer, 256)
    twice = df.where("doc_id = 8").unionAll(df.where("doc_id = 8"))
    assert sum(r.length for r in packing.pack(twice).collect()) == 2 * packing.pack(twice.limit(1)).first().doc_tokens
    assert packing.pack(df.limit(0)).count() == 0


def test_words_alone_give_the_same_ids(sf001, tokenizer):
    known = packing.WordIds(tokenizer.to_str())
    for text in duckdb.sql(f"SELECT text FROM '{sf001}/documents.parquet' WHERE doc_id < 400").fetchall():
        assert np.frombuffer(known.of(text[0].encode()), "<u4").tolist() == tokenizer.encode(text[0], add_special_tokens=False).ids


def test_documents(spark, sf0001, tokenizer):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    check_pieces(packing.packed_documents(spark, sf0001).collect(), docs, tokenizer, packing.LENGTH)


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (4, 2)])
def test_hilbert_neighbours_touch(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    order = np.argsort(numbers := packing.hilbert_number(cells, bits))
    assert sorted(numbers) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_like_texts_are_near():
    rng = np.random.default_rng(1)
    one, two = ([f"{k}{i}" for i in range(50)] for k in "ab")
    texts = [" ".join(rng.choice(v, 300)).encode() for v in [one] * 20 + [two] * 20]
    order = np.argsort(packing.curve_numbers(texts))
    switches = sum((a < 20) != (b < 20) for a, b in itertools.pairwise(order))
    assert switches <= 8
