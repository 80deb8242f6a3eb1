"""Held-out accuracy and calibration of the language model, and its answers to odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from roteiro.llm import language_id

SCHEMA = "doc_id bigint, text string, lang string, score string, held_out string"


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = language_id.document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in found) == sorted(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    held = [r for r in found if r.held_out and truth[r.doc_id].lang]
    right = np.array([r.lang_pred == truth[r.doc_id].lang for r in held])
    assert right.mean() > 0.97
    assert abs(right.mean() - np.mean([r.score for r in held])) < 0.05


def test_labels_of_held_out_documents_are_not_learnt(spark):
    ids = [i for i in range(200) if zlib.crc32(str(i).encode()) % 4 == 2]
    rows = [(i, "aaa bbb ccc", "hidden" if i in ids else "seen", None, None) for i in range(200)]
    assert language_id.train(spark.createDataFrame(rows, SCHEMA)).languages == ["seen"]


def test_odd_rows(spark):
    rows = [(0, "the cat and the dog " * 5, "en", "x", "y"), (1, "der Hund und die Katze " * 5, "de", None, None),
            (3, "the bird and the fish " * 9, "en", None, None), (3, "the bird and the fish " * 9, "en", None, None),
            (4, None, "en", None, None), (5, "", None, None, None), (6, "12 !? 34", "de", None, None), (None, "the dog", None, None, None),
            (7, "und der Hund " * 120_000, None, None, None), (8, "𝔸 the the the", None, None, None)]
    rows += [(i, f"the cat{i} and the dog" if i % 2 else f"der Hund{i} und die Katze", "en" if i % 2 else "de", None, None) for i in range(100, 200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language_id.identify(docs, language_id.train(docs)).collect()
    by_id = {r.doc_id: r.lang_pred for r in found}
    assert len(found) == len(rows)
    assert [by_id[i] for i in (4, 5, 6)] == ["und"] * 3
    assert by_id[3] == by_id[None] == "en" and by_id[7] == "de"
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in language_id.in_known_language(docs).collect()}.isdisjoint({4, 5, 6})


def test_rare_languages_and_long_documents_are_learnt(spark):
    ids = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 4 != 2]
    rows = [(i, f"the cat{i} and the dog" if i % 2 else f"der Hund{i} und die Katze", "en" if i % 2 else "de", None, None) for i in ids[8:]]
    rows += [(i, f"où est-il ? le chien{i} est ici avec elle. " * 200, "fr", None, None) for i in ids[:8]]
    docs = spark.createDataFrame(rows, SCHEMA)
    for sample in (language_id.SAMPLE, 100):
        model = language_id.train(docs, sample)
        assert [model.predict(t.encode())[0] for t in ("le chien est avec elle ici", "the dog and the cat", "die Katze und der Hund")] == ["fr", "en", "de"]


def test_tables_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], SCHEMA)
    assert [tuple(r)[2:] for r in language_id.identify(docs, language_id.train(docs)).collect()] == [("und", 0.0)]
    assert language_id.identify(docs.limit(0), language_id.train(docs.limit(0))).count() == 0


def test_long_texts_count_like_their_chunks(monkeypatch):
    text = ("Où est-il ? " * 50).encode()
    whole = language_id.features(text)
    monkeypatch.setattr(language_id, "CHUNK", 120)
    assert np.abs(language_id.features(text) - whole).sum() <= 60
