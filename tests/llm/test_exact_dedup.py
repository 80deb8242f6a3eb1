"""Exact duplicates against a plain grouping of the normalised texts."""

from __future__ import annotations

import hashlib
import re

from roteiro.llm import exact_dedup
from tests import oracle

SCHEMA = "doc_id bigint, text string, keep_id string, digest string"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def test_groups_odd_rows(spark):
    rows = [(7, "a  b\tc", "x", "y"), (3, "a b c", None, None), (3, "a b c", None, None), (9, "A b c", "x", "y"),
            (1, None, None, None), (2, "", None, None), (4, " \n ", None, None), (5, " ", None, None),
            (None, "a b\nc", None, None), (None, "alone", None, None), (6, "é" * 200_000, None, None),
            (8, "é" * 200_000, None, None), (10, "a b c", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, exact_dedup.exact_duplicates(docs, salts=3).collect()), key=repr)
    assert got == expected(rows)


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_match_sql(spark, sf001):
    oracle.assert_same_rows(exact_dedup.document_copies(spark, sf001), oracle.duck(sf001),
                            exact_dedup.DOCUMENT_COPIES_SQL)
