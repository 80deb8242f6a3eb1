"""The resampled corpus against labels it has not seen, and draws against their weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roteiro.llm import quality_sampling

SCHEMA = "doc_id bigint, text string, good string, uniform int"
LABELS = "doc_id bigint, quality int, toxic int"


def test_unseen_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(4)) != 0
    kept = {r.doc_id for r in quality_sampling.resample(docs, labels.where(seen)).collect()}
    unseen = labels.where(~seen).collect()
    good = np.array([r.quality == 1 and r.toxic == 0 for r in unseen])
    drawn = np.array([r.doc_id in kept for r in unseen])
    assert drawn[good].mean() > 0.85
    assert drawn[[r.quality == 0 for r in unseen]].mean() < 0.35


def test_equal_weights_draw_the_asked_share(spark):
    docs = spark.createDataFrame([(i, f"w{i} common", None, None) for i in range(2000)], SCHEMA)
    drawn = quality_sampling.resample(docs, spark.createDataFrame([], LABELS), share=0.25).collect()
    assert len(drawn) == 500
    assert all(r.log_weight == 0 for r in drawn)
    assert 0.15 < np.mean([r.doc_id < 1000 for r in drawn]) - 0.25 < 0.35


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "x", 1), (3, "good words here " * 50, None, None), (3, "good words here " * 50, None, None),
            (None, "good words", None, None), (4, "$$$ junk!! " * 40_000, None, None), (5, "good words here", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(3, 1, 0), (3, 1, 0), (4, 0, 1), (5, 1, None), (None, 1, 0), (6, None, None)], LABELS)
    drawn = [r.doc_id for r in quality_sampling.resample(docs, labels, share=0.8).collect()]
    assert sorted(drawn, key=str) == [3, 3, 5, None]
    assert quality_sampling.resample(docs.limit(0), labels).count() == 0
    assert quality_sampling.resample(docs, labels.limit(0)).count() == 5
