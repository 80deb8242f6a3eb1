"""Words of training documents that also stand in benchmark items.

A window is ten consecutive words of an item (an item of fewer words is one window). Comparing
every window of every document would shuffle the whole corpus, so both sides are winnowed: of
each window's five-word grams only the one with the smallest hash is kept as a fingerprint.
Equal windows have equal fingerprints, so no shared window is missed. Documents and items that
share a fingerprint are then compared window by window, which extends each hit to its full span.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roteiro.llm.words import ALPHANUMERIC, WordHashes, grams, lists, slices, texts
from roteiro.session import stored
from roteiro.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 10
GRAM = 5


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest gram hash of every window of ``window`` words, each once.

    Windows below the full length belong to short items, whose windows are their own grams.
    """
    gram = GRAM if window == WINDOW else window
    found = grams(hashes, gram)
    size = max(0, len(found) - (window - gram))
    least = found[:size]
    for i in range(1, window - gram + 1):
        least = np.minimum(least, found[i:i + size])
    return np.unique(least)


def _fingerprints_of(key: str, lengths: list[int] | None):
    """Task: each row's key and fingerprints, for windows of ``lengths`` or of the text's own length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches):
            found = []
            for text in texts(batch):
                hashes = known.of(text, ALPHANUMERIC)
                own = lengths if lengths is not None else [min(WINDOW, len(hashes))] if len(hashes) else []
                found.append(np.concatenate([np.zeros(0, np.uint64), *(fingerprints(hashes, n) for n in own)]))
            yield pa.RecordBatch.from_arrays([batch.column(key), lists(found, pa.int64())], [key, "prints"])
    return run


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {min(WINDOW, len((text or b"").translate(ALPHANUMERIC).split())) for text in texts(batch)}
        yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.int32())], ["length"])


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: marks the words of each document that lie in windows of its candidate items."""
    known = WordHashes()
    for batch in slices(batches):
        rows = []
        for text, items in zip(texts(batch), batch.column("items").to_pylist()):
            if not items:
                rows.append((len((text or b"").translate(ALPHANUMERIC).split()), 0, []))
                continue
            hashes = known.of(text, ALPHANUMERIC)
            windows = {}
            edges, names = np.zeros(len(hashes) + 1, np.int64), set()
            for item in items:
                words = known.of(item["text"].encode(), ALPHANUMERIC)
                n = min(WINDOW, len(words))
                if n not in windows:
                    windows[n] = grams(hashes, n)
                starts = np.flatnonzero(np.isin(windows[n], grams(words, n)))
                if len(starts):
                    names.add(item["item_id"])
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + n, -1)
            rows.append((len(hashes), int((np.cumsum(edges) > 0).sum()), sorted(names)))
        columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                   pa.array([len(r[2]) for r in rows], pa.int64()),
                   pa.array([hashlib.sha256(",".join(r[2]).encode()).hexdigest() for r in rows], pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                         ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How many words of each document stand in benchmark windows, and of how many items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items``, ``items_sha256`` (of the item ids, sorted and comma-joined) and
    ``contaminated`` (whether any word is hit). Null texts and texts without words have no
    hits; repeated items count once; an item without an id counts under an empty id.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where(
        "text IS NOT NULL").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    short = sorted(r[0] for r in items.select("text").mapInArrow(_lengths, "length int").distinct().collect() if r[0])

    def printed(df: DataFrame, key: str, lengths: list[int] | None) -> DataFrame:
        kind = df.schema[key].dataType.simpleString()
        return df.select(key, "text").mapInArrow(_fingerprints_of(key, lengths), f"{key} {kind}, prints array<bigint>").select(
            key, F.explode("prints").alias("print"))

    # Stored first: Spark then knows its size and decides whether the corpus side must be shuffled.
    known = stored(printed(items, "item", None), "benchmark-fingerprints")
    pairs = printed(docs, "doc_id", short).join(known, "print").select("doc_id", "item").distinct()
    candidates = stored(pairs.join(items, "item").groupBy("doc_id").agg(
        F.collect_set(F.struct("item_id", "text")).alias("items")), "benchmark-candidates").withColumnRenamed("doc_id", "_doc")
    joined = docs.select("doc_id", "text").join(candidates, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").drop("_doc")
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = joined.mapInArrow(_marked, f"doc_id {kind}, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string")
    return marked.withColumn("contaminated", F.col("n_hit") > 0)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that share no window with the benchmark, with their columns unchanged."""
    hit = contamination(docs, read_table(spark, tables_dir, "benchmark")).where("contaminated").select(
        F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_hit")), "left_anti")
